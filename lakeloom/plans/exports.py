"""Round trips through the file sinks, each read back for checking.

Each function takes ``(spark, folder)`` and writes into a fresh folder under
the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.entities import PRODUCTS, CUSTOMERS, STORES
from lakeloom.functions.text import words
from lakeloom.plans import retail
from lakeloom.session import scratch_dir
from lakeloom.sources import files
from lakeloom.sources.avro import read_avro, write_avro
from lakeloom.sources.landing import small_files
from lakeloom.sources.tables import read_feed

SILVER_TRANSACTION_SCHEMA = ("transaction_id string, product_id bigint, customer_id bigint, "
                             "store_id bigint, receipt_id bigint, transaction_date date, "
                             "transaction_amount double")
SILVER_PRODUCT_SCHEMA = ("id bigint, product_name string, product_category string, "
                         "product_description string, added_date date")


def transactions_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions to CSV with a header, read back with silver types."""
    path = f"{scratch_dir(spark, 'csv_export')}/transactions"
    files.write_csv(retail.silver_transactions(spark, folder), path, header=True)
    return files.read_csv(spark, path, SILVER_TRANSACTION_SCHEMA, header=True)


def transactions_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions to a Parquet folder, read back with names and types intact."""
    path = f"{scratch_dir(spark, 'parquet_export')}/transactions"
    files.write_parquet(retail.silver_transactions(spark, folder), path)
    return spark.read.parquet(path)


def transactions_orc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions to ORC, read back through the generic reader by format name."""
    path = f"{scratch_dir(spark, 'orc_export')}/transactions"
    files.write_format(retail.silver_transactions(spark, folder), path, "orc")
    return files.read_format(spark, path, "orc")


def product_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products replace a JSON folder's content; read back with silver types."""
    path = f"{scratch_dir(spark, 'json_export')}/products"
    files.write_json(retail.silver_products(spark, folder), path, mode="overwrite")
    return files.read_json(spark, path, SILVER_PRODUCT_SCHEMA)


def transactions_by_day_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions laid out one folder per sale day; rows per folder.

    The counts come from reading the written layout back, grouped by the
    partition column that Spark rebuilds from the folder names.
    """
    path = f"{scratch_dir(spark, 'by_day')}/transactions"
    with small_files(spark):
        files.write_partitioned(retail.silver_transactions(spark, folder), path, ["transaction_date"])
        back = spark.read.schema(SILVER_TRANSACTION_SCHEMA).parquet(path)
        counts = back.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts


def people_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """People as headerless CSV with defaults, read back as text columns."""
    path = f"{scratch_dir(spark, 'people_csv')}/people"
    files.write_csv(read_feed(spark, folder, "people"), path)
    return files.read_csv(spark, path)


def receipts_avro_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts with all their transactions as Avro records, read back from the files."""
    line = F.struct("transaction_id", "product_id", "customer_id", "store_id", "transaction_date", "transaction_amount")
    receipts = retail.silver_transactions(spark, folder).groupBy("receipt_id").agg(
        F.sort_array(F.collect_list(line)).alias("transactions"))
    path = f"{scratch_dir(spark, 'receipts')}/avro"
    write_avro(receipts, path)
    return read_avro(spark, path, receipts.schema)


def description_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over silver product descriptions, also saved as text lines."""
    products = retail.silver_products(spark, folder)
    counts = (products.filter(F.col("product_description").isNotNull())
              .select(F.explode(words("product_description")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    path = f"{scratch_dir(spark, 'word_counts')}/words"
    files.write_text_lines(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))),
                           path)
    back = spark.read.text(path)
    parts = F.split("value", "\t")
    return back.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def bronze_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three dimension feeds unchanged into bronze; row and id counts per table."""
    house = retail.new_lakehouse(spark, "bronze_dims")
    parts = []
    for dim in (PRODUCTS, CUSTOMERS, STORES):
        house.write(read_feed(spark, folder, dim.feed), "bronze", dim.name, mode="overwrite")
        loaded = house.read("bronze", dim.name)
        parts.append(loaded.agg(F.lit(dim.name).alias("table_name"),
                                F.count(F.lit(1)).alias("row_count"),
                                F.count_distinct("id").alias("distinct_ids")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

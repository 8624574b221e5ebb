"""Generators of landing transactions and dimension feeds of any size.

Lists (keys, categories, names, addresses, cities) come from the raw feeds;
every drawn value is a hash of seed, column and row id.  Defaults of the
query functions: 1,000,000 transactions, 150,000 products, 100,000 customers
and stores.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import generate as G
from lakeloom.sources.tables import read_feed

SALE_FIRST, SALE_LAST = date(2024, 1, 1), date(2025, 3, 10)
ADDED_FIRST, ADDED_LAST = date(2023, 1, 1), date(2025, 3, 10)


def transactions(spark: SparkSession, products: DataFrame, customers: DataFrame,
                 stores: DataFrame, n: int, start: int = 0, seed: int = 42) -> DataFrame:
    """``n`` landing transactions with ids ``start .. start + n - 1``.

    Keys are uniform over the distinct ids of each feed; receipt 1000-9999;
    sale day uniform over 2024-01-01..2025-03-10; amount uniform over
    5.00..500.00 in cents.
    """
    rows = G.id_range(spark, start, n)
    rows = G.pick(rows, seed, "product_id", "_row", products.select("id"), "id", "product_id")
    rows = G.pick(rows, seed, "customer_id", "_row", customers.select("id"), "id", "customer_id")
    rows = G.pick(rows, seed, "store_id", "_row", stores.select("id"), "id", "store_id")
    r = F.col("_row")
    cents = G.uniform_int(seed, "transaction_amount", r, 500, 50_000)
    return rows.select(
        G.uuid_text(seed, r).alias("id"), "product_id", "customer_id", "store_id",
        G.uniform_int(seed, "receipt_id", r, 1000, 9999).alias("receipt_id"),
        G.uniform_day(seed, "transaction_date", r, SALE_FIRST, SALE_LAST).alias("transaction_date"),
        (cents / F.lit(100.0)).alias("transaction_amount"))


def category_sentences(product_raw: DataFrame) -> DataFrame:
    """Each canonical category with one sentence: its products' most frequent first sentence."""
    cats = G.canonical_spelling(product_raw, "product_category", "product_category")
    first = F.trim(F.split(F.col("product_description"), r"\.")[0])
    sentences = (product_raw.select(F.lower(F.trim("product_category")).alias("_k"),
                                    first.alias("_s"))
                 .filter(F.col("_s").isNotNull() & (F.col("_s") != ""))
                 .groupBy("_k", "_s").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("_k").agg(F.min_by("_s", F.struct(-F.col("_n"), F.col("_s"))).alias("sentence")))
    return (cats.withColumn("_k", F.lower("product_category"))
            .join(sentences, "_k", "left")
            .select("product_category",
                    F.coalesce("sentence", F.concat(F.col("product_category"), F.lit(" for everyday use")))
                    .alias("sentence")))


def products(spark: SparkSession, product_raw: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``2n`` product rows (each product twice), ids 0..n-1, categories from the feed."""
    cats = category_sentences(product_raw)
    rows = G.pick(G.id_range(spark, 0, n), seed, "product_category", "_row", cats,
                  "product_category", "product_category")
    rows = rows.join(cats, "product_category", "left")
    r = F.col("_row")
    out = rows.select(
        r.alias("id"),
        F.concat(F.col("product_category"), F.lit(" Model "),
                 G.uniform_int(seed, "model", r, 100, 999).cast("string")).alias("product_name"),
        "product_category",
        F.concat(F.col("sentence"), F.lit(". Model "),
                 G.uniform_int(seed, "variant", r, 1, 10).cast("string"),
                 F.lit(" with enhanced features.")).alias("product_description"),
        G.uniform_day(seed, "date", r, ADDED_FIRST, ADDED_LAST).alias("date"))
    return G.twice(out)


def customers(spark: SparkSession, customer_raw: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``2n`` customer rows, ids 1..n, odd ids male; names by gender, addresses from the feed."""
    clean = customer_raw.select(G.normalize_text(F.col("customer_name")).alias("name"), "gender",
                                G.normalize_text(F.col("address")).alias("address"))
    male = clean.filter(F.col("gender") == "Male").select("name")
    female = clean.filter(F.col("gender") == "Female").select("name")
    rows = G.id_range(spark, 1, n)
    rows = G.pick(rows, seed, "male_name", "_row", male, "name", "_male")
    rows = G.pick(rows, seed, "female_name", "_row", female, "name", "_female")
    rows = G.pick(rows, seed, "address", "_row", clean.select("address"), "address", "address")
    r = F.col("_row")
    odd = (r % 2) == 1
    out = rows.select(
        r.alias("id"),
        F.when(odd, F.col("_male")).otherwise(F.col("_female")).alias("customer_name"),
        F.when(odd, F.lit("Male")).otherwise(F.lit("Female")).alias("gender"),
        "address",
        G.uniform_int(seed, "age", r, 18, 100).alias("age"),
        G.uniform_day(seed, "date", r, ADDED_FIRST, ADDED_LAST).alias("date"))
    return G.twice(out)


def stores(spark: SparkSession, store_raw: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``2n`` store rows, ids 1..n; name, address and city drawn independently from the feed."""
    names = store_raw.select(F.trim("store_name").alias("v"))
    addresses = store_raw.select(F.trim("address").alias("v"))
    cities = G.canonical_spelling(store_raw, "city", "v")
    rows = G.id_range(spark, 1, n)
    rows = G.pick(rows, seed, "store_name", "_row", names, "v", "store_name")
    rows = G.pick(rows, seed, "address", "_row", addresses, "v", "address")
    rows = G.pick(rows, seed, "city", "_row", cities, "v", "city")
    r = F.col("_row")
    out = rows.select(r.alias("id"), "store_name", "address", "city",
                      G.uniform_day(seed, "date", r, ADDED_FIRST, ADDED_LAST).alias("date"))
    return G.twice(out)


def generate_transactions(spark: SparkSession, folder: str, n: int = 1_000_000, start: int = 0,
                          seed: int = 42) -> DataFrame:
    """``n`` synthetic landing transactions keyed on the feeds' ids (default one million)."""
    return transactions(spark, read_feed(spark, folder, "product_raw"),
                        read_feed(spark, folder, "customer_raw"),
                        read_feed(spark, folder, "store_raw"), n, start, seed)


def generate_products(spark: SparkSession, folder: str, n: int = 150_000, seed: int = 42) -> DataFrame:
    """A product feed of ``n`` products from the feed's categories, each row twice."""
    return products(spark, read_feed(spark, folder, "product_raw"), n, seed)


def generate_customers(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A customer feed of ``n`` customers from the feed's names and addresses, each row twice."""
    return customers(spark, read_feed(spark, folder, "customer_raw"), n, seed)


def generate_stores(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A store feed of ``n`` stores from the feed's names, addresses and cities, each row twice."""
    return stores(spark, read_feed(spark, folder, "store_raw"), n, seed)

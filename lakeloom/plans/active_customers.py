"""Active customers over the last weeks, from stored daily summaries.

A summary is a sketch of the customers that bought in a store on a day.
Sketches of several days merge into that of the whole time, in which a
customer who came often counts once.  Merging the same sales again changes
nothing, so a delivery may be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.plans.retail import silver_transactions
from lakeloom.session import scratch_dir
from lakeloom.sources.tables import read_if_stored

SUMMARY = "store_id bigint, customers binary, transaction_date date"
DAYS = 28
#: 2**14 registers: a standard error of 0.8 %; small numbers are exact.
PRECISION = 14


def update_daily_customers(sales: DataFrame, folder: str) -> None:
    """Merge a delivery of silver sales into the summaries under ``folder``, one for each store and sale day.

    Only folders of days on which the delivery has sales are read and replaced.
    """
    spark = sales.sparkSession
    known = sales.where("store_id is not null and transaction_date is not null")
    new = known.groupBy("store_id", "transaction_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    stored = read_if_stored(spark, folder, SUMMARY)
    if stored is not None:
        days = [row[0] for row in new.select("transaction_date").distinct().collect()]
        new = (new.unionByName(stored.where(F.col("transaction_date").isin(days)))
               .groupBy("store_id", "transaction_date").agg(F.hll_union_agg("customers").alias("customers")))
    (new.repartition("transaction_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("transaction_date").parquet(folder))


def active_customers(spark: SparkSession, folder: str, days: int = DAYS) -> DataFrame:
    """``store_id, transaction_date, active_customers`` for each stored day: distinct customers of the last ``days`` days."""
    recent = (Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date")).rangeBetween(1 - days, 0))
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers").over(recent))
    return spark.read.schema(SUMMARY).parquet(folder).select(
        "store_id", "transaction_date", F.coalesce(merged, F.lit(0)).cast("bigint").alias("active_customers"))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's active customers over 28 days, for every day with sales."""
    summaries = scratch_dir(spark, "daily_customers")
    update_daily_customers(silver_transactions(spark, folder, ("store_id", "customer_id", "transaction_date")), summaries)
    return active_customers(spark, summaries)

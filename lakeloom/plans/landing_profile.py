"""What landed in a period: columns, gaps and amounts, from summaries stored per landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.profile_summaries import merged_profile, store_days, stored_days, summarise_days
from lakeloom.session import scratch_dir


def landing_profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each landing month's transactions.

    A month whose NULLs or amounts differ from those before it shows a fault in
    a feed.  The landed rows are read once, when their day is summarised.
    """
    landed = spark.read.parquet(f"{folder}/txn_raw.parquet")
    summaries = scratch_dir(spark, "landing_summaries")
    store_days(summarise_days(landed, F.to_date("landed_at"), ["transaction_amount"]), summaries)
    month = F.trunc("day", "month")
    return merged_profile(stored_days(spark, summaries), month).withColumnRenamed("period", "landing_month")

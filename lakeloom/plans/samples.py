"""Sampling jobs over silver and gold, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import sampling
from lakeloom.plans import retail


def transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About a tenth of silver transactions, each kept independently (seed 42)."""
    return sampling.bernoulli_sample(retail.silver_transactions(spark, folder), 0.1, 42)


def transaction_sample_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same ten percent sample as SQL ``TABLESAMPLE ... REPEATABLE (42)``."""
    return sampling.sql_sample(spark, retail.silver_transactions(spark, folder), 10, 42)


def category_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Five percent of each known category's sales; none without a category."""
    gold = retail.gold_frame(spark, folder, ("transaction_id", "product_category",
                                              "transaction_amount"))
    fraction = F.when(F.col("product_category").isNotNull(), F.lit(0.05)).otherwise(F.lit(0.0))
    return sampling.stratified_sample(gold, fraction, 7)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver transaction labelled ``train`` or ``test``, 80 to 20 (seed 11)."""
    txn = retail.silver_transactions(spark, folder, ()).select("transaction_id")
    return sampling.split_labels(txn, [0.8, 0.2], ["train", "test"], 11)

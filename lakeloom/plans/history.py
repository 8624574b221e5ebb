"""History of a dimension: which details were valid on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, Dimension
from lakeloom.functions.dates import parse_day
from lakeloom.operators.dedup import keep_first, nulls_last
from lakeloom.plans.retail import new_lakehouse, silver_transactions
from lakeloom.sources.tables import read_feed


def dimension_versions(feed: DataFrame, dim: Dimension) -> DataFrame:
    """One row per id and valid added day, with the days it was valid from and to.

    Of rows with the same id and day the silver survivor stands.  The last
    version has no end; rows without a valid day are no versions.
    """
    rows = feed.withColumn("valid_from", parse_day(dim.date_column)).where("valid_from is not null")
    order = [column for name in dim.tie_break for column in nulls_last(name)]
    versions = keep_first(rows.drop(dim.date_column), [dim.key, "valid_from"], order)
    following = F.lead("valid_from").over(Window.partitionBy(dim.key).orderBy("valid_from"))
    return versions.withColumn("valid_to", F.date_sub(following, 1))


def with_version(facts: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Add to each fact the columns of the version with its ``key`` that was valid on ``day``.

    ``versions`` has ``key``, ``valid_from``, ``valid_to`` and the columns to add.
    Facts without a key or a day take no part in the join, where they would all meet in one task.
    """
    complete = F.col(key).isNotNull() & F.col(day).isNotNull()
    keyed = versions.withColumnRenamed(key, "_key")
    valid = (F.col(key) == F.col("_key")) & (F.col(day) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(day) <= F.col("valid_to")))
    found = facts.where(complete).join(keyed, valid, "left").drop("_key")
    return found.unionByName(facts.where(~complete), allowMissingColumns=True)


def sales_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the address and age its customer had on the day of the sale.

    The customer history is written as a silver table of its own.
    """
    house = new_lakehouse(spark, "customer_history")
    house.write(dimension_versions(read_feed(spark, folder, CUSTOMERS.feed), CUSTOMERS), "silver", "customer_history")
    versions = house.read("silver", "customer_history").select(
        F.col("id").alias("customer_id"), F.col("address").alias("customer_address"), F.col("age").alias("customer_age"),
        "valid_from", "valid_to")
    sales = silver_transactions(spark, folder, ("customer_id", "transaction_date")).select(
        "transaction_id", "customer_id", "transaction_date")
    return with_version(sales, versions, "customer_id", "transaction_date")

"""Basic DataFrame and SQL work on the people tables, in both API forms.

Each DataFrame job has a SQL twin over a session view; both reach the same
optimised plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.udfs import age_plus_ten, register_age_plus_ten
from lakeloom.plans.reports import describe_column
from lakeloom.sources.tables import read_feed


def people(spark: SparkSession, folder: str) -> DataFrame:
    """The people table."""
    return read_feed(spark, folder, "people")


def _view(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Register ``df`` under a fresh session name and return the name."""
    name = f"{base}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def people_over_40(spark: SparkSession, folder: str) -> DataFrame:
    """People older than 40; NULL ages are dropped."""
    return people(spark, folder).filter(F.col("age") > 40)


def people_over_40_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same filter in SQL over a session view."""
    view = _view(spark, people(spark, folder), "people")
    return spark.sql(f"SELECT name, age FROM {view} WHERE age > 40")


def people_count_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per age, NULL age forming its own group."""
    return people(spark, folder).groupBy("age").count()


def people_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the known ages."""
    return people(spark, folder).agg(F.avg("age").alias("avg_age"))


def people_age_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of ages."""
    return describe_column(people(spark, folder), "age")


def people_by_age_desc(spark: SparkSession, folder: str) -> DataFrame:
    """People from oldest to youngest, NULL ages last."""
    return people(spark, folder).orderBy(F.col("age").desc_nulls_last())


def people_by_age_desc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same order in SQL over a session view."""
    view = _view(spark, people(spark, folder), "people")
    return spark.sql(f"SELECT name, age FROM {view} ORDER BY age DESC NULLS LAST")


def people_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join on the shared ``name`` column, which appears once."""
    jobs = read_feed(spark, folder, "professions")
    return people(spark, folder).join(jobs, "name", "inner").select("name", "age", "profession")


def people_age_plus_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Age plus ten through the typed Arrow user function."""
    return people(spark, folder).withColumn("age_plus_10", age_plus_ten(F.col("age")))


def people_age_plus_ten_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same user function called by name from SQL."""
    fn = register_age_plus_ten(spark)
    view = _view(spark, people(spark, folder), "people")
    return spark.sql(f"SELECT name, age, {fn}(age) AS age_plus_10 FROM {view}")

"""Column profiles that add up: small summaries per day, merged into the profile of any period.

A summary holds exact row and NULL counts, a sketch of the distinct values and,
for measures, a sketch of their distribution.  Summaries merge without the rows
they were made from, so a profile of a year reads a few rows per day.

Errors: distinct counts are exact while small and then have a standard error of
0.8 %; a quantile is off by at most about 1.7 % of the rows (99 % confidence).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2**14 registers, as for other distinct counts here.
PRECISION = 14
SUMMARY = ("column_name string, data_type string, row_count long, null_count long, "
           "distinct_values binary, distribution binary, day date")


def summarise_days(df: DataFrame, day: Column, measures: Sequence[str] = ()) -> DataFrame:
    """One summary per day and column of ``df``, in one pass over it.

    ``measures`` are numeric columns that get a distribution.  NaN counts as a
    value but has no place in the distribution.
    """
    fields = df.schema.fields
    totals, entries = [F.count(F.lit(1)).alias("rows")], []
    for n, field in enumerate(fields):
        column = F.col(f"`{field.name}`")
        totals += [F.count(column).alias(f"filled_{n}"), F.hll_sketch_agg(column.cast("string"), PRECISION).alias(f"seen_{n}")]
        spread = F.lit(None).cast("binary")
        if field.name in measures:
            value = column.cast("double")
            totals.append(F.kll_sketch_agg_double(F.when(~F.isnan(value), value)).alias(f"spread_{n}"))
            spread = F.col(f"spread_{n}")
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{n}")).alias("null_count"),
            F.col(f"seen_{n}").alias("distinct_values"), spread.alias("distribution")))
    return df.groupBy(day.alias("day")).agg(*totals).select(F.inline(F.array(*entries)), "day")


def store_days(summaries: DataFrame, folder: str) -> None:
    """Keep summaries under ``folder``; those of a day replace what was stored for it, so a rerun counts nothing twice."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def merged_profile(summaries: DataFrame, period: Column) -> DataFrame:
    """One row per period and column, from the summaries alone.

    ``lowest``, ``median`` and ``highest`` are NULL for columns without a
    distribution and for measures without any number in the period.
    """
    spread = F.col("distribution")

    def quantile(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double(spread) > 0, F.kll_sketch_get_quantile_double(spread, F.lit(rank)))

    return (summaries.groupBy(period.alias("period"), "column_name", "data_type")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_count"),
                 F.kll_merge_agg_double("distribution").alias("distribution"))
            .select("period", "column_name", "data_type", "row_count", "null_count", "distinct_count",
                    quantile(0.0).alias("lowest"), quantile(0.5).alias("median"), quantile(1.0).alias("highest")))

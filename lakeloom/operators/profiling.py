"""Profiling: column composition, cardinalities and quality rules.

Each profile is one pass over the table.  Per column, values are first
grouped (which Spark combines map-side, so a dominant value costs one row per
task), then folded into counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(c: str) -> Column:
    """Exact distinct count of a column with NULL counted as one value."""
    return (F.count_distinct(F.col(c))
            + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))).cast("bigint")


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: exact distinct count of each column, NULL counted as a value.

    ``columns`` maps output names to input columns.
    """
    return df.agg(*[distinct_with_null(src).alias(out) for out, src in columns.items()])


def approx_distinct_counts(df: DataFrame, columns: Mapping[str, str],
                           lg_config_k: int = 14) -> DataFrame:
    """One row of HyperLogLog estimates of distinct non-NULL values.

    Uses mergeable DataSketches HLL sketches (relative standard error about
    0.8% at ``lg_config_k`` 14).  Their compact binary buffers keep the
    aggregation cheap; Spark's ``approx_count_distinct`` at a similar error
    carries over a thousand buffer fields per column.
    """
    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(src, lg_config_k)).cast("bigint").alias(out)
                    for out, src in columns.items()])


def profile_columns(df: DataFrame, bad: Mapping[str, Column] | None = None,
                    table_name: str | None = None) -> DataFrame:
    """One row per column: type, row, NULL, distinct and bad-value counts.

    ``bad`` maps a column to a predicate that is true for a non-NULL value
    that fails conversion to its target type; other columns report 0.
    """
    bad = dict(bad or {})
    parts = []
    for field in df.schema.fields:
        c = field.name
        flag = bad.get(c, F.lit(False))
        per_value = (df.select(F.col(c).alias("v"), flag.alias("bad"))
                     .groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad")))
        part = per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0))
             .cast("bigint").alias("null_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_count"),
            F.coalesce(F.sum(F.when(F.col("bad") & F.col("v").isNotNull(), F.col("n"))), F.lit(0))
             .cast("bigint").alias("bad_count"),
        ).select(F.lit(c).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                 "row_count", "null_count", "distinct_count", "bad_count")
        parts.append(part)
    out = reduce(DataFrame.unionByName, parts)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), *out.columns)
    return out


def rule_counts(table_name: str, df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: how many rows of ``df`` break it (predicate true)."""
    stats = df.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return stats.select(F.lit(table_name).alias("table_name"),
                        F.expr(f"stack({len(rules)}, {pairs}) AS (rule, failing)"))


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: how many rows carry a non-NULL key that occurs more than once."""
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0))
                       .cast("bigint").alias("failing"))


def key_versions(df: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """Keys on more than one row, with their row count and distinct value combinations."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(F.struct(*value_columns)).alias("versions"))
            .filter(F.col("occurrences") > 1))

"""Synthetic feeds of any size, generated in parallel and repeatably.

Every value of row ``i`` is a function of ``(seed, column name, i)`` through
a 64-bit hash, so the output does not depend on partitioning and any range
of ids can be generated independently.  Picks from value lists join the
rows to the list by a dense rank that is computed without a single-task
window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPAN = 1 << 62


def draw(seed: int, name: str, row_id: Column) -> Column:
    """A non-negative 62-bit pseudo-random integer for one row and column."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), row_id), F.lit(_SPAN))


def uniform_int(seed: int, name: str, row_id: Column, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]``."""
    return (F.lit(low) + F.pmod(draw(seed, name, row_id), F.lit(high - low + 1))).cast("bigint")


def uniform_day(seed: int, name: str, row_id: Column, first: date, last: date) -> Column:
    """Uniform day in ``[first, last]`` as ``yyyy-MM-dd`` text."""
    offset = uniform_int(seed, name, row_id, 0, (last - first).days).cast("int")
    return F.date_format(F.date_add(F.lit(first), offset), "yyyy-MM-dd")


def uuid_text(seed: int, row_id: Column) -> Column:
    """Lower-case UUID-form text from an MD5 of the seed and row id."""
    h = F.md5(F.concat_ws(":", F.lit("uuid"), F.lit(str(seed)), row_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def ranked(values: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their 0-based rank in sorted order.

    Values are range-partitioned and sorted, each partition counts its rows,
    and a running total over the (few) partition counts gives each
    partition's offset: no step holds all values in one task.
    """
    sorted_values = (values.select(column).filter(F.col(column).isNotNull()).distinct()
                     .repartitionByRange(column).sortWithinPartitions(column))
    tagged = (sorted_values.withColumn("_p", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n"))
                            .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_p")
            .select(column, (F.col("_offset") + F.col("_pos")).alias("_rank")))


def pick(rows: DataFrame, seed: int, name: str, row_id: str, values: DataFrame,
         column: str, out: str) -> DataFrame:
    """Add ``out``: a value of ``values[column]`` drawn uniformly for each row."""
    listed = ranked(values, column)
    size = listed.agg(F.count(F.lit(1))).scalar()
    with_rank = rows.withColumn(f"_{out}_rank", F.pmod(draw(seed, name, F.col(row_id)), size))
    return (with_rank.join(listed.select(F.col("_rank").alias(f"_{out}_rank"),
                                         F.col(column).alias(out)), f"_{out}_rank", "left")
            .drop(f"_{out}_rank"))


def normalize_text(c: Column) -> Column:
    """Trimmed, inner white space runs made one space, empty as NULL."""
    cleaned = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.when(cleaned == "", None).otherwise(cleaned)


def canonical_spelling(df: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct values compared trimmed and without case, each in its most frequent
    trimmed spelling (ties: smallest in code-point order)."""
    trimmed = F.trim(F.col(column))
    counted = (df.select(trimmed.alias("_t")).filter(F.col("_t").isNotNull() & (F.col("_t") != ""))
               .groupBy(F.lower("_t").alias("_k"), "_t").agg(F.count(F.lit(1)).alias("_n")))
    best = counted.groupBy("_k").agg(
        F.min_by("_t", F.struct(-F.col("_n"), F.col("_t"))).alias(out))
    return best.select(out)


def twice(df: DataFrame) -> DataFrame:
    """Every row written twice, identically."""
    return df.withColumn("_copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("_copy")


def id_range(spark: SparkSession, start: int, n: int, partitions: int | None = None) -> DataFrame:
    """Row ids ``start .. start + n - 1`` as column ``_row``."""
    return spark.range(start, start + n, numPartitions=partitions).withColumnRenamed("id", "_row")

"""De-duplication with a deterministic survivor.

The survivor of each key is the first row of ``row_number()`` over the key in
the survivor order.  Spark plans the ``= 1`` filter as a group limit that runs
on each task before the shuffle as well as after it, so a key that holds a
third of all rows still leaves every task as one row; unused columns are
pruned through the window down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(c) -> list[Column]:
    """Survivor order: ascending (text by code points) with NULL after every value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.asc_nulls_last()]


def latest_first(date_col) -> list[Column]:
    """Survivor order: the latest date first, NULL dates last."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return [col.desc_nulls_last()]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows; NULL equals NULL."""
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (sort expressions).

    Rows that tie on the whole order must be equal in every column that is
    kept, so the result does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_survivor", F.row_number().over(w))
            .filter(F.col("_survivor") == 1).drop("_survivor"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)

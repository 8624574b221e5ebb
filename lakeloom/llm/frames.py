"""Small Spark helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import shared_root

SLICE_BYTES = 2 << 20


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text``: null text is empty; the key names (id, text).

    Rows that repeat an id with another text get keys of their own, rows that
    repeat both share one, and other columns are left out, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("key"),
                       F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def durable(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder.

    Later stages read them from there, so a lost executor costs no rerun of
    what came before.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text",
            limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each.

    Array passes need some ten times the text's size; one row is never cut.
    """
    for batch in batches:
        lengths = batch.column(column)
        ends = pa.compute.cumulative_sum(
            pa.compute.binary_length(lengths).cast(pa.int64()).fill_null(0)).to_numpy(zero_copy_only=False)
        begin = 0
        while begin < batch.num_rows:
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(ends.searchsorted(base + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end

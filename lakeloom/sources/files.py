"""File sinks and readers: CSV, Parquet, JSON lines, ORC, text, by-folder layouts.

Writers default to Spark's ``errorifexists`` mode, so a second write into
the same folder fails unless replacement is asked for with ``mode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Every text survives a round trip: white space isn't trimmed, quotes are doubled, and an
# empty text ("") differs from a missing one (nothing at all).
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# What the reader compares with to find missing values: no text equals it.
_NO_TEXT = "\x00missing\x00"


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> str:
    """Write CSV that :func:`read_csv` reads back with all text unchanged."""
    df.write.mode(mode).options(header=header, emptyValue='""', **_EXACT_TEXT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = False) -> DataFrame:
    """Read CSV; without a schema every column is text named ``_c0``, ``_c1``, ...

    Text may hold line breaks, so each file is read by one task.
    """
    reader = spark.read.options(header=header, multiLine=True, emptyValue="", nullValue=_NO_TEXT, **_EXACT_TEXT)
    return (reader if schema is None else reader.schema(schema)).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write Parquet; fails if the folder exists unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines; the default replaces the folder's content as a whole."""
    df.write.mode(mode).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists",
                 **options: str) -> str:
    """Write through the generic writer (``orc``, ``parquet``, ``avro`` if installed, ...)."""
    df.write.format(fmt).mode(mode).options(**options).save(path)
    return path


def read_format(spark: SparkSession, path: str | None, fmt: str, **options: str) -> DataFrame:
    """Read through the generic reader by naming the format.

    ``path`` may be ``None`` for sources configured by options alone, such as
    ``jdbc`` with ``url`` and ``dbtable``.
    """
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet",
                      mode: str = "errorifexists", tasks: int | None = None,
                      max_records_per_file: int = 5_000_000) -> str:
    """One folder per value of ``columns`` (NULL gets Spark's default-partition folder).

    Rows are range-partitioned on the partition columns plus a row hash, so
    each task writes a contiguous run of folders, and a value holding a large
    share of the rows is split over several tasks instead of one.  ``tasks``
    defaults to the cluster's parallelism; files are capped at
    ``max_records_per_file`` rows.
    """
    n = tasks or df.sparkSession.sparkContext.defaultParallelism
    salt = F.xxhash64(*[F.col(c) for c in df.columns])
    (df.repartitionByRange(n, *[F.col(c) for c in columns], salt)
       .write.mode(mode).format(fmt).option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*columns).save(path))
    return path


def write_text_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-column string DataFrame as text lines."""
    df.write.mode(mode).text(path)
    return path

"""Reading the raw feeds and managing namespaces and tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_stored(spark: SparkSession, path: str, schema: str | StructType | None = None,
                   fmt: str = "parquet", **options) -> DataFrame | None:
    """The data at ``path``, or None if nothing is stored there yet.

    Any other error is raised: a storage that fails must not look empty.
    """
    reader = spark.read.format(fmt).options(**options)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Lakehouse:
    """Bronze, silver and gold namespaces whose data lives under ``root``.

    Storage decides what exists.  A catalog may forget its tables when the
    process ends, so a table found under ``root`` is registered again before
    it is used.

    ``prefix`` keeps the namespaces of independent runs apart in one catalog.
    Tables are written with explicit locations, so nothing lands in the
    process's working directory.
    """

    LAYERS = ("bronze", "silver", "gold")

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}" if self.prefix else layer

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        """Stream progress is kept beside the table it feeds."""
        return f"{self.root}/{layer}/_checkpoints/{name}"

    def create_namespaces(self) -> None:
        for layer in self.LAYERS:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} "
                f"LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table holds data, registering it in the catalog if need be."""
        full = self.table(layer, name)
        if self.spark.catalog.tableExists(full):
            return True
        location = self.location(layer, name)
        if read_if_stored(self.spark, location) is None:
            return False
        self.create_namespaces()
        self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
        if any(column.isPartition for column in self.spark.catalog.listColumns(full)):
            self.spark.catalog.recoverPartitions(full)
        return True

    def _versions(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/_versions/{name}"

    def location(self, layer: str, name: str) -> str:
        """The folder of the table's current content."""
        versions = read_if_stored(self.spark, self._versions(layer, name), "number long, folder string", "json")
        latest = versions.agg(F.max_by("folder", "number")).first()[0] if versions is not None else None
        return f"{self.path(layer, name)}/{latest}" if latest else self.path(layer, name)

    def record_version(self, layer: str, name: str, folder: str) -> None:
        """Make ``folder`` the table's current content for every later process."""
        log = self._versions(layer, name)
        versions = read_if_stored(self.spark, log, "number long, folder string", "json")
        last = versions.agg(F.max("number")).first()[0] if versions is not None else None
        (self.spark.createDataFrame([((last or 0) + 1, folder)], "number long, folder string")
         .coalesce(1).write.mode("append").json(log))

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              fmt: str = "parquet") -> str:
        """Save ``df`` as a table at its layer path; ``overwrite`` replaces it.

        ``append`` adds to the table's current content, wherever that is.
        """
        self.create_namespaces()
        full = self.table(layer, name)
        writer = df.write.format(fmt).mode(mode)
        if mode != "append" or not self.exists(layer, name):
            writer = writer.option("path", self.path(layer, name))
        writer.saveAsTable(full)
        return full

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table, refreshing its file listing first.

        Streams write through their own cloned sessions, so a listing cached
        in this session may predate their commits.
        """
        full = self.table(layer, name)
        self.exists(layer, name)
        self.spark.catalog.refreshTable(full)
        return self.spark.table(full)


def replace_table(house: Lakehouse, df: DataFrame, layer: str, name: str) -> str:
    """Replace a table's content with ``df`` even when ``df`` reads that table.

    The new content is written to a fresh version folder and the table is
    then pointed at it, so a failed write leaves the previous version in
    place and no job reads files that are being overwritten.  The current
    version is recorded beside the data, so later processes find it.  Earlier
    versions stay on storage until removed by retention housekeeping.
    """
    house.create_namespaces()
    full = house.table(layer, name)
    folder = f"v-{uuid.uuid4().hex[:12]}"
    version = f"{house.path(layer, name)}/{folder}"
    df.write.mode("errorifexists").parquet(version)
    house.record_version(layer, name, folder)
    if house.spark.catalog.tableExists(full):
        house.spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
        house.spark.catalog.refreshTable(full)
    else:
        house.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{version}'")
    return full


def table_from_rows(spark: SparkSession, rows, names) -> DataFrame:
    """A small table from Python tuples with column ``names``; types are inferred
    (Python ints become bigint, floats double).  For lookup lists and fixtures
    only: the rows pass through the driver."""
    return spark.createDataFrame(list(rows), list(names))

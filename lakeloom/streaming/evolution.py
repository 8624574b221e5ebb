"""A landing table whose schema grows with the files and loses no value.

The schema is kept in numbered versions.  A field that no version has yet gets
a text column, and a new version, when its first line arrives.  A line that
says more than its columns hold is kept whole beside them.  When the schema
grows later, such lines are read again with the newer version, so the column
is filled for rows that were loaded before it existed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeloom.entities import LANDING_TRANSACTION
from lakeloom.sources import landing
from lakeloom.sources.tables import Lakehouse, read_if_stored
from lakeloom.streaming.runner import Trigger, finish

NAME = "evolving_transactions"
PLACE = StructType([StructField("source_file", StringType()), StructField("line_no", LongType())])
#: More new fields than this in one batch are taken for data used as names; their lines are kept whole.
MOST_NEW_FIELDS = 1000


class SchemaVersions:
    """The numbered versions of a table's schema, stored beside it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def _stored(self) -> DataFrame | None:
        return read_if_stored(self.spark, self.location, "version long, fields string", "json")

    def latest(self) -> tuple[int, StructType] | None:
        stored = self._stored()
        last = stored.orderBy(F.desc("version")).first() if stored is not None else None
        return last and (last.version, StructType.fromDDL(last.fields))

    def add(self, schema: StructType) -> int:
        """Store the next version and return its number; the table's one stream is the only writer."""
        last = self.latest()
        number = last[0] + 1 if last else 1
        fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
        (self.spark.createDataFrame([(number, fields)], "version long, fields string")
         .coalesce(1).write.mode("append").json(self.location))
        return number


def _further_fields(line: Column, schema: StructType) -> Column:
    return F.array_except(F.json_object_keys(line), F.array(*map(F.lit, schema.names)))


def parse_with_rest(lines: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` and ``unread_line``: the whole line if it says anything else.

    That is a value of the wrong kind, a field without a column, or text that
    is not one complete JSON object.
    """
    parsed = landing.parse_json_lines(lines, schema)
    said = F.coalesce(F.size(_further_fields(F.col("line"), schema)) == 0, F.lit(False)) & ~F.col("malformed")
    return (parsed.withColumn("unread_line", F.when(~said, F.col("line")))
            .select(*[c for c in lines.columns if c != "line"], *schema.names, "unread_line"))


def new_text_fields(lines: DataFrame, schema: StructType, accepted: Collection[str] | None = None) -> list[str]:
    """Fields of complete JSON objects that have a text value somewhere and no column yet.

    Names that differ from a column only in upper and lower case, or that can't
    name one, are left out: their lines stay whole.
    """
    names = lines.where(landing.is_json_object(F.col("line"))).select(
        F.explode(F.expr("try_cast(try_parse_json(line) AS map<string, variant>)")).alias("field", "value"))
    names = names.where((F.schema_of_variant("value") == "STRING") & F.col("field").rlike(r"\A\w+\z"))
    if accepted is not None:
        names = names.where(F.col("field").isin(list(accepted)))
    taken = {name.lower() for name in [*schema.names, *PLACE.names, "unread_line", "schema_version", "batch_id"]}
    found = names.where(~F.lower("field").isin(*taken)).select("field").distinct().limit(MOST_NEW_FIELDS + 1).collect()
    if len(found) > MOST_NEW_FIELDS:
        return []
    by_name = {row.field.lower(): row.field for row in sorted(found, reverse=True)}
    return sorted(by_name.values())


def _grown(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([*schema.fields, *[StructField(name, StringType()) for name in names]])


def _versions(house: Lakehouse, name: str) -> SchemaVersions:
    return SchemaVersions(house.spark, f"{house.path('bronze', '_schemas')}/{name}")


def run_evolving_landing(house: Lakehouse, landing_root: str, name: str = NAME, accepted: Collection[str] | None = None,
                         declared: StructType = LANDING_TRANSACTION, layout: str = landing.FILES,
                         trigger: Trigger = Trigger.available_now()) -> str:
    """Load newly landed lines; fields that appear for the first time get a column.

    ``accepted`` names the fields that may do so (all by default).  A repeated
    batch overwrites its own folder.  Returns the table's path.
    """
    versions, path = _versions(house, name), house.path("bronze", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*PLACE.names, "line")
        number, schema = versions.latest() or (versions.add(declared), declared)
        if found := new_text_fields(lines, schema, accepted):
            schema = _grown(schema, found)
            number = versions.add(schema)
        (parse_with_rest(lines, schema).withColumn("schema_version", F.lit(number).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    lines = landing.read_landing(house.spark, landing_root, "*.json", stream=True, layout=layout)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", house.checkpoint("bronze", name))
    with landing.small_files(house.spark):
        finish(trigger.apply(writer).start(), trigger)
    return path


def add_field(house: Lakehouse, field: str, name: str = NAME) -> int:
    """Give a field its own text column from now on, for rows loaded before as well; returns the new version."""
    versions = _versions(house, name)
    number, schema = versions.latest()
    return number if field in schema.names else versions.add(_grown(schema, [field]))


def read_evolving_landing(house: Lakehouse, name: str = NAME) -> DataFrame:
    """All loaded rows in the columns of the newest schema version, with ``unread_line``."""
    number, schema = _versions(house, name).latest()
    stored = StructType([*PLACE.fields, *schema.fields, StructField("unread_line", StringType()),
                         StructField("schema_version", LongType())])
    rows = house.spark.read.schema(stored).parquet(house.path("bronze", name)).drop("batch_id")
    older = F.col("unread_line").isNotNull() & (F.col("schema_version") < number)
    again = parse_with_rest(rows.where(older).select(*PLACE.names, F.col("unread_line").alias("line")), schema)
    return rows.where(~older).drop("schema_version").unionByName(again)

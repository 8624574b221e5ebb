"""Landing files: raw JSON and CSV lines, their parsing and their schemas.

A landing root holds one folder per delivery; a file's name
(``source_file``) is its path inside its delivery folder, so a file that is
delivered twice keeps one name.  Landing files are small batches of records.
They are read with the ``text`` source in whole-file mode, so every record
keeps its file, its 1-based line number and the time the file landed (its
modification time).  Each file is one task; lines are split and parsed with
built-in expressions, in batch or as a stream.
"""

from __future__ import annotations

import re

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from lakeloom.entities import LANDING_TRANSACTION
from lakeloom.sources.tables import read_if_stored

CORRUPT = "_corrupt_record"


def _bare(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def file_name_in_delivery(path_col: Column, root: str) -> Column:
    """A landed file's path inside its delivery folder under ``root``."""
    bare = F.regexp_replace(path_col, r"^file:(//)?", "")
    pattern = "^" + re.escape(_bare(root)) + "/[^/]+/(.*)$"
    return F.regexp_extract(bare, pattern, 1)


def landing_lines(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows into ``source_file, line_no, landed_at, line``.

    ``files`` comes from the text source in whole-file mode (batch or
    stream), with the ``_metadata`` column available.  A final line break
    does not start an extra empty line.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    return (files.select(
                file_name_in_delivery(F.col("_metadata.file_path"), root).alias("source_file"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
                F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    "landed_at", F.regexp_replace("line", "\r$", "").alias("line")))


def _all_files(reader, max_files_per_trigger: int | None):
    """Take new files whatever their age; Spark ignores those a week behind the newest by default."""
    reader = reader.option("maxFileAge", "100000d")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def landing_files(spark: SparkSession, root: str, glob: str = "*", stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole landing files under ``root`` (batch, or a stream of new files).

    A stream picks files up oldest first by landing time; each file is read
    once, and the set of files taken is recorded in the query's checkpoint.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", glob))
    if stream:
        reader = _all_files(reader, max_files_per_trigger)
    return reader.load(root).select("value", "_metadata")


# Landing files are small and many.  Spark's defaults cost 4 MB per opened
# file (so every file gets its own task) and, past 32 paths, list through a
# Spark job with one task per path; a stream batch names each of its files as
# a path, so that job costs more than the batch.  Landing reads plan with a
# small open cost and list serially up to LANDING_SERIAL_LISTING paths; keep
# ``max_files_per_trigger`` below it for very large landing zones.
LANDING_OPEN_COST = str(64 * 1024)
LANDING_SERIAL_LISTING = str(20_000)


class small_files:
    """Context in which scans of many small files plan few tasks.

    Sets ``spark.sql.files.openCostInBytes`` and the file-listing
    parallelism for plans made inside the block (a stream copies the
    session's settings when it starts) and restores them afterwards.
    """

    KEYS = ("spark.sql.files.openCostInBytes",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            "spark.sql.sources.parallelPartitionDiscovery.threshold")

    def __init__(self, spark: SparkSession, open_cost: str = LANDING_OPEN_COST):
        self.spark = spark
        cores = max(1, spark.sparkContext.defaultParallelism)
        self.values = dict(zip(self.KEYS, (open_cost, str(4 * cores), LANDING_SERIAL_LISTING)))
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.values.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


# Landing lines that already carry their provenance, as a collector writes them
# (one JSON object or one Parquet row per landed line).
LANDING_LINE = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("landed_at", TimestampType()),
    StructField("line", StringType()),
])

FILES, LINES, ROWS = "files", "lines", "rows"


def read_landing(spark: SparkSession, root: str, glob: str = "*", stream: bool = False,
                 max_files_per_trigger: int | None = None, layout: str = FILES) -> DataFrame:
    """Every landed line under ``root`` as ``source_file, line_no, landed_at, line``.

    ``layout`` ``files``: raw landing files in delivery folders; provenance
    comes from the file (name in its delivery, position, modification time).
    ``lines``: JSON-lines files whose objects already carry the four fields,
    as written by a collector that records where each line came from; they
    are read with that declared schema.  ``rows``: the same four fields as
    columns of Parquet files, which are smaller and need no unwrapping.
    """
    if layout in (LINES, ROWS):
        reader = spark.readStream if stream else spark.read
        reader = reader.schema(LANDING_LINE).option("recursiveFileLookup", True).option(
            "pathGlobFilter", "*.json" if layout == LINES else "*.parquet")
        if stream:
            reader = _all_files(reader, max_files_per_trigger)
        return reader.option("mode", "FAILFAST").json(root) if layout == LINES else reader.parquet(root)
    return landing_lines(landing_files(spark, root, glob, stream, max_files_per_trigger), root)


def has_landed(spark: SparkSession, root: str, glob: str = "*") -> bool:
    """Whether any landing file is present (a listing, no data read)."""
    files = read_if_stored(spark, root, fmt="binaryFile", recursiveFileLookup=True, pathGlobFilter=glob)
    return files is not None and not files.select("path").isEmpty()


def _as_array(line: Column) -> Column:
    """The line as the only element of a JSON array: the parser alone ignores what follows a value."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


def _is_object(line: Column, parsed: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return (F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))
            & parsed.isNotNull() & F.variant_get(parsed, "$[1]", "variant").isNull())


def is_json_object(line: Column) -> Column:
    """True when the text is one complete JSON object."""
    return _is_object(line, _as_array(line))


# JSON values of each type that need no further check; others, such as escaped or non-ASCII text, may still be right.
_SIMPLE_VALUES = {
    StringType: r'"[\x20\x21\x23-\x5B\x5D-\x7E]*+"',
    LongType: r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])",
    DoubleType: r"-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,15}+)?+(?![0-9.eE])",
}


def plainly_fits(line: Column, schema: StructType) -> Column:
    """True for lines that one pattern shows to fit ``schema``: its fields in order, each at most once, simple values.

    That holds for nearly every landed line and costs far less than parsing
    it.  False says nothing: such a line has to be parsed to know.
    """
    if not all(type(f.dataType) in _SIMPLE_VALUES and re.fullmatch("[A-Za-z0-9_]+", f.name) for f in schema.fields):
        return F.lit(False)
    fields = [rf'(?:"{f.name}":\x20?(?:{_SIMPLE_VALUES[type(f.dataType)]}|null)(?:,\x20?(?=")|(?=\}})))?+' for f in schema.fields]
    return F.coalesce(line.rlike(rf"\A\{{(?=\"){''.join(fields)}\}}\z"), F.lit(False))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row.

    A generator does that.  Plain columns would be copied into every place that uses
    them when a filter on the result moves below this selection.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_json_lines(df: DataFrame, schema: StructType = LANDING_TRANSACTION,
                     line: str = "line", strict_text: bool = True) -> DataFrame:
    """Add the declared fields parsed from ``line`` and a ``malformed`` flag.

    An absent or JSON-null field is NULL.  A value of the wrong kind (text for
    a number, a fraction for an integer and, with ``strict_text``, a number or
    other non-text value for a text field) is NULL and marks the row
    malformed.  Without ``strict_text`` a text field takes any value's JSON
    text, as for an inferred all-text schema.  A line that is not one
    complete JSON object gives NULL in every field and is malformed.
    Undeclared fields are ignored.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    parsed = F.from_json(F.col(line), with_corrupt,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    out = _once(_once(df, _plain=plainly_fits(F.col(line), schema)),
                _v=F.when(~F.col("_plain"), _as_array(F.col(line))), _j=parsed)
    # Text and fractions are checked by the kind of the JSON value (NULL when absent):
    # Spark reads a number as text, and the text "NaN" as a number.
    kinds = {f.name: F.schema_of_variant(F.variant_get(F.col("_v"), f"$[0].{f.name}", "variant"))
             for f in schema.fields
             if isinstance(f.dataType, DoubleType) or (strict_text and isinstance(f.dataType, StringType))}
    wrong_text = {name: (kind == "STRING") if isinstance(schema[name].dataType, DoubleType)
                  else kind.isNotNull() & ~kind.isin("STRING", "VOID") for name, kind in kinds.items()}
    flags = {f"_wrong{n}": F.coalesce(wrong, F.lit(False)) for n, wrong in enumerate(wrong_text.values())}
    out = _once(out, _whole=F.col("_plain") | _is_object(F.col(line), F.col("_v")), **flags)
    wrong_text = dict(zip(wrong_text, map(F.col, flags)))
    fields = [F.when(F.col("_whole") & ~wrong_text.get(f.name, F.lit(False)),
                     F.col("_j")[f.name]).alias(f.name) for f in schema.fields]
    malformed = ((~F.col("_whole")) | F.col("_j")[CORRUPT].isNotNull()
                 | F.coalesce(F.greatest(*wrong_text.values()), F.lit(False))
                 if wrong_text else (~F.col("_whole")) | F.col("_j")[CORRUPT].isNotNull())
    return out.select(*[c for c in df.columns], *fields, malformed.alias("malformed"))


def parse_transaction_lines(df: DataFrame) -> DataFrame:
    """``source_file, line_no``, the seven transaction fields and ``malformed``."""
    parsed = parse_json_lines(df.select("source_file", "line_no", "line"))
    return parsed.drop("line")


def quarantine(df: DataFrame, schema: StructType = LANDING_TRANSACTION) -> DataFrame:
    """The raw landing rows whose line does not parse against ``schema``."""
    cols = df.columns
    return parse_json_lines(df.filter(~plainly_fits(F.col("line"), schema)), schema).filter("malformed").select(*cols)


def numbers_from_text(line: Column, schema: StructType = LANDING_TRANSACTION) -> Column:
    """The line with plain numbers in place of declared number fields that hold them as text.

    Only an optional minus sign and digits (for fractional fields also a point
    and digits) count, and integers must fit 64 bits.  Anything else stays as
    it is, as do lines that are not one complete JSON object.
    """
    parsed = _as_array(line)
    fields = []
    for field in schema.fields:
        value = F.variant_get(parsed, f"$[0].{field.name}", "variant")
        written = F.to_json(value)
        if not isinstance(field.dataType, StringType):
            fraction = r"(\.[0-9]+)?" if isinstance(field.dataType, DoubleType) else ""
            text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(parsed, f"$[0].{field.name}", "string"))
            number = F.when(text.rlike(rf"\A-?[0-9]+{fraction}\z"), text.try_cast(field.dataType))
            written = F.coalesce(number.cast("string"), written)
        fields.append(F.concat(F.lit(f'"{field.name}":'), written))
    return F.when(_is_object(line, parsed), F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))).otherwise(line)


_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def infer_field_types(lines: DataFrame, line: str = "line") -> DataFrame:
    """``field, data_type`` for every top-level field of the complete JSON objects.

    A field is ``string`` if any value is JSON text, else ``double`` if any
    number has a fraction or exponent, else ``bigint`` if it has integers;
    a field that is always null is ``string``.  Runs as one distributed
    aggregation over the lines.
    """
    objects = lines.filter(is_json_object(F.col(line)))
    entries = objects.select(F.explode(F.expr(
        f"try_cast(try_parse_json({line}) AS map<string, variant>)")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    per_field = entries.groupBy("field").agg(
        F.max((kind == "STRING") | kind.startswith("ARRAY") | kind.startswith("OBJECT")
              | (kind == "BOOLEAN")).alias("text"),
        F.max(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")).alias("fraction"),
        F.max(kind.isin(*_NUMBER_KINDS)).alias("integer"))
    return per_field.select("field", F.when(F.col("text"), "string")
                            .when(F.col("fraction"), "double")
                            .when(F.col("integer"), "bigint").otherwise("string").alias("data_type"))


_TYPES: dict[str, DataType] = {"string": StringType(), "double": DoubleType(), "bigint": LongType()}


def schema_from_field_types(rows, infer_types: bool = True) -> StructType:
    """A struct schema from ``(field, data_type)`` pairs, fields sorted by name.

    With ``infer_types`` off every field is text, to be typed downstream.
    """
    return StructType([StructField(f, _TYPES[t] if infer_types else StringType())
                       for f, t in sorted(rows)])


class SchemaStore:
    """A schema stored once beside a stream and reused on every restart.

    The schema is written as JSON through Spark, so any storage the cluster
    uses works.  It changes only when re-inference is asked for.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def load(self) -> StructType | None:
        stored = read_if_stored(self.spark, self.location, fmt="text")
        rows = stored.collect() if stored is not None else None
        if not rows:
            return None
        return StructType.fromJson(json.loads(rows[0][0]))

    def save(self, schema: StructType) -> None:
        (self.spark.createDataFrame([(schema.json(),)], "value string")
         .coalesce(1).write.mode("overwrite").text(self.location))


def stored_or_inferred(store: "SchemaStore", lines: DataFrame, reinfer: bool = False,
                       line: str = "line", infer_types: bool = True) -> StructType:
    """The stored schema, or (first time, or when ``reinfer``) one inferred from
    ``lines`` and stored for every later run; all text unless ``infer_types``."""
    schema = None if reinfer else store.load()
    if schema is None:
        schema = schema_from_field_types(infer_field_types(lines, line).collect(), infer_types)
        store.save(schema)
    return schema


class NothingLandedError(RuntimeError):
    """No landing file is present and no schema was stored before."""


def scan_json_sql(spark: SparkSession, path: str) -> DataFrame:
    """Query JSON-lines files by path in SQL with an inferred schema.

    Lines that are not one complete JSON object give no row, even if they start with one.
    """
    lines = spark.sql(f"SELECT value AS line FROM text.`{path}`").where(is_json_object(F.col("line")))
    schema = schema_from_field_types(infer_field_types(lines).collect())
    return parse_json_lines(lines, schema, strict_text=False).select(*schema.names)


def parse_csv_people(df: DataFrame, line: str = "line") -> DataFrame:
    """Headerless ``name,age`` CSV lines with a declared schema.

    Quoted fields are unquoted; an empty name is NULL; age is a 32-bit
    integer only when it is an optionally signed whole number in range.
    """
    rec = F.from_csv(F.col(line), "name STRING, age STRING", {"escape": '"'})
    age = rec["age"]
    whole = F.coalesce(age.rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    return df.withColumn("_r", rec).select(
        *[c for c in df.columns if c != line],
        F.col("_r")["name"].alias("name"),
        F.when(whole, F.expr("try_cast(_r.age AS INT)")).alias("age"))

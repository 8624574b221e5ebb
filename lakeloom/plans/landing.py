"""Jobs over the raw JSON landing wave and the people CSV lines.

Each function takes ``(spark, folder)`` with the feeds stored as
``<folder>/<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.entities import BRONZE_TRANSACTION
from lakeloom.plans import reports, silver
from lakeloom.plans.repair import QUARANTINE, repair_quarantine
from lakeloom.plans.retail import new_lakehouse
from lakeloom.sources import landing
from lakeloom.sources.landing import LANDING_LINE
from lakeloom.sources.tables import Lakehouse, read_feed


def wave_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The later landing wave: raw JSON lines with file, line and landing time."""
    return read_feed(spark, folder, "txn_json")


def landing_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Wave lines parsed against the declared transaction fields, with a malformed flag."""
    return landing.parse_transaction_lines(wave_lines(spark, folder))


def landing_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines set aside in a quarantine table beside the parsed rows."""
    lines = wave_lines(spark, folder)
    house = new_lakehouse(spark, "landing")
    parsed = landing.parse_json_lines(lines)
    house.write(parsed.filter(~F.col("malformed")).drop("line"), "bronze", "wave_parsed")
    house.write(landing.quarantine(lines).select("source_file", "line_no", "landed_at", "line"),
                "bronze", "wave_quarantine")
    return house.read("bronze", "wave_quarantine")


def landing_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the landing schema once, store it, and report it field by field."""
    house = new_lakehouse(spark, "schema")
    store = landing.SchemaStore(spark, f"{house.root}/_schemas/transactions")
    landing.stored_or_inferred(store, wave_lines(spark, folder))
    stored = store.load()
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in stored.fields],
                                 "field string, data_type string")


def parsed_wave(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed wave records in bronze layout, landing time kept."""
    lines = wave_lines(spark, folder)
    parsed = landing.parse_json_lines(lines).filter(~F.col("malformed"))
    return parsed.select(*[f.name for f in BRONZE_TRANSACTION.fields])


def all_transactions_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records and the parsed wave, matched by name, duplicates kept."""
    bronze = read_feed(spark, folder, "txn_raw").withColumn("origin", F.lit("bronze"))
    wave = parsed_wave(spark, folder).withColumn("origin", F.lit("wave"))
    cols = ["origin"] + [f.name for f in BRONZE_TRANSACTION.fields]
    return bronze.select(*cols).unionByName(wave.select(*cols))


def silver_with_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over bronze and the wave, appended in two runs in landing order.

    The first run appends everything that landed before the wave began; the
    second appends the rest, skipping ids already in silver.  Because each
    run sees its records in landing order, the first-landed record wins.
    """
    house = new_lakehouse(spark, "silver_wave")
    _write_silver_with_wave(spark, folder, house)
    return house.read("silver", "transactions")


def _write_silver_with_wave(spark: SparkSession, folder: str, house: Lakehouse) -> None:
    union = all_transactions_union(spark, folder).drop("origin")
    wave_start = parsed_wave(spark, folder).agg(F.min("landed_at")).scalar()
    early = union.filter(F.col("landed_at") < wave_start)
    late = union.filter(~(F.col("landed_at") < wave_start) | wave_start.isNull())
    house.write(silver.new_silver_rows(early, None), "silver", "transactions")
    existing = house.read("silver", "transactions")
    house.write(silver.new_silver_rows(late, existing), "silver", "transactions", mode="append")


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: records quarantined, without an id, added to silver, or repeated."""
    columns = ["id", "transaction_amount", *silver.LANDING_ORDER, "malformed"]
    wave = landing.parse_json_lines(wave_lines(spark, folder)).select(*columns)
    landed = read_feed(spark, folder, "txn_raw").withColumn("malformed", F.lit(False)).select(*columns)
    house = new_lakehouse(spark, "reconciliation")
    house.write(reports.landing_reconciliation(landed.unionByName(wave)), "gold", "landing_reconciliation")
    return house.read("gold", "landing_reconciliation")


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions recovered from quarantined lines whose numbers arrived as text."""
    house = new_lakehouse(spark, "repair")
    _write_silver_with_wave(spark, folder, house)
    house.write(landing.quarantine(wave_lines(spark, folder)).select(*LANDING_LINE.names), "bronze", QUARANTINE)
    return repair_quarantine(house)


def people_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless people CSV lines read with a declared schema: name text, 32-bit age."""
    return landing.parse_csv_people(read_feed(spark, folder, "people_csv")).select(
        "source_file", "line_no", "name", "age")

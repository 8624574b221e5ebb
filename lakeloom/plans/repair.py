"""Repair of quarantined landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.plans import silver
from lakeloom.session import scratch_dir
from lakeloom.sources import landing
from lakeloom.sources.tables import Lakehouse, replace_table

#: Bronze table of landed lines that do not parse, with their text.
QUARANTINE = "transactions_quarantine"


def repair_quarantine(house: Lakehouse) -> DataFrame:
    """Read numbers that arrived as text, and add the recovered transactions to silver.

    Returns the rows added: one per id that silver does not hold, the first
    landed.  Repaired lines leave the quarantine table, all others stay with
    their text.  Silver is written first, so a repair that breaks off is
    finished by the next one, which adds nothing twice.
    """
    lines = house.read("bronze", QUARANTINE)
    fixed = lines.withColumn("fixed", landing.numbers_from_text(F.col("line")))
    parsed = landing.parse_json_lines(fixed, line="fixed")
    recovered = silver.new_silver_rows(parsed.filter(~F.col("malformed")), house.read("silver", "transactions"))
    path = scratch_dir(house.spark, "repaired")  # kept apart: silver is both read and appended to
    recovered.write.parquet(path)
    added = house.spark.read.parquet(path)
    house.write(added, "silver", "transactions", mode="append")
    replace_table(house, parsed.filter("malformed").select(*lines.columns), "bronze", QUARANTINE)
    return added

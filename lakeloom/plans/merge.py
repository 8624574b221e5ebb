"""Upserts of dimension deliveries into silver tables by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, Dimension
from lakeloom.operators.dedup import keep_first, latest_first, nulls_last
from lakeloom.functions.dates import parse_day
from lakeloom.sources.tables import Lakehouse, replace_table


def _preference(dim: Dimension) -> list:
    order = latest_first("added_date")
    for c in dim.tie_break:
        order += nulls_last(c)
    return order


def merge_dimension(house: Lakehouse, delivery: DataFrame, dim: Dimension = CUSTOMERS) -> str:
    """Apply one feed delivery to ``silver.<dim>``: insert new ids, replace worse rows.

    For each incoming id the stored row is replaced only when the incoming
    row is preferred by the silver survivor order (later valid added date,
    then the smallest tie-break values); nothing is deleted.  The result
    equals silver built from all deliveries at once, in any split or order,
    and applying a delivery twice changes nothing.
    """
    incoming = delivery.withColumn("added_date", parse_day(dim.date_column))
    keep = [c for c in incoming.columns if c != dim.date_column]
    incoming = incoming.select(*keep)
    if house.exists("silver", dim.name):
        stored = house.read("silver", dim.name)
        # The stored age is 32-bit; compare as the feed's type.
        stored = stored.select(*[F.col(c).cast(incoming.schema[c].dataType).alias(c) for c in keep])
        touched = stored.join(incoming.select(dim.key).distinct(), dim.key, "left_semi")
        untouched = stored.join(incoming.select(dim.key).distinct(), dim.key, "left_anti")
        candidates = touched.unionByName(incoming)
    else:
        untouched, candidates = None, incoming
    merged = keep_first(candidates, [dim.key], _preference(dim))
    if untouched is not None:
        merged = merged.unionByName(untouched)
    out = [F.expr(f"try_cast({c} AS {dim.casts[c]})").alias(c) if c in dim.casts else F.col(c)
           for c in dim.silver_columns]
    return replace_table(house, merged.select(*out), "silver", dim.name)

"""Silver: typed, de-duplicated tables.

Transactions keep their first-landed record per id; dimensions keep one row
per id, preferring the latest valid added date and then the smallest values.
Both partition by key and are cut to one row per key on each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.entities import Dimension
from lakeloom.functions.dates import parse_day
from lakeloom.operators.dedup import keep_first, latest_first, nulls_last

# First landed wins: earliest landing time, then file name, then line.
LANDING_ORDER = ("landed_at", "source_file", "line_no")


def transaction_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows without an id: they can be neither de-duplicated nor joined."""
    return bronze.filter(F.col("id").isNull())


RECORD_COLUMNS = ("product_id", "customer_id", "store_id", "receipt_id", "transaction_date",
                  "transaction_amount")


def first_landed(bronze: DataFrame, extra: tuple[str, ...] = (),
                 columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """The first-landed bronze record of every non-NULL id.

    Only ``columns`` of the record (and ``extra`` provenance columns, such as
    ``landed_at``) are carried through the survivor aggregation, so a job
    that needs two columns reads and shuffles two columns plus the keys.
    """
    payload = [c for c in RECORD_COLUMNS if c in columns]
    carried = list(dict.fromkeys([*payload, *extra, *LANDING_ORDER]))
    rows = bronze.filter(F.col("id").isNotNull()).select("id", *carried)
    survivors = keep_first(rows, ["id"], [F.col(c).asc() for c in LANDING_ORDER])
    return survivors.select("id", *payload, *extra)


def type_transactions(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type bronze transaction columns to the silver layout.

    Columns absent from ``records`` are left out.
    """
    present = set(records.columns)
    typed = {"transaction_date": parse_day("transaction_date").alias("transaction_date")}
    out = [F.col("id").alias("transaction_id")]
    out += [typed.get(c, F.col(c)) for c in RECORD_COLUMNS if c in present]
    return records.select(*out, *[c for c in extra if c not in RECORD_COLUMNS])


def silver_transactions(bronze: DataFrame, extra: tuple[str, ...] = (),
                        columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Batch form of the silver transaction stage: one typed row per id."""
    return type_transactions(first_landed(bronze, extra, columns), extra)


def silver_dimension(feed: DataFrame, dim: Dimension) -> DataFrame:
    """One typed row per id with a survivor that ignores row order.

    Survivor: latest valid added date (rows without one last), then the
    smallest ``tie_break`` values in code-point order with NULL last.
    """
    typed = feed.withColumn("added_date", parse_day(dim.date_column))
    order = latest_first("added_date")
    for c in dim.tie_break:
        order += nulls_last(c)
    keep = [c for c in typed.columns if c != dim.date_column]
    survivors = keep_first(typed.select(*keep), [dim.key], order)
    out = [F.expr(f"try_cast({c} AS {dim.casts[c]})").alias(c) if c in dim.casts else F.col(c)
           for c in dim.silver_columns]
    return survivors.select(*out)



def new_silver_rows(bronze: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Silver rows for ids of ``bronze`` that ``existing`` silver does not hold.

    Used by every incremental silver write: the first-landed record per id
    within the new records, minus ids written before, so an id is never
    added twice.  Input must arrive in landing order for the first-landed
    record overall to be the one kept.
    """
    fresh = first_landed(bronze)
    if existing is not None:
        # Ids of this batch already in silver: silver's id column semi-joined to
        # the batch's ids (the small side, broadcast when Spark measures it
        # small), so silver is scanned but never shuffled; the overlap is small.
        batch_ids = bronze.filter(F.col("id").isNotNull()).select("id")
        seen = (existing.select(F.col("transaction_id").alias("id"))
                .join(batch_ids, "id", "left_semi"))
        fresh = fresh.join(seen, "id", "left_anti")
    return type_transactions(fresh)

"""De-duplication that forgets an id once its horizon has passed.

An id is kept again when it lands more than the horizon after the row that was
kept last.  What is remembered are the rows kept within the last horizon: a
batch reads no older ones, however long the stream has run.  A row is judged by
landing times alone, so the result is the same however the files are split into
batches, as long as they are read in landing order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.dedup import keep_first
from lakeloom.plans.silver import RECORD_COLUMNS, first_landed, type_transactions
from lakeloom.sources.tables import Lakehouse, read_if_stored
from lakeloom.streaming.runner import Trigger, finish

HORIZON = timedelta(days=30)
_KEPT = ("transaction_id string, product_id bigint, customer_id bigint, store_id bigint, receipt_id bigint, "
         "transaction_date date, transaction_amount double, landed_at timestamp")


def _landings_to_keep(rows: DataFrame, horizon: timedelta) -> DataFrame:
    """``id, landed_at`` of the rows to keep, each over ``horizon`` after the one before; the first is after ``last``."""
    def add(kept, landed):
        return F.when(landed > F.element_at(kept, -1) + F.lit(horizon), F.concat(kept, F.array(landed))).otherwise(kept)

    times = rows.groupBy("id", "last").agg(F.array_sort(F.collect_set("landed_at")).alias("times"))
    kept = F.aggregate("times", F.array("last"), add)
    return times.select("id", F.explode(F.slice(kept, F.lit(2), F.size(kept))).alias("landed_at"))


def once_per_horizon(bronze: DataFrame, kept_before: DataFrame | None = None, horizon: timedelta = HORIZON) -> DataFrame:
    """Bronze records with an id and ``landed_at``, without repeats inside the horizon.

    ``kept_before`` has ``id`` and ``landed_at`` of rows kept earlier.  Most ids
    land within one horizon only and are settled by their first row; times are
    compared one after the other for the rest.
    """
    rows = bronze.where("id is not null and landed_at is not null")
    first = first_landed(rows, extra=("landed_at",))
    spans = rows.groupBy("id").agg(F.min("landed_at").alias("last"), F.max("landed_at").alias("latest"))
    if kept_before is not None:
        before = kept_before.groupBy("id").agg(F.max("landed_at").alias("before"))
        known = F.col("before").isNotNull() & (F.col("before") + F.lit(horizon) >= F.col("landed_at"))
        first = first.join(before, "id", "left").where(~known).drop("before")
        repeated = F.col("before") + F.lit(horizon) >= F.col("last")
        spans = spans.join(before, "id", "left").select(
            "id", F.when(repeated, F.col("before")).otherwise(F.col("last")).alias("last"), "latest")
    # Ids that land again when the row kept first is forgotten.
    again = spans.where(F.col("latest") > F.col("last") + F.lit(horizon)).select("id", "last")
    later = rows.join(again, "id").where(F.col("landed_at") > F.col("last") + F.lit(horizon))
    found = keep_first(later.join(_landings_to_keep(later, horizon), ["id", "landed_at"], "left_semi"),
                       ["id", "landed_at"], [F.col("source_file").asc(), F.col("line_no").asc()])
    return first.unionByName(found.select("id", *RECORD_COLUMNS, "landed_at"))


def run_dedup_within_horizon(house: Lakehouse, horizon: timedelta = HORIZON, name: str = "transactions_horizon",
                             trigger: Trigger = Trigger.available_now()) -> str:
    """Append new bronze rows, typed and without repeats inside ``horizon``, to a silver table.

    Each batch writes a folder that a replay overwrites, and reads those of earlier batches only.
    """
    house.exists("bronze", "transactions")
    bronze = house.spark.readStream.table(house.table("bronze", "transactions"))
    path = house.path("silver", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        start = batch.where("id is not null").agg(F.unix_micros(F.min("landed_at"))).first()[0]
        before = read_if_stored(house.spark, path, f"{_KEPT}, batch_id bigint")
        if before is not None and start is not None:
            oldest = F.timestamp_micros(F.lit(start - horizon // timedelta(microseconds=1)))
            before = before.where((F.col("batch_id") < batch_id) & (F.col("landed_at") >= oldest)).select(
                F.col("transaction_id").alias("id"), "landed_at")
        kept = type_transactions(once_per_horizon(batch, before, horizon), extra=("landed_at",))
        kept.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = bronze.writeStream.foreachBatch(write).option("checkpointLocation", house.checkpoint("silver", name))
    finish(trigger.apply(writer).start(), trigger)
    return path


def read_within_horizon(house: Lakehouse, name: str = "transactions_horizon") -> DataFrame:
    """The rows that :func:`run_dedup_within_horizon` kept."""
    return house.spark.read.schema(_KEPT).parquet(house.path("silver", name)).drop("batch_id")

"""The streaming stages of the retail medallion.

* bronze: landing transaction files -> bronze table, records unchanged;
  lines that do not parse -> quarantine table, with their text
* silver: bronze table -> typed silver table, one row per id, plus rejects
* landing JSON / CSV: landing files -> parsed tables with a stored schema
* bulk load: landing files -> table, files already loaded are skipped
* daily store revenue: silver stream -> running aggregate per store and day
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom.entities import BRONZE_TRANSACTION, LANDING_TRANSACTION
from lakeloom.functions.money import revenue
from lakeloom.plans import silver
from lakeloom.plans.repair import QUARANTINE
from lakeloom.sources import landing
from lakeloom.sources.compaction import compact_table
from lakeloom.sources.id_filters import id_filters, rows_that_may_match
from lakeloom.sources.tables import Lakehouse, read_if_stored
from lakeloom.streaming.runner import Trigger, finish


def _start_append(stream: DataFrame, house: Lakehouse, layer: str, name: str,
                  trigger: Trigger, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start appending a stream to a table; its checkpoint sits beside the table.

    ``partition_by`` lays the table out in one folder per value of those
    columns, which later reads filtering on them prune.
    """
    house.create_namespaces()
    house.exists(layer, name)
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", house.checkpoint(layer, name))
              .option("path", house.path(layer, name)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with landing.small_files(house.spark):
        return trigger.apply(writer).toTable(house.table(layer, name))


def _append_table(stream: DataFrame, house: Lakehouse, layer: str, name: str, trigger: Trigger) -> None:
    """Append what a stream has ready to a table."""
    finish(_start_append(stream, house, layer, name, trigger), trigger)
    house.spark.catalog.refreshTable(house.table(layer, name))


def start_bronze_transactions(house: Lakehouse, landing_root: str, trigger: Trigger,
                              max_files_per_trigger: int | None = None, layout: str = landing.FILES,
                              partition_by: tuple[str, ...] = ()) -> list[StreamingQuery]:
    """Start the streams of :func:`run_bronze_transactions`.

    With an interval or non-stop trigger they take in later files until they
    are stopped.
    """
    lines = landing.read_landing(house.spark, landing_root, "*.json", stream=True,
                                 max_files_per_trigger=max_files_per_trigger, layout=layout)
    good = landing.parse_json_lines(lines).filter(~F.col("malformed")).select(*BRONZE_TRANSACTION.names)
    bad = landing.quarantine(lines).select(*landing.LANDING_LINE.names)
    return [_start_append(good, house, "bronze", "transactions", trigger, partition_by),
            _start_append(bad, house, "bronze", QUARANTINE, trigger)]


def run_bronze_transactions(house: Lakehouse, landing_root: str,
                            trigger: Trigger = Trigger.available_now(),
                            max_files_per_trigger: int | None = None,
                            layout: str = landing.FILES,
                            partition_by: tuple[str, ...] = ()) -> str:
    """Stream newly landed transaction files into ``bronze.transactions``.

    Lines that do not parse go to ``bronze.transactions_quarantine`` with their text.
    ``partition_by`` (for example ``("store_id",)``) is fixed when the table
    is first written.
    """
    for query in start_bronze_transactions(house, landing_root, trigger, max_files_per_trigger, layout, partition_by):
        finish(query, trigger)
    for name in ("transactions", QUARANTINE):
        house.spark.catalog.refreshTable(house.table("bronze", name))
    return house.table("bronze", "transactions")


def silver_batch_writer(house: Lakehouse, compact_above: int | None = None):
    """The ``foreachBatch`` function of the silver stage.

    Rows without an id go to the rejects table, in a folder per batch that a
    replay overwrites.  Other rows keep their first-landed record per id, and
    only ids the silver table does not hold yet are appended, so a replayed
    or partly written batch adds nothing twice.  Of the silver table only
    files whose id filter lets an id of the batch through are read.  With
    ``compact_above``, a table of more files than that is merged into few,
    arranged by sale day and product, before the next batch starts.
    """
    rejects_path = house.path("silver", "transaction_rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        (silver.transaction_rejects(batch).write.mode("overwrite")
         .parquet(f"{rejects_path}/batch_id={batch_id}"))
        existing = None
        if house.exists("silver", "transactions"):
            existing = rows_that_may_match(house.read("silver", "transactions"), id_filters(house, "transactions"),
                                           "transaction_id", batch.select(F.col("id").alias("transaction_id")))
        fresh = silver.new_silver_rows(batch, existing)
        house.write(fresh, "silver", "transactions", mode="append")
        if compact_above is not None and len(house.read("silver", "transactions").inputFiles()) > compact_above:
            compact_table(house, "silver", "transactions", "transaction_date", "product_id")

    return write


def start_silver_transactions(house: Lakehouse, trigger: Trigger, compact_above: int | None = None) -> StreamingQuery:
    """Start the stream of :func:`run_silver_transactions`; the caller stops it."""
    house.exists("bronze", "transactions")
    bronze = house.spark.readStream.table(house.table("bronze", "transactions"))
    writer = (bronze.writeStream.foreachBatch(silver_batch_writer(house, compact_above))
              .option("checkpointLocation", house.checkpoint("silver", "transactions")))
    return trigger.apply(writer).start()


def run_silver_transactions(house: Lakehouse, trigger: Trigger = Trigger.available_now(),
                            compact_above: int | None = None) -> str:
    """Stream ``bronze.transactions`` into ``silver.transactions`` (and rejects)."""
    spark = house.spark
    finish(start_silver_transactions(house, trigger, compact_above), trigger)
    if house.exists("silver", "transactions"):
        spark.catalog.refreshTable(house.table("silver", "transactions"))
    return house.table("silver", "transactions")


def read_rejects(house: Lakehouse) -> DataFrame:
    """The rejects table without its batch folders' column."""
    return (house.spark.read.schema(BRONZE_TRANSACTION)
            .parquet(house.path("silver", "transaction_rejects")))


def run_silver_any_order(house: Lakehouse, name: str = "transactions_any_order",
                         trigger: Trigger = Trigger.available_now()) -> str:
    """Keep silver right when files arrive out of landing order.

    Each batch writes its own first-landed record per id, with its landing
    position, to a folder that a replay overwrites.  Earlier batches are not
    read, so a batch costs what it holds; :func:`read_silver_any_order`
    settles which record stands.
    """
    house.exists("bronze", "transactions")
    bronze = house.spark.readStream.table(house.table("bronze", "transactions"))
    path = house.path("silver", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        (silver.first_landed(batch, extra=silver.LANDING_ORDER)
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    writer = (bronze.writeStream.foreachBatch(write)
              .option("checkpointLocation", house.checkpoint("silver", name)))
    finish(trigger.apply(writer).start(), trigger)
    return path


def read_silver_any_order(house: Lakehouse, name: str = "transactions_any_order") -> DataFrame:
    """One typed row per id: the first landed of all that have arrived, in any order."""
    return silver.silver_transactions(house.spark.read.schema(BRONZE_TRANSACTION).parquet(house.path("silver", name)))


def stored_landing_schema(spark: SparkSession, store: landing.SchemaStore, landing_root: str,
                          glob: str, declared=None, reinfer: bool = False,
                          layout: str = landing.FILES, infer_types: bool = True):
    """The stream's schema: stored on first run, reused on every later run.

    On first run (or when ``reinfer`` is set) the schema is the ``declared``
    one or, without it, inferred from what has landed; with nothing landed
    and nothing stored the run fails with :class:`NothingLandedError`.
    """
    schema = None if reinfer else store.load()
    if schema is not None:
        return schema
    if not landing.has_landed(spark, landing_root, glob):
        raise landing.NothingLandedError(
            f"no landing file under {landing_root} and no schema stored at {store.location}")
    if declared is None:
        lines = landing.read_landing(spark, landing_root, glob, layout=layout)
        return landing.stored_or_inferred(store, lines, reinfer=True, infer_types=infer_types)
    store.save(declared)
    return declared


def run_landing_json(house: Lakehouse, landing_root: str, name: str = "landed_transactions",
                     trigger: Trigger = Trigger.available_now(), declared=LANDING_TRANSACTION,
                     reinfer: bool = False, layout: str = landing.FILES,
                     infer_types: bool = True) -> str:
    """Append JSON landing records, parsed with the stored schema, to a bronze table.

    ``declared=None`` infers the schema from what has landed on the first
    run (all text unless ``infer_types``) and stores it for later runs.
    """
    spark = house.spark
    store = landing.SchemaStore(spark, f"{house.path('bronze', '_schemas')}/{name}")
    schema = stored_landing_schema(spark, store, landing_root, "*.json", declared, reinfer, layout,
                                   infer_types)
    lines = landing.read_landing(spark, landing_root, "*.json", stream=True, layout=layout)
    parsed = landing.parse_json_lines(lines.select("source_file", "line_no", "line"), schema,
                                      strict_text=declared is not None)
    _append_table(parsed.drop("line", "malformed"), house, "bronze", name, trigger)
    return house.table("bronze", name)


def run_people_csv(house: Lakehouse, landing_root: str, name: str = "people",
                   trigger: Trigger = Trigger.available_now()) -> str:
    """Append headerless people CSV files, parsed with the declared schema."""
    lines = landing.read_landing(house.spark, landing_root, "*.csv", stream=True)
    people = landing.parse_csv_people(lines.select("source_file", "line_no", "line"))
    _append_table(people, house, "bronze", name, trigger)
    return house.table("bronze", name)


def bulk_load_writer(house: Lakehouse, name: str):
    """``foreachBatch`` function that loads only lines not loaded before.

    Rows are written to a folder per batch id.  Lines that an earlier batch
    holds are skipped, so a file may arrive in parts or again.  A replayed
    batch overwrites its own folder, so a failure anywhere is repaired by the
    replay and nothing is loaded twice.
    """
    rows_path = house.path("bronze", name)
    spark = house.spark

    def write(batch: DataFrame, batch_id: int) -> None:
        place = ["source_file", "line_no"]
        rows = landing.parse_transaction_lines(batch).dropDuplicates(place)
        before = read_if_stored(spark, rows_path, f"{BULK_LOAD_SCHEMA}, batch_id bigint")
        if before is not None:
            loaded = before.filter(F.col("batch_id") < batch_id).select(*place)
            rows = rows.join(loaded, place, "left_anti")
        rows.write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}")

    return write


BULK_LOAD_SCHEMA = ("source_file string, line_no bigint, id string, product_id bigint, "
                    "customer_id bigint, store_id bigint, receipt_id bigint, "
                    "transaction_date string, transaction_amount double, malformed boolean")


def run_bulk_load(house: Lakehouse, landing_root: str, name: str = "bulk_transactions",
                  layout: str = landing.FILES) -> str:
    """Load every landing JSON file not loaded before, then stop; returns the table path."""
    house.create_namespaces()
    lines = landing.read_landing(house.spark, landing_root, "*.json", stream=True, layout=layout)
    writer = (lines.writeStream.foreachBatch(bulk_load_writer(house, name))
              .option("checkpointLocation", house.checkpoint("bronze", name)))
    trigger = Trigger.available_now()
    with landing.small_files(house.spark):
        finish(trigger.apply(writer).start(), trigger)
    return house.path("bronze", name)


def read_bulk_load(house: Lakehouse, name: str = "bulk_transactions") -> DataFrame:
    """The bulk-loaded rows across all batch folders."""
    return house.spark.read.schema(BULK_LOAD_SCHEMA).parquet(house.path("bronze", name))


def daily_store_revenue_writer(house: Lakehouse, name: str):
    """``foreachBatch`` function storing each batch's changed groups.

    The streaming aggregation emits only groups that changed; they are
    written to a folder per batch id (a replay overwrites its own folder),
    and readers take each group's row from its latest batch.
    """
    path = house.path("gold", f"{name}_changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


DAILY_STORE_REVENUE_SCHEMA = ("store_id bigint, transaction_date date, transactions bigint, "
                              "revenue decimal(38,2), batch_id bigint")


def run_daily_store_revenue(house: Lakehouse, name: str = "store_daily_revenue",
                            trigger: Trigger = Trigger.available_now()) -> str:
    """Running count and revenue per store and sale day over the silver stream.

    No watermark: late sales with old dates must still count, and the state
    is bounded by stores x days, not by rows.
    """
    spark = house.spark
    house.exists("silver", "transactions")
    txn = spark.readStream.table(house.table("silver", "transactions"))
    agg = txn.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), revenue().alias("revenue"))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(daily_store_revenue_writer(house, name))
              .option("checkpointLocation", house.checkpoint("gold", name)))
    finish(trigger.apply(writer).start(), trigger)
    return house.path("gold", f"{name}_changes")


def _daily_changes(house: Lakehouse, name: str) -> DataFrame:
    return (house.spark.read.schema(DAILY_STORE_REVENUE_SCHEMA)
            .parquet(house.path("gold", f"{name}_changes")))


def _latest_snapshot(house: Lakehouse, name: str) -> int | None:
    """The batch id of the newest complete snapshot, from the snapshot index."""
    index = read_if_stored(house.spark, house.path("gold", f"{name}_snapshot_index"), "through_batch bigint")
    return index.agg(F.max("through_batch")).collect()[0][0] if index is not None else None


def read_daily_store_revenue(house: Lakehouse, name: str = "store_daily_revenue") -> DataFrame:
    """The current result: each (store, day) as of its latest batch.

    Reads the newest complete snapshot (if any) and only the change folders
    of later batches, which the batch-id folders let Spark prune.
    """
    changes = _daily_changes(house, name)
    through = _latest_snapshot(house, name)
    if through is not None:
        snapshot = (house.spark.read.schema(DAILY_STORE_REVENUE_SCHEMA.replace("batch_id", "through_batch"))
                    .parquet(house.path("gold", f"{name}_snapshots"))
                    .filter(F.col("through_batch") == through)
                    .withColumnRenamed("through_batch", "batch_id"))
        changes = snapshot.unionByName(changes.filter(F.col("batch_id") > through))
    latest = changes.groupBy("store_id", "transaction_date").agg(
        F.max_by(F.struct("transactions", "revenue"), "batch_id").alias("r"))
    return latest.select("store_id", "transaction_date", "r.transactions", "r.revenue")


def compact_daily_store_revenue(house: Lakehouse, name: str = "store_daily_revenue") -> int | None:
    """Fold the change log into a snapshot so later reads skip older batches.

    The snapshot is written to its own folder first and recorded in the
    snapshot index only after the write succeeded, so a failed compaction is
    never read.  Nothing is deleted; old folders are left to retention
    housekeeping.  Returns the batch id the snapshot covers.
    """
    through = _daily_changes(house, name).agg(F.max("batch_id")).collect()[0][0]
    if through is None or through == _latest_snapshot(house, name):
        return through
    current = read_daily_store_revenue(house, name)
    folder = f"{house.path('gold', f'{name}_snapshots')}/through_batch={through}"
    current.write.mode("overwrite").parquet(folder)
    (house.spark.createDataFrame([(int(through),)], "through_batch bigint")
     .write.mode("append").parquet(house.path("gold", f"{name}_snapshot_index")))
    return through

"""One refresh of the whole medallion: landing files through bronze and silver to gold.

Stages run strictly in order, each finishing before the next reads its
output: bronze transactions (stream), bronze dimensions (batch reload),
silver transactions (stream), silver dimensions (batch), gold view and
dashboard tables.  Lines that do not parse are kept in quarantine.  Streams
resume from their checkpoints, so a run with no new files appends nothing,
and the dimension reloads rewrite identical content.  Dimension tables are
replaced by version swaps, so the gold view stays readable during a refresh.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, PRODUCTS, STORES
from lakeloom.plans import reports, silver
from lakeloom.plans.gold import assert_joins_keep_rows, create_gold_view, gold_columns
from lakeloom.sources.tables import Lakehouse, read_if_stored, replace_table
from lakeloom.streaming import stages
from lakeloom.streaming.runner import Trigger

#: Gold summary tables that every refresh replaces: the gold columns each is made from, and the
#: silver tables whose names are joined to its finished groups.
DASHBOARD = {
    "store_revenue": (reports.store_revenue, ("store_id", "customer_id", "transaction_amount"), (STORES.name,)),
    "monthly_revenue": (reports.monthly_revenue, ("transaction_date", "receipt_id", "transaction_amount"), ()),
    "customer_revenue": (reports.customer_revenue, ("customer_id", "receipt_id", "transaction_date", "transaction_amount"),
                         (CUSTOMERS.name,)),
    "city_category_months": (reports.city_category_months, ("transaction_date", "store_city", "product_category",
                                                            "transaction_amount"), ())}

DIMENSIONS = {d.name: d for d in (PRODUCTS, CUSTOMERS, STORES)}


def _together(work: Callable[[str], object], tables: Iterable[str]) -> None:
    """Write independent tables at the same time: one small table does not fill a cluster."""
    names = list(tables)
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        list(pool.map(work, names))  # raises what a table's write raised


def load_bronze_dimensions(house: Lakehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Reload each dimension feed unchanged into bronze, replacing the table.

    Each reload is written as a new version and the table is repointed, so
    readers see the previous or the new feed, never a partial one.
    """
    _together(lambda name: replace_table(house, feeds[name], "bronze", name), feeds)


def build_silver_dimensions(house: Lakehouse) -> None:
    """Type and de-duplicate each bronze dimension into silver, replacing it atomically."""
    def build(name: str) -> None:
        if house.exists("bronze", name):
            replace_table(house, silver.silver_dimension(house.read("bronze", name), DIMENSIONS[name]),
                          "silver", name)

    _together(build, DIMENSIONS)


def refresh(house: Lakehouse, landing_root: str, feeds: Mapping[str, DataFrame],
            trigger: Trigger = Trigger.available_now(), layout: str = "files") -> str:
    """Carry newly landed data through every layer; returns the gold view name.

    ``feeds`` maps ``products``, ``customers`` and ``stores`` to the current
    dimension feeds; ``layout`` is the landing layout (see ``read_landing``).
    """
    house.create_namespaces()
    stages.run_bronze_transactions(house, landing_root, trigger, layout=layout)
    load_bronze_dimensions(house, feeds)
    stages.run_silver_transactions(house, trigger)
    build_silver_dimensions(house)
    assert_joins_keep_rows(house)
    view = create_gold_view(house)
    refresh_dashboard(house)
    return view


def _dashboard_inputs(house: Lakehouse) -> str:
    """A digest of what the dashboard is made from: the files of the sales and the dimensions' content.

    Files of sales never change once written.  Dimensions are reloaded into new files each
    time, so their rows are compared, by count and hash sum.
    """
    def content(table: DataFrame) -> list[str]:
        values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]  # a hash alone passes over NULL
        return [str(v) for v in table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))).first()]

    files = sorted(house.read("silver", "transactions").inputFiles())
    dimensions = [content(house.read("silver", name)) for name in sorted(DIMENSIONS)]
    return hashlib.sha256(json.dumps([sorted(DASHBOARD), files, dimensions]).encode()).hexdigest()


def refresh_dashboard(house: Lakehouse) -> None:
    """Replace each dashboard table in gold under its own name, joining only the dimensions that it shows.

    When neither sales nor dimensions changed since the last call, the tables stay as they are.
    """
    def build(name: str) -> None:
        summary, columns, named = DASHBOARD[name]
        tables = [house.read("silver", dimension) for dimension in named]
        replace_table(house, summary(gold_columns(house, columns), *tables), "gold", name)

    inputs, record = _dashboard_inputs(house), f"{house.root}/gold/_dashboard_inputs"
    stored = read_if_stored(house.spark, record, "inputs string")
    if stored is not None and [row.inputs for row in stored.collect()] == [inputs] and all(
            house.exists("gold", name) for name in DASHBOARD):
        return
    _together(build, DASHBOARD)
    house.spark.createDataFrame([(inputs,)], "inputs string").coalesce(1).write.mode("overwrite").parquet(record)


def refresh_until(stop: Event, pause: float, house: Lakehouse, landing_root: str,
                  feeds: Callable[[], Mapping[str, DataFrame]], layout: str = "files") -> None:
    """Refresh again and again, ``pause`` seconds apart, until ``stop`` is set.

    ``feeds`` is asked for the dimension feeds anew each time.
    """
    while not stop.is_set():
        refresh(house, landing_root, feeds(), layout=layout)
        stop.wait(pause)

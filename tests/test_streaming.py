"""Stream stages on small landing folders built here, stopped and restarted between waves."""

import json
import uuid
from datetime import datetime, timezone
from threading import Event

import pytest
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, PRODUCTS, STORES
from lakeloom.plans import medallion
from lakeloom.plans.repair import repair_quarantine
from lakeloom.sources import landing
from lakeloom.sources.tables import Lakehouse, read_feed
from lakeloom.streaming import stages
from lakeloom.streaming.horizon import read_within_horizon, run_dedup_within_horizon

from helpers import write_landing_file


def _t(day):
    return datetime(2025, 3, day, 12, tzinfo=timezone.utc).timestamp()


def _rec(i, amount=10.0, date="2024-06-01", product=1, store=1):
    """A made-up landing record for the tests."""
    return json.dumps({"id": i, "product_id": product, "customer_id": 7, "store_id": store,
                       "receipt_id": 1000, "transaction_date": date, "transaction_amount": amount})


def _house(spark, scratch):
    return Lakehouse(spark, f"{scratch}/lake", prefix=f"t_{uuid.uuid4().hex[:8]}")


def test_bronze_then_silver_across_restarts(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "txn/a.json", [_rec("x", 1.0), _rec("y", 2.0)], _t(1))
    write_landing_file(root, "w1", "txn/b.json", [json.dumps({"id": None, "store_id": 1})], _t(1))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    # Second wave: x again with another amount (must be ignored), a late sale, and a
    # re-delivery of a.json in another delivery folder (copies stay in bronze).
    write_landing_file(root, "w2", "txn/c.json", [_rec("x", 9.0), _rec("z", 3.0, "2024-01-01")], _t(2))
    write_landing_file(root, "w2", "txn/a.json", [_rec("x", 1.0), _rec("y", 2.0)], _t(2))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    bronze = house.read("bronze", "transactions")
    assert bronze.count() == 7
    assert bronze.filter((F.col("source_file") == "txn/a.json") & (F.col("line_no") == 1)).count() == 2
    got = {r.transaction_id: r.transaction_amount for r in house.read("silver", "transactions").collect()}
    assert got == {"x": 1.0, "y": 2.0, "z": 3.0}
    assert stages.read_rejects(house).count() == 1
    # A rerun with nothing new changes nothing.
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    assert house.read("bronze", "transactions").count() == 7
    assert house.read("silver", "transactions").count() == 3


def test_json_stream_needs_landing_or_stored_schema(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    with pytest.raises(landing.NothingLandedError):
        stages.run_landing_json(house, root)
    write_landing_file(root, "w1", "a.json", [_rec("a"), '{"id"'], _t(1))
    stages.run_landing_json(house, root)
    write_landing_file(root, "w2", "b.json", ['{"id": "b", "channel": "web"}'], _t(2))
    stages.run_landing_json(house, root)
    table = house.read("bronze", "landed_transactions")
    assert "channel" not in table.columns
    assert sorted((r.source_file, r.line_no, r.id or "") for r in table.collect()) == [
        ("a.json", 1, "a"), ("a.json", 2, ""), ("b.json", 1, "b")]


def test_bulk_load_skips_files_loaded_before(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a"), _rec("b")], _t(1))
    write_landing_file(root, "w1b", "a.json", [_rec("a"), _rec("b")], _t(1))
    stages.run_bulk_load(house, root)
    write_landing_file(root, "w2", "a.json", [_rec("a"), _rec("b")], _t(2))
    write_landing_file(root, "w2", "c.json", [_rec("c")], _t(2))
    stages.run_bulk_load(house, root)
    stages.run_bulk_load(house, root)
    rows = stages.read_bulk_load(house).collect()
    assert sorted((r.source_file, r.line_no) for r in rows) == [("a.json", 1), ("a.json", 2), ("c.json", 1)]


def test_csv_stream(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    # Made-up people lines.
    write_landing_file(root, "w1", "p/1.csv", ['Ann,4', '"Lee, Bo",x'], _t(1))
    stages.run_people_csv(house, root)
    write_landing_file(root, "w2", "p/2.csv", [',12'], _t(2))
    stages.run_people_csv(house, root)
    got = sorted((r.source_file, r.line_no, r.name, r.age) for r in house.read("bronze", "people").collect())
    assert got == [("p/1.csv", 1, "Ann", 4), ("p/1.csv", 2, "Lee, Bo", None), ("p/2.csv", 1, None, 12)]


def test_daily_store_revenue_counts_late_rows_once(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a", 1.25), _rec("b", 2.5)], _t(1))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    stages.run_daily_store_revenue(house)
    write_landing_file(root, "w2", "b.json", [_rec("c", 1.0), _rec("a", 5.0)], _t(2))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    stages.run_daily_store_revenue(house)
    stages.run_daily_store_revenue(house)
    rows = stages.read_daily_store_revenue(house).collect()
    assert [(r.transactions, str(r.revenue)) for r in rows] == [(3, "4.75")]


def test_horizon_dedup_drops_repeats_within_horizon(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a"), _rec("a")], _t(1))
    stages.run_bronze_transactions(house, root)
    run_dedup_within_horizon(house)
    write_landing_file(root, "w2", "b.json", [_rec("a"), _rec("b")], _t(2))
    stages.run_bronze_transactions(house, root)
    run_dedup_within_horizon(house)
    ids = sorted(r.transaction_id for r in read_within_horizon(house).collect())
    assert ids == ["a", "b"]


def test_medallion_refresh_twice_changes_nothing(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    feeds = {
        "products": spark.createDataFrame([(1, "Kettle", "Kitchen", "d", "2024-01-01")] * 2,
                                          "id bigint, product_name string, product_category string, "
                                          "product_description string, date string"),
        "customers": spark.createDataFrame([(7, "Ann", "Female", "1 Road", 30, "2024-01-01")],
                                           "id bigint, customer_name string, gender string, "
                                           "address string, age bigint, date string"),
        "stores": spark.createDataFrame([(1, "Main", "1 St", "Oslo", "2024-01-01")],
                                        "id bigint, store_name string, address string, city string, "
                                        "date string"),
    }
    write_landing_file(root, "w1", "a.json", [_rec("a"), _rec("b", product=99)], _t(1))
    view = medallion.refresh(house, root, feeds)
    first = sorted(map(tuple, spark.table(view).collect()))
    medallion.refresh(house, root, feeds)
    assert sorted(map(tuple, spark.table(view).collect())) == first
    got = {r.transaction_id: r.product_name for r in spark.table(view).collect()}
    assert got == {"a": "Kettle", "b": None}


def test_lines_layout_keeps_single_repeated_lines(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    landed = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [("txn/a.json", 1, landed, _rec("a")), ("txn/a.json", 2, landed, _rec("b")),
            ("txn/a.json", 2, landed, _rec("b"))]
    df = spark.createDataFrame(rows, landing.LANDING_LINE)
    df.write.json(f"{root}/batch1")
    stages.run_bronze_transactions(house, root, layout=landing.LINES)
    got = sorted((r.id, r.line_no) for r in house.read("bronze", "transactions").collect())
    assert got == [("a", 1), ("b", 2), ("b", 2)]
    stages.run_silver_transactions(house)
    assert house.read("silver", "transactions").count() == 2


def test_rows_layout_equals_lines_layout(spark, scratch):
    # Lines made up for this test: a good one twice, one that is cut off, one with text for a number.
    landed = datetime(2025, 3, 1, 8, 30, 15, 123456, tzinfo=timezone.utc)
    rows = [("txn/a.json", 1, landed, _rec("a")), ("txn/a.json", 1, landed, _rec("a")),
            ("txn/a.json", 2, landed, '{"id": "b"'), ("txn/a.json", 3, landed, '{"id": "c", "store_id": "4"}')]
    df = spark.createDataFrame(rows, landing.LANDING_LINE)
    tables = []
    for layout, write in ((landing.LINES, df.write.option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json), (landing.ROWS, df.write.parquet)):
        write(f"{scratch}/{layout}/batch1")
        house = _house(spark, f"{scratch}/house_{layout}")
        stages.run_bronze_transactions(house, f"{scratch}/{layout}", layout=layout)
        stages.run_bronze_transactions(house, f"{scratch}/{layout}", layout=layout)
        tables.append([sorted(map(tuple, house.read("bronze", name).collect()))
                       for name in ("transactions", "transactions_quarantine")])
    assert tables[0] == tables[1]
    assert [len(t) for t in tables[1]] == [2, 2]


def test_partitioned_bronze_stream(spark, scratch):
    import os

    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a", store=1), _rec("b", store=2)], _t(1))
    stages.run_bronze_transactions(house, root, partition_by=("store_id",))
    write_landing_file(root, "w2", "b.json", [_rec("c", store=2)], _t(2))
    stages.run_bronze_transactions(house, root, partition_by=("store_id",))
    folders = sorted(d for d in os.listdir(house.path("bronze", "transactions").replace("file:", ""))
                     if d.startswith("store_id="))
    assert folders == ["store_id=1", "store_id=2"]
    table = house.read("bronze", "transactions")
    assert sorted(r.id for r in table.filter(F.col("store_id") == 2).collect()) == ["b", "c"]


def test_inferred_schema_stream_stays_fixed(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", ['{"id": "a", "n": 1}'], _t(1))
    stages.run_landing_json(house, root, name="inferred", declared=None, infer_types=False)
    write_landing_file(root, "w2", "b.json", ['{"id": "b", "n": 2, "extra": true}'], _t(2))
    stages.run_landing_json(house, root, name="inferred", declared=None, infer_types=False)
    table = house.read("bronze", "inferred")
    assert dict(table.dtypes)["n"] == "string" and "extra" not in table.columns
    assert sorted((r.id, r.n) for r in table.collect()) == [("a", "1"), ("b", "2")]


def test_daily_revenue_compaction_keeps_the_result(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a", 1.0), _rec("b", 2.0, store=2)], _t(1))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    stages.run_daily_store_revenue(house)
    before = sorted(map(tuple, stages.read_daily_store_revenue(house).collect()))
    assert stages.compact_daily_store_revenue(house) is not None
    assert sorted(map(tuple, stages.read_daily_store_revenue(house).collect())) == before
    write_landing_file(root, "w2", "b.json", [_rec("c", 4.0)], _t(2))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    stages.run_daily_store_revenue(house)
    got = {(r.store_id, r.transactions, str(r.revenue)) for r in stages.read_daily_store_revenue(house).collect()}
    assert got == {(1, 2, "5.00"), (2, 1, "2.00")}


def test_compaction_twice_changes_nothing(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a", 1.5)], _t(1))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    stages.run_daily_store_revenue(house)
    first = stages.compact_daily_store_revenue(house)
    assert stages.compact_daily_store_revenue(house) == first
    rows = stages.read_daily_store_revenue(house).collect()
    assert [(r.transactions, str(r.revenue)) for r in rows] == [(1, "1.50")]


def test_refreshes_replace_dashboard_tables_until_stopped(spark, small, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    write_landing_file(root, "w1", "a.json", [_rec("a", 1.0)], _t(1))
    stop, seen = Event(), []

    def feeds():
        if seen:  # the second refresh is the last
            write_landing_file(root, "w2", "b.json", [_rec("b", 2.5)], _t(2))
            stop.set()
            seen.append(str(house.read("gold", "monthly_revenue").first().revenue))
        else:
            seen.append(None)
        return {d.name: read_feed(spark, small, d.feed) for d in (PRODUCTS, CUSTOMERS, STORES)}

    medallion.refresh_until(stop, 0, house, root, feeds)
    assert seen == [None, "1.00"]
    assert [str(r.revenue) for r in house.read("gold", "monthly_revenue").collect()] == ["3.50"]


def test_dashboard_is_rebuilt_only_for_changed_sales_or_dimensions(spark, small, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    feeds = {d.name: read_feed(spark, small, d.feed) for d in (PRODUCTS, CUSTOMERS, STORES)}

    def refreshed():
        medallion.refresh(house, root, feeds)
        return house.location("gold", "store_revenue")

    write_landing_file(root, "w1", "a.json", [_rec("a", 1.0)], _t(1))
    first = refreshed()
    assert refreshed() == first
    feeds["stores"] = feeds["stores"].withColumn("store_name", F.upper("store_name"))
    second = refreshed()
    write_landing_file(root, "w2", "b.json", [_rec("b", 2.5)], _t(2))
    assert len({first, second, refreshed()}) == 3
    assert house.read("gold", "store_revenue").agg(F.sum("transactions")).first()[0] == 2


def test_earlier_landed_copy_that_arrives_late_replaces_the_stored_row(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    for name, amount, day in (("new", 3.0, 9), ("old", 1.0, 2), ("middle", 2.0, 5)):
        write_landing_file(root, name, f"{name}.json", [_rec("a", amount), _rec(name, amount)], _t(day))
        stages.run_bronze_transactions(house, root)
        stages.run_silver_any_order(house)
    got = {r.transaction_id: r.transaction_amount for r in stages.read_silver_any_order(house).collect()}
    assert got == {"a": 1.0, "new": 3.0, "old": 1.0, "middle": 2.0}


def test_repair_reads_numbers_from_text_once(spark, scratch):
    house, root = _house(spark, scratch), f"{scratch}/landing"
    # Made-up lines: two can be repaired, one of them with an id that silver holds.
    lines = [_rec("a"), _rec("b", "-12.50"), _rec("a", "7"), _rec("c", "1e3"), _rec("d", " 1"), _rec("e", product="1.0"),
             _rec("f", product="9223372036854775808"), '{"id": "g"']
    write_landing_file(root, "w1", "a.json", lines, _t(1))
    stages.run_bronze_transactions(house, root)
    stages.run_silver_transactions(house)
    assert [(r.transaction_id, r.transaction_amount) for r in repair_quarantine(house).collect()] == [("b", -12.5)]
    assert repair_quarantine(house).count() == 0
    assert house.read("silver", "transactions").count() == 2
    assert sorted(r.line_no for r in house.read("bronze", "transactions_quarantine").collect()) == [4, 5, 6, 7, 8]

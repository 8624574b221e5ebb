"""Tables, landing streams and parsers keep every record across restarts and odd input."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS
from lakeloom.functions.dates import parse_day
from lakeloom.plans.merge import merge_dimension
from lakeloom.sources import landing
from lakeloom.sources.tables import Lakehouse
from lakeloom.streaming import stages
from lakeloom.streaming.horizon import read_within_horizon, run_dedup_within_horizon

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def record(name, day="2024-01-05"):
    return {"id": name, "product_id": 1, "customer_id": 1, "store_id": 1, "receipt_id": 1,
            "transaction_date": day, "transaction_amount": 2.5}


def land(root, name, records, age_days=0):
    os.makedirs(f"{root}/delivery", exist_ok=True)
    path = f"{root}/delivery/{name}.json"
    with open(path, "w") as file:
        file.writelines(json.dumps(r) + "\n" for r in records)
    stamp = 1_750_000_000 - 86_400 * age_days
    os.utime(path, (stamp, stamp))


def contents(spark, lake):
    """What a process that has never seen the tables reads from storage."""
    house = Lakehouse(spark, lake, prefix=f"later_{uuid.uuid4().hex[:8]}")
    return {layer: sorted(map(str, house.read(layer, "transactions").collect())) for layer in ("bronze", "silver")}


def test_refresh_in_separate_processes(spark, small, scratch):
    lake, landed = f"{scratch}/lake", f"{scratch}/landing"

    def refresh():
        subprocess.run([sys.executable, "-m", "lakeloom", "refresh", "--lake", lake, "--landing", landed,
                        "--feeds", small], check=True, cwd=scratch, env=os.environ | {"PYTHONPATH": ROOT}, timeout=600,
                       capture_output=True)

    land(landed, "first", [record("a"), record("b")])
    refresh()
    before = contents(spark, lake)
    refresh()
    assert contents(spark, lake) == before
    land(landed, "second", [record("c"), record("a")])
    refresh()
    after = contents(spark, lake)
    assert len(after["silver"]) == 3 and set(before["silver"]) < set(after["silver"]) and len(after["bronze"]) == 4


def test_merge_finds_what_another_catalog_wrote(spark, scratch):
    columns = "id long, customer_name string, gender string, address string, age long, date string"
    for number in (1, 2, 1):
        house = Lakehouse(spark, f"{scratch}/lake", prefix=f"run_{uuid.uuid4().hex[:8]}")
        delivery = [(number, f"name {number}", None, None, 30, "2024-01-01")]
        merge_dimension(house, spark.createDataFrame(delivery, columns), CUSTOMERS)
    assert sorted(r.id for r in house.read("silver", "customers").collect()) == [1, 2]


def test_old_files_and_late_parts_are_loaded(spark, scratch):
    house = Lakehouse(spark, f"{scratch}/lake", prefix=f"old_{uuid.uuid4().hex[:8]}")
    land(f"{scratch}/landing", "new", [record("a")])
    stages.run_bronze_transactions(house, f"{scratch}/landing")
    land(f"{scratch}/landing", "old", [record("b")], age_days=40)
    stages.run_bronze_transactions(house, f"{scratch}/landing")
    run_dedup_within_horizon(house)
    assert sorted(r.id for r in house.read("bronze", "transactions").collect()) == ["a", "b"]
    assert {r.transaction_id for r in read_within_horizon(house).collect()} == {"a", "b"}

    def deliver(folder, numbers):
        rows = [("f.json", n, json.dumps(record(str(n)))) for n in numbers]
        (spark.createDataFrame(rows, "source_file string, line_no long, line string")
         .withColumn("landed_at", F.timestamp_seconds(F.lit(1_750_000_000))).write.json(f"{scratch}/lines/{folder}"))
        stages.run_bulk_load(house, f"{scratch}/lines", layout=landing.LINES)

    deliver("one", [1, 2])
    deliver("two", [2, 3])
    assert sorted(r.line_no for r in stages.read_bulk_load(house).collect()) == [1, 2, 3]


@pytest.mark.parametrize("line,good", [
    ('{"id":"a"}', True), (' {"id":"a","transaction_amount":1.5} ', True), ('{"id":"a"}{"id":"b"}', False),
    ('{"id":"a"} junk }', False), ('{"id":"a"},{"id":"b"}', False), ('{"transaction_amount":"NaN"}', False),
    ('{"transaction_amount":"Infinity"}', False), ('{"id":null}', True)])
def test_json_lines(spark, line, good):
    row = landing.parse_json_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.malformed is not good


def test_csv_quotes_and_signed_years(spark):
    lines = ['"O""Neil",5', '"Smith ""Bob"", Jr",34', '"a\\",34']
    people = landing.parse_csv_people(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(p.name, p.age) for p in people] == [('O"Neil', 5), ('Smith "Bob", Jr', 34), ("a\\", 34)]
    days = spark.createDataFrame([("+12024-01-05",), ("-2024-01-05",), (" 2024-01-05 ",)], "day string")
    assert [str(r[0]) for r in days.select(parse_day("day")).collect()] == ["None", "None", "2024-01-05"]

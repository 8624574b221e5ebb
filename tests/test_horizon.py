"""Repeats inside and beyond the horizon, in one batch and in many. All records are made up."""

from __future__ import annotations

import json
import random
import uuid
from datetime import timedelta

import pytest
from helpers import write_landing_file

from lakeloom.sources.tables import Lakehouse
from lakeloom.streaming import stages
from lakeloom.streaming.horizon import once_per_horizon, read_within_horizon, run_dedup_within_horizon

DAY, START = 86_400, 1_700_000_000


@pytest.mark.parametrize("runs", [1, 4])
def test_same_rows_however_split(spark, scratch, runs):
    rng = random.Random(9)
    files = [(day, [rng.choice(["a", "b", "c", f"n{day}", None]) for _ in range(4)]) for day in sorted(rng.sample(range(120), 24))]
    files += [(200, ["a"]), (230, ["a"]), (231, ["a", "a"])]  # exactly on the horizon, then beyond it
    house, root = Lakehouse(spark, f"{scratch}/lake", prefix=f"h_{uuid.uuid4().hex[:8]}"), f"{scratch}/landing"
    step = -(-len(files) // runs)
    for at in range(0, len(files), step):
        for day, ids in files[at:at + step]:
            lines = [json.dumps({"id": name, "receipt_id": place}) for place, name in enumerate(ids)]
            write_landing_file(root, f"d{day}", f"{day}.json", lines, START + day * DAY)
        stages.run_bronze_transactions(house, root)
        run_dedup_within_horizon(house, timedelta(days=30))
    expected, last = [], {}
    for day, ids in files:
        for place, name in enumerate(ids):
            if name is not None and (name not in last or day > last[name] + 30):
                last[name] = day
                expected.append((name, day, place))
    found = [(r.transaction_id, round((r.landed_at.timestamp() - START) / DAY), r.receipt_id)
             for r in read_within_horizon(house).collect()]
    assert sorted(found) == sorted(expected)


def test_ids_are_compared_together(spark):
    """No function is called per id, which would take longer than all else on millions of them."""
    record = ("id string, product_id long, customer_id long, store_id long, receipt_id long, transaction_date string, "
              "transaction_amount double, source_file string, line_no long, landed_at timestamp")
    rows = spark.range(100_000).selectExpr(
        "cast(id % 50000 as string) id", "id product_id", "id customer_id", "id store_id", "id receipt_id", "'' transaction_date",
        "0d transaction_amount", "'f' source_file", "id line_no", "timestamp_seconds(id div 50000 * 40 * 86400) landed_at")
    kept = once_per_horizon(spark.createDataFrame([], record).unionByName(rows), rows.where("id < 10").select("id", "landed_at").where("year(landed_at) < 1970"))
    assert kept.count() == 100_000  # each id lands twice, 40 days apart
    assert "Pandas" not in kept._jdf.queryExecution().toString()

"""Merged files: same rows, filters that skip most files, and a stream that goes on."""

from __future__ import annotations

import json
import uuid

import pytest
from helpers import write_landing_file
from pyspark.sql import functions as F

from lakeloom.plans.retail import silver_transactions
from lakeloom.sources.compaction import compact_table, hilbert_place
from lakeloom.sources.tables import Lakehouse
from lakeloom.streaming import stages


def test_curve_has_no_jumps():
    cells = sorted((hilbert_place(x, y, 16), x, y) for x in range(16) for y in range(16))
    assert [place for place, *_ in cells] == list(range(256))
    assert all(abs(a - c) + abs(b - d) == 1 for (_, a, b), (_, c, d) in zip(cells, cells[1:]))


def mean_share(table, column):
    """Over all values: the share of rows in files whose range includes the value."""
    files = table.groupBy(F.col("_metadata.file_name")).agg(F.min(column).alias("a"), F.max(column).alias("b"), F.count("*").alias("n"))
    ranges, total = [tuple(r)[1:] for r in files.collect()], table.count()
    values = [r[0] for r in table.select(column).where(f"{column} is not null").distinct().collect()]
    return sum(n for v in values for a, b, n in ranges if a is not None and a <= v <= b) / total / len(values)


@pytest.mark.parametrize("files", [50, 64, 100])
def test_filters_skip_files(spark, data_root, scratch, files):
    house = Lakehouse(spark, scratch, prefix=f"c_{uuid.uuid4().hex[:8]}")
    rows = silver_transactions(spark, f"{data_root}/sf0.01")
    house.write(rows.repartition(110), "silver", "t", mode="append")
    before = house.read("silver", "t")
    assert len(before.inputFiles()) == 110
    compact_table(house, "silver", "t", "transaction_date", "product_id", files)
    after = house.read("silver", "t")
    assert files * 0.8 <= len(after.inputFiles()) <= files
    assert after.exceptAll(rows).isEmpty() and after.count() == rows.count()
    assert mean_share(after, "transaction_date") < 0.33 and mean_share(after, "product_id") < 0.33


def test_stream_goes_on(spark, scratch):
    house, root = Lakehouse(spark, f"{scratch}/lake", prefix=f"c_{uuid.uuid4().hex[:8]}"), f"{scratch}/landing"
    for wave in range(4):
        # Made-up records; half of each wave repeats the one before.
        lines = [json.dumps({"id": f"t{n}", "product_id": n % 5, "transaction_date": None}) for n in range(wave * 5, wave * 5 + 10)]
        write_landing_file(root, f"w{wave}", f"{wave}.json", lines, 1_750_000_000 + wave)
        stages.run_bronze_transactions(house, root)
        stages.run_silver_transactions(house, compact_above=1)
        assert house.read("silver", "transactions").count() == wave * 5 + 10
    later = Lakehouse(spark, f"{scratch}/lake", prefix=f"c_{uuid.uuid4().hex[:8]}")
    assert sorted(r[0] for r in later.read("silver", "transactions").select("transaction_id").collect()) == sorted(
        f"t{n}" for n in range(25))

"""Tables: namespaces, version-swap replacement and small tables from rows."""

import os
import uuid
from datetime import date

from lakeloom.sources.tables import Lakehouse, replace_table, table_from_rows


def test_table_from_rows_infers_types(spark):
    rows = [(1, 0.5, None, date(2024, 2, 29)), (2, 1.0, "x", None)]
    df = table_from_rows(spark, rows, ["whole", "fraction", "text", "day"])
    assert [kind for _, kind in df.dtypes] == ["bigint", "double", "string", "date"]
    assert [tuple(r) for r in df.collect()] == rows


def test_replace_table_swaps_versions_and_keeps_old_files(spark, scratch):
    house = Lakehouse(spark, f"{scratch}/lake", prefix=f"t_{uuid.uuid4().hex[:8]}")
    replace_table(house, spark.range(3), "silver", "nums")
    table = house.read("silver", "nums")
    # The new content may read the table it replaces.
    replace_table(house, table.selectExpr("id * 10 AS id"), "silver", "nums")
    assert sorted(r.id for r in house.read("silver", "nums").collect()) == [0, 10, 20]
    versions = [d for d in os.listdir(house.path("silver", "nums")) if d.startswith("v-")]
    assert len(versions) == 2


def test_write_overwrite_and_append(spark, scratch):
    house = Lakehouse(spark, f"{scratch}/lake2", prefix=f"t_{uuid.uuid4().hex[:8]}")
    house.write(spark.range(2), "bronze", "t")
    house.write(spark.range(2), "bronze", "t", mode="append")
    assert house.read("bronze", "t").count() == 4
    house.write(spark.range(1), "bronze", "t", mode="overwrite")
    assert house.read("bronze", "t").count() == 1

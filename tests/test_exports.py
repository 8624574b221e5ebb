"""File sinks: round trips, replacement rules and partitioned layouts."""

import os
from datetime import date

import pytest

from lakeloom.sources import files

# Made-up rows with commas, quotes, non-ASCII and long text.
ROWS = [(1, 'Kettle, "steel"', "Größe M–XL " * 300, date(2024, 1, 1)), (2, None, "plain", None)]
SCHEMA = "id bigint, name string, note string, day date"


def test_csv_with_header_round_trip_and_no_silent_overwrite(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/csv"
    files.write_csv(df, path, header=True)
    back = files.read_csv(spark, path, SCHEMA, header=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    with pytest.raises(Exception):
        files.write_csv(df, path, header=True)
    files.write_csv(df, path, header=True, mode="overwrite")


def test_default_csv_loses_names_and_types(spark, scratch):
    df = spark.createDataFrame([("A, B", 34), ("Ünï", None)], "name string, age bigint")
    files.write_csv(df, f"{scratch}/p")
    back = files.read_csv(spark, f"{scratch}/p")
    assert back.columns == ["_c0", "_c1"] and dict(back.dtypes)["_c1"] == "string"
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("A, B", "34"), ("Ünï", None)], key=str)


@pytest.mark.parametrize("schema", [None, "name string, age bigint"])
def test_csv_keeps_every_text(spark, scratch, schema):
    names = ["", "a\nb", "a\r\nb", "\r", " x ", 'q"u,o\\te', "\\", '"', '\\"', "é\n\n", "N/A", "\\N", "null", None]
    rows = [(name, age) for name in names for age in (None, 7)]
    files.write_csv(spark.createDataFrame(rows, "name string, age bigint").coalesce(1), f"{scratch}/p")
    back = [tuple(r) for r in files.read_csv(spark, f"{scratch}/p", schema).collect()]
    assert back == [(name, age if schema or age is None else str(age)) for name, age in rows]


def test_json_replaces_folder_content(spark, scratch):
    path = f"{scratch}/json"
    files.write_json(spark.createDataFrame([(9, "old", "x", None)], SCHEMA), path)
    files.write_json(spark.createDataFrame(ROWS, SCHEMA), path)
    back = files.read_json(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_orc_and_parquet_keep_types(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_format(df, f"{scratch}/orc", "orc")
    files.write_parquet(df, f"{scratch}/pq")
    for back in (files.read_format(spark, f"{scratch}/orc", "orc"), spark.read.parquet(f"{scratch}/pq")):
        assert back.dtypes == df.dtypes
        assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_partitioned_layout_has_one_folder_per_value(spark, scratch):
    df = spark.createDataFrame(ROWS + [(3, "x", "y", date(2024, 1, 1))], SCHEMA)
    files.write_partitioned(df, f"{scratch}/by_day", ["day"])
    folders = sorted(d for d in os.listdir(f"{scratch}/by_day") if d.startswith("day="))
    assert folders == ["day=2024-01-01", "day=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(f"{scratch}/by_day").count() == 3


def test_hot_partition_value_is_split_over_several_tasks(spark, scratch):
    from pyspark.sql import functions as F

    # One day holds almost every row: it must not land in a single task's file.
    df = spark.range(0, 40_000).select(
        F.when(F.col("id") < 39_000, F.lit("2024-01-01")).otherwise(F.lit("2024-01-02")).alias("day"),
        "id")
    files.write_partitioned(df, f"{scratch}/hot", ["day"], tasks=8)
    hot = [f for f in os.listdir(f"{scratch}/hot/day=2024-01-01") if f.endswith(".parquet")]
    assert len(hot) > 1
    assert spark.read.parquet(f"{scratch}/hot").count() == 40_000


def test_small_files_settings_are_restored(spark):
    from lakeloom.sources.landing import small_files

    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key, None)
    with small_files(spark):
        assert spark.conf.get(key) == str(64 * 1024)
    assert spark.conf.get(key, None) == before

"""Silver survivors: deterministic whatever the row order or partitioning."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from lakeloom.entities import BRONZE_TRANSACTION, CUSTOMERS, PRODUCTS, STORES
from lakeloom.operators.dedup import dedup_rows, keep_first, nulls_last
from lakeloom.plans import silver


def _ts(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


# Made-up bronze records for the test, covering re-sends, ties, copies and missing ids.
BRONZE_ROWS = [
    # an id re-sent later with another amount: the first landed wins
    ("t1", 1, 10, 1, 100, "2024-01-02", 5.0, "f/b.json", 2, _ts(3)),
    ("t1", 1, 10, 1, 100, "2024-01-02", 9.0, "f/c.json", 1, _ts(5)),
    # same landing time: the smaller file name wins, then the smaller line
    ("t2", 2, None, 1, 101, " 2024-01-03 ", 7.5, "f/b.json", 3, _ts(4)),
    ("t2", 3, None, 1, 101, "2024-01-03", 8.5, "f/a.json", 7, _ts(4)),
    ("t2", 4, None, 1, 101, "2024-01-03", 9.5, "f/a.json", 2, _ts(4)),
    # a file delivered twice: identical rows
    ("t3", 5, 11, 2, 102, "03.01.2024", None, "f/d.json", 1, _ts(6)),
    ("t3", 5, 11, 2, 102, "03.01.2024", None, "f/d.json", 1, _ts(6)),
    # rows without an id are rejected, never merged
    (None, 6, 12, 2, 103, "2024-01-04", 1.0, "f/e.json", 1, _ts(7)),
    (None, 7, 12, 2, 103, "2024-01-04", 2.0, "f/e.json", 2, _ts(7)),
    # an empty id is an id
    ("", 8, 13, 3, 104, "N/A", 3.0, "f/e.json", 3, _ts(7)),
]


def _bronze(spark, partitions=1):
    return spark.createDataFrame(BRONZE_ROWS, BRONZE_TRANSACTION).repartition(partitions)


def test_first_landed_survivor_and_typed_date(spark):
    rows = {r.transaction_id: r for r in silver.silver_transactions(_bronze(spark)).collect()}
    assert set(rows) == {"t1", "t2", "t3", ""}
    assert rows["t1"].transaction_amount == 5.0
    assert rows["t2"].product_id == 4 and rows["t2"].transaction_date == date(2024, 1, 3)
    assert rows["t3"].transaction_date is None and rows["t3"].transaction_amount is None
    assert rows[""].transaction_date is None


def test_survivor_does_not_depend_on_partitioning(spark):
    results = {tuple(sorted(map(tuple, silver.silver_transactions(_bronze(spark, n)).collect())))
               for n in (1, 3, 7)}
    assert len(results) == 1


def test_rejects_keep_every_null_id_row(spark):
    rejects = silver.transaction_rejects(_bronze(spark)).collect()
    assert sorted(r.product_id for r in rejects) == [6, 7]


def test_new_silver_rows_never_adds_an_id_twice(spark):
    bronze = _bronze(spark)
    first = silver.new_silver_rows(bronze.filter(F.col("landed_at") <= _ts(4)), None)
    second = silver.new_silver_rows(bronze, first)
    ids = [r.transaction_id for r in first.unionByName(second).collect()]
    assert sorted(ids) == sorted(["t1", "t2", "t3", ""])


def test_dimension_survivor_prefers_latest_valid_date_then_smallest(spark):
    rows = [
        (1, "Kettle", "Kitchen", "b", "2024-01-01"),
        (1, "Kettle", "Kitchen", "a", "2024-01-01"),
        (1, "Kettle", None, "z", "2023-01-01"),
        (2, "Lamp", "Home", None, "bad"),
        (2, "Lamp", "Home", "x", "2023-05-05"),
        (3, "Hose", None, None, "2024-02-30"),
        (3, "Hose", "Garden", None, "2024-02-30"),
    ]
    feed = spark.createDataFrame(rows, PRODUCTS.schema)
    got = {r.id: r for r in silver.silver_dimension(feed.repartition(3), PRODUCTS).collect()}
    assert got[1].product_description == "a" and got[1].added_date == date(2024, 1, 1)
    assert got[2].product_description == "x"
    assert got[3].product_category == "Garden" and got[3].added_date is None


def test_customer_age_is_32_bit_and_names_shared(spark):
    rows = [(1, "Ann Lee", "Female", "1 Road", 999, "2024-01-01"),
            (2, "Ann Lee", "Female", "2 Road", 30, "2024-01-01"),
            (2, "Ann Lee", "Female", "2 Road", 31, "2024-01-01")]
    got = silver.silver_dimension(spark.createDataFrame(rows, CUSTOMERS.schema), CUSTOMERS)
    assert dict(got.dtypes)["age"] == "int"
    assert sorted((r.id, r.age) for r in got.collect()) == [(1, 999), (2, 30)]


def test_store_city_case_is_kept(spark):
    rows = [(1, "Main", "1 St", "oslo", "2024-01-01"), (1, "Main", "1 St", "Oslo", "2024-01-01")]
    got = silver.silver_dimension(spark.createDataFrame(rows, STORES.schema), STORES).collect()
    assert [r.city for r in got] == ["Oslo"]


def test_keep_first_and_dedup_rows(spark):
    df = spark.createDataFrame([(1, None), (1, "b"), (1, "a"), (2, None)], "k int, v string")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], nulls_last("v")).collect())
    assert got == [(1, "a"), (2, None)]
    assert dedup_rows(df.unionByName(df)).count() == 4

"""Gold invariants: one row per transaction, totals equal silver's."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.profiling import key_versions
from lakeloom.plans import reports, retail
from lakeloom.plans.gold import DuplicateKeyError, assert_new_rows_unique, assert_unique, gold_columns
from lakeloom.sources.tables import Lakehouse


def test_gold_keeps_every_silver_row_and_amount(spark, small):
    silver = retail.silver_transactions(spark, small)
    gold = retail.gold_frame(spark, small)
    s = silver.agg(F.count("*"), F.sum(F.col("transaction_amount").cast("decimal(18,2)"))).collect()[0]
    g = gold.agg(F.count("*"), F.sum(F.col("transaction_amount").cast("decimal(18,2)"))).collect()[0]
    assert tuple(s) == tuple(g)
    assert_unique(gold, "transaction_id")
    assert key_versions(gold.withColumnRenamed("transaction_id", "id"), "id",
                        ["product_id", "customer_id"]).count() == 0


def test_category_counts_sum_to_gold(spark, small):
    summary = retail.category_revenue(spark, small)
    total = summary.agg(F.sum("transactions")).collect()[0][0]
    assert total == retail.gold_frame(spark, small).count()


def test_assert_unique_raises_on_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    with pytest.raises(DuplicateKeyError):
        assert_unique(df, "k")


def test_only_added_rows_are_checked(spark, scratch):
    house = Lakehouse(spark, scratch, prefix=f"u_{uuid.uuid4().hex[:8]}")

    def add(*ids):
        house.write(spark.createDataFrame([(i,) for i in ids], "k string").coalesce(1), "silver", "t", mode="append")

    def passed():
        return spark.read.parquet(f"{scratch}/silver/_unique_files/t").count()

    add("a", "b")
    assert_new_rows_unique(house, "t", "k")
    add("c")
    assert_new_rows_unique(house, "t", "k")
    assert_new_rows_unique(house, "t", "k")
    assert passed() == 2
    add("d", "b")
    for _ in range(2):  # a fault stays one until it is mended
        with pytest.raises(DuplicateKeyError, match="'b'"):
            assert_new_rows_unique(house, "t", "k")
    assert passed() == 2


def test_wide_texts_join_late(spark, small):
    """Store texts joined first would travel through the shuffles of the larger dimensions."""
    plan = retail.gold_frame(spark, small)._jdf.queryExecution().analyzed().toString()
    assert re.findall(r"Join LeftOuter, \((\w+)#", plan) == ["store_id", "product_id", "customer_id"]  # the last join comes first


def test_summary_joins_only_what_it_shows(spark, scratch, small):
    house = Lakehouse(spark, scratch, prefix=f"c_{uuid.uuid4().hex[:8]}")
    house.write(retail.silver_transactions(spark, small), "silver", "transactions")
    retail.write_silver_dimensions(spark, small, house)
    columns = ("store_city", "transaction_amount")
    found = gold_columns(house, columns)
    assert found._jdf.queryExecution().analyzed().toString().count("Join ") == 1
    assert found.exceptAll(retail.gold_frame(spark, small).select(*columns)).isEmpty()


def test_dashboard_sums_hash_sales_and_join_names_last(spark, small):
    """Texts carried through the sums would make Spark sort all sales."""
    sales = retail.silver_transactions(spark, small)
    for summary in (reports.store_revenue(sales, retail.silver_stores(spark, small)),
                    reports.customer_revenue(sales, retail.silver_customers(spark, small))):
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
        assert re.search(r"Join", plan).start() < re.search(r"HashAggregate", plan).start()  # the last step comes first
        assert summary.agg(F.sum("transactions")).first()[0] == sales.count()

"""Customer history, assortment gaps and active customers against SQL and small cases."""

from __future__ import annotations

from datetime import date

import pytest
from helpers import rows_of, sql_rows

from lakeloom.operators.pairs import TooManyPairsError, every_pair
from lakeloom.plans import history_sql
from lakeloom.plans.active_customers import active_customers, rolling_active_customers, update_daily_customers
from lakeloom.plans.assortment import assortment_gaps
from lakeloom.plans.history import sales_with_customer_version


def test_sales_with_customer_version(spark, small, duck):
    assert rows_of(sales_with_customer_version(spark, small)) == sql_rows(duck, history_sql.SALES_WITH_CUSTOMER_VERSION_SQL)


def test_assortment_gaps(spark, small, duck):
    assert rows_of(assortment_gaps(spark, small)) == sql_rows(duck, history_sql.ASSORTMENT_GAPS_SQL)


def test_active_customers(spark, small, duck):
    exact = {row[:2]: row[2] for row in duck.execute(history_sql.ACTIVE_CUSTOMERS_SQL).fetchall()}
    found = {tuple(row)[:2]: row[2] for row in rolling_active_customers(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(1 if n else 0, 0.05 * n) for key, n in exact.items())


def test_deliveries_touch_their_own_days(spark, scratch):
    """Late and repeated sales, customers who aren't known, and a gap longer than the window; all made up."""
    sale = "store_id long, customer_id long, transaction_date date"
    day = lambda n: date(2025, 1, 1).fromordinal(date(2025, 1, 1).toordinal() + n)
    first = [(1, 5, day(0)), (1, 6, day(0)), (1, None, day(40)), (2, 5, day(3)), (None, 5, day(0)), (1, 5, None)]
    second = [(1, 5, day(0)), (1, 7, day(27)), (1, 8, day(28))]
    folder = f"{scratch}/days"
    update_daily_customers(spark.createDataFrame(first, sale), folder)
    files = set(spark.read.parquet(folder).inputFiles())
    for _ in range(2):
        update_daily_customers(spark.createDataFrame(second, sale), folder)
    kept = files & set(spark.read.parquet(folder).inputFiles())
    assert {f.split("transaction_date=")[1][:10] for f in kept} == {str(day(40)), str(day(3))}
    assert sorted(map(tuple, active_customers(spark, folder).collect())) == [
        (1, day(0), 2), (1, day(27), 3), (1, day(28), 2), (1, day(40), 2), (2, day(3), 1)]


def test_pairs_are_bounded(spark):
    rows, small = spark.range(10), spark.range(3).withColumnRenamed("id", "other")
    assert every_pair(rows, small).count() == 30
    assert every_pair(rows, small.limit(0)).count() == 0
    with pytest.raises(TooManyPairsError):
        every_pair(rows, small, most_small=2)
    with pytest.raises(TooManyPairsError):
        every_pair(rows, small, most_pairs=29)

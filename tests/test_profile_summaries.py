"""Profiles merged from daily summaries against profiles of the rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.profile_summaries import merged_profile, store_days, stored_days, summarise_days
from lakeloom.plans.landing_profile import landing_profile_by_month


def test_months_match_their_rows(spark, data_root, duck):
    folder = f"{data_root}/sf0.01"
    got = {(r.landing_month, r.column_name): r for r in landing_profile_by_month(spark, folder).collect()}
    rows = f"(SELECT *, date_trunc('month', landed_at)::date AS m FROM read_parquet('{folder}/txn_raw.parquet'))"
    months = duck.execute(f"SELECT DISTINCT m FROM {rows}").fetchall()
    names = [d[0] for d in duck.execute(f"SELECT * EXCLUDE (m) FROM {rows} LIMIT 0").description]
    assert len(got) == len(months) * len(names)
    for name in names:
        for month, total, nulls, distinct in duck.execute(
                f"SELECT m, count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {rows} GROUP BY m").fetchall():
            own = got[month, name]
            assert (own.row_count, own.null_count) == (total, nulls)
            assert own.distinct_count == pytest.approx(distinct, rel=0.04)
    for month, low, high in duck.execute(
            f"SELECT m, min(transaction_amount), max(transaction_amount) FROM {rows} GROUP BY m").fetchall():
        own = got[month, "transaction_amount"]
        assert (own.lowest, own.highest) == (low, high)
        below, upto = duck.execute(
            f"SELECT avg((transaction_amount < {own.median})::int), avg((transaction_amount <= {own.median})::int) "
            f"FROM {rows} WHERE m = '{month}' AND transaction_amount IS NOT NULL").fetchone()
        assert below - 0.03 <= 0.5 <= upto + 0.03


def test_days_are_replaced_and_odd_values_counted(spark, scratch):
    schema = "`a b` double, day string, rows date"
    first, second = datetime.date(2025, 1, 1), datetime.date(2025, 1, 2)
    df = spark.createDataFrame([(1.0, "x", first), (None, None, first), (float("nan"), "x", first),
                                (None, "y", second), (5.0, "z", None)], schema)
    folder = f"{scratch}/summaries"
    for part in (df, df.where(F.col("rows") == first)):  # the first day arrives again
        store_days(summarise_days(part, F.col("rows"), ["a b"]), folder)
    days = {(r.period, r.column_name): r[3:] for r in merged_profile(stored_days(spark, folder), F.col("day")).collect()}
    assert days[first, "a b"] == (3, 1, 2, 1.0, 1.0, 1.0)
    assert days[second, "a b"] == (1, 1, 0, None, None, None)
    assert days[None, "a b"] == (1, 0, 1, 5.0, 5.0, 5.0)
    assert days[first, "day"] == (3, 1, 1, None, None, None)
    whole = {r.column_name: r[3:] for r in merged_profile(stored_days(spark, folder), F.lit("all")).collect()}
    assert whole["a b"][:3] == (5, 2, 3) and whole["rows"][:3] == (5, 1, 2)
    assert summarise_days(df.limit(0), F.col("rows")).collect() == []

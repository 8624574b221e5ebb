"""Column functions on hand-made rows, odd values included."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeloom.functions import dates, money, text
from lakeloom.functions.udfs import age_plus_ten, register_age_plus_ten


def test_parse_day_accepts_only_real_iso_days(spark):
    rows = [(" 2024-01-05 ",), ("2024-1-5",), ("2024-02-30",), ("2024/01/05",), ("N/A",), ("",),
            (None,), ("\t2024-03-01\n",), ("05.01.2024",), ("2024-02-29",), ("2023-02-29",)]
    got = spark.createDataFrame(rows, "s string").select(dates.parse_day("s")).collect()
    assert [r[0] for r in got] == [date(2024, 1, 5), None, None, None, None, None, None,
                                   date(2024, 3, 1), None, date(2024, 2, 29), None]


def test_bad_day_flags_only_non_null_failures(spark):
    df = spark.createDataFrame([("2024-01-01",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(dates.is_bad_day("s")).collect()] == [False, True, False]


def test_weekday_name_and_number(spark):
    df = spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 1, 7),), (None,)], "d date")
    got = df.select(dates.iso_weekday("d"), dates.weekday_name("d")).collect()
    assert [tuple(r) for r in got] == [(1, "Monday"), (7, "Sunday"), (None, None)]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2024-03-01 23:30:00 UTC' AS ts")
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(dates.utc_day("ts")).collect()[0][0] == date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_money_cents_and_rounding(spark):
    df = spark.createDataFrame([(2.675,), (-1.5,), (0.5,), (None,), (10.01,)], "a double")
    got = df.select(money.cents("a"), money.whole_units("a")).collect()
    assert [tuple(r) for r in got] == [(268, 3), (-150, -2), (50, 1), (None, None), (1001, 10)]


def test_revenue_is_exact_decimal(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "a double")
    total = df.agg(money.revenue("a")).collect()[0][0]
    assert str(total) == "1.00"


def test_product_label_template(spark):
    df = spark.createDataFrame([("Kettle 1", "Kitchen "), ("Lamp", None), (None, "X"), ("Ünï", "Ç")],
                               "n string, c string")
    got = [r[0] for r in df.select(text.product_label("n", "c")).collect()]
    assert got == ["Kettle 1 (Kitchen )", "Lamp", None, "Ünï (Ç)"]


def test_words_are_letter_runs_lower_cased(spark):
    df = spark.createDataFrame([("Größe M–XL, 2-year WARRANTY!",)], "t string")
    assert df.select(text.words("t")).collect()[0][0] == ["größe", "m", "xl", "year", "warranty"]


def test_age_plus_ten_keeps_null_and_types_int(spark):
    df = spark.createDataFrame([("a", 34), ("b", None)], "name string, age bigint")
    out = df.withColumn("p", age_plus_ten(F.col("age")))
    assert dict(out.dtypes)["p"] == "int"
    assert [r.p for r in out.collect()] == [44, None]


def test_age_plus_ten_fails_on_overflow(spark):
    df = spark.createDataFrame([("a", 2 ** 31 - 5)], "name string, age bigint")
    with pytest.raises(Exception):
        df.select(age_plus_ten(F.col("age"))).collect()


def test_age_plus_ten_from_sql(spark):
    name = register_age_plus_ten(spark, "age_plus_ten_test")
    assert spark.sql(f"SELECT {name}(CAST(5 AS BIGINT))").collect()[0][0] == 15

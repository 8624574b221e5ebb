"""Generators: repeatable under any partitioning, within the stated bounds."""

from pyspark.sql import functions as F

from lakeloom.operators import generate as G
from lakeloom.plans import generators
from lakeloom.sources.tables import read_feed


def test_ranked_is_dense_and_partition_independent(spark):
    values = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", None, "Z"]], "v string")
    for n in (1, 3):
        got = sorted(tuple(r) for r in G.ranked(values.repartition(n), "v").collect())
        assert got == [("Z", 0), ("a", 1), ("b", 2), ("c", 3)]


def test_canonical_spelling_picks_most_frequent_trimmed_form(spark):
    df = spark.createDataFrame([("Oslo",), ("oslo ",), ("oslo",), ("OSLO",), ("Bergen",), (None,)], "c string")
    assert sorted(r.v for r in G.canonical_spelling(df, "c", "v").collect()) == ["Bergen", "oslo"]


def test_transactions_repeatable_and_bounded(spark, small):
    p, c, s = (read_feed(spark, small, t) for t in ("product_raw", "customer_raw", "store_raw"))
    a = generators.transactions(spark, p, c, s, 20_000, 0, 7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generators.transactions(spark, p.repartition(5), c, s, 20_000, 0, 7)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a.select("id").distinct().count() == 20_000
    later = generators.transactions(spark, p, c, s, 1000, 20_000, 7)
    assert a.join(later, "id").count() == 0
    assert a.join(s.select(F.col("id").alias("store_id")).distinct(), "store_id", "left_anti").count() == 0
    stores = s.select("id").distinct().count()
    big = generators.transactions(spark, p, c, s, 200_000, 0, 7)
    expected = 200_000 / stores
    for row in big.groupBy("store_id").count().collect():
        assert abs(row["count"] - expected) <= 0.15 * expected
    stats = a.agg(F.min("transaction_amount"), F.max("transaction_amount"),
                  F.min("transaction_date"), F.max("transaction_date"),
                  F.count_if(F.col("customer_id").isNull())).collect()[0]
    assert stats[0] >= 5 and stats[1] <= 500 and stats[2] >= "2024-01-01" and stats[3] <= "2025-03-10"
    assert stats[4] == 0


def test_dimension_generators(spark, small):
    prods = generators.generate_products(spark, small, n=3000)
    assert prods.count() == 6000 and prods.distinct().count() == 3000
    custs = generators.generate_customers(spark, small, n=2000)
    odd = custs.filter(F.col("id") % 2 == 1).select("gender").distinct().collect()
    assert [r.gender for r in odd] == ["Male"]
    assert custs.agg(F.min("age"), F.max("age")).collect()[0] == (18, 100)
    stores = generators.generate_stores(spark, small, n=2000)
    assert stores.filter(F.col("city").isNull() | F.col("store_name").isNull()).count() == 0

"""Approximate answers checked against exact brute-force ones."""

from pyspark.sql import functions as F

from lakeloom.operators.profiling import approx_distinct_counts
from lakeloom.plans import retail


def test_sketch_distinct_counts_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = retail.approx_key_cardinalities(spark, folder).collect()[0].asDict()
    rows = retail.bronze_transactions(spark, folder)
    for out, col in retail.TRANSACTION_KEYS.items():
        exact = rows.select(col).filter(F.col(col).isNotNull()).distinct().count()
        assert abs(approx[out] - exact) <= 0.05 * exact


def test_sketch_of_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "k string")
    assert approx_distinct_counts(empty, {"n": "k"}).collect()[0].n == 0


def test_quartiles_are_members_within_rank_bound(spark, small):
    got = {r.product_category: r for r in retail.category_amount_quantiles(spark, small).collect()}
    gold = retail.gold_frame(spark, small, ("product_category", "transaction_amount"))
    amounts = {}
    for r in gold.filter(F.col("product_category").isNotNull()
                         & F.col("transaction_amount").isNotNull()).collect():
        amounts.setdefault(r.product_category, []).append(r.transaction_amount)
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for q, v in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

"""Sampling and splits: subsets, bounds, disjointness, repeatability."""

import math

from pyspark.sql import functions as F

from lakeloom.operators import sampling
from lakeloom.plans import samples


def _within(count, n, p):
    return abs(count - p * n) <= 5 * math.sqrt(p * (1 - p) * n) + 1


def test_bernoulli_and_sql_samples(spark):
    df = spark.range(0, 20_000).repartition(4)
    for got in (sampling.bernoulli_sample(df, 0.1, 42), sampling.sql_sample(spark, df, 10, 42)):
        rows = [r.id for r in got.collect()]
        assert len(rows) == len(set(rows)) and _within(len(rows), 20_000, 0.1)
    a = sorted(r.id for r in sampling.bernoulli_sample(df, 0.1, 42).collect())
    b = sorted(r.id for r in sampling.bernoulli_sample(df, 0.1, 42).collect())
    assert a == b


def test_stratified_sample_excludes_null_stratum(spark):
    df = spark.range(0, 40_000).withColumn("cat", F.when(F.col("id") % 4 == 0, None)
                                           .otherwise((F.col("id") % 4).cast("string")))
    frac = F.when(F.col("cat").isNotNull(), F.lit(0.05)).otherwise(F.lit(0.0))
    got = sampling.stratified_sample(df, frac, 7)
    assert got.filter(F.col("cat").isNull()).count() == 0
    for row in got.groupBy("cat").count().collect():
        assert _within(row["count"], 10_000, 0.05)


def test_split_labels_cover_input_disjointly(spark):
    df = spark.range(0, 20_000)
    labelled = sampling.split_labels(df, [0.8, 0.2], ["train", "test"], 11)
    counts = dict(tuple(r) for r in labelled.groupBy("split").count().collect())
    assert sum(counts.values()) == 20_000 and _within(counts["test"], 20_000, 0.2)
    parts = sampling.random_split(df, [0.8, 0.2], 11)
    assert parts[0].join(parts[1], "id").count() == 0


def test_sampling_jobs_on_the_feeds(spark, small):
    n = samples.train_test_split(spark, small).count()
    from lakeloom.plans import retail
    assert n == retail.silver_transactions(spark, small).count()
    sample = samples.transaction_sample(spark, small).count()
    assert _within(sample, n, 0.1)

"""MLlib jobs: quality thresholds and exact checks where they exist."""

import numpy as np
from pyspark.sql import functions as F

from lakeloom.operators import ml
from lakeloom.plans import learning, retail


def test_classifier_predicts_known_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    preds = learning.product_category_classifier(spark, folder)
    labels = {r.product_category for r in retail.silver_products(spark, folder)
              .filter(F.col("product_category").isNotNull()).collect()}
    rows = preds.collect()
    assert rows and all(r.predicted_category in labels for r in rows)


def test_held_out_accuracy_reaches_ninety_percent(spark, data_root):
    products = retail.silver_products(spark, f"{data_root}/sf0.1")
    labelled = products.filter(F.col("product_category").isNotNull())
    train, held = labelled.randomSplit([0.8, 0.2], seed=3)
    assert held.count() >= 200
    scored = ml.classify(ml.train_text_classifier(train, ["product_name", "product_description"],
                                                  "product_category"), held)
    assert ml.accuracy(scored, "product_category") >= 0.9


def test_regression_beats_half_the_baseline(spark, small):
    scored = learning.amount_regression(spark, small)
    assert scored.filter(F.col("predicted").isNull()).count() == 0
    rmse = ml.rmse(scored, "transaction_amount", "predicted")
    mean = scored.agg(F.avg("transaction_amount")).collect()[0][0]
    baseline = ml.rmse(scored.withColumn("b", F.lit(mean)), "transaction_amount", "b")
    assert rmse <= 0.5 * baseline


def test_pca_shares_match_numpy(spark):
    rows = [(i, float(i % 3), float((i * 7) % 5), float(i % 2) * 3.0) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double")
    got = ml.explained_variance(df, ["a", "b", "c"], 3)
    m = np.array([r[1:] for r in rows])
    eig = np.sort(np.linalg.eigvalsh(np.cov(m, rowvar=False)))[::-1]
    assert np.allclose(got, eig / eig.sum(), atol=1e-6)


def test_segments_and_recommendations(spark, small):
    segs = learning.customer_segments(spark, small, k=3)
    assert segs.select("customer_id").distinct().count() == segs.count()
    assert {r.segment for r in segs.collect()} <= {0, 1, 2}
    recs = learning.product_recommendations(spark, small)
    per_user = recs.groupBy("customer_id").count().agg(F.max("count")).collect()[0][0]
    assert per_user == 10


def test_segments_are_tighter_than_chance(spark, small):
    wide, cols = learning._category_spend(spark, small)
    for method in ("kmeans", "gmm"):
        rows = ml.cluster(wide, cols, 5, method).select("segment", "_features").collect()
        points, segments = np.array([r._features.toArray() for r in rows]), np.array([r.segment for r in rows])

        def spread(labels):
            return sum(((points[labels == s] - points[labels == s].mean(axis=0)) ** 2).sum() for s in np.unique(labels))

        rng = np.random.default_rng(1)
        chance = min(spread(rng.permutation(segments)) for _ in range(50))
        assert spread(segments) < 0.95 * chance, method


def test_clusters_find_separate_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(i, *(float(x) for x in rng.normal(10 * (i % 3), 1, 2))) for i in range(150)]
    for method in ("kmeans", "gmm"):
        found = ml.cluster(spark.createDataFrame(rows, "k long, a double, b double"), ["a", "b"], 3, method).collect()
        assert len({(r.k % 3, r.segment) for r in found}) == 3, method


def test_other_model_families(spark, small):
    from lakeloom.plans import learning

    for method in ("glm", "forest", "group_mean"):
        scored = learning.amount_regression(spark, small, method=method)
        assert scored.filter(F.col("predicted").isNull()).count() == 0
    labelled = retail.silver_products(spark, small).filter(F.col("product_category").isNotNull())
    preds = learning.product_category_classifier(spark, small, method="logistic")
    known = {r.product_category for r in labelled.collect()}
    assert {r.predicted_category for r in preds.collect()} <= known


def test_models_do_not_sum_spending_again(spark):
    sales = spark.createDataFrame([(1, "a", 2.0), (1, "A", 3.0), (1, "a", 1.0), (2, "A", 4.0)], "c long, k string, v double")
    wide, cols = ml.spend_matrix(sales, "c", "k", "v")
    assert sorted(sorted(r[1:]) for r in wide.collect()) == [[0.0, 4.0], [3.0, 3.0]] and len(cols) == 2
    assert "Aggregate" not in wide._jdf.queryExecution().optimizedPlan().toString()

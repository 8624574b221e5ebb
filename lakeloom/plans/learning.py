"""MLlib jobs over silver and gold, each ``(spark, folder) -> DataFrame``.

Quality figures (held-out accuracy, test and baseline errors) are logged and
written to a metrics table beside the results.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import ml
from lakeloom.plans import retail

log = logging.getLogger(__name__)


def _report(spark: SparkSession, job: str, metrics: dict[str, float | None]) -> None:
    """Log quality figures and store them in a metrics table for the run."""
    log.info("%s metrics: %s", job, metrics)
    rows = [(job, k, None if v is None else float(v)) for k, v in metrics.items()]
    house = retail.new_lakehouse(spark, "metrics")
    house.write(spark.createDataFrame(rows, "job string, metric string, value double"),
                "gold", "model_metrics")


def product_category_classifier(spark: SparkSession, folder: str, method: str = "bayes") -> DataFrame:
    """Predict categories of products that have none, from name and description.

    Seed 3 holds out a fifth of the labelled products; accuracy on them is
    reported.  The final model is trained on all labelled products.
    """
    products = retail.silver_products(spark, folder).cache()
    labelled = products.filter(F.col("product_category").isNotNull())
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=3)
    cols = ["product_name", "product_description"]
    scored = ml.classify(ml.train_text_classifier(train, cols, "product_category", method=method),
                         held_out)
    _report(spark, "product_category_classifier",
            {"held_out_accuracy": ml.accuracy(scored, "product_category"),
             "held_out_rows": float(held_out.count())})
    model = ml.train_text_classifier(labelled, cols, "product_category", method=method)
    missing = products.filter(F.col("product_category").isNull())
    return ml.classify(model, missing).select("id", F.col("predicted_label").alias("predicted_category"))


AMOUNT_FEATURES = ["product_id", "store_id"]


def amount_regression(spark: SparkSession, folder: str, method: str = "group_mean") -> DataFrame:
    """Predict sale amounts; report test and baseline errors.

    An amount is the price of the product sold, so the default model is the
    training mean per product, fitted in one grouped aggregation whatever the
    number of products.  ``method`` selects a Spark ML regressor over one-hot
    product and store keys instead (``linear``, ``glm``, ``tree``, ``forest``,
    ``gbt``); they reach the same error here at several times the cost.
    """
    rows = (retail.silver_transactions(spark, folder, ("product_id", "store_id", "customer_id",
                                                       "transaction_date", "transaction_amount"))
            .filter(F.col("transaction_amount").isNotNull())
            .select("transaction_id", "product_id", "store_id", "customer_id", "transaction_date",
                    "transaction_amount"))
    # The id decides, so a row stays on its side however often the plan runs.
    held_out = F.pmod(F.xxhash64("transaction_id", F.lit(5)), F.lit(100)) < 20
    train, test = rows.where(~held_out), rows.where(held_out)
    model = ml.train_amount_regressor(train, AMOUNT_FEATURES, "transaction_amount", method)
    scored = ml.predict_amounts(model, test, AMOUNT_FEATURES).select(
        "transaction_id", "transaction_amount", F.col("predicted").cast("double"))
    mean = train.agg(F.avg("transaction_amount")).collect()[0][0]
    baseline = scored.withColumn("baseline", F.lit(mean))
    _report(spark, "amount_regression",
            {"test_rmse": ml.rmse(scored, "transaction_amount", "predicted"),
             "baseline_rmse": ml.rmse(baseline, "transaction_amount", "baseline")})
    return scored


def _category_spend(spark: SparkSession, folder: str):
    gold = retail.gold_frame(spark, folder, ("customer_id", "product_category", "transaction_amount"))
    sales = gold.filter(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull()
                        & F.col("transaction_amount").isNotNull())
    return ml.spend_matrix(sales, "customer_id", "product_category", "transaction_amount")


def customer_segments(spark: SparkSession, folder: str, k: int = 5,
                      method: str = "kmeans") -> DataFrame:
    """Customers clustered into ``k`` segments by their spending per category."""
    wide, cols = _category_spend(spark, folder)
    return ml.cluster(wide, cols, k, method).select(
        "customer_id", F.col("segment").cast("int").alias("segment"))


def category_spend_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share of the first three principal components of category spending."""
    wide, cols = _category_spend(spark, folder)
    shares = ml.explained_variance(wide, cols, 3)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(shares)],
                                 "component int, explained_variance_ratio double")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per customer from purchase counts, by implicit ALS and an index over the products."""
    gold = retail.gold_frame(spark, folder, ("customer_id", "product_id"))
    counts = (gold.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchases")))
    model = ml.factorise(counts, "customer_id", "product_id", "purchases")
    best, recall = ml.recommend(model, "customer_id", "product_id")
    _report(spark, "product_recommendations", {"recall_of_exact_top_ten": recall})
    return best


#: The loyalty club's range is fixed, so this many products are all that a customer can know.
CLUB_PRODUCTS = 240


def new_club_products(purchases: DataFrame) -> tuple[DataFrame, float]:
    """Ten products for each club customer that they haven't bought yet, and the recall of the index.

    ``purchases`` has ``customer_id`` and ``product_id``, one row per purchase.
    A customer who bought nearly the whole range gets what is left of it.
    """
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"))
    model = ml.factorise(counts, "customer_id", "product_id", "purchases")
    return ml.recommend(model, "customer_id", "product_id", shortlist=CLUB_PRODUCTS,
                        known=counts.select("customer_id", "product_id"))


def club_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """What to offer each loyalty-club customer next: ten products they haven't bought, best first."""
    best, recall = new_club_products(spark.read.parquet(f"{folder}/club_sales.parquet"))
    _report(spark, "club_recommendations", {"recall_of_exact_top_ten": recall})
    return best

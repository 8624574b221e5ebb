"""MLlib jobs: classification, regression, clustering, recommendation, PCA.

Every model is trained and applied by Spark ML on the executors; only model
coefficients and metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, PCA, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression,
                                   LinearRegression, RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators import recommendation_index
from lakeloom.operators.generate import ranked

INT32_MAX = 2 ** 31 - 1


def classifier(method: str, features: str, label: str, prediction: str, seed: int = 1):
    """A Spark ML classifier by family name.

    ``bayes`` (multinomial naive Bayes, one pass, suits word counts),
    ``logistic``, ``tree``, ``forest`` or ``gbt`` (binary labels only).
    """
    common = {"featuresCol": features, "labelCol": label, "predictionCol": prediction}
    if method == "bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if method == "logistic":
        return LogisticRegression(maxIter=50, regParam=1e-3, family="multinomial", **common)
    if method == "tree":
        return DecisionTreeClassifier(seed=seed, maxDepth=10, **common)
    if method == "forest":
        return RandomForestClassifier(seed=seed, numTrees=50, maxDepth=10, **common)
    if method == "gbt":
        return GBTClassifier(seed=seed, maxIter=30, **common)
    raise ValueError(f"unknown classifier family {method!r}")


def regressor(method: str, features: str, label: str, prediction: str, seed: int = 1):
    """A Spark ML regressor by family name: ``linear``, ``glm``, ``tree``, ``forest``, ``gbt``."""
    common = {"featuresCol": features, "labelCol": label, "predictionCol": prediction}
    if method == "linear":
        return LinearRegression(regParam=1e-3, elasticNetParam=0.0, maxIter=100, **common)
    if method == "glm":
        return GeneralizedLinearRegression(family="gaussian", link="identity", regParam=1e-3,
                                           maxIter=50, **common)
    if method == "tree":
        return DecisionTreeRegressor(seed=seed, maxDepth=10, **common)
    if method == "forest":
        return RandomForestRegressor(seed=seed, numTrees=50, maxDepth=10, **common)
    if method == "gbt":
        return GBTRegressor(seed=seed, maxIter=30, **common)
    raise ValueError(f"unknown regressor family {method!r}")


def train_text_classifier(labelled: DataFrame, text_cols: list[str], label: str,
                          num_features: int = 1 << 16, method: str = "bayes"):
    """A classifier over hashed word counts of ``text_cols`` (naive Bayes by default).

    Labels are compared as exact text.  Returns a fitted pipeline whose
    ``predicted_label`` column holds one of the training labels.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    data = labelled.withColumn("_text", text)
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features)
    model = classifier(method, "_features", "_label", "_prediction")
    pipe = Pipeline(stages=[indexer, tokens, tf, model])
    model = pipe.fit(data)
    back = IndexToString(inputCol="_prediction", outputCol="predicted_label",
                         labels=model.stages[0].labels)
    return model, back, text


def classify(model_parts, df: DataFrame) -> DataFrame:
    """Score rows with a fitted text classifier; rows need no label.

    Runs every fitted stage after the label indexer, then maps the predicted
    index back to its label text.
    """
    model, back, text = model_parts
    scored = df.withColumn("_text", text)
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    return back.transform(scored)


def accuracy(scored: DataFrame, label: str, predicted: str = "predicted_label") -> float | None:
    """Share of rows whose predicted label equals the label (exact text); NULL if none."""
    return scored.agg(F.avg((F.col(label) == F.col(predicted)).cast("double"))).collect()[0][0]


def train_amount_regressor(train: DataFrame, categorical: list[str], label: str,
                           method: str = "linear"):
    """A regressor on one-hot encoded categorical keys (unseen keys share a bucket).

    ``method`` picks the family (see :func:`regressor`); linear by default.
    ``group_mean`` fits the per-value mean of the first key in one grouped
    aggregation instead (see :class:`GroupMeanModel`).
    """
    if method == "group_mean":
        return GroupMeanModel(train, categorical[0], label)
    idx = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical],
                        outputCols=[f"_{c}_vec" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"_{c}_vec" for c in categorical], outputCol="_features")
    lr = regressor(method, "_features", label, "predicted")
    prepared = train
    for c in categorical:
        prepared = prepared.withColumn(c, F.col(c).cast("string"))
    return Pipeline(stages=[*idx, enc, vec, lr]).fit(prepared)


class GroupMeanModel:
    """Predicts the training mean of ``label`` for each value of ``key``.

    The least-squares fit of a one-hot model on a single key, computed as one
    grouped aggregation, so it scales with the number of keys and needs no
    feature matrix.  Keys unseen in training (and NULL keys) get the overall
    training mean.
    """

    def __init__(self, train: DataFrame, key: str, label: str):
        self.key = key
        self.means = train.groupBy(key).agg(F.avg(label).alias("_key_mean"))
        self.overall = train.agg(F.avg(label)).collect()[0][0]

    def transform(self, df: DataFrame) -> DataFrame:
        scored = df.join(self.means, self.key, "left")
        return scored.withColumn("predicted", F.coalesce("_key_mean", F.lit(self.overall))
                                 .cast("double")).drop("_key_mean")


def predict_amounts(model, df: DataFrame, categorical: list[str]) -> DataFrame:
    """Score rows with a fitted amount regressor, key columns unchanged."""
    prepared = df
    for c in categorical:
        prepared = prepared.withColumn(f"_{c}_orig", F.col(c)).withColumn(c, F.col(c).cast("string"))
    out = model.transform(prepared)
    for c in categorical:
        out = out.withColumn(c, F.col(f"_{c}_orig"))
    return out


def rmse(df: DataFrame, label: str, prediction: str) -> float:
    """Root mean squared error of ``prediction`` against ``label``."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="rmse").evaluate(df)


def spend_matrix(sales: DataFrame, row_key: str, column_key: str, value: str) -> tuple[DataFrame, list[str]]:
    """One row per ``row_key``, one column per distinct ``column_key`` value, sums, 0 if none.

    The column values are found by Spark's pivot (bounded by
    ``spark.sql.pivotMaxValues``); categories are few by nature.  Columns
    are named by a hash of the exact text, since column names ignore case
    and categories must not.  The result is kept, since models pass over it
    many times: only the search for the column values and the sums read the sales.
    """
    keyed = sales.withColumn("_col", F.concat(F.lit("c_"), F.sha2(F.col(column_key), 256)))
    wide = keyed.groupBy(row_key).pivot("_col").agg(F.sum(value))
    cols = [c for c in wide.columns if c != row_key]
    wide = wide.select(row_key, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).cast("double").alias(c)
                                  for c in cols]).localCheckpoint()
    return wide, cols


def cluster(features: DataFrame, columns: list[str], k: int, method: str = "kmeans",
            seed: int = 1) -> DataFrame:
    """Assign each row a segment by k-means or a Gaussian mixture on scaled columns."""
    assembled = VectorAssembler(inputCols=columns, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    if method == "gmm":
        model = GaussianMixture(k=k, seed=seed, featuresCol="_features",
                                predictionCol="segment").fit(scaled)
    else:
        model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment").fit(scaled)
    return model.transform(scaled)


def explained_variance(features: DataFrame, columns: list[str], k: int) -> list[float]:
    """Share of total variance of the first ``k`` principal components (centred, unscaled)."""
    k = min(k, len(columns))
    if k == 0:
        return []
    assembled = VectorAssembler(inputCols=columns, outputCol="_features").transform(features)
    model = PCA(k=k, inputCol="_features", outputCol="_pcs").fit(assembled)
    return [float(v) for v in model.explainedVariance.toArray()]


@dataclass(frozen=True)
class Factors:
    """A fitted ALS model and, where ids don't fit 32 bits, the numbers (``_rank``) that stand for them."""

    model: ALSModel
    user_numbers: DataFrame | None
    item_numbers: DataFrame | None

    @property
    def users(self) -> DataFrame:
        """``id, features`` of every user."""
        return _with_own_ids(self.model.userFactors, "id", self.user_numbers)

    @property
    def items(self) -> DataFrame:
        """``id, features`` of every item."""
        return _with_own_ids(self.model.itemFactors, "id", self.item_numbers)


def _with_own_ids(rows: DataFrame, column: str, numbers: DataFrame | None) -> DataFrame:
    """``rows`` with the ids that the numbers in ``column`` stand for."""
    if numbers is None:
        return rows
    named = numbers.select(F.col("_rank").cast("int").alias(column), F.col("_id").alias("_own"))
    return rows.join(named, column).withColumn(column, F.col("_own")).drop("_own")


def _numbered(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` with ids that fit 32 bits in ``column``, and what they stand for if they had to be numbered."""
    if rows.filter(~F.col(column).between(-INT32_MAX, INT32_MAX)).isEmpty():
        return rows, None
    # Stored, so that a number means the same id whenever it is looked up.
    numbers = ranked(rows.select(F.col(column).alias("_id")), "_id").localCheckpoint()
    named = numbers.select(F.col("_id").alias(column), "_rank")
    return rows.join(named, column).withColumn(column, F.col("_rank")).drop("_rank"), numbers


def factorise(interactions: DataFrame, user: str, item: str, strength: str, rank: int = 10, seed: int = 1) -> Factors:
    """Factor vectors of users and items by implicit-feedback alternating least squares.

    ALS needs 32-bit ids; longer ones are numbered for it.  ``interactions``
    are kept meanwhile, since checking the ids and ALS itself pass over them several times.
    """
    interactions = interactions.persist()
    data, user_numbers = _numbered(interactions, user)
    data, item_numbers = _numbered(data, item)
    data = data.select(F.col(user).cast("int").alias("_u"), F.col(item).cast("int").alias("_i"),
                       F.col(strength).cast("float").alias("_r"))
    als = ALS(userCol="_u", itemCol="_i", ratingCol="_r", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=1.0, seed=seed, coldStartStrategy="drop",
              nonnegative=True)
    model = als.fit(data)
    interactions.unpersist()
    return Factors(model, user_numbers, item_numbers)


def recommend_exactly(factors: Factors, user: str, item: str, k: int = 10) -> DataFrame:
    """Top ``k`` items per user, every user compared with every item."""
    best = (factors.model.recommendForAllUsers(k)
            .select("_u", F.posexplode("recommendations").alias("pos", "rec"))
            .select("_u", (F.col("pos") + 1).alias("rank"), F.col("rec._i").alias("_i"),
                    F.col("rec.rating").cast("double").alias("score")))
    best = _with_own_ids(_with_own_ids(best, "_u", factors.user_numbers), "_i", factors.item_numbers)
    return best.select(F.col("_u").cast("bigint").alias(user), "rank", F.col("_i").cast("bigint").alias(item), "score")


def recommend(factors: Factors, user: str, item: str, k: int = 10, shortlist: int = 100,
              known: DataFrame | None = None) -> tuple[DataFrame, float]:
    """Top ``k`` items per user by an index over the items, and the share of the true ones that it finds.

    ``known`` holds (user, item) pairs to leave out.  :func:`recommend_exactly`
    compares all pairs instead.
    """
    users, items = factors.users, factors.items
    cells = recommendation_index.build_cells(users, items, max(shortlist, k))
    found = recommendation_index.recall(users, items, cells, k)
    if known is not None:
        own = known.groupBy(F.col(user).alias("id")).agg(F.collect_set(item).alias("known"))
        users = users.join(own, "id", "left")
    best = recommendation_index.best_for_users(users, cells, k)
    return best.withColumnsRenamed({"id": user, "item": item}), found

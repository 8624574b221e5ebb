"""Row sampling and random splits, each a single pass without a shuffle.

All draws use Spark's seeded per-partition generator: the same seed on the
same input layout gives the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, at most once."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sql_sample(spark: SparkSession, df: DataFrame, percent: float, seed: int) -> DataFrame:
    """The same sample written as SQL ``TABLESAMPLE ... REPEATABLE``."""
    view = f"sampled_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} TABLESAMPLE ({percent} PERCENT) REPEATABLE ({seed})")


def stratified_sample(df: DataFrame, fraction: Column, seed: int) -> DataFrame:
    """Keep each row with its stratum's probability, given as a column expression.

    The fraction is computed per row (for example 0.05 for every known
    category, 0 for NULL), so no list of strata is collected to the driver.
    """
    return df.filter(F.rand(seed) < F.coalesce(fraction, F.lit(0.0)))


def split_labels(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
                 column: str = "split") -> DataFrame:
    """Label every row with one part, drawn independently by ``weights``.

    The parts are disjoint and cover the input; one uniform draw per row is
    compared with the cumulative weights.
    """
    total = float(sum(weights))
    draw = F.rand(seed)
    label = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        label = (F.when(draw < bound, F.lit(name)) if label is None
                 else label.when(draw < bound, F.lit(name)))
    label = F.lit(names[-1]) if label is None else label.otherwise(F.lit(names[-1]))
    return df.withColumn(column, label)


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Spark's disjoint weighted split into several DataFrames."""
    return df.randomSplit(list(weights), seed)

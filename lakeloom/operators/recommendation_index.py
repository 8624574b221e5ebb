"""Find each user's best items among factor vectors without comparing all pairs.

Users whose vectors point the same way want the same items.  So the users'
directions are parted into cells, each cell keeps the items that score best at
its centre, and a user is compared with those of the nearest cell only.  Items
are scored once per cell and users once per listed item, in place of every user
against every item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users that the cells are learned from, at most; all users are then assigned to one.
SAMPLE_USERS = 200_000
MOST_CELLS = 1_024
#: Items that are scored at once in a task.
SLICE_ITEMS = 4_096


@dataclass(frozen=True)
class Cells:
    """Centres of the users' directions, and ids and vectors of each cell's best items.

    Its size is bounded by ``MOST_CELLS`` and the shortlist's length, however
    many users and items there are.
    """

    centres: np.ndarray
    ids: list[np.ndarray]
    factors: list[np.ndarray]


def _matrix(features: pd.Series) -> np.ndarray:
    return np.vstack(features.to_numpy()).astype(np.float64)


def best_items(items: DataFrame, queries: np.ndarray, k: int) -> DataFrame:
    """``query, id, score``: the ``k`` items with the largest inner product for each row of ``queries``.

    ``items`` has ``id`` and ``features``.  Equal scores go by ascending id.
    Each task passes on its own best ``k`` only.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = np.empty((len(queries), 0), np.int64)
        scores = np.empty((len(queries), 0))
        for batch in batches:
            for at in range(0, len(batch), SLICE_ITEMS):
                part = batch.iloc[at:at + SLICE_ITEMS]
                own = np.broadcast_to(part["id"].to_numpy(np.int64), (len(queries), len(part)))
                ids = np.hstack([ids, own])
                scores = np.hstack([scores, queries @ _matrix(part["features"]).T])
                order = np.lexsort((ids, -scores))[:, :k]
                ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), ids.shape[1]),
                            "id": ids.ravel(), "score": scores.ravel()})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (items.select("id", "features").mapInPandas(scored, "query int, id long, score double")
            .withColumn("place", place).where(F.col("place") <= k).drop("place"))


def _centres(users: DataFrame, seed: int) -> np.ndarray:
    """Unit vectors among which every user finds one of about the same direction."""
    vector = F.col("features").cast("array<double>")
    directed = users.where(F.exists("features", lambda x: x != 0)).select(array_to_vector(vector).alias("direction"))
    total = directed.count()
    if not total:
        return np.zeros((1, len(users.first()["features"])))
    if total > SAMPLE_USERS:
        directed = directed.sample(SAMPLE_USERS / total, seed)
    model = KMeans(k=min(MOST_CELLS, isqrt(total) + 1), seed=seed, maxIter=10, distanceMeasure="cosine",
                   featuresCol="direction").fit(directed)
    return np.array(model.clusterCenters())


def build_cells(users: DataFrame, items: DataFrame, shortlist: int = 100, seed: int = 1) -> Cells:
    """Index ``items`` for ``users``; both have ``id`` and ``features``, neither may be empty."""
    centres = _centres(users, seed)
    listed = (best_items(items, centres, shortlist).join(items.select("id", "features"), "id")
              .select("query", "id", "features").toPandas().sort_values(["query", "id"]))
    cells = [part for _, part in listed.groupby("query")]
    return Cells(centres, [c["id"].to_numpy(np.int64) for c in cells], [_matrix(c["features"]) for c in cells])


def best_for_users(users: DataFrame, cells: Cells, k: int) -> DataFrame:
    """``id, rank, item, score``: up to ``k`` items of each user's cell, best first, equal scores by ascending id.

    A column ``known`` (array of item ids, may be null) names items to leave out
    for that user; with more of them than the shortlist exceeds ``k`` by, fewer
    than ``k`` may be left.  A user whose vector is all zero scores 0 everywhere.
    """
    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vectors = _matrix(batch["features"])
            nearest = (vectors @ cells.centres.T).argmax(axis=1)
            for cell in np.unique(nearest):
                rows = np.flatnonzero(nearest == cell)
                scores = vectors[rows] @ cells.factors[cell].T
                for at, known in enumerate(batch["known"].iloc[rows]):
                    if known is not None:
                        scores[at, np.isin(cells.ids[cell], known)] = -np.inf
                # Ids ascend within a cell, so a stable sort settles equal scores.
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({
                    "id": np.repeat(batch["id"].to_numpy(np.int64)[rows], order.shape[1]),
                    "rank": np.tile(np.arange(1, order.shape[1] + 1), len(rows)),
                    "item": cells.ids[cell][order].ravel(),
                    "score": np.take_along_axis(scores, order, 1).ravel()})
                yield found[found["score"] > -np.inf]

    if "known" not in users.columns:
        users = users.withColumn("known", F.lit(None).cast("array<long>"))
    return users.select("id", "features", "known").mapInPandas(ranked, "id long, rank int, item long, score double")


def recall(users: DataFrame, items: DataFrame, cells: Cells, k: int, sample: int = 500) -> float:
    """Share of the true best ``k`` items that the index finds, over ``sample`` users spread by a hash of their id."""
    some = users.select("id", "features").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    true = best_items(items, _matrix(some["features"]), k).toPandas()
    wanted = set(zip(some["id"].to_numpy()[true["query"]], true["id"]))
    asked = users.sparkSession.createDataFrame(some, users.select("id", "features").schema)
    found = best_for_users(asked, cells, k).toPandas()
    return len(wanted & set(zip(found["id"], found["item"]))) / len(wanted)

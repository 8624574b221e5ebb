"""Score text quality by how well dictionaries of good and of bad text compress it.

Two Zstandard dictionaries are trained, one on texts labelled good, one on texts
labelled bad.  A text that packs smaller with one of them resembles it.  The
normalised difference of the two sizes, with both sizes per byte, goes through
a logistic curve fitted on the labels, so the score is a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.frames import keyed_texts

#: Labelled texts of each class that a model is fitted on, and characters used of each: longer
#: texts give so many blocks of equal size, spread from start to end.
SAMPLE = 2000
SAMPLE_CHARACTERS = 50_000
SAMPLE_BLOCKS = 25
DICTIONARY_BYTES = 112_640
LEVEL = 3
BLOCK = 2048


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[at:at + size] for at in range(0, len(text), size)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; the texts themselves where they are too few to train on."""
    samples = [block for text in texts for block in _blocks(text, BLOCK // 2)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve from compressed sizes to a probability."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def sizes(self) -> "Sizes":
        return Sizes(self.good, self.bad)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _curve(_terms(features, self.centre, self.spread) @ self.weights)


class Sizes:
    """Compressed sizes of texts, in blocks so that long texts can't learn from themselves."""

    def __init__(self, *dictionaries: bytes):
        self.pack = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                              write_content_size=False, write_dict_id=False).compress
                     for d in dictionaries]

    def features(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for row, text in enumerate(texts):
            blocks = _blocks((text or "").encode(), BLOCK)
            if blocks:
                good, bad = (sum(len(pack(block)) for block in blocks) for pack in self.pack)
                length = sum(map(len, blocks))
                out[row] = (bad - good) / max(good, bad), np.log(good / length), np.log(bad / length)
        return out


def _terms(features: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    scaled = np.clip((features - centre) / spread, -6, 6)
    return np.column_stack([np.ones(len(scaled)), scaled, scaled ** 2])


def _curve(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit(good: list[str], bad: list[str]) -> QualityModel:
    """Train on labelled texts; with one class only, every score leans to that class."""
    raw = [[t.encode() for t in texts if t] for texts in (good, bad)]
    # The curve is fitted on the half that the dictionaries have not seen.
    model_good, model_bad = (_dictionary(texts[::2]) or b" " for texts in raw)
    held = [t.decode(errors="ignore") for texts in raw for t in texts[1::2]]
    label = np.repeat([1.0, 0.0], [len(texts[1::2]) for texts in raw])
    features = Sizes(model_good, model_bad).features(held)
    centre = features.mean(0) if len(held) else np.zeros(3)
    spread = features.std(0) + 1e-6 if len(held) else np.ones(3)
    terms = _terms(features, centre, spread)
    weights = np.zeros(7)
    ridge = np.diag([0.01] + [0.5] * 6)
    for _ in range(50):  # damped Newton steps on the penalised likelihood
        chance = _curve(terms @ weights)
        slope = terms.T @ (label - chance) - ridge @ weights
        step = np.linalg.solve(terms.T @ (terms * (chance * (1 - chance))[:, None]) + ridge, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
    return QualityModel(model_good, model_bad, centre, spread, weights)


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from learning: crc32 of its id as text leaves 1 by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _spread(text: str):
    """A long text's share of the sample: blocks at even distances from its start to its end."""
    block = SAMPLE_CHARACTERS // SAMPLE_BLOCKS
    starts = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_BLOCKS - 1)),
                         lambda n: F.floor(n * (F.length(text) - block) / (SAMPLE_BLOCKS - 1)).cast("int") + 1)
    blocks = F.transform(starts, lambda start: F.substring(text, start, F.lit(block)))
    return F.when(F.length(text) <= SAMPLE_CHARACTERS, F.col(text)).otherwise(F.array_join(blocks, ""))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``sample`` random labelled texts of each class at most, none of them held out."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where(~held_out())
    texts = keyed_texts(docs).select("doc_id", "text")
    found = []
    for quality in (1, 0):
        chosen = (known.where(F.col("quality") == quality).distinct()
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        rows = (texts.join(F.broadcast(chosen), "doc_id")  # bounded by the sample
                .select("doc_id", _spread("text").alias("text"))
                .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample).collect())
        found.append([row.text for row in rows])
    return fit(*found)


def score(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with a new column: 0 to 1, higher for good text.  It replaces one of the same name.

    Null and empty texts get the score of a text that neither dictionary favours.
    """
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = model.sizes()
        for batch in batches:
            scores = model.scores(sizes.features(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(add, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, unchanged."""
    column = max(docs.columns, key=len) + "_score"  # a name that no column has
    return score(docs, model, column).where(F.col(column) >= least).drop(column)


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Every document's chance of being labelled good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= 0.5).cast("int").alias("predicted")))

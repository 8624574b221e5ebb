"""Rank documents for a fixed list of items by the items' words, exactly.

A document is reduced to a bag: how often each word of the items stands in it,
and its length as the score sees it.  Documents with equal bags have equal
scores, so each distinct bag is scored once for all of them.  A class of equal
documents can put no more than its ``top`` smallest ids into any result; these
are kept, and every other member only counts in the word statistics.

All sums are whole numbers, so scores don't depend on how rows are split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import scratch_dir

TOP = 10
#: Items searched in one pass over the documents hold at most this many bytes of text (one item always fits).
BLOCK_BYTES = 4 << 20
_CELLS = 1 << 21
_TERM = np.dtype([("term", "<u4"), ("times", "<u4")])
# Bytes of a term: ASCII letters in lower case, digits and everything beyond ASCII; the rest parts terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_LETTERS).split()


@dataclass
class Items:
    """A block of items by their distinct terms."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    first: np.ndarray  # of each term, in ``member``
    member: np.ndarray  # places in ``ids``

    @classmethod
    def of(cls, texts: Iterable[tuple[int, bytes]]) -> "Items":
        own: dict[int, set[bytes]] = {}
        for name, text in texts:
            own.setdefault(name, set()).update(terms(text))
        vocabulary = {term: place for place, term in enumerate(sorted(set().union(*own.values())))}
        pairs = sorted((vocabulary[term], item) for item, held in enumerate(own.values()) for term in held)
        places = np.array(pairs, np.int64).reshape(-1, 2)
        return cls(list(own), vocabulary, np.searchsorted(places[:, 0], np.arange(len(vocabulary) + 1)), places[:, 1])


def _blocks(items: DataFrame, limit: int) -> Iterator[Items]:
    """All items in blocks of bounded size; rows that share an id are one item."""
    held, size = [], 0
    texts = items.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary"))
    for name, text in texts.orderBy("item_id").toLocalIterator():
        if held and held[-1][0] != name and size + len(text) > limit:
            yield Items.of(held)
            held, size = [], 0
        held.append((name, bytes(text)))
        size += len(text)
    if held:
        yield Items.of(held)


def _bags(vocabulary: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, bags = [], []
        for text in batch.column("text"):
            words = terms(text.as_py())
            known = sorted(Counter(filter(None.__ne__, map(vocabulary.get, words))).items())
            lengths.append(len(words))
            bags.append(np.array(known, _TERM).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()),
                                          pa.array(bags, pa.binary())], names=["doc_id", "length", "bag"])


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of this task's bags each term stands."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), _TERM)["term"], minlength=len(total))
        found[:len(total)] += total
        total = found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])


def _scores(items: Items, weight: np.ndarray, counts: np.ndarray, row: np.ndarray, penalty: np.ndarray,
            rows: int) -> np.ndarray:
    """Scores of ``rows`` bags (lines) for all items (columns).  ``row`` tells the bag of each count."""
    times = counts["times"].astype(np.int64)
    share = weight[counts["term"]] * (1_000_000_000 * times // (1000 * times + 8 * penalty[row]))
    many = np.diff(items.first)[counts["term"]]
    ends = np.cumsum(many)
    places = np.arange(many.sum()) + np.repeat(items.first[counts["term"]] - ends + many, many)
    cells = np.repeat(row * len(items.ids), many) + items.member[places]
    scores = np.zeros(rows * len(items.ids), np.int64)
    if share.sum(dtype=float) < 2 ** 52:  # whole numbers that doubles hold exactly
        scores += np.bincount(cells, np.repeat(share, many), len(scores)).astype(np.int64)
    else:
        np.add.at(scores, cells, np.repeat(share, many))
    return scores.reshape(rows, len(items.ids))


def _best(items: Items, weight: np.ndarray, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``top`` documents of each item among this task's classes."""
    best: list[list[tuple[int, int]]] = [[] for _ in items.ids]  # (-score, doc_id), ascending
    least = np.ones(len(items.ids), np.int64)
    step = max(1, _CELLS // len(items.ids))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            bags, members = part.column("bag").to_pylist(), part.column("members")
            row = np.repeat(np.arange(len(bags)), [len(b) // _TERM.itemsize for b in bags])
            scores = _scores(items, weight, np.frombuffer(b"".join(bags), _TERM), row,
                             part.column("penalty").to_numpy(), len(bags))
            if len(bags) > top:  # ties with the last one stay in
                least = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
            for item, place in np.argwhere((scores >= least).T).tolist():
                best[item] += [(-int(scores[place, item]), doc) for doc in members[place].as_py()]
            for item, found in enumerate(best):
                if len(found) > top:
                    best[item] = found = sorted(found)[:top]
                    least[item] = max(least[item], -found[-1][0])
    rows = [(items.ids[item], doc, -score) for item, found in enumerate(best) for score, doc in sorted(found)[:top]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 3)], names=["item_id", "doc_id", "score"])


def _rank_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    spark = docs.sparkSession
    stored = scratch_dir(spark, "bags")
    (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
     .mapInArrow(lambda b, v=items.vocabulary: _bags(v, b), "doc_id long, length long, bag binary")
     .where("length > 0").write.parquet(stored))
    bags = spark.read.parquet(stored)
    filled, words = bags.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    weight = np.full(len(items.vocabulary), math.floor(1000 * math.log(2 * filled + 2)), np.int64)
    for term, held in (bags.select("bag").mapInArrow(_holding, "term long, documents long")
                       .groupBy("term").agg(F.sum("documents")).collect()):
        weight[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * held + 1)))

    # A class is what hashes alike and is alike; its smallest ids are found before rows are moved.
    penalty = F.expr(f"10 + (90 * length * {filled}L) div {words}L")
    classes = (bags.where(F.length("bag") > 0).withColumn("penalty", penalty)
               .withColumn("hash", F.xxhash64("penalty", "bag")))
    alike = ["hash", "penalty", "bag"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    classes = (classes.withColumn("place", place).where(F.col("place") <= top)
               .groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members")))
    return classes.select("penalty", "bag", "members").mapInArrow(
        lambda b: _best(items, weight, top, b), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents that score highest for each item, if above 0.

    Equal scores rank by the smaller id.  Null texts have no terms; rows
    without an id are left out; documents that repeat an id count each for
    itself, items that do are one item with the terms of all.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in _blocks(items, block):
        if part.vocabulary:
            found = found.unionByName(_rank_block(docs, part, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

"""Find test items inside documents, however long the document.

An item is in a document if the document holds 75 % of its five-word shingles,
or all its words in a row if it has fewer than five.  Every shingle of a
document is looked up among those of short items, which have too few for MinHash.
Longer items are grouped by size, and documents are cut into overlapping windows
of up to twice a group's size, so that an item fills a fair part of some window.
One of 64 MinHash values in common makes a candidate; its shingles are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import grams
from lakeloom.llm.frames import by_size
from lakeloom.llm.gram_join import PERCENT, SHINGLE_WORDS, shingle_sets

HASHES = 64
#: Items of up to so many shingles are looked up; larger ones are found by MinHash.
SMALLEST = 16
#: Items held in memory at once; further ones are searched in further passes.
BLOCK_ITEMS = 20_000
_ODD = np.random.default_rng(11).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64) | np.uint64(1)


def _hashed(shingles: np.ndarray, which: int) -> np.ndarray:
    return (shingles ^ _ODD[0, which]) * _ODD[1, which]


def _ordered_shingles(words: grams.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in reading order and each text's first."""
    hashes, whole = grams.run_hashes(words.hashes, words.first, size)
    at = np.flatnonzero(whole)
    rows = np.searchsorted(words.first, at, "right") - 1
    return hashes[at], np.searchsorted(rows, np.arange(len(words.first)))


class Lookup:
    """Which of the given shingle sets share how many shingles with each text."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        values = np.concatenate([sets[m] for m in members])
        owner = np.repeat(members, [len(sets[m]) for m in members])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.maybe = np.zeros(1 << 20, bool)  # by the last bits; spares most searches
        self.maybe[self._bits(values)] = True

    @staticmethod
    def _bits(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << 20) - 1)).astype(np.int64)

    def shared(self, shingles: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, set, shared shingles), each distinct shingle counted once."""
        at = np.flatnonzero(self.maybe[self._bits(shingles)])
        low = np.searchsorted(self.values, shingles[at], "left")
        many = np.searchsorted(self.values, shingles[at], "right") - low
        row = np.repeat(np.searchsorted(first, at, "right") - 1, many)
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        row, entry = np.divmod(np.unique(row * len(self.values) + entry), len(self.values))
        pairs, count = np.unique(np.stack([row, self.owner[entry]]), axis=1, return_counts=True)
        yield from zip(*pairs.tolist(), count.tolist())


@dataclass
class Items:
    """Shingle sets of one block of test items, and what finds them in texts.

    ``short`` looks items up by shingles of so many words.
    """

    names: list
    sets: list[np.ndarray]
    short: dict[int, Lookup]
    signatures: dict[int, list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, names: list, texts: list[str | None], size: int = SHINGLE_WORDS) -> "Items":
        column = pa.array(texts, pa.string())
        hashes, first = shingle_sets(column, size)
        sets = [hashes[a:b] for a, b in zip(first, first[1:])]
        words = np.minimum(np.diff(grams.Words(column).first), size)
        level = np.array([-1 if not len(s) else max(0, int(np.ceil(np.log2(len(s) / SMALLEST)))) for s in sets], int)
        short = {own: Lookup(sets, np.flatnonzero((level == 0) & (words == own)))
                 for own in sorted(set(words[level == 0].tolist()))}
        signatures = {}
        for own in sorted(set(level[level > 0].tolist())):
            members = np.flatnonzero(level == own)
            signatures[own] = []
            for which in range(HASHES):
                least = np.array([_hashed(sets[m], which).min() for m in members], np.uint64)
                order = np.argsort(least, kind="stable")
                signatures[own].append((least[order], members[order]))
        return cls(names, sets, short, signatures)

    def found_in(self, texts: pa.Array, size: int, percent: int) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) for every item that a text contains."""
        words = grams.Words(texts, lower=True)
        shingles, first = _ordered_shingles(words, size)
        sets, set_first = None, None
        candidates: set[tuple[int, int]] = set()
        count = np.diff(first)
        rows = np.flatnonzero(count)
        if len(rows) and self.signatures:
            chunks = -(-count[rows] // SMALLEST)
            owner = np.repeat(rows, chunks)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
            starts = first[owner] + place * SMALLEST
            for which in range(HASHES):
                least = np.minimum.reduceat(_hashed(shingles, which), starts)
                own, level = owner, 0
                while True:
                    if level in self.signatures:
                        window = least.copy()
                        joined = own[1:] == own[:-1]
                        window[:-1][joined] = np.minimum(least[:-1], least[1:])[joined]
                        values, members = self.signatures[level][which]
                        low = np.searchsorted(values, window, "left")
                        for hit in np.flatnonzero(values[np.minimum(low, len(values) - 1)] == window).tolist():
                            high = np.searchsorted(values, window[hit], "right")
                            candidates.update((int(own[hit]), int(m)) for m in members[low[hit]:high])
                    if level >= max(self.signatures):
                        break
                    new = np.concatenate([[True], own[1:] != own[:-1]])
                    index = np.arange(len(own)) - np.repeat(np.flatnonzero(new), np.diff(np.append(np.flatnonzero(new), len(own))))
                    pairs = np.flatnonzero(index % 2 == 0)
                    least, own = np.minimum.reduceat(least, pairs), own[pairs]
                    level += 1
        found = []
        for own, lookup in self.short.items():
            runs, begins = (shingles, first) if own == size else _ordered_shingles(words, own)
            if own < size:  # as shingle_sets spells a text of so few words
                runs = grams.mix(runs + np.uint64(own))
            found.extend(hit for hit in lookup.shared(runs, begins)
                         if 100 * hit[2] >= percent * len(self.sets[hit[1]]))
        for row, item in sorted(candidates):
            if sets is None:
                sets, set_first = shingle_sets(texts, size)
            shared = int(np.isin(self.sets[item], sets[set_first[row]:set_first[row + 1]]).sum())
            if 100 * shared >= percent * len(self.sets[item]):
                found.append((row, item, shared))
        return found


def _blocks(items: DataFrame, block: int) -> Iterator[Items]:
    known = items.select("item_id", "text").where("text is not null")
    many = -(-known.count() // block)
    for number in range(many):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(many)) == number).collect()
        yield Items.of([r.item_id for r in rows], [r.text for r in rows])


def find_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT, block: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id, item_id, n_shared, n_item``: the test items that each document contains.

    Items are the stated queries: they come in blocks of bounded size, and each
    block is searched in all documents.  Items and texts that are null or have
    no words match nothing; an item of fewer than five words is found wherever
    these words follow each other.
    """
    def search(of: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches):
                found = of.found_in(batch.column("text"), SHINGLE_WORDS, percent)
                names = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([of.names[f[1]] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.int32()),
                     pa.array([len(of.sets[f[1]]) for f in found], pa.int32())],
                    names=["doc_id", "item_id", "n_shared", "n_item"])
        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, n_shared int, n_item int"
    found = docs.sparkSession.createDataFrame([], schema)
    for of in _blocks(items, block):
        found = found.unionByName(texts.mapInArrow(search(of), schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT, block: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that contain none of the test items, with all their columns."""
    def keep(of: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[f[0] for f in of.found_in(batch.column("text"), SHINGLE_WORDS, percent)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for of in _blocks(items, block):
        docs = docs.mapInArrow(keep(of), docs.schema)
    return docs


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in the documents."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

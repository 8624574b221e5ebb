"""Pack documents into training sequences of fixed length.

Pieces start in the fullest sequence that still holds them, longest first.
A local search then empties the least full sequences: it moves their pieces
into gaps elsewhere, or exchanges one or two of them for a smaller piece, as
long as that makes full sequences fuller.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import by_size, durable, keyed_texts
from lakeloom.llm.tokens import encoder, word_tokenizer

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Full sequences that the pieces of one group fill.
GROUP_SEQUENCES = 1_000
MOST_TASKS = 20_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece, longest first into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    rooms: list[tuple[int, int]] = []  # (room left, bin), ascending
    used = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, own = rooms.pop(at)
        else:
            room, own = capacity, used
            used += 1
        bins[piece] = own
        if room > length:
            insort(rooms, (room - length, own))
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange pieces between bins, raising the sum of squared fills, to empty bins.

    Every exchange takes tokens from the emptier of two bins, so the sum rises
    each time and the search ends.  It stops early once no packing could use
    fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    least = max(-(-int(lengths.sum()) // capacity), int((lengths * 2 > capacity).sum()))
    stuck = np.zeros(len(fill), bool)
    while (fill > 0).sum() > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(open_bins):
            break
        source = int(open_bins[np.argmin(fill[open_bins])])
        own = np.flatnonzero(bins == source)
        fuller = (fill >= fill[source]) & (fill < capacity)
        fuller[source] = False
        # What matters of a piece is its length: for each length the most room beside one of its pieces.
        room = np.full(capacity + 1, -1)
        others = np.flatnonzero(fuller[bins])
        np.maximum.at(room, lengths[others], capacity - fill[bins[others]])
        if fuller.any():
            room[0] = (capacity - fill[fuller]).max()  # nothing is taken in return
        given = _gifts(lengths, own)
        sizes, taken = np.array(list(given)), np.flatnonzero(room >= 0)
        gains = sizes[:, None] - taken
        gains[gains > room[taken]] = 0
        gains[:, taken == 0] *= np.array([len(g) == 1 for g in given.values()])[:, None]
        if not gains.size or gains.max() <= 0:
            stuck[source] = True
            continue
        give, take = np.unravel_index(gains.argmax(), gains.shape)
        gain, length = int(gains[give, take]), int(taken[take])
        if length:
            fits = others[(lengths[others] == length) & (capacity - fill[bins[others]] >= gain)]
            piece = int(fits[np.argmax(fill[bins[fits]])])
            target = int(bins[piece])
            bins[piece] = source
        else:
            fits = np.flatnonzero(fuller & (capacity - fill >= gain))
            target = int(fits[np.argmax(fill[fits])])
        bins[list(given[int(sizes[give])])] = target
        fill[target] += gain
        fill[source] -= gain
        stuck[[source, target]] = False
    return bins


def _gifts(lengths: np.ndarray, own: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One or two pieces of a bin for each total length that these can have."""
    alike: dict[int, list[int]] = {}
    for piece in own.tolist():
        alike.setdefault(int(lengths[piece]), []).append(piece)
    pairs = {a + b: (alike[a][0], alike[b][-1]) for a, b in combinations_with_replacement(alike, 2)
             if a != b or len(alike[a]) > 1}
    return pairs | {length: (pieces[0],) for length, pieces in alike.items()}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Place every document's ids, closed by ``end``, in sequences of ``capacity`` ids at most.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Only longer documents are cut, into full pieces and a rest; a
    null text is empty and has the closing id alone.  Pieces are packed in
    groups of random members that fill about a thousand sequences: one of them
    may stay underfull.  Neither the number of tasks nor their order matters.
    """
    close = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in by_size(batches):
            rows = []
            for key, name, text in zip(*(batch.column(n).to_pylist() for n in ("key", "doc_id", "text"))):
                ids = encode(text) + close
                rows.extend((key, name, number, at // 4, min(len(ids) - at, capacity * 4) // 4,
                             zlib.crc32(ids[at:at + capacity * 4]))
                            for number, at in enumerate(range(0, len(ids), capacity * 4)))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["key", "doc_id", "piece", "start", "length", "ids_crc32"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        # A repeated task meets the rows in another order; the result must not change.
        rows = pa.Table.from_batches(batches).sort_by([("group", "ascending"), ("key", "ascending"), ("piece", "ascending")])
        groups = rows["group"].to_numpy()
        for begin, end_ in zip(starts := np.flatnonzero(np.diff(groups, prepend=-1)), [*starts[1:], len(groups)]):
            table = rows.slice(begin, end_ - begin)
            lengths = table["length"].to_numpy()
            bins = improve(lengths, best_fit(lengths, capacity), capacity)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            new = np.flatnonzero(np.diff(bins[order], prepend=-1))
            offset = before - np.repeat(before[new], np.diff(np.append(new, len(order))))
            table = table.take(order).drop_columns(["key", "group"])
            table = table.append_column("sequence_id", pa.array(bins[order] + (int(groups[begin]) << 32)))
            yield from table.append_column("offset", pa.array(offset)).combine_chunks().to_batches(max_chunksize=100_000)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    cut = durable(keyed_texts(docs).mapInArrow(pieces, f"key long, {columns}"))
    total = cut.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / capacity / GROUP_SEQUENCES))
    group = F.pmod(F.xxhash64("key", "piece"), F.lit(groups)).alias("group")
    return (cut.select(group, "*").repartition(min(groups, MOST_TASKS), "group")
            .mapInArrow(place, f"{columns}, sequence_id long, offset long"))


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Where each document stands in training sequences of 2048 ids."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer())

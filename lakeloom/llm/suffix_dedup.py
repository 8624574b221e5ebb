"""Remove long byte strings that occur more than once, by sorting suffixes.

The suffixes of repeated passages are put in order in two stages: only those
smaller than the suffix that follows them are sorted directly; every other one
takes its place from its successor in one scan over the buckets of first bytes.
Neighbours in that order that share ``window`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import keyed_texts
from lakeloom.llm.repeats import Windows, covered, repeated_windows

WINDOW_BYTES = 400
ANCHOR_BYTES = 32


def ordered_suffixes(text: bytes, ranges: list[tuple[int, int]], depth: int) -> list[int]:
    """Positions in ``ranges`` (and a few that follow) by their suffix of ``text``.

    Suffixes that agree in their first ``depth`` bytes stand together.
    """
    values = np.frombuffer(text, np.uint8)
    size = len(values)
    changes = np.flatnonzero(values[1:] != values[:-1])
    rises = np.append(values[changes + 1] > values[changes], False)
    smaller = rises[np.searchsorted(changes, np.arange(size))]  # than its successor
    wanted = np.zeros(size + 1, np.int32)
    direct = np.append(np.flatnonzero(smaller), size - 1)
    for begin, end in ranges:
        # A suffix is placed by its successor, so go on up to one sorted directly.
        last = direct[min(np.searchsorted(direct, end), len(direct) - 1)]
        wanted[begin] += 1
        wanted[last + 1] -= 1
    wanted = np.cumsum(wanted[:-1]) > 0

    sorted_part = np.flatnonzero(wanted & smaller).tolist()
    sorted_part.sort(key=lambda i: text[i:i + depth])
    sizes = np.bincount(values[wanted], minlength=256)
    ends = np.cumsum(sizes)
    heads = (ends - sizes).tolist()
    order = [-1] * int(ends[-1])
    counts = np.bincount(values[wanted & smaller], minlength=256).tolist()
    at = 0
    for byte, end in enumerate(ends.tolist()):  # they close their bucket
        order[end - counts[byte]:end] = sorted_part[at:at + counts[byte]]
        at += counts[byte]
    induced = (wanted & ~smaller).tobytes()
    if induced[size - 1]:
        order[heads[text[size - 1]]] = size - 1
        heads[text[size - 1]] += 1
    for place in order:  # the scan also meets the entries that it adds ahead
        if place > 0 and induced[place - 1]:
            byte = text[place - 1]
            order[heads[byte]] = place - 1
            heads[byte] += 1
    return order


def repeated_starts(texts: list[bytes], ranks: list[int], window: int, width: int) -> list[list[int]]:
    """For each text, the starts of ``window``-byte strings that also start elsewhere in ``texts``."""
    joined = b"".join(texts)
    ranges, base = [], 0
    for text in texts:
        ranges.append((base, base + len(text) - window + 1))
        base += len(text)
    inside = bytearray(len(joined))
    for begin, end in ranges:
        inside[begin:end] = b"\x01" * (end - begin)
    order = [i for i in ordered_suffixes(joined, ranges, window) if i >= 0 and inside[i]]
    repeated = bytearray(len(joined))
    before, content = -1, b""
    for place in order:
        own = joined[place:place + window]
        if own == content:
            repeated[before] = repeated[place] = 1
        before, content = place, own
    return [[i for i, hit in enumerate(repeated[a:b]) if hit] for a, b in ranges]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES,
                          group_passages: int = 200) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string occurring more than once.

    Returns ``doc_id, n_bytes, n_removed, spans, kept``: ``spans`` are the
    removed byte ranges and ``kept`` the bytes left.  Texts are read as UTF-8;
    a null text is empty.  All occurrences go, the first one too, and strings
    are judged on the input.  Rows that repeat an id are documents of their own.
    """
    spec = Windows("bytes", window, min(ANCHOR_BYTES, window), later_only=False,
                   group_passages=group_passages)
    marks = repeated_windows(docs, spec, repeated_starts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marked in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "marks"))):
                raw = text.encode()
                spans = covered(marked, window)
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[0::2], edges[1::2]))
                rows.append((doc_id, len(raw), len(raw) - len(kept),
                             [{"start": a, "end": b} for a, b in spans], kept))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.binary())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return (keyed_texts(docs).join(marks, "key", "left").select("doc_id", "text", "marks")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, "
                             "spans array<struct<start: long, end: long>>, kept binary"))


def repeated_bytes_removed(spark, sf_dir: str) -> DataFrame:
    """What is left of each document once repeated 400-byte strings are cut."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))

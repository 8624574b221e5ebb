"""Remove word passages that an earlier document already holds.

Passages that may repeat are grouped by an anchor, their smallest run of eight
words.  In each group the ``window``-word starts of all suffixes are sorted, and
equal neighbours are repeats; large groups are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import by_size, keyed_texts
from lakeloom.llm.grams import Words
from lakeloom.llm.repeats import Windows, covered, repeated_windows

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def deep_nodes(texts: list[bytes], depth: int, width: int) -> Iterator[list[tuple[int, int]]]:
    """Leaves (text, unit) below each internal node at least ``depth`` bytes deep.

    The sorted suffixes are the leaves of the subtree from left to right; two
    neighbours meet at the node as deep as their common prefix.
    """
    leaves = [(text[at:at + depth], which, at // width)
              for which, text in enumerate(texts) for at in range(0, len(text) - depth + 1, width)]
    leaves.sort()
    node: list[tuple[int, int]] = []
    label = None
    for content, which, at in leaves:
        if content != label:
            if len(node) > 1:
                yield node
            node, label = [], content
        node.append((which, at))
    if len(node) > 1:
        yield node


def starts_seen_earlier(texts: list[bytes], ranks: list[int], window: int, width: int) -> list[list[int]]:
    """For each text, its windows that also start in a text of smaller rank."""
    out: list[list[int]] = [[] for _ in texts]
    for leaves in deep_nodes(texts, window, width):
        first = min(ranks[which] for which, _ in leaves)
        for which, at in leaves:
            if ranks[which] > first:
                out[which].append(at)
    return [sorted(starts) for starts in out]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS,
                             group_passages: int = 200) -> DataFrame:
    """Cut every word of a ``window``-word passage that starts in a document of smaller id.

    Returns ``doc_id, n_words, n_removed, spans, kept``: ``spans`` are removed
    word ranges and ``kept`` the words left, joined by single spaces.  Words are
    runs of anything but ASCII white space.  A null text has no words; a null id
    counts as larger than all others; rows with equal ids spare each other.
    """
    spec = Windows("words", window, min(ANCHOR_WORDS, window), later_only=True,
                   group_passages=group_passages)
    marks = repeated_windows(docs, spec, starts_seen_earlier)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            words = Words(batch.column("text"))
            raw, rows = words.raw.tobytes(), []
            for row, (doc_id, marked) in enumerate(zip(batch.column("doc_id").to_pylist(),
                                                       batch.column("marks").to_pylist())):
                total = int(words.first[row + 1] - words.first[row])
                own = raw[words.text_starts[row]:words.text_starts[row + 1]].split()
                spans = covered(marked, window)
                edges = [0, *(x for span in spans for x in span), total]
                kept = [w for a, b in zip(edges[0::2], edges[1::2]) for w in own[a:b]]
                rows.append((doc_id, total, total - len(kept),
                             [{"start": a, "end": b} for a, b in spans], b" ".join(kept).decode()))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.string())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_words", "n_removed", "spans", "kept"])

    return (keyed_texts(docs).join(marks, "key", "left").select("doc_id", "text", "marks")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, "
                             "spans array<struct<start: long, end: long>>, kept string"))


def repeated_passages_removed(spark, sf_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

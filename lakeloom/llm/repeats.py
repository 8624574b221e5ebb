"""Find windows of text that occur more than once, in documents of any volume.

A window is ``window`` consecutive units (bytes or words) of one document.
Three steps keep the work near the size of the repeated text:

1. Every window picks its smallest ``gram`` (a short run of units) as anchor.
   Equal windows pick equal anchors, so they meet under the anchor's hash.
   Neighbouring windows with one anchor travel as one *passage*: hashes and
   positions only, no text.
2. Passages with equal content are repeats as a whole.  Only where an anchor
   has several different passages is text fetched, once per content.
3. The suffixes of those passages are compared group by group, by the method
   that the caller passes in.  A group with many different passages would not
   fit in one task, for example where a passage stands in a third of all
   documents, each time between other text.  Its windows are compared by hash
   instead: each task settles the copies that it holds itself and passes on only
   what may still match elsewhere, so no task meets the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import grams
from lakeloom.llm.frames import by_size, durable, keyed_texts, partitions

#: Windows of large groups that are compared at once, about.
SLICE_WINDOWS = 250_000
_FLUSH = 1_000_000
_NO_ID = np.iinfo(np.int64).max
#: States of a passage: to be compared with others, a repeat, or one of a large group.
_OPEN, _REPEAT, _LARGE = range(3)
_TYPES = {"anchor": "u8", "content": "u8", "key": "i8", "rank": "i8", "start": "i4", "count": "i4"}
_WINDOW_TYPES = {"content": "u8", "key": "i8", "rank": "i8", "start": "i4"}

#: (texts of a group, rank of each, window in bytes, bytes a unit) -> repeated starts of each
Resolve = Callable[[list[bytes], list[int], int, int], list[list[int]]]


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    ``later_only``: spare the windows of the smallest id that holds them;
    otherwise every occurrence counts, several in one document included.
    ``group_passages``: groups with more different passages than this are
    compared window by window.
    """

    unit: str
    window: int
    gram: int
    later_only: bool
    group_passages: int = 200

    @property
    def width(self) -> int:
        return 8 if self.unit == "words" else 1

    @property
    def reach(self) -> int:
        return self.window - self.gram + 1

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash values of all units, each text's first unit, and the units as bytes."""
        if self.unit == "words":
            words = grams.Words(texts)
            return words.hashes, words.first, words.hashes.byteswap().view(np.uint8)
        raw, starts = grams.text_bytes(texts)
        return raw.astype(np.uint64) + np.uint64(1), starts, raw


def _passages(spec: Windows, texts: pa.Array, keys: np.ndarray, ranks: np.ndarray) -> dict[str, np.ndarray]:
    units, first, _ = spec.units(texts)
    gram, _ = grams.run_hashes(units, first, spec.gram)
    whole, valid = grams.run_hashes(units, first, spec.window)
    if not valid.any():
        return {name: np.empty(0, kind) for name, kind in _TYPES.items()}
    anchor = grams.window_minimum(gram, spec.reach)[:len(valid)]
    anchor = np.where(valid, anchor, -1)
    begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.concatenate([begin[1:], [len(anchor)]])
    begin, end = begin[anchor[begin] >= 0], end[anchor[begin] >= 0]
    row = np.searchsorted(first, begin, "right") - 1
    count = end - begin
    # First and last window and the count fix the passage's units where windows
    # overlap in full; passages longer than a window are fixed by all their units.
    content = grams.mix(whole[begin] + grams.mix(whole[end - 1] + count.astype(np.uint64)))
    return {"anchor": gram[anchor[begin]], "content": content, "key": keys[row], "rank": ranks[row],
            "start": (begin - first[row]).astype("i4"), "count": count.astype("i4")}


def _joined(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([x[name] for x in found]) for name in found[0]}


def _deal(joined: dict[str, np.ndarray], by: str, parts: int) -> pa.RecordBatch:
    """Packed columns, one row per receiving part."""
    part = (joined[by] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    bounds = [0, *cuts.tolist(), len(order)] if len(order) else [0]
    columns: dict[str, list] = {"part": [int(part[order[a]]) for a in bounds[:-1]]}
    for name in joined:
        values = joined[name][order]
        columns[name] = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns["part"], pa.int32()), *(pa.array(columns[n], pa.binary()) for n in joined)],
        names=["part", *joined])


def _unpacked(rows: list[pa.RecordBatch], types: dict[str, str]) -> dict[str, np.ndarray]:
    return {n: np.concatenate([np.frombuffer(v, kind) for b in rows for v in b.column(n).to_pylist()])
            for n, kind in types.items()}


def _equals(spec: Windows, data: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Rows in order of content, the first row of each content, and which rows are repeats."""
    order = np.lexsort((data["start"], data["key"], data["rank"], data["content"]))
    data = {n: v[order] for n, v in data.items()}
    new = np.ones(len(order), bool)
    new[1:] = data["content"][1:] != data["content"][:-1]
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(new)))
    if spec.later_only:
        return data, new, data["rank"] > np.repeat(data["rank"][begin], size)
    return data, new, np.repeat(size > 1, size)


def _settled(spec: Windows, new: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Repeats that no other task needs to know of, among rows ordered by ``_equals``.

    Those of the smallest rank decide about others, or two of each content where
    every occurrence counts.
    """
    if spec.later_only:
        return marked
    place = np.arange(len(new))
    return place - np.maximum.accumulate(np.where(new, place, 0)) >= 2


def _deal_passages(spec: Windows, found: list[dict[str, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Passages by anchor, with what is already known of them.

    Of a group that is large among the passages at hand, just enough stay open
    to show the receiver that it is large.  All that concerns one anchor goes to
    one receiver, so a task that runs again cannot contradict its first run.
    """
    data, new, marked = _equals(spec, _joined(found))
    anchor = data["anchor"][new]
    order = np.argsort(anchor, kind="stable")
    place = np.arange(len(order))
    begins = np.ones(len(order), bool)
    begins[1:] = anchor[order][1:] != anchor[order][:-1]
    number = np.empty(len(order), np.int64)  # of each content among those of its anchor
    number[order] = place - np.maximum.accumulate(np.where(begins, place, 0))
    state = np.where(number[np.cumsum(new) - 1] > spec.group_passages, _LARGE, _OPEN)
    state[_settled(spec, new, marked)] = _REPEAT
    for own in (_OPEN, _REPEAT, _LARGE):
        if (state == own).any():
            dealt = _deal({n: v[state == own] for n, v in data.items()}, "anchor", parts)
            yield dealt.append_column("state", pa.array([own] * dealt.num_rows, pa.int32()))


def _known(batch: pa.RecordBatch, large: int) -> Iterator[pa.RecordBatch]:
    """Passages that need no comparison of contents, in the form of ``_compare_contents``."""
    for row in range(batch.num_rows):
        state = batch.column("state")[row].as_py()
        if state != _OPEN:
            data = _unpacked([batch.slice(row, 1)], _TYPES)
            many, asked = len(data["key"]), state == _LARGE
            yield pa.RecordBatch.from_arrays(
                [pa.array(data["key"]), pa.array(data["start"]), pa.array(data["count"]),
                 pa.array(data["anchor"].view(np.int64), mask=np.full(many, not asked)),
                 pa.array(np.full(many, large * asked, np.int32)), pa.array(np.full(many, not asked))],
                names=["key", "start", "count", "group", "size", "known"])


def _compare_contents(spec: Windows, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole repeats, and the passages whose text must be compared (``group`` not null)."""
    rows = []
    for batch in batches:
        yield from _known(batch, spec.group_passages + 1)
        if (opened := batch.filter(pa.compute.equal(batch.column("state"), _OPEN))).num_rows:
            rows.append(opened)
    if not rows:
        return
    data, new, marked = _equals(spec, _unpacked(rows, _TYPES))
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(new)))
    _, group, different = np.unique(data["anchor"][begin], return_inverse=True, return_counts=True)
    # One text per content suffices, but a document that holds it several times
    # needs the answer at each place.
    wanted = ~marked if spec.later_only else new
    width = np.repeat(different[group], size)
    ask = np.flatnonzero(wanted & (width > 1))
    take = np.concatenate([np.flatnonzero(marked), ask])
    asked = np.arange(len(take)) >= len(take) - len(ask)
    known = marked[take]
    width = np.where(asked, width[take], 0).astype(np.int32)
    out = pa.RecordBatch.from_arrays(
        [pa.array(data["key"][take]), pa.array(data["start"][take]), pa.array(data["count"][take]),
         pa.array(data["anchor"][take].view(np.int64), mask=~asked), pa.array(width), pa.array(known)],
        names=["key", "start", "count", "group", "size", "known"])
    for at in range(0, out.num_rows, 100_000):
        yield out.slice(at, 100_000)


_FOUND = "key long, start int, count int, group long, size int, known boolean"


def _fetch(spec: Windows, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the asked passages."""
    for batch in by_size(batches):
        _, first, raw = spec.units(batch.column("text"))
        out: list[tuple] = []
        wide = spec.width
        keys, ranks = batch.column("key").to_pylist(), batch.column("rank").to_pylist()
        view = raw.tobytes()
        for row, asks in enumerate(batch.column("asks").to_pylist()):
            base = int(first[row])
            for ask in asks:
                low = ask["start"]
                text = view[(base + low) * wide:(base + low + ask["count"] - 1 + spec.window) * wide]
                out.append((ask["group"], keys[row], ranks[row], low, ask["known"], text))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                                                      pa.bool_(), pa.binary()))],
            names=["group", "key", "rank", "start", "known", "units"])


def _asked_windows(spec: Windows, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Every window of the asked passages, by hash."""
    units, first, _ = spec.units(batch.column("text"))
    whole, _ = grams.run_hashes(units, first, spec.window)
    asks = batch.column("asks")
    row = np.repeat(np.arange(len(asks)), pa.compute.list_value_length(asks).to_numpy())
    start, count = (asks.flatten().field(n).to_numpy().astype(np.int64) for n in ("start", "count"))
    row, start = np.repeat(row, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    return {"content": whole[first[row] + start], "key": batch.column("key").to_numpy()[row],
            "rank": batch.column("rank").to_numpy()[row], "start": start.astype("i4")}


def _runs(key: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Windows that follow each other in one document as (start, count)."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    return {"key": key[begin], "start": start[begin],
            "count": np.diff(np.append(begin, len(key))).astype("i4")}


def _settle(spec: Windows, found: list[dict[str, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Mark repeats among the windows at hand; pass on, without ``count``, what decides about others."""
    data, new, marked = _equals(spec, _joined(found))
    marked = _settled(spec, new, marked)
    open_ones = _deal({n: v[~marked] for n, v in data.items()}, "content", parts)
    yield open_ones.append_column("count", pa.array([None] * open_ones.num_rows, pa.binary()))
    if marked.any():
        runs = _runs(data["key"][marked], data["start"][marked])
        part = int(runs["key"][0]) % parts
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([None], pa.binary()), pa.array([runs["key"].tobytes()]),
             pa.array([None], pa.binary()), pa.array([runs["start"].tobytes()]), pa.array([runs["count"].tobytes()])],
            names=open_ones.schema.names + ["count"])


def _compare_windows(spec: Windows, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the windows passed on, slice by slice; rows come sorted by part."""
    def packed(runs: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = pa.RecordBatch.from_pydict({n: pa.array(v) for n, v in runs.items()})
        for at in range(0, out.num_rows, 100_000):
            yield out.slice(at, 100_000)

    rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    for _, members in groupby(rows, key=lambda r: r.column("part")[0].as_py()):
        held = []
        for row in members:
            if row.column("count")[0].is_valid:
                yield from packed({n: np.frombuffer(row.column(n)[0].as_py(), _TYPES[n])
                                   for n in ("key", "start", "count")})
            else:
                held.append(row)
        if held:
            data, _, marked = _equals(spec, _unpacked(held, _WINDOW_TYPES))
            yield from packed(_runs(data["key"][marked], data["start"][marked]))


def _resolve(spec: Windows, resolve: Resolve, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each group; rows come sorted by group."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple[int, int, int]] = []

    def packed() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
            names=["key", "start", "count"])

    for _, members in groupby(rows(), key=lambda r: r[0]):
        # One entry per text: its smallest rank stands for it, further members are repeats.
        texts: dict[bytes, list[tuple]] = {}
        for member in members:
            texts.setdefault(member[5], []).append(member)
        for text, same in texts.items():
            same.sort(key=lambda r: (r[2], r[1], r[3]))
            many = len(text) // spec.width - spec.window + 1
            for m in same:
                if not m[4] and (m[2] > same[0][2] if spec.later_only else len(same) > 1):
                    found.append((m[1], m[3], many))
        if len(texts) > 1:
            starts = resolve(list(texts), [same[0][2] for same in texts.values()],
                             spec.window * spec.width, spec.width)
            for same, own in zip(texts.values(), starts):
                if not own or same[0][4] or not (spec.later_only or len(same) == 1):
                    continue
                cuts = [0, *(i for i in range(1, len(own)) if own[i] != own[i - 1] + 1), len(own)]
                for m in same:
                    if m[2] == same[0][2]:
                        found.extend((m[1], m[3] + own[a], b - a) for a, b in zip(cuts, cuts[1:]))
        if len(found) > 50_000:
            yield packed()
            found.clear()
    yield packed()


def repeated_windows(docs: DataFrame, spec: Windows, resolve: Resolve) -> DataFrame:
    """``key, marks``: for each document with repeats, its repeated windows.

    ``marks`` are (start, count): ``count`` windows from unit ``start`` on.
    """
    spark = docs.sparkSession
    parts = partitions(spark)
    texts = keyed_texts(docs).withColumn("rank", F.coalesce("doc_id", F.lit(_NO_ID))).drop("doc_id")

    def flushed(parts_of: Callable, batches: Iterator[pa.RecordBatch], give: Callable) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in by_size(batches):
            found.append(parts_of(batch))
            held += len(found[-1]["key"])
            if held > _FLUSH:
                yield from give(found)
                found, held = [], 0
        if held:
            yield from give(found)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return flushed(lambda b: _passages(spec, b.column("text"), b.column("key").to_numpy(),
                                           b.column("rank").to_numpy()),
                       batches, lambda found: _deal_passages(spec, found, parts))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return flushed(lambda b: _asked_windows(spec, b), batches,
                       lambda found: _settle(spec, found, slices))

    packed = texts.mapInArrow(passages, "part int, " + ", ".join(f"{n} binary" for n in _TYPES) + ", state int")
    found = durable(packed.repartitionById(parts, "part")
                    .mapInArrow(lambda b: _compare_contents(spec, b), _FOUND))

    large = found.where(f"group is not null and size > {spec.group_passages}").agg(F.sum("count")).first()[0]
    slices = -(-(large or 1) // SLICE_WINDOWS)

    def asked(which: str) -> DataFrame:
        asks = (found.where(f"group is not null and size {which} {spec.group_passages}").groupBy("key")
                .agg(F.sort_array(F.collect_list(F.struct("start", "count", "group", "known"))).alias("asks")))
        return texts.join(asks, "key").select("key", "rank", "text", "asks")

    compared = (asked("<=").mapInArrow(lambda b: _fetch(spec, b),
                                       "group long, key long, rank long, start int, known boolean, units binary")
                .repartition(parts, "group").sortWithinPartitions("group")
                .mapInArrow(lambda b: _resolve(spec, resolve, b), "key long, start int, count int"))
    # What a task settles depends on the rows that it meets together, so a repeated
    # task must meet them in the same order.
    by_window = (asked(">").sortWithinPartitions("key")
                 .mapInArrow(windows, "part int, " + ", ".join(f"{n} binary" for n in (*_WINDOW_TYPES, "count")))
                 .repartitionById(parts, F.col("part") % parts).sortWithinPartitions("part")
                 .mapInArrow(lambda b: _compare_windows(spec, b), "key long, start int, count int"))
    marks = found.where("group is null").select("key", "start", "count").unionByName(compared).unionByName(by_window)
    return marks.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("marks"))


def covered(marks: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Disjoint unit ranges that the marked windows cover, in order."""
    spans: list[list[int]] = []
    for start, count in sorted((m["start"], m["count"]) for m in marks or ()):
        end = start + count - 1 + window
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]

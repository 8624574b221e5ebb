"""Group documents whose word shingles overlap, by T-occurrence search.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  The result is exact:

1. Documents with one and the same shingle set become one class.
2. Each class sends about half of its shingles, those with the smallest hashes,
   to an inverted index.  Linked classes must share a fixed part of these, so
   each can pass over the partners with which it shares least; the others that
   hold a shingle with it meet it in one *pool*.
3. Within a pool an inverted index answers, for each class, which others share
   at least T shingles: short posting lists are merged and counted, the longest
   are only probed for what the merge has left over (DivideSkip).
4. The links found make the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm import grams
from lakeloom.llm.components import components
from lakeloom.llm.frames import by_size, durable, keyed_texts, partitions

SHINGLE_WORDS = 5
PERCENT = 75
#: Larger pools are searched in pairs of blocks of half this many classes.
POOL = 12_000
#: How much a probe of a long list costs against one merged posting.
PROBE_COST = 0.05


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of fewer words has its whole sequence as one shingle; without words, none.
    """
    words = grams.Words(texts, lower=True)
    hashes, whole = grams.run_hashes(words.hashes, words.first, size)
    at = np.flatnonzero(whole)
    rows = np.searchsorted(words.first, at, "right") - 1
    hashes = hashes[at]
    total = np.diff(words.first)
    short = np.flatnonzero((total > 0) & (total < size))
    if len(short):
        spelled = [int(grams.run_hashes(words.hashes[words.first[r]:words.first[r + 1]],
                                        np.array([0, total[r]]), int(total[r]))[0][0]) for r in short]
        hashes = np.concatenate([hashes, grams.mix(np.array(spelled, np.uint64) + total[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    return hashes, np.searchsorted(rows, np.arange(len(total) + 1))


def least_overlap(sizes, percent: int = PERCENT):
    """Shingles that a set of this size shares with any set it links to, at least."""
    return -(-sizes * percent // 100)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        hashes, first = shingle_sets(batch.column("text"), size)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams.mix(hashes), dtype=np.uint64)])
        more = np.concatenate([[np.uint64(0)], np.cumsum(grams.mix(hashes ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("doc_id"), pa.array(np.diff(first)),
             pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
             pa.array((more[first[1:]] - more[first[:-1]]).view(np.int64))],
            names=["key", "doc_id", "n", "sum1", "sum2"])


def _post(batches: Iterator[pa.RecordBatch], size: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each text's smallest shingles, packed per index partition."""
    for batch in by_size(batches, limit=4 << 20):
        hashes, first = shingle_sets(batch.column("text"), size)
        total = np.diff(first)
        send = total - least_overlap(total, percent) + np.maximum(1, total // 4)
        send = np.minimum(send, total)
        rows = np.repeat(np.arange(len(total)), send)
        index = np.arange(len(rows)) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(send)[:-1]]), send)
        tokens = hashes[index]
        part = (tokens % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, tokens, rows = part[order], tokens[order], rows[order]
        runs = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])])[:len(rows)])
        many = np.diff(np.concatenate([runs, [len(rows)]])).astype(np.int32)
        keys, sizes = batch.column("key").to_numpy()[rows[runs]], total[rows[runs]].astype(np.int32)
        out = []
        for p in np.unique(part).tolist():
            a, b = np.searchsorted(part, [p, p + 1])
            c, d = np.searchsorted(runs, [a, b])
            out.append((p, tokens[a:b].tobytes(), keys[c:d].tobytes(), sizes[c:d].tobytes(), many[c:d].tobytes()))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            names=["part", "tokens", "keys", "sizes", "many"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each text shares under each label: the smallest key that holds them."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    tokens, keys, sizes, many = (
        np.concatenate([np.frombuffer(v, kind) for b in rows for v in b.column(name).to_pylist()])
        for name, kind in (("tokens", "u8"), ("keys", "i8"), ("sizes", "i4"), ("many", "i4")))
    known, member = np.unique(keys, return_inverse=True)
    size = np.zeros(len(known), np.int32)
    size[member] = sizes
    member = np.repeat(member.astype(np.int32), many)
    order = np.lexsort((member, tokens))
    tokens, member = tokens[order], member[order]
    begin = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    count = np.diff(np.concatenate([begin, [len(tokens)]]))
    shared = np.repeat(count > 1, count)
    label, member = np.repeat(member[begin], count)[shared], member[shared]
    code, count = np.unique(member.astype(np.int64) * len(known) + label, return_counts=True)
    member, label = code // len(known), code % len(known)
    out = pa.RecordBatch.from_arrays(
        [pa.array(known[member]), pa.array(known[label]), pa.array(size[member]), pa.array(count.astype(np.int32))],
        names=["key", "label", "n", "shared"])
    for at in range(0, out.num_rows, 100_000):
        yield out.slice(at, 100_000)


class Postings:
    """Inverted index of some shingle sets."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        tokens = np.concatenate([sets[m] for m in members])
        owner = np.repeat(members, [len(sets[m]) for m in members])
        order = np.argsort(tokens, kind="stable")
        self.owner = owner[order]  # ascending within a list, as members are
        self.tokens, self.start, self.length = np.unique(tokens[order], return_index=True, return_counts=True)

    def sharing(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Members that share ``least`` shingles with the query or more, and how many."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        if len(at) < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = at[np.argsort(self.length[at], kind="stable")]
        longest = max(2, int(self.length[at[-1]]))
        skip = min(least - 1, int(least / (PROBE_COST * np.log2(longest) + 1)))
        short, long = at[:len(at) - skip], at[len(at) - skip:]
        length = self.length[short]
        places = np.arange(length.sum()) + np.repeat(self.start[short] - np.concatenate([[0], np.cumsum(length)[:-1]]),
                                                     length)
        found, count = np.unique(self.owner[places], return_counts=True)
        enough = count >= least - skip
        found, count = found[enough], count[enough]
        for left, entry in zip(range(len(long) - 1, -1, -1), long):
            if not len(found):
                break
            members = self.owner[self.start[entry]:self.start[entry] + self.length[entry]]
            count = count + (members[np.minimum(np.searchsorted(members, found), len(members) - 1)] == found)
            enough = count + left >= least
            found, count = found[enough], count[enough]
        return found, count


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the position of a set that all of its component share.

    Members leave the index once a component has them, so groups of like sets
    cost one search each and not one per pair.
    """
    group = np.full(len(sets), -1)
    index, indexed = None, 0
    left = len(sets)
    sizes = np.array([len(s) for s in sets])
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        left -= 1
        queue = [seed]
        while queue and left:
            if index is None or left * 2 < indexed:
                free = np.flatnonzero(group < 0)
                index, indexed = Postings(sets, free), len(free)
            query = sets[queue.pop()]
            found, count = index.sharing(query, int(least_overlap(len(query), percent)))
            close = (group[found] < 0) & (100 * count >= percent * (len(query) + sizes[found] - count))
            group[found[close]] = seed
            left -= int(close.sum())
            queue.extend(found[close].tolist())
    return group.tolist()


def _search(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each pool; rows come sorted by pool."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    for _, members in groupby(rows(), key=lambda r: r[:2]):
        found = {r[2]: r[3] for r in members}
        keys = np.array(sorted(found), np.int64)
        sets = [np.frombuffer(found[k], np.uint64) for k in keys.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[linked_groups(sets, percent)])],
                                         names=["a", "b"])


def _classes(docs: DataFrame, size: int, percent: int, pool: int) -> DataFrame:
    """``key, doc_id, n_shingles, root``: texts of one component share a root; those without words have none."""
    spark = docs.sparkSession
    parts = partitions(spark)
    texts = keyed_texts(docs)
    told = durable(texts.mapInArrow(lambda b: _describe(b, size),
                                    "key long, doc_id long, n long, sum1 long, sum2 long"))
    same = ("n", "sum1", "sum2")
    classes = told.where("n > 0").groupBy(*same).agg(F.min("key").alias("class"))

    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 4))
    # Linked texts x and y share ``least`` indexed shingles of either or more.  Each
    # drops its smallest labels with fewer than half of its own ``least``, so one
    # shared shingle stays under a label that both keep.
    of_key = Window.partitionBy("key")
    met = (texts.mapInArrow(lambda b: _post(b, size, percent, parts),
                            "part int, tokens binary, keys binary, sizes binary, many binary")
           .repartitionById(parts, "part")
           .mapInArrow(_meet, "key long, label long, n int, shared int")
           .repartition(parts, "key").groupBy("key", "n", "label").agg(F.sum("shared").alias("shared"))
           .withColumn("all", F.sum("shared").over(of_key))
           .withColumn("up_to", F.sum("shared").over(of_key.orderBy("shared", "label")
                                                     .rowsBetween(Window.unboundedPreceding, 0)))
           .where((F.col("all") >= least) & (2 * F.col("up_to") >= least))
           # A label stands for its shingles; negated and mixed, it is no document.
           .select(F.col("key").alias("a"), F.xxhash64("label", F.lit("label")).alias("b")))
    pools = components(met).withColumnRenamed("node", "class")
    pools = durable(pools.join(classes, "class", "left_semi"))
    count = pools.groupBy("root").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("members") * 2 / pool)).cast("int")
    own = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    pair = F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")),
        lambda i: F.least(i, "own") * F.col("blocks") + F.greatest(i, "own")))
    dealt = (pools.join(count, "root").withColumn("blocks", blocks).withColumn("own", own)
             .select(F.col("class").alias("key"), "root", pair.alias("pairs")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            packed = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("root"), batch.column("pairs"), batch.column("key"), pa.array(packed, pa.binary())],
                names=["root", "pairs", "key", "shingles"])

    links = (texts.join(dealt, "key").select("key", "text", "root", "pairs")
             .mapInArrow(sets, "root long, pairs array<int>, key long, shingles binary")
             .select("root", F.explode("pairs").alias("pair"), "key", "shingles")
             .repartition(parts, "root", "pair").sortWithinPartitions("root", "pair")
             .mapInArrow(lambda b: _search(b, percent), "a long, b long"))
    joined = components(links).select(F.col("node").alias("class"), "root")
    named = (told.join(classes, [*same], "left").join(joined, "class", "left")
             .select("key", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "class").alias("root")))
    return durable(named)


def group_by_overlap(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                     pool: int = POOL) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of
    ``percent`` per cent Jaccard similarity or more, the row's own included.
    Words are runs of anything but ASCII white space, A-Z in lower case.  Null
    and empty texts have no shingles and stand alone; rows that repeat an id are
    documents of their own.
    """
    named = _classes(docs, size, percent, pool)
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (named.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                      pool: int = POOL) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id.

    Texts without words are in no group and stay; of rows that repeat both id
    and text one stays.
    """
    named = _classes(docs, size, percent, pool)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key"))
    kept = (named.where("root is not null").groupBy("root").agg(first.alias("first")).select("first.key")
            .unionByName(named.where("root is null").select("key").distinct()))
    work = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit(""))).alias("key"))
    return work.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def overlap_groups(spark, sf_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return group_by_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"))

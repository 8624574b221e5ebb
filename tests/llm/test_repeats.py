"""Repeated byte strings and word passages against direct comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from helpers_llm import documents, invented_texts

from lakeloom.llm import substring_dedup, suffix_dedup
from lakeloom.llm.substring_dedup import remove_repeated_passages
from lakeloom.llm.suffix_dedup import ordered_suffixes, remove_repeated_bytes, repeated_starts


def _cut(units, drop):
    kept = [u for i, u in enumerate(units) if i not in drop]
    return len(units), len(units) - len(kept), kept


def bytes_left(texts, window):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + window] for r in raws for i in range(len(r) - window + 1))
    for r in raws:
        drop = {j for i in range(len(r) - window + 1) if seen[r[i:i + window]] > 1 for j in range(i, i + window)}
        n, removed, kept = _cut(r, drop)
        yield n, removed, bytes(kept)


def words_left(texts, ids, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, words in zip(ids, split):
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(i, first.get(key, i))
    for i, words in zip(ids, split):
        drop = {j for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < i
                for j in range(at, at + window)}
        n, removed, kept = _cut(words, drop)
        yield n, removed, " ".join(kept)


@pytest.mark.parametrize("split_from", [200, 1])
@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_direct_comparison(spark, seed, split_from):
    texts = invented_texts(70, seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept))
           for r in remove_repeated_bytes(documents(spark, texts), 100, split_from).collect()}
    assert got == dict(enumerate(bytes_left(texts, 100)))


@pytest.mark.parametrize("seed,split_from", [(3, 200), (4, 1)])
def test_words_match_direct_comparison(spark, seed, split_from):
    texts = invented_texts(90, seed)
    ids = list(range(len(texts)))
    random.Random(seed).shuffle(ids)
    ids[-1] = ids[-2]  # two documents of one id spare each other
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept)
                 for r in remove_repeated_passages(documents(spark, texts, ids), 20, split_from).collect())
    assert got == sorted((i, *rest) for i, rest in zip(ids, words_left(texts, ids, 20)))


def test_shared_passage_between_different_texts(spark, monkeypatch):
    """Most documents hold one passage; no group of texts in memory may grow with them."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    shared = rng.choices(words, k=90)
    texts = [" ".join(rng.choices(words, k=30) + shared * (i % 4 > 0) + rng.choices(words, k=30)) for i in range(240)]
    docs = documents(spark, texts).repartition(3)

    def bounded(compare):
        def run(texts, *rest):
            assert len(texts) <= 20
            return compare(texts, *rest)
        return run

    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded(repeated_starts))
    monkeypatch.setattr(substring_dedup, "starts_seen_earlier", bounded(substring_dedup.starts_seen_earlier))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs, 100, 20).collect()}
    assert got == dict(enumerate(bytes_left(texts, 100)))
    left = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, 20, 20).collect())
    assert left == sorted((i, *rest) for i, rest in enumerate(words_left(texts, range(len(texts)), 20)))


def test_suffix_order():
    rng = random.Random(5)
    for letters in (b"ab", b"abcdef", b"a"):
        text = bytes(rng.choices(letters, k=300))
        order = ordered_suffixes(text, [(0, 300)], 300)
        assert order == sorted(range(300), key=lambda i: text[i:])
    assert repeated_starts([b"xabcdy", b"zabcdz"], [0, 1], 4, 1) == [[1], [1]]


def test_empty_and_clashing_columns(spark):
    docs = documents(spark, []).withColumnRenamed("lang", "key").withColumnRenamed("source", "marks")
    assert remove_repeated_bytes(docs).collect() == []
    assert remove_repeated_passages(docs).collect() == []
    one = documents(spark, ["word " * 200]).withColumnRenamed("lang", "rank")
    row = remove_repeated_bytes(one).first()
    assert (row.n_bytes, row.n_removed) == (1000, 1000)
    assert hashlib.sha256(row.kept).hexdigest() == hashlib.sha256(b"").hexdigest()
    assert remove_repeated_passages(one).first().n_removed == 0

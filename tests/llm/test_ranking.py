"""Ranked documents against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from helpers_llm import documents, invented_texts

from lakeloom.llm.ranking import documents_by_item, rank_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    bags = [(name, Counter(plain_terms(text))) for name, text in docs]
    bags = [(name, bag) for name, bag in bags if bag]
    n, words = len(bags), sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    for item, text in items:
        scores = []
        for name, bag in bags:
            m = 10 + 90 * bag.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(plain_terms(text)) if bag[t])
            if score > 0:
                scores.append((-score, name))
        yield from ((item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:top], 1))


def test_terms():
    for text in ("Ab-c_D É ß 9z\x7f\tÇa\n", "", "--", " x\x1cy\x85z"):
        assert [t.decode() for t in terms(text.encode())] == plain_terms(text)
    assert terms(None) == []


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_best_documents(spark, block):
    texts = invented_texts(250, 8)
    texts += [texts[30]] * 25 + [texts[31].upper()] * 12
    items = [(i, texts[i * 5]) for i in range(25)] + [(30, "unheard-of"), (31, None), (32, ""), (33, "one ONE")]
    asked = spark.createDataFrame(items + [(None, "a")], "item_id long, text string")
    found = rank_documents(documents(spark, texts).repartition(5), asked, 10, block).collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranking(enumerate(texts), items, 10))


def test_stored_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small}/benchmark.parquet").collect()
    assert sorted(map(tuple, documents_by_item(spark, small).collect())) == sorted(plain_ranking(docs, items, 10))


def test_odd_rows(spark):
    docs = documents(spark, ["a b", "a b", None, "", "a"], [7, 7, 3, None, None])
    items = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "item_id long, text string, score string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [
        (1, 1, 7), (1, 2, 7)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(documents(spark, [None, "--"]), items).collect() == []

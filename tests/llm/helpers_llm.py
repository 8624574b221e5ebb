"""Rows and plain reference versions for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented_texts(count: int, seed: int, words: int = 160) -> list[str | None]:
    """Made-up texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    passages = [rng.choices(vocabulary, k=70) for _ in range(3)]
    texts: list[str | None] = [None, "", "   ", "one", "a b\tc\x0bd\ne", "x " * 900, "zz" * 3000]
    while len(texts) < count:
        pick = rng.random()
        own = rng.choices(vocabulary, k=rng.randint(1, words))
        if pick < 0.2 and len(texts) > 12:
            texts.append(rng.choice(texts[7:]))
            continue
        if pick < 0.4 and len(texts) > 12:
            own = (rng.choice(texts[7:]) or "x").split()
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        elif pick < 0.6:
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(passages)
        texts.append(" ".join(own))
    return texts

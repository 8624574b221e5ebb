"""Personal data spans against Python's regular expressions."""

from __future__ import annotations

import random
import re

from helpers_llm import documents

from lakeloom.llm.personal_data import KINDS, estimate, find_personal_data, mask_personal_data, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented contacts and numbers, none of a real person.
PIECES = ["ann", "@", "mail.example.com", "a@b.c", "_", "%", ".", "-", " ", "  ", "é", "\n", "1.2.3.4", "300.1.1.1",
          "4111 1111 1111 1111", "4111111111111112", "+1 (505) 555-0100", "+", "(", ")", "12", "007", "call ", "\U0001f600",
          "555-010-1234", "(505) 555-0199", "123-45-6789", "x"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


def test_base_spans_match_regular_expressions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "7" * 60_000, "a." * 30_000 + "@b" + ".c" * 30_000, "+1" + "(" * 50_000]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    for name, text in enumerate(texts):
        base = [(KINDS[s.kind], s.start, s.end) for s in got[name] if s.base]
        assert base == plain_spans(text), text
        for s in got[name]:
            assert s.base or not any(s.start < end and start < s.end for _, start, end in base)


def test_masking_and_repeated_rows(spark):
    texts = ["write ann@mail.example.com or +1 (505) 555-0100!", None, "nothing here", "é 4111 1111 1111 1111"]
    docs = documents(spark, texts + texts[:1], [1, 2, 3, 4, 1]).withColumnRenamed("lang", "key")
    got = sorted((r.doc_id, r.text, r.key) for r in mask_personal_data(docs).collect() if r.text)
    assert got == [(1, "write [email] or [phone]!", "en"), (1, "write [email] or [phone]!", "en"),
                   (3, "nothing here", "en"), (4, "é [card]", "en")]
    assert mask_personal_data(docs).columns == docs.columns
    assert find_personal_data(docs).count() == 5
    assert find_personal_data(documents(spark, [])).collect() == []


def test_reliable_labellers_win():
    # The format labeller is right, the gazetteer guesses, the context agrees with the format.
    counts = [(4, (1, 1, 1), 400), (4, (1, 0, 1), 380), (4, (0, 1, 0), 390), (4, (0, 0, 0), 410), (4, (1, 0, -1), 50)]
    chance = estimate(counts)
    assert chance[4, (1, 0, -1)] > 0.9 > 0.1 > chance[4, (0, 1, 0)]
    weights = train(counts)
    assert weights["format", 1] > 0 > weights["format", 0]

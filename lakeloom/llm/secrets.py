"""Find credentials in documents with one automaton for all rules.

Each text is read once, byte by byte, by an automaton that knows every rule.
Only where it reports a rule are the exact bounds worked out, by that rule's
own automata: backwards to the first start, forwards to the last end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.automaton import compile_rules, linked_rows, value_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long ``group`` must be at least.

    A match that is too short is dropped, and the search goes on behind it.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Words are full of a to f, so the length is part of the automaton here.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Published token formats of widespread services, and private keys.
MORE_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Transition arrays: of all rules, then each rule's forwards, then each one's backwards."""
    patterns = [(rule.pattern, rule.any_case) for rule in rules]
    found = [compile_rules(patterns, anywhere=True)]
    found += [compile_rules([p], anywhere=False) for p in patterns]
    found += [compile_rules([p], anywhere=False, reverse=True) for p in patterns]
    return [(table.astype(np.uint32), accepts) for table, accepts in found]


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...], tables: list[tuple[np.ndarray, np.ndarray]] | None = None):
        self.rules = rules
        self.all, *single = [linked_rows(*table)[0] for table in tables or compiled(rules)]
        self.ahead, self.back = single[:len(rules)], single[len(rules):]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule, end) in characters, by start and then by rule."""
        data = (text or "").encode()
        state, ends = self.all, []
        for byte in data:
            state = state[byte]
            if state[256]:
                break
        else:
            return []
        state = self.all
        for at, byte in enumerate(data, 1):
            state = state[byte]
            if state[256]:
                ends.append((at, state[256]))
        found = []
        for number, rule in enumerate(self.rules):
            done = 0
            for end in (at for at, bits in ends if bits >> number & 1):
                if end <= done:
                    continue
                start, state = -1, self.back[number]
                for at in range(end - 1, done - 1, -1):
                    state = state[data[at]]
                    if state[256]:
                        start = at
                    elif state[257]:
                        break
                if start < 0:
                    continue
                state = self.ahead[number]
                for at in range(start, len(data)):
                    state = state[data[at]]
                    if state[256]:
                        done = at + 1
                    elif state[257]:
                        break
                match = data[start:done].decode()
                if len(value_of(rule.pattern, rule.any_case, match, rule.group) if rule.group else match) >= rule.least:
                    first = len(data[:start].decode())
                    found.append((first, number, first + len(match)))
        return sorted(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id, spans``: each document's secrets as (kind, start, end), by start, then by rule.

    Positions count characters, the end is exclusive.  Matches of one rule never
    overlap; those of different rules may.  A null text is empty.
    """
    tables = docs.sparkSession.sparkContext.broadcast(compiled(rules))  # fixed by the rules

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = Scanner(rules, tables.value).spans
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"))


def joined_spans(spans):
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans, kind):
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark, sf_dir: str) -> DataFrame:
    """Secrets per document: counts and positions."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = [rule.kind for rule in BASE_RULES]
    counts = [count_of("spans", kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(joined_spans(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256)
                        .alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))

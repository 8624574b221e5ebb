"""Find and mask personal data with labellers that vote, in DataFrame operations only.

Patterns propose spans.  Three labellers judge each span: its format (checksums
and ranges), a gazetteer (known prefixes and endings) and the words before it.
Expectation-maximisation over their votes estimates how reliable each is; the
resulting probabilities train a small classifier of spans.  Spans that pass the
format rules are always reported; the classifier adds others that it believes in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.frames import durable, keyed_texts

#: Kinds in order.  Possessive repeats keep the search linear on very long runs;
#: they match what plain greedy ones would, as nothing that follows could use less.
KINDS = ("email", "ip", "card", "phone", "local_phone", "id_number")
BASE = 4
_NAME = "[A-Za-z0-9._%+-]"
PATTERNS = (
    rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
    r"(?<![0-9A-Za-z+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
)
NEEDS = ("@", "[0-9]\\.[0-9]", "[0-9][ -]?[0-9]", "\\+[0-9]", "[0-9]{3}\\)?[ .-][0-9]{3}", "[0-9]-[0-9]{2}-")

#: Gazetteers: domain endings, card issuers' first digits, country calling codes.
DOMAINS = r"\.(?:com|org|net|edu|gov|info|io|eu|uk|us|de|fr|es|it|nl|ch|at|be|mx|ar)$"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
CALLING_CODES = r"^\+(?:1|7|20|27|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Words that announce personal data, and words that announce other numbers.
PERSONAL_CUES = (r"(?i)\b(?:call|phone|tel|mobile|fax|mail|e-mail|contact|write|card|visa|ssn|address|host|anruf|telefon|"
                 r"karte|kontakt|appel|courriel|carte|llame|correo|tarjeta|contacto)\b[^.!?\n]{0,20}$")
OTHER_CUES = r"(?i)\b(?:version|isbn|issn|order|invoice|total|page|figure|score|part|model|release)\b[^.!?\n]{0,12}$"
CONTEXT = 40


def _candidates(text: Column) -> Column:
    """(kind, nth, gap, value, before) of all pattern matches: gap is the distance to the match before."""
    found = []
    for kind, (pattern, need) in enumerate(zip(PATTERNS, NEEDS)):
        pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                           lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"),
                                                       F.right(gap, F.lit(CONTEXT)).alias("before")))
        rows = F.transform(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda p, nth: F.struct(
            F.lit(kind).alias("kind"), nth.alias("nth"), p["gap"].alias("gap"), p["value"].alias("value"),
            p["before"].alias("before")))
        found.append(F.when(text.rlike(need), rows))
    return F.concat(*(F.coalesce(rows, F.array().cast("array<struct<kind:int,nth:int,gap:int,value:string,before:string>>"))
                      for rows in found))


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum, every second digit from the right doubled, ends in 0."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, place: sum_ + F.when(
        place % 2 == 1, F.substring(F.reverse(digits), place, F.lit(1)).cast("int")).otherwise(
        F.substring(F.lit("0246813579"), F.substring(F.reverse(digits), place, F.lit(1)).cast("int") + 1, F.lit(1))
        .cast("int")))
    return total % 10 == 0


def _votes() -> dict[str, Column]:
    """1: personal, 0: not, -1: no opinion."""
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    valid = (F.when(kind == 0, F.lit(True))
             .when(kind == 1, value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
             .when(kind == 2, F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
             .when(kind == 3, F.length(digits).between(9, 15))
             .when(kind == 5, ~value.rlike("^(?:000|666|9)|-00-|-0000$"))
             .otherwise(~value.rlike(r"^\(?[01]")))
    known = (F.when((kind == 0) & value.rlike(DOMAINS), 1)
             .when((kind == 1) & value.rlike(r"^(?:0+|255)\."), 0)
             .when(kind == 2, digits.rlike(ISSUERS).cast("int"))
             .when(kind == 3, value.rlike(CALLING_CODES).cast("int")).otherwise(-1))
    context = (F.when(F.col("before").rlike(PERSONAL_CUES), 1).when(F.col("before").rlike(OTHER_CUES), 0).otherwise(-1))
    return {"format": valid.cast("int"), "gazetteer": known, "context": context}


LABELLERS = ("format", "gazetteer", "context")


def estimate(counts: Sequence[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple, float]:
    """Chance that a span of (kind, votes) is personal, by expectation-maximisation.

    ``counts`` has one entry per kind and combination of votes: 162 at most.
    Each labeller has one rate of true and one of false alarms.
    """
    chance = {(kind, votes): (1 + votes.count(1)) / (2 + votes.count(1) + votes.count(0)) for kind, votes, _ in counts}
    for _ in range(rounds):
        rates = []
        for which in range(len(LABELLERS)):
            seen = [[4.0, 1.0], [1.0, 4.0]]  # [is personal][vote], with mild trust to begin with
            for kind, votes, many in counts:
                if votes[which] >= 0:
                    seen[1][votes[which]] += many * chance[kind, votes]
                    seen[0][votes[which]] += many * (1 - chance[kind, votes])
            rates.append([[cell / sum(row) for cell in row] for row in seen])
        prior: dict[int, list[float]] = {}
        for kind, votes, many in counts:
            share = prior.setdefault(kind, [1.0, 1.0])
            share[1] += many * chance[kind, votes]
            share[0] += many * (1 - chance[kind, votes])
        for kind, votes, _ in counts:
            odds = math.log(prior[kind][1] / prior[kind][0])
            for which, vote in enumerate(votes):
                if vote >= 0:
                    odds += math.log(rates[which][1][vote] / rates[which][0][vote])
            chance[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train(counts: Sequence[tuple[int, tuple[int, ...], int]], steps: int = 400) -> dict[tuple[str, int], float]:
    """Weights of a logistic span classifier, fitted to the estimated chances."""
    chance = estimate(counts)
    total = sum(many for *_, many in counts) or 1
    weights: dict[tuple[str, int], float] = {}
    for _ in range(steps):
        slope: dict[tuple[str, int], float] = {}
        for kind, votes, many in counts:
            features = [("kind", kind), *((n, v) for n, v in zip(LABELLERS, votes) if v >= 0)]
            score = 1 / (1 + math.exp(-sum(weights.get(f, 0.0) for f in features)))
            for f in features:
                slope[f] = slope.get(f, 0.0) + many / total * (chance[kind, votes] - score)
        for f, value in slope.items():
            weights[f] = weights.get(f, 0.0) + 2.0 * value
    return weights


def _matches(texts: DataFrame) -> DataFrame:
    """All candidate spans with their positions and the classifier's decision."""
    rows = (texts.select("key", F.explode(_candidates(F.col("text"))).alias("m")).select("key", "m.*")
            .dropDuplicates(["key", "kind", "nth"]))  # rows that repeat id and text share a key
    before = Window.partitionBy("key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(before).cast("long")
    placed = durable(rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
                     .withColumns(_votes()).select("key", "kind", "start", "end", *LABELLERS))
    counted = placed.groupBy("kind", *LABELLERS).agg(F.count("*").alias("many")).orderBy("kind", *LABELLERS).collect()
    weights = train([(r.kind, tuple(r[n] for n in LABELLERS), r.many) for r in counted])
    score = sum((F.when(F.col(name) == value, weight).otherwise(0.0) for (name, value), weight in weights.items()),
                F.lit(0.0))
    base = (F.col("kind") < BASE) & (F.col("format") == 1)
    judged = placed.withColumn("base", base).where(F.col("base") | (score > 0))
    # An added span must not touch a base span; rows in order of start see both sides.
    ordered = Window.partitionBy("key").orderBy("start", "end", "kind")
    behind = F.max(F.when(F.col("base"), F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(ordered.rowsBetween(1, Window.unboundedFollowing))
    return (judged.withColumn("behind", F.coalesce(behind, F.lit(0))).withColumn("ahead", F.coalesce(ahead, F.col("end")))
            .where(F.col("base") | ((F.col("behind") <= F.col("start")) & (F.col("ahead") >= F.col("end"))))
            .select("key", "kind", "start", "end", "base"))


def _suspicious(text: Column) -> Column:
    return F.coalesce(text.rlike("[0-9]|@"), F.lit(False))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: spans are (kind number, start, end, base), by kind and start.

    Positions count characters, the end is exclusive.  Spans of one kind never
    overlap.  A null text is empty; rows that repeat an id keep their own spans.
    """
    texts = keyed_texts(docs)
    spans = (_matches(texts.where(_suspicious(F.col("text")))).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "base"))).alias("spans")))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,base:boolean>>")
    return texts.select("key", "doc_id").join(spans, "key", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``[email]``, ``[card]`` and so on in place of personal data.

    Of spans that overlap, the first one names the whole stretch.  All other
    columns and all rows stay as they are.
    """
    columns = docs.columns
    work = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit(""))).alias("key"))
    suspect = _suspicious(F.col("row.text"))
    texts = work.where(suspect).select("key", F.col("row.text").alias("text"))
    ordered = Window.partitionBy("key").orderBy("start", F.col("end").desc(), "kind")
    behind = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    cuts = (_matches(texts).withColumn("behind", F.coalesce(behind, F.lit(0)))
            .where(F.col("end") > F.col("behind"))
            .select("key", F.greatest("start", "behind").alias("start"), "end",
                    F.when(F.col("start") >= F.col("behind"), F.element_at(
                        F.array(*map(F.lit, KINDS)), F.col("kind") + 1)).alias("name"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "name"))).alias("cuts")))
    text = F.col("row.text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("cuts", start, lambda done, cut: F.struct(
        cut["end"].alias("at"),
        F.concat(done["parts"], F.array(
            F.substring(text, (done["at"] + 1).cast("int"), (cut["start"] - done["at"]).cast("int")),
            F.when(cut["name"].isNull(), "").otherwise(F.concat(F.lit("["), cut["name"], F.lit("]"))))).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    changed = (work.where(suspect).join(cuts, "key", "left")
               .select("row", F.when(F.col("cuts").isNull(), text).otherwise(masked).alias("new_text")))
    kept = work.where(~suspect).select("row", text.alias("new_text"))
    return changed.unionByName(kept).select(
        *((F.col("new_text") if name == "text" else F.col("row")[name]).alias(name) for name in columns))


def personal_data_spans(spark, sf_dir: str) -> DataFrame:
    """Personal data per document: counts and positions."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["base"])
    names = F.array(*map(F.lit, KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, range(BASE)), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))

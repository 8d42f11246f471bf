"""Secrets in texts, found through an inverted index of trigrams.

From each rule's regular expression follows which trigrams a text must hold to
match it: a choice of sets, of which one must be there as a whole.  The index
has one posting for each text and trigram that some rule asks for.  Intersecting
the postings of a set gives the candidates of a rule, and only those are searched
with its expression.  A rule without any such trigram, such as a run of hex
digits, searches every text.  Trigrams are compared in lower case, so the index
serves rules of either case; the expression itself decides.

All work on texts is done by Spark's own functions.  Missing cases: a NULL or
empty text holds no secret; NULL ids and repeated rows are rows like any other;
an empty table gives an empty result.
"""

from __future__ import annotations

import json
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from sparkveil.functions.entities import starts_of


class Rule(NamedTuple):
    """A kind of secret: matches of the pattern, taken from left to right without
    overlaps, whose given group has at least so many characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("payment_key", "[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)

#: A choice of trigram sets, one of which every match holds; one empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
#: Longest choice followed; beyond it, a part of an expression asks for nothing.
CHOICES = 64


def _simplest(query: Query) -> Query:
    least = frozenset(s for s in query if not any(other < s for other in query))
    return least if len(least) <= CHOICES else ANYTHING


def _both(a: Query, b: Query) -> Query:
    return _simplest(frozenset(x | y for x in a for y in b))


def _holding(strings: set[str]) -> Query:
    """What a text holds that has one of the strings."""
    return _simplest(frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings))


def _item(op: str, arg) -> tuple[set[str] | None, Query]:
    """All strings that one part of an expression matches, if they are few, and what it asks for."""
    if op == "LITERAL":
        return {chr(arg).lower()}, ANYTHING
    if op == "IN" and all(str(kind) in ("LITERAL", "RANGE") for kind, _ in arg):
        chars = {chr(c).lower() for kind, x in arg for c in (range(x[0], x[1] + 1) if str(kind) == "RANGE" else [x])}
        return (chars if len(chars) <= 8 else None), ANYTHING
    if op == "SUBPATTERN":
        return _sequence(arg[-1])
    if op == "BRANCH":
        strings, queries = zip(*map(_sequence, arg[1]))
        return (None if None in strings else set().union(*strings)), _simplest(frozenset().union(*queries))
    if op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, part = arg
        strings, query = _sequence(part)
        if strings is not None and most == 1:
            return strings | ({""} if least == 0 else set()), ANYTHING
        return None, query if least else ANYTHING
    if op in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, ANYTHING
    return None, ANYTHING


def _sequence(parts) -> tuple[set[str] | None, Query]:
    query, run, whole = ANYTHING, {""}, True
    for op, arg in parts:
        strings, asked = _item(str(op), arg)
        if strings is not None and len(run) * len(strings) <= CHOICES:
            run = {a + b for a in run for b in strings}
        else:
            query = _both(_both(query, _holding(run)), asked if strings is None else ANYTHING)
            run, whole = strings or {""}, False
    return (run if whole else None), _both(query, _holding(run))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must hold to match an expression."""
    return _sequence(regex_parser.parse(pattern))[1]


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, key) for each text with that trigram; ``texts`` has key and text."""
    wanted = _constant(trigrams, "array<string>")
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram)))[0]
    return texts.select(F.explode(held).alias("trigram"), "key")


def candidates(texts: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """One row (key, rules) for each text that holds all trigrams of a set of some rule."""
    # The trigrams of a set are told apart by bits; 63 of them narrow a search as well as more would.
    parts = [(rule, number, part[:63]) for rule, query in queries.items() for number, part in enumerate(sorted(map(sorted, query)))]
    rows = [dict(rule=rule, part=number, wanted=trigram, bit=1 << place, all_bits=(1 << len(part)) - 1)
            for rule, number, part in parts for place, trigram in enumerate(part)]
    asked = texts.sparkSession.range(1).select(F.inline(_constant(
        rows, "array<struct<rule:int,part:int,wanted:string,bit:long,all_bits:long>>")))
    postings = trigram_postings(texts, sorted({row["wanted"] for row in rows}))
    # The table of wanted trigrams is as long as the rules, whatever the texts.
    met = postings.join(F.broadcast(asked), F.col("trigram") == F.col("wanted")).groupBy("key", "rule", "part", "all_bits").agg(F.bit_or("bit").alias("bits"))
    return met.where(F.col("bits") == F.col("all_bits")).groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _spans(text: Column, rule: Column) -> Column:
    """Start, rule number, end and kind of the secrets that a rule finds in a text."""
    def place(m: Column) -> Column:
        placed = F.arrays_zip(starts_of(m["gaps"], m["found"]).alias("start"), m["found"].alias("found"), m["tested"].alias("tested"))
        return F.transform(F.filter(placed, lambda x: F.length(x["tested"]) >= rule["least"]), lambda x: F.struct(
            x["start"].alias("start"), rule["number"].alias("rule"), (x["start"] + F.length(x["found"])).alias("end"), rule["kind"].alias("kind")))

    pattern = rule["pattern"]
    matches = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, 0).alias("found"),
                       F.regexp_extract_all(text, pattern, rule["group"]).alias("tested"))
    return F.transform(F.array(matches), place)[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with its ``secrets``: start, rule number, end and kind of
    each, ordered by start and rule.  Places count code points; the end is exclusive."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Rows are told apart by id and text, so that many copies of one text spread over all tasks.
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    queries = {n: trigram_query(rule.pattern) for n, rule in enumerate(rules)}
    indexed = {n: q for n, q in queries.items() if q != ANYTHING}
    found = candidates(texts, indexed).withColumnRenamed("key", "found_key")
    known = _constant([dict(rule._asdict(), number=n, indexed=n in indexed) for n, rule in enumerate(rules)],
                      "array<struct<kind:string,pattern:string,least:int,group:int,number:int,indexed:boolean>>")
    searched = F.filter(known, lambda r: F.when(r["indexed"], F.coalesce(F.array_contains("rules", r["number"]), F.lit(False)))
                        .otherwise(F.rlike("text", r["pattern"])))
    secrets = F.array_sort(F.flatten(F.transform(searched, lambda r: _spans(F.col("text"), r))))
    return texts.join(found, F.col("key") == F.col("found_key"), "left").select(F.col("id").alias(id_col), secrets.alias("secrets"))

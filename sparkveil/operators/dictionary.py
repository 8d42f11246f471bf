"""Dictionary entities: names, places, drugs and other types with no shape.

A term matches where it appears with exact case and is not preceded or
followed by a Unicode letter or digit.  Such a match always starts at the
first character of a run of letters and digits and ends at the last
character of a run.  So every text is cut into runs; for each run ``i`` and
each run count ``k`` up to the longest term's, the candidate is the text from
run ``i`` through run ``i + k - 1``.  Candidates are equi-joined to the term
table, which is fixed-size and broadcast after its size is checked, so the
exploded candidates never shuffle.  Only the matches are gathered per text to
resolve overlaps.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparkveil.functions.entities import every_start
from sparkveil.functions.offsets import item_starts

RUN = r"[\p{L}\p{N}]+"
#: The term table is broadcast only if its terms are sure to fit into this many characters.
MAX_BROADCAST_CHARS = 1 << 27


def prepare_terms(terms: DataFrame, term_col: str = "term", type_col: str = "entity_type",
                  run: str = RUN) -> DataFrame:
    """Distinct (term, entity_type) with the run count of each term.

    Only terms that begin and end with a letter or digit are kept here;
    :func:`irregular_term_hits` matches the others.
    """
    t = (terms.select(F.col(term_col).alias("term"), F.col(type_col).alias("entity_type"))
         .filter(F.col("term").isNotNull() & F.col("entity_type").isNotNull())
         .dropDuplicates(["term", "entity_type"])
         .filter(F.col("term").rlike(f"^{run}(?:.*{run})?$")))
    return t.withColumn("runs", F.size(F.regexp_extract_all(F.col("term"), F.lit(run), 0)))


def find_terms(df: DataFrame, key_col: str, text_col: str, terms: DataFrame,
               label_col: str = "entity", run: str = RUN, broadcast_terms: bool = True) -> DataFrame:
    """One row per kept span: key, entity (upper case), value, start_index, end_index.

    Overlaps: the earlier start wins, then the longer match, then the type
    first in alphabetical order.
    """
    hits = term_hits(df, key_col, text_col, terms, label_col, run, broadcast_terms)
    odd = irregular_term_hits(df, key_col, text_col, terms, label_col, run)
    if odd is not None:
        hits = hits.unionByName(odd)
    return resolve_overlaps(hits, key_col, label_col)


def irregular_term_hits(df: DataFrame, key_col: str, text_col: str, terms: DataFrame,
                        label_col: str = "entity", run: str = RUN):
    """Occurrences of terms that begin or end with a character that is not a
    letter or digit (such as ``Dr.``), which the run join cannot see.

    They are matched by one alternation (longest first) with the same
    boundary rule; such terms are few, so the pattern stays small.  Returns
    None when the dictionary has none.
    """
    t = (terms.select(F.col("term"), F.col("entity_type"))
         .filter(F.col("term").isNotNull() & (F.length("term") > 0) & F.col("entity_type").isNotNull())
         .filter(~F.col("term").rlike(f"^{run}(?:.*{run})?$")).dropDuplicates())
    odd = sorted({r.term for r in t.select("term").distinct().collect()}, key=lambda x: (-len(x), x))
    if not odd:
        return None
    body = "|".join(re.escape(x) for x in odd)
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{body})(?![\p{{L}}\p{{N}}])"
    found = (df.select(key_col, text_col).filter(F.col(text_col).isNotNull())
             .select(key_col, F.inline(every_start(F.col(text_col), pattern))))
    types = t.select(F.col("term").alias("value"), "entity_type")
    return (found.join(F.broadcast(types), "value")
            .select(key_col, F.upper("entity_type").alias(label_col), "value",
                    F.col("start_index").cast("int").alias("start_index"),
                    (F.col("start_index") + F.length("value")).cast("int").alias("end_index")))


def term_hits(df: DataFrame, key_col: str, text_col: str, terms: DataFrame,
              label_col: str = "entity", run: str = RUN, broadcast_terms: bool = True) -> DataFrame:
    """Every occurrence of every term, overlapping ones included.

    The term table is broadcast when its terms, each taken to be as long as
    the longest, stay within ``MAX_BROADCAST_CHARS``; otherwise the candidates shaped like some
    term meet the terms in a shuffled equi-join.
    """
    spark = df.sparkSession
    t = prepare_terms(terms, run=run)
    kinds = (t.groupBy("runs", F.contains("term", F.lit(" ")).alias("spaced"))
             .agg(F.count("*").alias("n"), F.min(F.length("term")).alias("shortest"), F.max(F.length("term")).alias("longest")).collect())
    n_terms, max_len = sum(kind["n"] for kind in kinds), max((kind["longest"] for kind in kinds), default=0)
    if n_terms == 0:
        return spark.createDataFrame([], f"{key_col} {dict(df.dtypes)[key_col]}, {label_col} string, "
                                         "value string, start_index int, end_index int")
    small = broadcast_terms and n_terms * max_len <= MAX_BROADCAST_CHARS
    text = F.col(text_col)
    runs = F.regexp_extract_all(text, F.lit(run), 0)
    gaps = F.split(text, run, -1)
    base = (df.select(key_col, text_col)
            .filter(text.isNotNull())
            .select(key_col, runs.alias("_runs"), gaps.alias("_gaps")))
    starts = item_starts(F.col("_gaps"), F.col("_runs"))
    cand = F.concat(*[_candidates(kind, with_gaps=not small) for kind in kinds])
    exploded = (base.withColumn("_starts", starts)
                .select(key_col, F.inline(cand)))
    if not small:
        exploded = _shaped_like_terms(exploded, t, run)
    right = t.select(F.col("term").alias("value"), "entity_type")
    hits = (exploded.join(F.broadcast(right) if small else right, "value", "inner")
            .select(key_col, F.upper("entity_type").alias(label_col), "value",
                    F.col("start_index").cast("int").alias("start_index"),
                    (F.col("start_index") + F.length("value")).cast("int").alias("end_index")))
    return hits


def _shaped_like_terms(candidates: DataFrame, terms: DataFrame, run: str) -> DataFrame:
    """The candidates as long as some term that has the same gaps between its runs.

    Only these can equal a term.  Terms have few shapes, which are broadcast
    (if they fit), so most candidates are gone before the shuffle.
    """
    shapes = terms.select(F.length("term").alias("_size"), F.regexp_replace("term", run, "").alias("gaps")).distinct()
    stats = shapes.agg(F.count("*").alias("n"), F.max(F.length("gaps")).alias("len")).first()
    if stats["n"] * (stats["len"] + 1) <= MAX_BROADCAST_CHARS:
        candidates = candidates.withColumn("_size", F.length("value")).join(F.broadcast(shapes), ["_size", "gaps"], "left_semi")
    return candidates


def _candidates(kind: Row, with_gaps: bool) -> Column:
    """Every candidate that a term of ``kind`` could equal.

    Such terms have k runs and either all hold a space or none does.  Of the
    places where k runs begin, only those where the text fits this and the
    terms' lengths are made into strings.
    """
    k = kind["runs"]

    def fits(i):
        last = i + (k - 1)
        spaces = [F.contains(F.get("_gaps", i + j), F.lit(" ")) for j in range(1, k)]
        size = F.get("_starts", last) + F.length(F.get("_runs", last)) - F.get("_starts", i)
        return (reduce(or_, spaces, F.lit(False)) == kind["spaced"]) & size.between(kind["shortest"], kind["longest"])

    places = F.slice(F.sequence(F.lit(0), F.size("_runs")), 1, F.greatest(F.size("_runs") - (k - 1), F.lit(0)))
    return F.transform(F.filter(places, fits), _candidate_builder(k, with_gaps))


def _candidate_builder(k: int, with_gaps: bool = False):
    """Element function joining the k runs from the i-th on and the gaps between
    them; ``with_gaps`` adds the gaps alone, joined."""
    def build(i):
        pieces = [F.get("_runs", i)]
        for j in range(1, k):
            pieces += [F.get("_gaps", i + j), F.get("_runs", i + j)]
        value = pieces[0] if k == 1 else F.concat(*pieces)
        gaps = [F.concat(F.lit(""), *pieces[1::2]).alias("gaps")] if with_gaps else []
        return F.struct(value.alias("value"), F.get("_starts", i).alias("start_index"), *gaps)
    return build


def resolve_overlaps(spans: DataFrame, key_col: str, label_col: str = "entity") -> DataFrame:
    """Keep non-overlapping spans per key: scan in (start, longer, label) order
    and keep a span that starts at or after the end of the last kept one."""
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("start_index").alias("s"), (-(F.col("end_index") - F.col("start_index"))).alias("neg_len"),
        F.col(label_col).alias("l"), F.col("value").alias("v"), F.col("end_index").alias("e"))))
    kept = F.aggregate(
        F.col("_all"),
        F.struct(F.lit(-1).alias("end"), F.array().cast(
            "array<struct<s:int,neg_len:int,l:string,v:string,e:int>>").alias("out")),
        lambda a, x: F.when(x["s"] >= a["end"],
                            F.struct(x["e"].alias("end"), F.concat(a["out"], F.array(x)).alias("out")))
        .otherwise(a))
    return (spans.groupBy(key_col).agg(ordered.alias("_all"))
            .select(key_col, F.explode(kept["out"]).alias("x"))
            .select(key_col, F.col("x.l").alias(label_col), F.col("x.v").alias("value"),
                    F.col("x.s").alias("start_index"), F.col("x.e").alias("end_index")))

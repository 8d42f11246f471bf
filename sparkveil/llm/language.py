"""Language of a text by prediction by partial matching.

For each language, a context tree holds how often each byte followed each
context of up to two bytes.  A byte costs its code length under the longest
context seen, with an escape to the next shorter one for bytes new to it; after
the last escape all 256 bytes are alike.  The counts are frozen once learnt, so
the cost of a byte depends on the two before it alone and is tabulated exactly.
A text gets the language whose tree codes it in the fewest bits.

Missing cases: a text that is NULL, empty or without a letter is ``und`` with
score 0.  Training rows without text or language are ignored; ties fall to the
language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sparkveil.llm import text_bytes as tb

#: Training texts per language, chosen by hash, and the longest text chosen.
TRAINING_TEXTS, TRAINING_CHARS = 400, 20_000
UNKNOWN = "und"


class ContextTrees(NamedTuple):
    languages: list[str]
    #: Number of each byte in the table; 0 stands for bytes that no tree knows
    #: and for the place before a text.
    symbols: np.ndarray
    #: Bits by (byte two before, byte before, byte) and language.
    bits: np.ndarray


def learn_counts(training: DataFrame) -> DataFrame:
    """How often each byte follows each context of up to two bytes, by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                for _, _, raw, offsets in tb.slices(batch.column(1).filter(pa.array(langs == lang))):
                    start = np.repeat(offsets[:-1], np.diff(offsets))
                    at, x = np.arange(len(raw)), raw.astype(np.int64)
                    grams = [x]
                    for order in (1, 2):
                        whole = at[at - start >= order]
                        grams.append((order << 24) + sum(x[whole - k] << (8 * k) for k in range(order + 1)))
                    gram, count = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram), pa.array(count)],
                                                     names=["lang", "gram", "n"])

    return training.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(counts: list[tuple[str, int, int]]) -> ContextTrees:
    """Tabulate code lengths from (language, gram, count) rows."""
    languages = sorted({c[0] for c in counts})
    seen = sorted({c[1] for c in counts if c[1] < 256})
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    bits = np.empty((n, n, n, max(1, len(languages))), np.float32)
    for k, lang in enumerate(languages):
        own = np.array([c[1:] for c in counts if c[0] == lang], np.int64)
        order, tables = own[:, 0] >> 24, []
        for o in range(3):
            gram, count = own[order == o].T
            table = np.zeros((n,) * (o + 1))
            table[tuple(symbols[(gram >> (8 * j)) & 255] for j in range(o, -1, -1))] = count
            tables.append(table)
        chance = np.full((n,), 1 / 256)
        for table in tables:
            # A context that has t bytes of d kinds escapes with probability d / (t + d).
            total, kinds = table.sum(-1, keepdims=True), (table > 0).sum(-1, keepdims=True)
            chance = np.where(table > 0, table, kinds * chance) / np.maximum(total + kinds, 1) + (total == 0) * chance
        bits[..., k] = -np.log2(chance)
    return ContextTrees(languages, symbols, bits.reshape(n ** 3, -1))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  texts: int = TRAINING_TEXTS, chars: int = TRAINING_CHARS) -> ContextTrees:
    """Learn from at most ``texts`` rows per language, of at most ``chars`` characters each.

    The rows are chosen by a hash of their id; only the counts reach the driver.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.length(text_col) <= chars)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("pick"))
    # A first cut by hash keeps the ranking small without leaving out rare languages.
    sizes = rows.groupBy("lang").count().select(F.col("lang").alias("of"), F.col("count").alias("n"))
    share = F.pmod("pick", F.lit(1 << 20)) / F.lit(1 << 20)
    likely = rows.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(share * F.col("n") <= 2 * texts + 50)
    ranked = likely.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text")))
    return build_trees([tuple(r) for r in learn_counts(ranked.where(F.col("rank") <= texts)).collect()])


def code_lengths(trees: ContextTrees, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text."""
    n = round(len(trees.bits) ** (1 / 3))
    x = trees.symbols[raw]
    one, two = np.zeros_like(x), np.zeros_like(x)
    one[1:], two[2:] = x[:-1], x[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    one[starts] = two[starts] = 0
    two[(starts + 1)[starts + 1 < len(x)]] = 0
    total = np.zeros((len(offsets) - 1, trees.bits.shape[1]))
    if len(starts):
        total[np.diff(offsets) > 0] = np.add.reduceat(trees.bits[(two * n + one) * n + x], starts, dtype=np.float64)
    return total


def predict_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``lang_pred``, ``score`` and ``bits_per_byte`` for each whole text.

    ``score`` is the language's share of the probability that all trees give
    to the text, each language being as likely as the next beforehand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, raw, offsets in tb.slices(batch.column(1)):
                size = np.diff(offsets)
                letters = batch.column(2)[first:end].to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                bits = code_lengths(model, raw, offsets)
                best = bits.argmin(1)
                least = bits[np.arange(len(bits)), best]
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(names[np.where(letters, best, -1)], pa.string()),
                     pa.array(np.where(letters, score, 0.0)), pa.array(least / np.maximum(size, 1))],
                    names=["id", "lang_pred", "score", "bits_per_byte"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), has_letter.alias("letters"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double, bits_per_byte double") \
        .withColumnRenamed("id", id_col)

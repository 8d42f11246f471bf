"""Quality rules for documents, with a verdict on each host.

Every document is measured and tested by itself.  The share of failing
documents of each host is then shrunk towards the corpus with a beta prior
fitted to all hosts, so that a host with few documents isn't judged by chance.
Documents of a host whose shrunk rate reaches the limit are rejected as well.

Missing cases: a NULL or empty text has no words and fails; a NULL host is a
host of its own; an empty table gives an empty result.  A document that occurs
twice is measured twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import text_bytes as tb
from sparkveil.session import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 8


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


def measure(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The columns of MEASURES for the texts of one slice."""
    found = tb.words(raw, offsets)
    sums = tb.prefix_sums(raw)
    salt = tb.mix(np.arange(1, len(offsets), dtype=np.uint64))
    chars = ((raw & 0xC0) != 0x80) & ~tb.SPACE[raw]

    lines = tb.runs(raw != 10, offsets)
    has_word = np.searchsorted(found.start, lines.start) < np.searchsorted(found.start, lines.end)
    line_hash = tb.span_hashes(sums, lines.start, lines.end) ^ salt[tb.row_of(lines.first)]
    dup_lines = np.zeros(len(lines.start), bool)
    dup_lines[has_word] = _repeated(line_hash[has_word])[1]

    row = tb.row_of(found.first)
    gram = tb.windows(tb.span_hashes(sums, found.start, found.end), REPEAT_WINDOW)
    inside = np.flatnonzero(row[:len(gram)] == row[len(row) - len(gram):])
    again = inside[_repeated(gram[inside] ^ salt[row[inside]])[0]]
    cover = np.zeros(len(row) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return (np.diff(found.first), tb.row_sums(chars, offsets), tb.row_sums(SYMBOLS[raw], offsets),
            tb.row_sums(dup_lines, lines.first), tb.row_sums(covered, found.first))


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Measures of each whole text: words, code points in words, symbols, lines
    that repeat an earlier line, and words in eight-word windows found more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, offsets in tb.slices(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], batch.column(1)[first:end],
                     *(pa.array(x, pa.int64()) for x in measure(raw, offsets))],
                    names=["id", "host", *MEASURES])

    plain = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                        F.col(text_col).cast("string").alias("text"))
    kind = dict(plain.dtypes)["id"]
    return plain.mapInArrow(run, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk with a beta prior whose mean and weight
    are fitted to the hosts' rates by moments."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * rate * rate) / F.sum("n") - F.pow(F.sum("failed") / F.sum("n"), 2)).alias("spread"),
        (F.count("*") / F.sum("n")).alias("per_doc"))
    # Part of the spread between hosts is chance: mean * (1 - mean) / n for each.
    noise = F.col("mean") * (1 - F.col("mean")) * F.col("per_doc")
    between = F.greatest(F.col("spread") - noise, F.lit(1e-6))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", "n", "failed", shrunk.alias("host_rate"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_words: int = 20, max_repeat_percent: int = 30, host_limit: float = 0.5) -> DataFrame:
    """Measures, own verdict and final verdict of every document.

    ``base_failed``: too few words, or too many of them in repeated windows.
    ``kept``: the document passes and its host's shrunk failure rate is below
    ``host_limit``.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = cut_lineage(measure_documents(docs, id_col, text_col, host_col).withColumn("base_failed", failed), "measures")
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), "host_rate")
    joined = measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")))
    return joined.select(F.col("id").alias(id_col), *MEASURES, "base_failed",
                         (~F.col("base_failed") & (F.col("host_rate") < host_limit)).alias("kept"), "host_rate")

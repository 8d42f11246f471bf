"""The documents that match a text best, by the words they share.

Each query ranks all documents.  A word counts more the fewer documents hold it,
and the oftener a document repeats it, with less gain each time, less in long
documents.  All scores are whole numbers, so they don't depend on the order in
which they are summed.

The index keeps, for each document, its length and the words that some query has.
A task searches it in blocks of documents, each block turned into one list of
documents per word.  For a query, the short lists are summed word by word into
accumulators.  These then act as one more list with a known highest value,
beside the long lists, in a search document by document: a document that only
stands in lists whose highest values together stay below the score of the last
of the best documents is skipped, and the rest are looked up in those lists only
while they can still reach it.  A task passes on its best documents for each
query, and the best of these are the result.

The queries are worked through in blocks of bounded size, each sent to all tasks.
Missing cases: a NULL text has no words; a query without words finds nothing; a
query that occurs twice is answered twice, under its id; of documents with equal
scores, the one with the smaller id comes first, and NULL before all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sparkveil.llm import text_bytes as tb
from sparkveil.session import cut_lineage

#: ASCII letters and digits, and every byte of other characters.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of query texts that a task holds at once.
QUERY_BYTES = 1 << 20
#: Entries of the index that a task searches at once.
BLOCK_ENTRIES = 1 << 22
#: A list is short if it holds at most this share of a block's documents.
SHORT = 1 / 8
#: Documents that are looked at together between two looks at the best so far.
STEP = 2048
SCALE, LENGTH_WEIGHT = 1_000_000_000, 20


class Block(NamedTuple):
    """One list of documents per word: entries ``first[w]`` to ``first[w + 1]`` belong to word w."""

    ids: np.ndarray
    norm: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    times: np.ndarray


class Best(NamedTuple):
    """The best documents of one query so far, best first."""

    score: np.ndarray
    id: np.ndarray

    def add(self, score: np.ndarray, ids: np.ndarray, most: int) -> Best:
        score, ids = np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort([ids, -score])[:most]
        return Best(score[order], ids[order])


NOTHING = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))
NO_ID = np.iinfo(np.int64).min


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice of texts, and each text's first word."""
    raw = tb.LOWER[raw]
    found = tb.runs(WORD[raw], offsets)
    return tb.span_hashes(tb.prefix_sums(raw), found.start, found.end), found.first


def index_documents(docs: DataFrame, words: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of words, and how often it has each of the given ones (sorted hashes)."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, end, raw, offsets in tb.slices(batch.column(1)):
                hashes, borders = word_hashes(raw, offsets)
                word = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                at = known[word] == hashes
                entry, times = np.unique(tb.row_of(borders)[at] * len(known) + word[at], return_counts=True)
                ends = pa.array(np.searchsorted(entry, np.arange(len(borders)) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(borders), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(entry % len(known), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    names=["id", "n_words", "words", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, words array<int>, times array<int>")


def document_counts(index: DataFrame, n_words: int) -> np.ndarray:
    """How many documents hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["word", "n"])

    # As many rows as the queries have words, however many documents there are.
    rows = index.select("words").mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(n_words, np.int64)
    for word, n in rows:
        counts[word] = n
    return counts


def word_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def _gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a word adds to a score, before its weight."""
    return SCALE * times // (1000 * times + LENGTH_WEIGHT * norm)


def search_block(block: Block, words: np.ndarray, weights: np.ndarray, best: Best, most: int) -> Best:
    """The best documents of one query, after the documents of a block."""
    size = block.first[words + 1] - block.first[words]
    words, size = words[size > 0], size[size > 0]
    if not len(words):
        return best
    n_docs = len(block.ids)
    short = size <= max(1, n_docs * SHORT)
    entries = np.concatenate([np.arange(block.first[w], block.first[w + 1]) for w in words[short]] or [np.zeros(0, np.int64)])
    docs = block.doc[entries]
    gains = np.repeat(weights[words[short]], size[short]) * _gain(block.times[entries], block.norm[docs])
    # Exact, as all sums stay below 2**53.
    summed = np.bincount(docs, gains, n_docs).astype(np.int64)
    summed_docs = np.flatnonzero(summed)

    lists = [(int(summed.max()), None)]
    least_norm = int(block.norm.min())
    for w in words[~short]:
        top = int(block.times[block.first[w]:block.first[w + 1]].max())
        lists.append((int(weights[w]) * (SCALE * top // (1000 * top + LENGTH_WEIGHT * least_norm)), w))
    lists.sort(key=lambda x: x[0])
    reach = np.cumsum([bound for bound, _ in lists])

    for low in range(0, n_docs, STEP):
        high = min(low + STEP, n_docs)
        worst = int(best.score[-1]) if len(best.score) == most else 1
        # Documents that stand in none of the lists from here on can't reach the worst of the best.
        needed = int(np.searchsorted(reach, worst))
        if needed == len(lists):
            break
        score = np.zeros(high - low, np.int64)
        seen = np.zeros(high - low, bool)
        for _, w in lists[needed:]:
            if w is None:
                score += summed[low:high]
                a, b = np.searchsorted(summed_docs, [low, high])
                seen[summed_docs[a:b] - low] = True
            else:
                a, b = block.first[w] + np.searchsorted(block.doc[block.first[w]:block.first[w + 1]], [low, high])
                at = block.doc[a:b]
                score[at - low] += weights[w] * _gain(block.times[a:b], block.norm[at])
                seen[at - low] = True
        docs = np.flatnonzero(seen)
        score, docs = score[docs], docs + low
        for k in range(needed - 1, -1, -1):
            able = score + reach[k] >= worst
            score, docs = score[able], docs[able]
            if not len(docs):
                break
            w = lists[k][1]
            if w is None:
                score = score + summed[docs]
                continue
            held = block.doc[block.first[w]:block.first[w + 1]]
            place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            has = held[place] == docs
            score[has] += weights[w] * _gain(block.times[block.first[w] + place[has]], block.norm[docs[has]])
        able = score >= worst
        if able.any():
            best = best.add(score[able], block.ids[docs[able]], most)
    return best


def _block(batches: list[pa.RecordBatch], n_words: int, n_docs: int, total_words: int) -> Block:
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = table.column("words").combine_chunks()
    word, times = lists.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
    order = np.argsort(word, kind="stable")
    length = table.column("n_words").to_numpy()
    norm = 50 + (50 * length * n_docs) // max(1, total_words)
    return Block(table.column("id").fill_null(NO_ID).to_numpy(), norm, np.searchsorted(word[order], np.arange(n_words + 1)),
                 doc[order], times[order].astype(np.int64))


def _search(docs: DataFrame, queries: list[tuple[object, str]], most: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of each task for each query: number of the query, document and score."""
    spark = docs.sparkSession
    asked = []
    for _, text in queries:
        raw = np.frombuffer(text.encode(), np.uint8)
        asked.append(np.unique(word_hashes(raw, np.array([0, len(raw)]))[0]))
    known = np.unique(np.concatenate([*asked, np.array([1], np.uint64)]))
    index = cut_lineage(index_documents(docs, known, id_col, text_col), "lexical-index")
    n_docs, total_words = index.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.array([word_weight(n_docs, n) for n in document_counts(index, len(known)).tolist()], np.int64)
    shared = spark.sparkContext.broadcast(([np.searchsorted(known, a) for a in asked], weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weight = shared.value
        best = [NOTHING] * len(words)
        held: list[pa.RecordBatch] = []

        def search() -> None:
            block = _block(held, len(weight), n_docs, total_words)
            for q, its_words in enumerate(words):
                best[q] = search_block(block, its_words, weight, best[q], most)
            held.clear()

        entries = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                entries += len(batch.column(2).flatten()) + batch.num_rows
            if entries >= BLOCK_ENTRIES:
                search()
                entries = 0
        if held:
            search()
        ids = np.concatenate([b.id for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.id) for b in best]), pa.int64()), pa.array(ids, pa.int64(), mask=ids == NO_ID),
             pa.array(np.concatenate([b.score for b in best]), pa.int64())], names=["query", "doc_id", "score"])

    found = index.where("size(words) > 0").mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame([(q, None if name is None else str(name)) for q, (name, _) in enumerate(queries)], "number long, name string")
    # One row for each query of the block.
    return ranked.join(F.broadcast(names), F.col("query") == F.col("number")).select("name", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Per query: the ``most`` documents with the highest scores above 0, with rank and score."""
    kind = dict(queries.dtypes)[query_id_col]
    found, block, held = [], [], 0
    for name, text in queries.select(F.col(query_id_col), F.coalesce(F.col(query_text_col).cast("string"), F.lit(""))).toLocalIterator():
        block.append((name, text))
        held += len(text)
        if held >= QUERY_BYTES:
            found.append(_search(docs, block, most, id_col, text_col))
            block, held = [], 0
    if block or not found:
        found.append(_search(docs, block, most, id_col, text_col))
    return reduce(DataFrame.union, found).select(F.col("name").cast(kind).alias(query_id_col), "rank", "doc_id", "score")

"""Best documents against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkveil.llm import lexical_search
from sparkveil.llm.lexical_search import NOTHING, Block, best_documents, search_block
from tests.llm.texts import SCHEMA, documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, most):
    counts = [(r[0], Counter(terms(r[1]))) for r in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, count in counts:
            m = 50 + 50 * sum(count.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                        for t in set(terms(text)) if t in count)
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("step, short, most", [(2048, 1 / 8, 50), (7, 1 / 8, 5), (16, 0, 3), (16, 1, 3), (5, 1 / 4, 1)])
def test_block_search_skips_no_document(monkeypatch, step, short, most):
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "SHORT", short)
    rng = np.random.RandomState(step)
    times = rng.poisson(np.geomspace(0.01, 2, 30), (400, 30))
    norm, weights = rng.randint(50, 300, 400), rng.randint(0, 5000, 30)
    word, doc = np.nonzero(times.T)
    block = Block(rng.permutation(400), norm, np.searchsorted(word, np.arange(31)), doc, times.T[word, doc])
    gains = weights * (10**9 * times // (1000 * times + 20 * norm[:, None]))
    for words in (rng.permutation(30)[:k] for k in (1, 2, 5, 12, 30)):
        score = gains[:, words].sum(1)
        order = [i for i in np.lexsort([block.ids, -score]) if score[i] > 0][:most]
        best = search_block(block, words, weights, NOTHING, most)
        assert best.score.tolist() == score[order].tolist() and best.id.tolist() == block.ids[order].tolist()


@pytest.mark.parametrize("entries", [1 << 22, 300])
def test_equal_to_plain_scores(spark, monkeypatch, entries):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "é", "X", "7", "日")]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(1, 60))) for _ in range(300)]
    rows = documents() + [(1000 + i, t, None, None, 0) for i, t in enumerate(texts + texts[:30])] + [(None, texts[3], None, None, 0)]
    queries = [(i, " ".join(rng.sample(words, 6)) + ", " + (texts[i] or "")) for i in range(12)]
    queries += [(50, None), (51, "--"), (52, "nowhere"), (53, "one"), (3, "a B c"), (None, "a-a A")]
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", entries)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = best_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, found), key=str) == plain_ranking(rows, queries, 20)


def test_query_blocks_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 10)
    docs = spark.createDataFrame([(1, "red fox", 5), (2, "red", 6), (3, None, 7)], "key long, body string, score int")
    queries = spark.createDataFrame([("p", "the red fox"), ("q", "fox red red fox")], "name string, text string")
    found = best_documents(docs, queries, 5, "key", "body", "name").collect()
    assert [(r[0], r[1], r[2]) for r in sorted(found)] == [("p", 1, 1), ("p", 2, 2), ("q", 1, 1), ("q", 2, 2)]
    assert best_documents(docs.limit(0), queries, 5, "key", "body", "name").collect() == []
    assert best_documents(docs, queries.limit(0), 5, "key", "body", "name").collect() == []

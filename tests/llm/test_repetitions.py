"""Runs against a search over all periods, and the tree against plain comparison."""

from __future__ import annotations

import random
import re

import numpy as np

from sparkveil.llm.repetitions import find_runs, runs_of, suffix_tree
from tests.llm.texts import SCHEMA, documents


def plain_runs(words):
    """Every maximal stretch for every period; of equal stretches, the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    # A stretch with period q and a smaller one that divides it is the same stretch for both.
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice([10, 40, 300]):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20]))]
        words += (unit * 9)[:len(unit) * rng.randrange(1, 8) + rng.randrange(len(unit))]
    return words


def test_runs_of_short_alphabets():
    for seed in range(300):
        words = repetitive(seed)
        assert [tuple(map(int, r)) for r in runs_of(np.unique(words, return_inverse=True)[1])] == plain_runs(words), words


def test_tree_order_and_common_starts():
    rng = random.Random(2)
    for _ in range(40):
        words = [rng.randrange(3) for _ in range(rng.randrange(1, 60))]
        tree = suffix_tree(np.array(words))
        assert tree.order.tolist() == sorted(range(len(words) + 1), key=lambda i: words[i:])
        pairs = [(a, b) for a in range(len(words) + 1) for b in range(a)]
        common = tree.common(*np.array(pairs).T)
        for (a, b), n in zip(pairs, common):
            assert words[a:a + n] == words[b:b + n] and words[a + n:a + n + 1] != words[b + n:b + n + 1]


def test_equal_to_a_plain_search(spark):
    texts = [" ".join(repetitive(s)) for s in range(200)] + ["\n ä  ä\tä\x0bä ä ä ", "a b " * 4, "a b a b a b a", "z " * 20_000 + "y"]
    rows = documents() + [(5000 + i, t, None, None, 0) for i, t in enumerate(texts)] + [(None, "x " * 9, None, None, 0)] * 2
    found = find_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        runs = plain_runs(words) if len(set(words)) > 2 or len(words) < 999 else [(0, 20_000, 1)]
        expected.append((row[0], len(words), runs, plain_collapse(words, runs)))
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in found), key=str) == sorted(expected, key=str)


def test_other_columns_and_no_rows(spark):
    docs = spark.createDataFrame([("n", "a a a a a a", 1, 2)], "name string, body string, runs int, id int")
    assert [tuple(r)[0::3] for r in find_runs(docs, "name", "body").collect()] == [("n", "a")]
    assert find_runs(docs.limit(0), "name", "body").collect() == []

"""The string kernel against all subsequences, and held-out accuracy on disguised insults."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from sparkveil.llm import toxicity
from tests.llm.texts import SCHEMA, documents, sentence


def plain_kernel(a: str, b: str) -> float:
    def weights(word):
        found = Counter()
        for at in itertools.combinations(range(len(word)), toxicity.SUBSEQUENCE):
            found["".join(word[i] for i in at)] += toxicity.DECAY ** (at[-1] - at[0] + 1)
        return found

    a, b = weights(a), weights(b)
    return sum(a[k] * b[k] for k in a)


def test_kernel_counts_all_common_subsequences():
    words = ["idiot", "id-iot", "idot", "table", "it", "aaaa"]
    array = np.array([list(w.encode().ljust(6, b"\0")) for w in words], np.uint8)
    found = toxicity.subsequence_kernel(array[:, None], np.where(array == 0, 1, array)[None])
    assert np.allclose(found, [[plain_kernel(a, b) for b in words] for a in words], rtol=1e-4)


def test_likeness_is_the_normalised_kernel():
    words = ["idiot", "idi", "xdixoxt", "table", "aaaa", "zz", "tabletable"]
    array = np.array([list(w.encode().ljust(16, b"\0")) for w in words], np.uint8)
    own = [max(plain_kernel(w, w), 1e-9) for w in words]
    expected = [[plain_kernel(a, b) / (x * y) ** 0.5 for b, y in zip(words[:4], own)] for a, x in zip(words, own)]
    assert np.allclose(toxicity.likeness(array, array[:4, :7]), np.array(expected) ** toxicity.SHARPNESS, atol=1e-4)


def test_disguised_insults_in_held_out_texts(spark):
    # The insults are made up for the test.
    rng = random.Random(4)
    insults = ["zwurbler", "quixnarr", "vomplitz"]

    def text(toxic, disguise=False):
        words = sentence(rng, 60)
        if toxic:
            word = rng.choice(insults)
            at = rng.randrange(2, 6)
            words[rng.randrange(60)] = rng.choice([word[:at] + "*" + word[at:] + ".", ".".join(word), word[:at] + word[at - 1:]]) if disguise else word
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), i % 3 == 0) for i in range(300)]
    machine = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic boolean"))
    new = [(i, text(i % 2 == 0, True), None, None, 0) for i in range(100)]
    found = toxicity.score_documents(spark.createDataFrame(new, SCHEMA), machine).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in found) >= 97
    marks = spark.createDataFrame([(1, "a1b2 --- 77.5% x_y", None, None, 0)], SCHEMA)
    assert toxicity.score_documents(marks, machine).first()["score"] < 0.5
    odd = toxicity.score_documents(spark.createDataFrame(documents(), SCHEMA), machine).collect()
    assert len(odd) == len(documents()) and all(0 <= r["score"] < 0.5 for r in odd)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, toxic int")
    assert toxicity.train(docs) is None and toxicity.train(docs.where("false")) is None
    assert toxicity.score_documents(docs, None).first()["score"] == 0.0

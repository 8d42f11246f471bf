"""Code lengths against a plain escape rule, and accuracy on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from sparkveil.llm import language
from tests.llm.texts import SCHEMA, documents

STEMS = {"aa": "ka lo mi nu", "bb": "lok nim kal uno", "cc": "éka lö mi nu"}


def sample(lang, rng, n=12):
    return " ".join("".join(rng.choice(STEMS[lang].split()) for _ in range(3)) for _ in range(n))


def plain_bits(training: list[bytes], text: bytes) -> float:
    following = defaultdict(Counter)
    for t in training:
        for i in range(len(t)):
            for order in range(min(i, 2) + 1):
                following[t[i - order:i]][t[i]] += 1
    total = 0.0
    for i, byte in enumerate(text):
        for order in range(min(i, 2), -1, -1):
            seen = following.get(text[i - order:i])
            if seen and byte in seen:
                total -= math.log2(seen[byte] / (sum(seen.values()) + len(seen)))
                break
            if seen:
                total -= math.log2(len(seen) / (sum(seen.values()) + len(seen)))
        else:
            total += 8
    return total


def test_code_lengths_and_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, sample(lang, rng), lang, None, 0) for i, lang in enumerate(list(STEMS) * 30)] + [(99, None, "aa", None, 0), (98, "x", None, None, 0)]
    trees = language.fit_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert trees.languages == list(STEMS)
    texts = ["", sample("aa", rng), "\U0001f600 new! bytes", "k", sample("cc", rng)]
    raw = [t.encode() for t in texts]
    found = language.code_lengths(trees, np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    for k, lang in enumerate(trees.languages):
        training = [r[1].encode() for r in rows if r[2] == lang and r[1]]
        assert np.allclose(found[:, k], [plain_bits(training, t) for t in raw], rtol=1e-4, atol=1e-3)
    new = [(i, sample(lang, rng), lang, None, 0) for i, lang in enumerate(list(STEMS) * 20)]
    predicted = language.predict_languages(spark.createDataFrame(new, SCHEMA), trees).collect()
    assert all(r["lang_pred"] == new[r["doc_id"]][2] and 0.9 < r["score"] <= 1 for r in predicted)


def test_odd_texts_and_no_training(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = {r["doc_id"]: r for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    for doc_id, text, *_ in documents():
        assert (found[doc_id]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    empty = language.fit_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language.predict_languages(docs, empty).collect()} == {"und"}

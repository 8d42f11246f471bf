"""Quality measures against plain Python, and the pull of a host's rate."""

from __future__ import annotations

import re
from collections import Counter

from sparkveil.llm.host_quality import judge_documents
from tests.llm.texts import SCHEMA, documents

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(grams)
    covered = {k for i, g in enumerate(grams) if count[g] > 1 for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(covered), failed)


def test_measures_equal_plain_python(spark):
    rows = documents() + [(900, " ".join(map(str, range(30))) + "\n" + " ".join(map(str, range(12))), "en", "src1", 0)]
    found = judge_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), host_limit=1.01).collect()
    assert {r[0]: tuple(r)[1:7] for r in found} == {r[0]: expected(r[1]) for r in rows}
    assert all(r["kept"] != r["base_failed"] for r in found)


def test_only_a_host_with_enough_failures_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, "bad" if i % 10 else good, None, "junk", 0) for i in range(200)]
    rows += [(1000 + i, good, None, f"site{i % 4}", 0) for i in range(400)]
    rows += [(2000, "bad", None, "single", 0), (2001, good, None, None, 0)]
    found = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(found[i] for i in range(200)) and found[2001]
    assert all(found[1000 + i] for i in range(400)) and not found[2000]


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []

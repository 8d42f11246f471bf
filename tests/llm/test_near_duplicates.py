"""Near duplicates against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import itertools
import re

import pytest

from sparkveil.llm import near_duplicates as operator
from sparkveil.llm.components import connected_components
from sparkveil.llm.near_duplicates import near_duplicates
from tests.llm.texts import SCHEMA, documents


def expected(rows, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [85, 80])
def test_classes_equal_those_of_all_pairs(spark, percent):
    rows = documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), percent=percent).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows, percent)


def test_rows_of_band_keys_hold_no_lists(spark, monkeypatch):
    written = {}

    def cut_lineage(df, name):
        written[name] = df.dtypes
        return original(df, name)

    original = operator.cut_lineage
    monkeypatch.setattr(operator, "cut_lineage", cut_lineage)
    near_duplicates(spark.createDataFrame(documents(), SCHEMA))
    assert dict(written["bands"])["key"] == "bigint"
    assert [name for name, kind in written["bands"] if kind.startswith("array")] == []


def test_empty_table_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", 5, 6), (2, "a b c d e f", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, component_id long")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(1, 2, 1, True), (2, 2, 1, False)]
    assert near_duplicates(docs.where("false")).collect() == []


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 150)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100, 150: 150, 200: 150}

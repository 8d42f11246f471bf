"""Shards: laws that must hold, and the smallest capacity against all cuts."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np

from sparkveil.llm.shards import assign_shards, cut_groups
from tests.llm.texts import SCHEMA, documents


def test_capacity_is_the_smallest_of_all_cuts():
    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 2, 3, 9, 40]) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        cuts = cut_groups(np.array(sizes), shards)
        assert cuts[-1] == len(sizes) and cuts == sorted(cuts)
        most = max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        every = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert most == min(max(sum(sizes[a:b]) for a, b in zip([0, *c], [*c, len(sizes)])) for c in every)


def test_one_large_group_leaves_the_other_shards_even():
    sizes = np.array([10] * 50 + [600] + [10] * 50)
    cuts = cut_groups(sizes, 11)
    parts = sorted(int(sizes[a:b].sum()) for a, b in zip([0, *cuts], cuts))
    assert parts[-1] < 700 and parts[0] > 50


def test_rows_sizes_and_slots(spark):
    rows = documents() + [(1, "again", None, None, 0)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(4), 6).collect()
    texts = {r[0]: (r[1] or "").encode() for r in documents()}
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in found:
        if r["doc_id"] != 1:
            assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 8, zlib.crc32(texts[r["doc_id"]]))
            by_text[texts[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values()) and set(slots) <= set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(spark.createDataFrame([], SCHEMA), 6).collect() == []

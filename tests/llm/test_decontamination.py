"""Passages found with and without edits, and alignment against the full table."""

from __future__ import annotations

import random

import numpy as np

from sparkveil.llm import decontamination as dc
from tests.llm.texts import SCHEMA, documents, sentence


def plain_distance(text: bytes, window: bytes) -> int:
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(window, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j - 1] + (a != b), cost[j] + 1, new[-1] + 1))
        cost = new
    return min(cost)


def test_alignment_over_all_diagonals_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(40):
        text, window = (bytes(rng.choice(b"abc") for _ in range(n)) for n in (30, 12))
        found, _ = dc.align(np.frombuffer(text, np.uint8), np.frombuffer(window, np.uint8), -12, 30)
        assert found == plain_distance(text, window)


def test_passages_with_edits_and_clean_documents(spark):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, n, 10**6))) for i, n in enumerate([16, 25, 40, 90])] + [(7, None), (8, "short"), (9, "")]
    rows, expected = documents(), set()
    for k in range(60):
        item, text = items[k % 4]
        before, after = (" ".join(sentence(rng, rng.randrange(0, 60))) for _ in range(2))
        passage = list(text if k % 3 else text.upper())
        for _ in range(k % 4):
            at = rng.randrange(len(passage))
            passage[at:at + 1] = rng.choice([[], ["z"], ["z", passage[at]]])
        rows.append((1000 + k, f"{before} {''.join(passage)} {after}", None, None, 0))
        expected.add((1000 + k, item))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = dc.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    assert dc.decontaminate(docs, benchmark).count() == len(documents())
    assert dc.find_leaks(docs, benchmark.where("false")).collect() == []


def test_every_part_of_an_item_is_found():
    rng = random.Random(5)
    item = " ".join(sentence(rng, 90, 10**6)).encode()
    for start in range(0, len(item) - dc.WINDOW_BYTES, 7):
        part = item[start:start + dc.WINDOW_BYTES]
        edited = part[:30] + b"#" + part[31:60] + part[61:]
        texts = [b"0123456789" + part + b"0123456789", edited, part[:50]]
        raw, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        found = {r: (i, s, e) for r, i, s, e in dc.find_in_slice(dc.index_items([(4, item)]), raw, offsets)}
        assert found[0] == (4, 10, 0) and found[1][2] == 2 and set(found) == {0, 1}


def test_blocks_give_the_same_leaks(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_BYTES", 100)
    texts = [" ".join(sentence(random.Random(i), 30, 10**6)) for i in range(5)]
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in dc.find_leaks(docs, items).collect()) == [(i, i, 0) for i in range(5)]


def test_repetitive_texts_and_items_with_blanks(monkeypatch):
    blank = "_" * 60
    items = [(i, f"question {i}{i}{i} name {blank} and the date of reply {i}{i}{i}".encode()) for i in range(5)]
    block = dc.index_items(items)

    def find(text: bytes) -> list:
        return sorted(dc.find_in_slice(block, np.frombuffer(text, np.uint8), np.array([0, len(text)])))

    assert find(b"_" * 1_000_000) == []
    rng = random.Random(3)
    form = " ".join(f"{' '.join(sentence(rng, 4))} {blank}" for _ in range(60)).encode()
    text = form + b"_" * 5000 + b" " + items[3][1] + b" " + form
    whole = find(text)
    assert (0, 3, len(form) + 5001, 0) in whole
    monkeypatch.setattr(dc, "PAIRS", 1000)
    assert find(text) == whole


def test_shortened_texts_keep_every_short_passage():
    rng = random.Random(4)
    for unit in (b"_", b"=-", b"abcde fgh ij"):
        text = bytes(rng.choices(b"xyz", k=300)) + unit * (9000 // len(unit)) + bytes(rng.choices(b"xyz", k=300))
        short, place = dc.shorten(np.frombuffer(text, np.uint8))
        assert len(short) < 3000 and bytes(np.frombuffer(text, np.uint8)[place]) == bytes(short)
        passages = [{t[i:i + dc.REACH] for i in range(len(t) - dc.REACH + 1)} for t in (text, bytes(short))]
        assert passages[0] == passages[1]

"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence

import pytest

from sparkveil.llm import line_dedup as ld, line_words
from tests.llm.texts import SCHEMA, documents, sentence


def distance(a: Sequence, b: Sequence) -> int:
    cost = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(cost[j - 1] + (x != y), cost[j] + 1, new[-1] + 1))
        cost = new
    return cost[-1]


def similar(a: bytes, b: bytes, edits: int) -> bool:
    """Within ``edits`` bytes or a tenth of the shorter line's words."""
    one, two = a.split(), b.split()
    return distance(one, two) <= min(len(one), len(two)) // 10 or distance(a, b) <= edits


def edited(line: str, edits: int, rng: random.Random) -> str:
    chars = list(line)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], ["z"], ["y", chars[at]]])
    return "".join(chars)


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_those_of_all_pairs(spark, edits):
    rng = random.Random(edits)
    pool = [" ".join(sentence(rng, 9)) + " ende é" for _ in range(12)]
    rows = [(i, "\n".join(edited(rng.choice(pool), rng.randrange(4), rng) if rng.random() < 0.8 else "short" for _ in range(4)), None, None, 0)
            for i in range(30)]
    lines = [(r[0], k, t.encode()) for r in rows for k, t in enumerate(r[1].split("\n"))]
    group = list(range(len(lines)))
    for i, j in itertools.combinations(range(len(lines)), 2):
        one, two = lines[i][2], lines[j][2]
        if group[i] != group[j] and (one == two or min(len(one), len(two)) >= ld.MIN_BYTES and similar(one, two, edits)):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    expected = {(*line[:2], lines[g][0]) for line, g, i in zip(lines, group, range(len(lines))) if g != i}
    found = ld.repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), edits=edits).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_documents_keep_first_lines_and_all_columns(spark):
    line = "this line is long enough to be compared with others"
    rows = [(1, f"{line}\nown one", "en", "a", 1), (2, f"own two\n{line}\n\nlast", "en", "a", 1), (3, f"{line}!", "de", None, 1), (4, None, None, None, None)]
    found = ld.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: f"{line}\nown one", 2: "own two\n\nlast", 4: None}
    odd = ld.drop_repeated_lines(spark.createDataFrame(documents(), SCHEMA))
    # Of the two chains of edited copies (41 to 70 and 71 to 110), and of copies, only the first stay.
    assert sorted(r["doc_id"] for r in odd.collect()) == [*range(1, 42), 71, *range(114, 122), *range(123, 129)]
    assert ld.repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_lines_repeat_only_equal_ones(spark):
    text = "Contents\n \nthis line is long enough to be compared with others\n\nété"
    rows = [(1, text, None, None, 0), (2, text, None, None, 0), (3, "Content\n \nété\nContents\nContents", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in ld.repeated_lines(docs).collect()} == {(2, 0, 1), (2, 2, 1), (2, 4, 1), (3, 2, 1), (3, 3, 1), (3, 4, 1)}
    assert {r["doc_id"]: r["text"] for r in ld.drop_repeated_lines(docs).collect()} == {1: text, 3: "Content\n "}


def test_distance_of_pairs_of_all_lengths():
    rng = random.Random(9)
    pairs = []
    for _ in range(600):
        one = "".join(rng.choice("ab") for _ in range(rng.randrange(4, 12)))
        pairs.append((one.encode(), edited(one, rng.randrange(4), rng).encode()))
    for edits in (1, 2, 3):
        assert ld.within_distance(*zip(*pairs), edits).tolist() == [distance(a, b) <= edits for a, b in pairs]
    long = b"0123456789" * 100_000
    found = ld.within_distance([long] * 4 + [b"ab"] * 3000, [long + b"x", b"y" + long[1:], long[:500_000] + long[500_002:], long[::-1]] + [b"b"] * 3000, 1)
    assert found.tolist() == [True, True, False, False] + [True] * 3000


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    # Half of all lines hold one passage, which alone must not make them similar.
    passage = [f"common{i}" for i in range(12)]
    lines = []
    for size in (10, 19, 20, 45, 80) * 4:
        first = rng.choices(words, k=size)
        if rng.random() < 0.5:
            first[3:3] = passage
        lines.append(first)
        for changes in (len(first) // 10, len(first) // 10 + 1):
            other = list(first)
            for at in rng.sample(range(len(first)), changes):
                other[at] = f"changed{rng.randrange(10**6)}"
            lines.append(other)
    rng.shuffle(lines)
    rows = [(i, " ".join(line), None, None, 0) for i, line in enumerate(lines)]
    first = list(range(len(lines)))
    for i, j in itertools.combinations(first[:], 2):
        if first[i] != first[j] and similar(rows[i][1].encode(), rows[j][1].encode(), 1):
            low, high = sorted((first[i], first[j]))
            first = [low if f == high else f for f in first]
    found = ld.repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), edits=1).collect()
    assert {tuple(r) for r in found} == {(i, 0, f) for i, f in enumerate(first) if f != i}
    assert len(found) >= 20


def test_words_of_scripts_without_blanks():
    # Made-up characters in a row, each of which counts as a word.
    line = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    others = [line[:5] + "丁丁" + line[7:30] + line[31:], "丁丁丁丁丁" + line[5:], line, ""]
    assert line_words.within_words([line.encode()] * 4, [o.encode() for o in others]).tolist() == [True, False, True, False]


def test_lines_of_many_words_may_lack_two_blanks(spark):
    rng = random.Random(6)
    lines = [[f"word{rng.randrange(10**6)}" for _ in range(size)] for size in range(10, 30)]
    # Two blanks less change four words, more than a tenth.
    joined = [" ".join(line[:3]) + " ".join(line[3:7]) + " ".join(line[7:]) for line in lines]
    rows = [(i, text, None, None, 0) for i, text in enumerate([" ".join(line) for line in lines] + joined)]
    found = ld.repeated_lines(spark.createDataFrame(rows, SCHEMA), edits=2).collect()
    assert {tuple(r) for r in found} == {(i + len(lines), 0, i) for i in range(len(lines))}

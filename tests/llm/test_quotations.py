"""Conversations restored from quotes.  All messages are made up for the test."""

from __future__ import annotations

from sparkveil.llm.quotations import build_conversations


def build(spark, rows):
    found = build_conversations(spark.createDataFrame(rows, "message_id long, text string, root string, depth int")).collect()
    return {r["message_id"]: (r["conversation_id"], r["depth"], r["parent_id"], r["text"]) for r in found}


def test_nested_partial_and_missing_quotes(spark):
    rows = [
        (1, "Where is the key?\n\nI need it today.", None, 0),
        (2, "Under the mat.\n> Where is the  KEY?\n>\n> I need it today.", None, 0),
        (3, "Thanks!\n> Under the mat.\n> > Where is the key?\n> >\n> > I need it today.", None, 0),
        (4, "> I need it today.\n\nSo do I.", None, 0),
        (5, "No idea.\n> never said by anyone", None, 0),
        (6, None, None, 0), (7, "", None, 0), (8, "> > only deep\n" + ">" * 50_000, None, 0),
        (9, "Where is the key?\n\nI need it today.", None, 0),
        (10, "Quoting myself\n> Quoting myself", None, 0),
    ]
    found = build(spark, rows + rows[:2])
    assert found[1] == (1, 0, None, "Where is the key?\n\nI need it today.")
    assert found[2] == (1, 1, 1, "Under the mat.")
    assert found[3] == (1, 2, 2, "Thanks!")
    assert found[4][:3] == (1, 1, 1) and found[4][3].strip() == "So do I."
    assert [found[i][:3] for i in (5, 6, 7, 8, 9, 10)] == [(i, 0, None) for i in (5, 6, 7, 8, 9, 10)]


def test_long_chain_and_empty_table(spark):
    rows = [(i, f"answer {i}" + (f"\n> answer {i - 1}" if i else "") + (f"\n> > answer {i - 2}" if i > 1 else ""), None, 0) for i in range(40)]
    assert {k: v[:3] for k, v in build(spark, rows).items()} == {i: (0, i, i - 1 if i else None) for i in range(40)}
    assert build(spark, []) == {}

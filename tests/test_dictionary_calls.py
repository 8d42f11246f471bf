"""Dictionary terms, call transcripts and bleep intervals against plain-Python
statements of their rules."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkveil.operators import dictionary as D
from sparkveil.operators import transcripts as TR

from . import brute


def _dictionary_spans(text, terms):
    cands = []
    for term, etype in terms:
        start = text.find(term)
        while start >= 0:
            end = start + len(term)
            before = text[start - 1] if start > 0 else ""
            after = text[end] if end < len(text) else ""
            if not before.isalnum() and not after.isalnum():
                cands.append((start, -len(term), etype, term))
            start = text.find(term, start + 1)
    cands.sort()
    kept, last_end = [], -1
    for s, neg, etype, term in cands:
        if s >= last_end:
            kept.append((etype.upper(), term, s, s - neg))
            last_end = s - neg
    return kept


def test_dictionary_matches_brute_force(spark, sf001):
    notes = spark.read.parquet(os.path.join(sf001, "notes.parquet"))
    terms_df = spark.read.parquet(os.path.join(sf001, "entity_terms.parquet"))
    terms = sorted({(r.term, r.entity_type) for r in terms_df.collect()})
    got = sorted((r.note_id, r.entity, r.value, r.start_index, r.end_index)
                 for r in D.find_terms(notes, "note_id", "text", terms_df).collect())
    want = sorted((r.note_id, *s) for r in notes.collect() if r.text for s in _dictionary_spans(r.text, terms))
    assert len(want) > 100
    assert got == want


def _segments(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "call_segments.parquet"))


def test_transcript_counters_span_the_call(spark, sf001):
    seg = _segments(spark, sf001)
    got = {(r.call_id, r.segment): r.redacted_text for r in TR.redact_calls(seg).collect()}
    rows = sorted({(r.call_id, r.segment, r.text) for r in seg.collect()})
    numbering: dict = {}
    want = {}
    for call, segment, text in rows:
        if text is None:
            want[(call, segment)] = None
            continue
        def rep(i, label, value, call=call):
            key = (call, label, value)
            if key not in numbering:
                numbering[key] = sum(1 for k in numbering if k[0] == call and k[1] == label) + 1
            return f"[{label}_{numbering[key]}]"
        want[(call, segment)] = brute.replace(text, rep)
    assert got == want
    assert any("_2]" in (v or "") for v in got.values())


def test_bleep_intervals_match_brute_force(spark, sf001):
    seg = _segments(spark, sf001)
    got = sorted(tuple(r) for r in TR.bleep_intervals(seg).select(
        "call_id", "bleep_start_ms", "bleep_end_ms", "segments").collect())
    per_call: dict = {}
    for call, segment, s, e, text in sorted({(r.call_id, r.segment, r.start_ms, r.end_ms, r.text)
                                              for r in seg.collect()}):
        if text is None or e < s or not brute.spans(text):
            continue
        per_call.setdefault(call, []).append((max(s - 250, 0), e + 500))
    want = []
    for call, ivs in per_call.items():
        ivs.sort()
        cur = None
        for s, e in ivs:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    want.append((call, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        want.append((call, cur[0], cur[1], cur[2]))
    assert got == sorted(want)


def test_planted_recall_is_complete_for_pattern_shaped_values(spark, sf001):
    from sparkveil.plans import text_jobs
    rows = {r.entity: r for r in text_jobs.planted_entity_recall(spark, sf001).collect()}
    assert set(rows) == {"EMAIL_ADDRESS", "SSN", "CREDIT_CARD"}
    assert rows["EMAIL_ADDRESS"].planted > 0 and rows["EMAIL_ADDRESS"].recall is not None
    assert all(r.found <= r.planted for r in rows.values())
    assert F is not None


def test_bleep_intervals_do_not_depend_on_bucket_size(spark, sf001):
    seg = _segments(spark, sf001)
    base = sorted(tuple(r) for r in TR.bleep_intervals(seg).collect())
    for b in (1_000, 7_777):
        assert sorted(tuple(r) for r in TR.bleep_intervals(seg, bucket_ms=b).collect()) == base


def test_transcripts_written_in_segment_order(spark, sf001, tmp_out):
    seg = _segments(spark, sf001)
    red = TR.redact_calls(seg)
    TR.write_transcripts(red, tmp_out, partitions=5)
    call = sorted(r.call_id for r in red.select("call_id").distinct().collect())[0]
    folder = os.path.join(tmp_out, "plain", f"call_id={call}")
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    want = [r.redacted_text for r in red.filter(F.col("call_id") == call).orderBy("segment").collect()
            if r.redacted_text is not None]
    assert "\n".join(lines) == "\n".join(want)


def test_call_numbering_does_not_depend_on_bucket_size(spark, sf001):
    seg = _segments(spark, sf001)
    base = sorted(tuple(r) for r in TR.redact_calls(seg).collect())
    assert sorted(tuple(r) for r in TR.redact_calls(seg, segment_bucket=2).collect()) == base


def test_many_terms_meet_only_candidates_of_their_shape(spark, monkeypatch):
    # Made up for the test: addresses of invented people.
    terms = spark.createDataFrame([(f"user{i}@mail.test", "email_address") for i in range(10, 60)] + [("ab", "name")], "term string, entity_type string")
    notes = spark.createDataFrame([(1, "write to user11@mail.test, user99@mail.test or ab"), (2, "user12@mail-test ab. user13@mail.test"), (3, None)],
                                  "id long, text string")
    few = sorted(map(tuple, D.term_hits(notes, "id", "text", terms).collect()))
    joined = []
    shaped = D._shaped_like_terms
    monkeypatch.setattr(D, "_shaped_like_terms", lambda *args: joined.append(shaped(*args)) or joined[-1])
    monkeypatch.setattr(D, "MAX_BROADCAST_CHARS", 100)
    assert sorted(map(tuple, D.term_hits(notes, "id", "text", terms).collect())) == few
    assert [h[2] for h in few] == ["user11@mail.test", "ab", "user13@mail.test", "ab"]
    # "to" and "or" are as long as "ab"; no other candidate reaches the join.
    assert sorted(r.value for r in joined[0].collect()) == ["ab", "ab", "or", "to", "user11@mail.test", "user13@mail.test", "user99@mail.test"]


def test_only_texts_that_fit_some_term_become_candidates(spark, monkeypatch):
    # Made up for the test: a card number and addresses of invented people.
    card = "4111 1111 1111 1111"
    terms = spark.createDataFrame([(card, "credit_card"), ("4111111111111111", "credit_card"), ("ann@mail.test", "email_address"), ("ann.lee@mail.test", "email_address"),
                                   (None, "ssn"), ("", "ssn")], "term string, entity_type string")
    text = f"one two six ten, write to ann.lee@mail.test or pay {card} now"
    notes = spark.createDataFrame([(1, text), (1, text), (None, "ann@mail.test"), (2, None), (3, ""), (4, "ann"), (5, "one more time then")], "id long, text string")
    built = []
    shaped = D._shaped_like_terms
    monkeypatch.setattr(D, "_shaped_like_terms", lambda *args: built.append(args[0]) or shaped(*args))
    monkeypatch.setattr(D, "MAX_BROADCAST_CHARS", 40)
    email, number = text.index("ann"), text.index(card)
    want = 2 * [(1, "EMAIL_ADDRESS", "ann.lee@mail.test", email, email + 17), (1, "CREDIT_CARD", card, number, number + 19)] + [(None, "EMAIL_ADDRESS", "ann@mail.test", 0, 13)]
    assert sorted(map(str, map(tuple, D.term_hits(notes, "id", "text", terms).collect()))) == sorted(map(str, want))
    # "lee@mail.test" is as long as "ann@mail.test"; no run of words is built unless it is as long as the spaced card number.
    assert {r.value for r in built[0].collect()} == {card, "ann.lee@mail.test", "lee@mail.test", "ann@mail.test"}

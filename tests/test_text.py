"""Detection, de-identification and re-identification against brute force,
goldens and round-trip laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkveil.functions import entities as E
from sparkveil.operators import text as T
from sparkveil.plans import text_jobs

from . import brute

# Made up for the test: personal data of invented people in awkward places.
TRICKY = [
    "My SSN is 123-45-6789 and my card is 4111 1111 1111 1111.",
    "mail a.b@x.co, ip 10.0.0.255; 123-45-6789@foo.com éé 1.2.3.256 4111-1111-1111-1111 4111111111111111x",
    "x@y.com,z@w.org;1.2.3.4.5.6.7.8 01.2.3.4 _abc@dom.example.",
    "card 4111 1111-1111 1111 mixed; 41111111111111112 long; ssn 123-45-67890",
    "zero​width 123-45-6789​ and é4111111111111111 and 4111111111111111é",
    "[SSN_0123456789abcdef0123] and [[123-45-6789]] and john@example.com.",
    "a@b.c a@b.cd -a@b.cd- 255.255.255.255 256.1.1.1 1.1.1.1a",
    "",
    "   ",
]


@pytest.fixture(scope="module")
def notes_and_docs(spark, sf001):
    notes = spark.read.parquet(os.path.join(sf001, "notes.parquet")).select(
        F.col("note_id").alias("k"), "text")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        (F.col("doc_id") + 10_000_000).alias("k"), "text")
    made = spark.createDataFrame([(20_000_000 + i, t) for i, t in enumerate(TRICKY)], "k long, text string")
    odd = spark.read.parquet(os.path.join(os.path.dirname(sf001), "odd", "notes.parquet")).select(
        (F.col("note_id") + 30_000_000).alias("k"), "text")
    return notes.unionByName(docs).unionByName(made).unionByName(odd)


def test_golden_offsets(spark):
    text = TRICKY[0]
    df = spark.createDataFrame([(1, text)], "k long, text string")
    rows = T.detect(df, "k", "text").orderBy("start_index").collect()
    assert [(r.entity, r.start_index, r.end_index) for r in rows] == [("SSN", 10, 21), ("CREDIT_CARD", 37, 56)]
    stats = df.select(E.word_count(F.col("text")), E.char_count(F.col("text"))).first()
    assert tuple(stats) == (12, 57)
    d = T.deidentify_text(df, "k", "text", T.DeidOptions()).first()
    assert d.processed_text == "My SSN is [SSN] and my card is [CREDIT_CARD]."
    assert [(s.processed_start, s.processed_end) for s in d.spans] == [(10, 15), (31, 44)]


def test_rows_of_blank_spanless_and_repeated_texts(spark):
    # Made up for the test: a number of an invented person.
    rows = [(1, None), (2, ""), (3, " \n"), (4, "no number 12"), (5, "123-45-6789"), (5, "123-45-6789"), (None, "123-45-6789"), (None, None)]
    df = spark.createDataFrame(rows, "k long, text string")
    blank, ssn = (None, None, None, None, "blank text"), ("SSN", "123-45-6789", 0, 11, None)
    want = [(1, *blank), (2, *blank), (3, *blank), (5, *ssn), (5, *ssn), (None, *ssn), (None, *blank)]
    assert sorted(map(str, map(tuple, T.detect(df, "k", "text").collect()))) == sorted(map(str, want))
    assert sorted(map(str, map(tuple, T.find_spans(df, "k", "text").collect()))) == sorted(str(w[:-1]) for w in want if w[1])


def test_detection_matches_brute_force(notes_and_docs):
    rows = T.detect(notes_and_docs, "k", "text").filter(F.col("entity").isNotNull()).collect()
    got = sorted((r.k, r.entity, r.value, r.start_index, r.end_index) for r in rows)
    texts = {r.k: r.text for r in notes_and_docs.collect()}
    want = sorted((k, *s) for k, t in texts.items() if t is not None and t.strip() for s in brute.spans(t))
    assert len(want) > 50
    assert got == want


def test_offsets_slice_out_values(notes_and_docs):
    rows = T.detect(notes_and_docs, "k", "text").filter(F.col("entity").isNotNull()) \
        .join(notes_and_docs, "k").collect()
    for r in rows:
        assert r.text[r.start_index:r.end_index] == r.value


def test_entity_only_and_counter_match_brute_force(notes_and_docs):
    only = T.deidentify_text(notes_and_docs, "k", "text", T.DeidOptions()).collect()
    ctr = T.deidentify_text(notes_and_docs, "k", "text",
                            T.DeidOptions(default_format=T.ENTITY_UNQ_COUNTER)).collect()
    texts = {r.k: r.text for r in notes_and_docs.collect()}
    changed = 0
    for r in only:
        want = brute.replace(texts[r.k], lambda i, label, value: f"[{label}]")
        assert r.processed_text == want
        changed += want != texts[r.k]
    for r in ctr:
        assert r.processed_text == brute.counter_labels(texts[r.k])
    assert changed > 10


def test_vault_token_round_trip(spark, notes_and_docs):
    opts = T.DeidOptions(default_format=T.VAULT_TOKEN, key=b"test-key")
    d = T.deidentify_text(notes_and_docs, "k", "text", opts).persist()
    tm = T.token_map_rows(d)
    assert tm.groupBy("token").count().filter("count > 1").count() == 0
    back = T.reidentify_text(d.select("k", F.col("processed_text").alias("text")), "k", "text", tm)
    orig = {r.k: r.text for r in notes_and_docs.collect()}
    rows = back.collect()
    assert sum(r.restored for r in rows) > 10
    for r in rows:
        assert r.text == orig[r.k]


def test_allow_beats_restrict(spark):
    # made up for the test
    df = spark.createDataFrame([(1, "a 4111111111111111 b 4111-1111-1111-1111 c 203.0.113.5 d x@postbox.test")],
                               "k long, text string")
    opts = T.DeidOptions(restrict_regex=(r"4[0-9]{15}",), allow_regex=(r"203[.]0[.]113", r"postbox[.]test"))
    r = T.deidentify_text(df, "k", "text", opts).first()
    assert r.processed_text == "a [RESTRICTED] b [CREDIT_CARD] c 203.0.113.5 d x@postbox.test"


def test_unknown_types_and_formats_are_refused():
    with pytest.raises(ValueError):
        E.validate_types(["not_a_type"])
    with pytest.raises(ValueError):
        E.validate_types(["name"])          # known type without a pattern detector
    with pytest.raises(ValueError):
        T.DeidOptions(default_format="shuffle")
    with pytest.raises(ValueError):
        T.shift_days(b"k", F.lit("x"), 0, 3)
    with pytest.raises(ValueError):
        T.shift_days(b"k", F.lit("x"), 5, 4)


def test_shift_dates_moves_valid_dates_only(spark):
    # made up for the test
    df = spark.createDataFrame([(1, "r1", "seen 2024-02-28, again 01/03/2024, not 31/02/1990 nor a2024-01-01")],
                               "note_id long, record_id string, text string")
    out = df.select(T.shift_dates(df, "text", F.lit(2)).alias("t")).first().t
    assert out == "seen 2024-03-01, again 03/03/2024, not 31/02/1990 nor a2024-01-01"


def test_shift_days_are_per_subject_and_in_range(spark, sf001):
    out = text_jobs.shift_dates(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "notes.parquet")).select("note_id", "record_id"), "note_id")
    rows = out.collect()
    assert all(5 <= r.shift_days <= 30 for r in rows)
    per_subject = {}
    for r in rows:
        if r.record_id is not None:
            per_subject.setdefault(r.record_id, set()).add(r.shift_days)
    assert all(len(v) == 1 for v in per_subject.values())


def test_cue_entities(spark):
    # made up for the test
    text = ("Born on 1980-02-29 and born on 1981-02-29; aged 42; Account No. 12345678 routing 123456789 "
            "CVV 1234 exp 13/25 exp 12/26 password: hunter2! username jdoe_1")
    df = spark.createDataFrame([(1, text)], "note_id long, text string")
    got = [(r.entity, r.value) for r in T.detect_cues(df, "note_id", "text").orderBy("start_index").collect()]
    assert got == [("DOB", "1980-02-29"), ("AGE", "42"), ("ACCOUNT_NUMBER", "12345678"),
                   ("ROUTING_NUMBER", "123456789"), ("CVV", "1234"), ("CREDIT_CARD_EXPIRATION", "12/26"),
                   ("PASSWORD", "hunter2!"), ("USERNAME", "jdoe_1")]


def test_dictionary_terms_respect_boundaries_and_overlaps(spark):
    from sparkveil.operators import dictionary as D
    # made up for the test
    terms = spark.createDataFrame([("Ann", "name_given"), ("Ann Lee", "name"), ("Lee", "name_family"),
                                   ("Ann", "name"), ("Dr. Lee", "name_medical_professional")],
                                  "term string, entity_type string")
    df = spark.createDataFrame([(1, "Ann Lee met Anna and Dr. Lee; éAnn Ann")], "k long, text string")
    got = [(r.entity, r.value, r.start_index) for r in
           D.find_terms(df, "k", "text", terms).orderBy("start_index").collect()]
    assert got == [("NAME", "Ann Lee", 0), ("NAME_MEDICAL_PROFESSIONAL", "Dr. Lee", 21), ("NAME", "Ann", 35)]


def test_dictionary_terms_with_punctuation_at_the_ends(spark):
    from sparkveil.operators import dictionary as D
    # made up for the test
    terms = spark.createDataFrame([("Dr.", "title"), ("St. Ann", "location_city"), ("Ann", "name_given"),
                                   ("-x-", "odd")], "term string, entity_type string")
    df = spark.createDataFrame([(1, "Dr. Lee saw Dr.X at St. Ann; a -x- b; Dr.")], "k long, text string")
    got = [(r.entity, r.value, r.start_index) for r in
           D.find_terms(df, "k", "text", terms).orderBy("start_index").collect()]
    # "Dr.X" is followed by a letter, so it is not a match
    assert got == [("TITLE", "Dr.", 0), ("LOCATION_CITY", "St. Ann", 20), ("ODD", "-x-", 31),
                   ("TITLE", "Dr.", 38)]


def test_long_local_parts_and_junk_runs(spark):
    # made up for the test: a very long address and long runs of local-part characters
    long_mail = "x" * 600 + "@postbox.test"
    texts = [f"to {long_mail} now", "a." * 3000 + " b@c.io", "1-" * 3000 + "@ 123-45-6789",
             "q" * 300 + ".r@s.tv", "." * 5000 + "t@u.vw"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, text string")
    got = sorted((r.k, r.entity, r.value, r.start_index) for r in
                 T.detect(df, "k", "text").filter(F.col("entity").isNotNull()).collect())
    want = sorted((i, label, value, s) for i, t in enumerate(texts) for label, value, s, _ in brute.spans(t))
    assert got == want
    assert (0, "EMAIL_ADDRESS", long_mail, 3) in got

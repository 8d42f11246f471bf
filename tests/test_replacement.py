"""Replacement of all entity types and shifted dates, against plain searches."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from sparkveil.operators.spans import replace_spans
from sparkveil.plans import text_jobs
from sparkveil.sources import files as S

BEFORE, AFTER = "(?<![A-Za-z0-9])", "(?![A-Za-z0-9])"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SHAPES = {
    "SSN": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "CREDIT_CARD": "[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}",
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "IP_ADDRESS": rf"{OCTET}(?:\.{OCTET}){{3}}",
}
MORE = SHAPES | {
    "PHONE_NUMBER": r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|\+1[0-9]{10}",
    "DOB": "(?<=(?i:born on ))[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "ACCOUNT_NUMBER": r"(?<=(?i:account no\. ))[0-9]{6,17}",
    "PASSWORD": r"(?<=(?i:password: ))\S+",
}


def is_date(value):
    for layout in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(value, layout), layout
        except ValueError:
            pass


def shaped(text, shapes):
    return [(m.start(), -len(m[1]), kind, m[1]) for kind, shape in shapes.items()
            for m in re.finditer(f"(?=({BEFORE}(?:{shape}){AFTER}))", text) if kind not in ("DOB", "DATE") or is_date(m[1])]


def termed(text, terms):
    found = []
    for term, kind in terms:
        at = text.find(term)
        while at >= 0:
            end = at + len(term)
            if not (at and text[at - 1].isalnum()) and not text[end:end + 1].isalnum():
                found.append((at, -len(term), kind.upper(), term))
            at = text.find(term, at + 1)
    given = [f for f in found if f[2] == "NAME_GIVEN"]
    family = [f for f in found if f[2] == "NAME_FAMILY"]
    for s, n, _, a in given:
        found += [(s, n - 1 + m, "NAME", f"{a} {b}") for t, m, _, b in family if t == s - n + 1 and text[t - 1] == " "]
    return found


def replaced(text, spans, label=lambda kind, value: f"[{kind}]"):
    out, done, count = [], 0, []
    for start, size, kind, value in sorted(set(spans)):
        if start >= done:
            out += [text[done:start], label(kind, value)]
            done = start - size
            count.append(kind)
    return "".join(out) + text[done:], count


@pytest.fixture(scope="module")
def tables(sf0001):
    def rows(name, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{os.path.join(sf0001, name)}.parquet'").fetchall()
    return rows


def test_all_types_equal_a_plain_search(spark, sf0001, tables):
    caller = tables("caller_terms", "term, entity_type")
    terms = {t for t in tables("entity_terms", "term, entity_type") + caller if t[0].strip()}
    marked = {}
    for report, start, end, kind in tables("caller_spans", "report_id, start_index, end_index, entity_type"):
        if kind in {k for _, k in caller}:
            marked.setdefault(report, []).append((start, end, kind.upper()))
    expected = {}
    for source, rows in (("note", tables("notes", "note_id, text")), ("report", tables("reports", "report_id, text"))):
        for key, text in rows:
            if text and text.strip():
                own = [(s, s - e, kind, text[s:e]) for s, e, kind in marked.get(key, []) if source == "report" and 0 <= s < e <= len(text)]
                done, count = replaced(text, shaped(text, MORE) + termed(text, terms) + own)
                expected[source, key] = (done, len(count))
    found = {(r.source, r.source_id): (r.processed_text, r.entities) for r in text_jobs.deidentify_all_types(spark, sf0001).collect()}
    assert found == expected and any("[NAME]" in t for t, _ in found.values()) and any("[DOB]" in t for t, _ in found.values())


def test_written_entities_have_offsets_in_both_texts(spark, sf0001, tables, tmp_out):
    texts = {("note", k): t for k, t in tables("notes", "note_id, text")} | {("report", k): t for k, t in tables("reports", "report_id, text")}
    done = {(r.source, r.source_id): r.processed_text for r in text_jobs.deidentify_all_types_job(spark, sf0001, tmp_out).collect()}
    entities = spark.read.parquet(os.path.join(tmp_out, "entities")).collect()
    assert entities
    for e in entities:
        key = (e.source, e.source_id)
        assert texts[key][e.start_index:e.end_index] == e.value
        assert done[key][e.processed_start:e.processed_end] == f"[{e.entity}]"


def test_a_span_behind_a_replaced_one_is_still_found(spark):
    texts = spark.createDataFrame([(1, "Al 1234 5678 9012 3456 7890 end"), (2, "x\U0001f600 Dr. Al Bo, Bo"), (3, " "), (4, None)], "id long, t string")
    terms = spark.createDataFrame([("Al 1234", "code"), ("Dr.", "title"), ("Al", "name_given"), ("Bo", "name_family")], "term string, entity_type string")
    found = {r.id: r.processed_text for r in replace_spans(texts, "id", "t", ["credit_card"], terms).collect()}
    assert found == {1: "[CODE] [CREDIT_CARD] end", 2: "x\U0001f600 [TITLE] [NAME], [NAME_FAMILY]"}


def test_study_release_keeps_intervals(spark, sf0001, tables, tmp_out):
    notes = {("note", k): (t, r) for k, t, r in tables("notes", "note_id, text, record_id")}
    files = {("file", k): (bytes(c), r) for k, c, r, p in tables("file_uploads", "file_id, content, record_id, path") if p.lower().endswith(".txt")}
    dates = {"DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}"}
    shifts, seen = {}, set()
    for r in text_jobs.research_release_job(spark, sf0001, tmp_out).collect():
        text, subject = (notes | files)[r.source, r.source_id]
        text = text.decode() if isinstance(text, bytes) else text

        def label(kind, value):
            if kind != "DATE":
                return f"[{kind}]"
            day, layout = is_date(value)
            return (day + dt.timedelta(r.shift_days)).strftime(layout)

        done, count = replaced(text, shaped(text, SHAPES | dates), label)
        assert (r.processed_text, r.dates, r.labels) == (done, count.count("DATE"), len(count) - count.count("DATE"))
        assert 5 <= r.shift_days <= 30 and shifts.setdefault(subject or (r.source, r.source_id), r.shift_days) == r.shift_days
        seen.add((r.source, r.source_id))
    def readable(text):
        try:
            return bool((text.decode() if isinstance(text, bytes) else text or "").strip())
        except UnicodeDecodeError:
            return False
    assert seen == {k for k, (t, _) in (notes | files).items() if readable(t)}


def test_decoded_is_null_for_other_encodings(spark):
    rows = spark.createDataFrame([(b"caf\xe9",), (b"caf\xc3\xa9",)], "c binary")
    assert [r[0] for r in rows.select(S.decoded(rows.c)).collect()] == [None, "café"]

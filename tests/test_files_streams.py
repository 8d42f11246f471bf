"""File formats, routing, file columns, streams and the resumable export."""

from __future__ import annotations

import json
import os
from sparkveil.plans import file_jobs
from sparkveil.sources import files as S

# Made up for the test: invented people and identifiers in small files.
CSV = ('record_id,name,email,phone_number,note\n'
       'r1,Ann,ann@x.io,,"SSN 123-45-6789, card 4111 1111 1111 1111"\n'
       'r2,"Lee, ""Jr""",,555,"line one\nline two 10.1.2.3"\n')
JSON = '{"name": "a@b.io", "ids": [1, 2.5, true, null], "nested": {"ssn": "123-45-6789", "k@x.io": "v"}}'
JSONL = '{"m": "ip 1.2.3.4"}\n\n{"m": "none"}\n'
XML = ('<?xml version="1.0" encoding="UTF-8"?>\n<records>\n'
       '  <record id="x1"><name>Ann &amp; Co</name><email>ann@x.io</email><note>123-45-6789</note></record>\n'
       '  <record id="x2"><name></name><email/><note>none</note></record>\n</records>\n')


def _uploads(spark):
    rows = [
        (1, "u/a/p/f.csv", CSV.encode()), (2, "u/a/p/f.JSON", JSON.encode()), (3, "u/b/p/f.jsonl", JSONL.encode()),
        (4, "u/b/p/f.xml", XML.encode()), (5, "u/b/p/bad.xml", XML[:-20].encode()),
        (6, "u/c/p/bad.json", b'{"a": '), (7, "u/c/p/latin.txt", "caf\xe9 123-45-6789".encode("latin-1")),
        (8, "u/c/p/empty.txt", b""), (9, "u/c/p/scan.pdf", b"%PDF-1.7"), (10, "u/c/p/ok.txt", b"to x@y.io\n"),
    ]
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def test_routing(spark):
    got = {r.file_id: (r.format, r.status, r.message) for r in S.route(_uploads(spark)).collect()}
    assert got[2] == ("json", "SUCCESS", None)
    assert got[5] == ("xml", "FAILED", "unreadable")
    assert got[6] == ("json", "FAILED", "unreadable")
    assert got[7] == ("txt", "FAILED", "unreadable")
    assert got[8] == ("txt", "FAILED", "empty file")
    assert got[9] == ("pdf", "FAILED", "unsupported format")


def test_reidentify_files_round_trip(spark, sf001):
    out = file_jobs.reidentify_files(spark, sf001).collect()
    up = {r.file_id: bytes(r.content).decode("utf-8")
          for r in spark.read.parquet(os.path.join(sf001, "file_uploads.parquet")).collect()
          if r.path.lower().endswith(".txt") and len(r.content)}
    assert out and all(r.restored_text == up[r.file_id] for r in out)
    assert sum(r.tokens for r in out) > 0


def test_attachment_winner_and_release(spark, sf001):
    att = {r.file_id: r for r in file_jobs.attach_files(spark, sf001).collect()}
    rel = file_jobs.release_clean_files(spark, sf001).collect()
    assert all((r.content is not None) == (r.scan_status == "SCAN_CLEAN") for r in rel)
    assert all(att[r.file_id].attached for r in rel)

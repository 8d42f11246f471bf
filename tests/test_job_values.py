"""Values of estimates, run reports, restored notes and scores, worked out anew."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import duckdb
import numpy as np

from sparkveil.plans import audit_jobs, file_jobs, guard_jobs, text_jobs, token_jobs


def rows(folder, sql):
    return duckdb.sql(re.sub(r"\{(\w+)\}", lambda m: f"'{folder}/{m[1]}.parquet'", sql)).fetchall()


def test_distinct_records_per_vault(spark, sf001):
    exact = dict(rows(sf001, "SELECT request_vault_id, count(DISTINCT id) FROM (SELECT request_vault_id, unnest(CASE WHEN len(resource_ids) > 0"
                             " THEN resource_ids ELSE [NULL] END) AS id FROM {audit_events}) GROUP BY 1"))
    found = {r.vault_id: r.est_distinct for r in audit_jobs.audit_distinct_records_approx(spark, sf001).collect()}
    assert set(found) == set(exact) and all(abs(found[v] - n) <= 0.05 * n for v, n in exact.items())


def test_latency_quantiles(spark, sf001):
    times = defaultdict(list)
    for api, ms in rows(sf001, "SELECT api, ms FROM (SELECT DISTINCT context_change_id, request_api_name AS api,"
                               " date_diff('microsecond', request_timestamp, response_timestamp) / 1000.0 AS ms FROM {audit_events}) WHERE ms IS NOT NULL"):
        times[api].append(float(ms))
    for r in audit_jobs.audit_latency_quantiles(spark, sf001).collect():
        of_api = np.sort(times.pop(r.api_name))
        assert r.n == len(of_api)
        for value, share in ((r.p50_ms, 0.5), (r.p95_ms, 0.95), (r.p99_ms, 0.99)):
            low, high = np.searchsorted(of_api, value, "left") / r.n, np.searchsorted(of_api, value, "right") / r.n
            assert low - 0.01 - 1 / r.n <= share <= high + 0.01 + 1 / r.n
    assert not times


def test_frequent_tokens(spark, sf001):
    exact = Counter(t for t, in rows(sf001, "SELECT token FROM {detok_requests}"))
    total = sum(exact.values())
    found = {r.token: r.est_requests for r in token_jobs.token_heavy_hitters_approx(spark, sf001).collect()}
    assert len(found) <= 20 and {t for t, n in exact.items() if n > total / 100} <= set(found)
    assert all(abs(n - exact[t]) <= total / 1000 for t, n in found.items())


def test_notes_restored_at_their_levels(spark, sf001):
    values = dict(rows(sf001, "SELECT token, value FROM {token_map} WHERE column_group = 'detect'"))

    def shown(m):
        value = values.get(m[2])
        if value is None:
            return m[0]
        if m[1] == "EMAIL_ADDRESS":
            local, domain = value.split("@", 1)
            return (local[0] + "*" * (len(local) - 2) + local[-1] if len(local) > 2 else "*" * len(local)) + "@" + domain
        return "*REDACTED*" if m[1] == "CREDIT_CARD" else value

    expected = {}
    for note, text in rows(sf001, "SELECT note_id, text FROM {notes} WHERE text IS NOT NULL"):
        refs = re.findall(r"\[[A-Z_]+_([A-Za-z0-9]+)\]", text)
        expected[note] = (re.sub(r"\[([A-Z_]+)_([A-Za-z0-9]+)\]", shown, text), sum(t in values for t in refs))
    found = {r.note_id: (r.text, r.restored) for r in text_jobs.notes_reidentify_job(spark, sf001).collect()}
    assert found == expected and any(n for _, n in found.values())


def reads(extension, content):
    try:
        text = content.decode()
        if extension == "json":
            json.loads(text)
        elif extension == "jsonl":
            [json.loads(line) for line in text.split("\n") if line.strip()]
        elif extension == "xml":
            ET.fromstring(text)
        return bool(text) and extension in ("txt", "csv", "json", "jsonl", "xml")
    except (ValueError, ET.ParseError):
        return False


def test_run_status(spark, sf001):
    runs = defaultdict(list)
    for path, at, content in rows(sf001, "SELECT path, uploaded_at, content FROM {file_uploads}"):
        runs[path.split("/")[1], at.date()].append((reads(path.rsplit(".", 1)[-1].lower(), content), len(content)))
    expected = set()
    for (part, day), files in runs.items():
        failed = sum(not ok for ok, _ in files)
        status = "UNKNOWN" if (dt.date(2025, 3, 31) - day).days > 60 else "FAILED" if failed else "SUCCESS"
        expected.add((f"{part}/{day}", status, len(files), failed, sum(n for _, n in files) / 1024))
    assert {tuple(r) for r in file_jobs.detect_run_status(spark, sf001).collect()} == expected


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = dict(rows(sf001, "SELECT doc_id, toxic FROM {labels} WHERE toxic IS NOT NULL"))
    found = guard_jobs.guardrail_toxicity(spark, sf001).collect()
    assert len(found) == rows(sf001, "SELECT count(*) FROM {documents}")[0][0]
    bad = np.array([r.toxic_score for r in found if labels.get(r.doc_id) == 1 and r.toxic_score is not None])
    good = np.array([r.toxic_score for r in found if labels.get(r.doc_id) == 0 and r.toxic_score is not None])
    assert (bad[:, None] > good).mean() + 0.5 * (bad[:, None] == good).mean() >= 0.75
    assert all(r.toxic == (r.toxic_score >= 0.5) for r in found if r.toxic_score is not None)

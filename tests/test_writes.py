"""Inserts, upserts, ingest and multi-table requests against plain-Python
statements of their rules; read-only SQL refuses writes."""

from __future__ import annotations

import os

import pytest

from sparkveil.operators import records as R
from sparkveil.plans import record_jobs

from . import sequential


def _load(spark, sf001):
    ops = spark.read.parquet(os.path.join(sf001, "record_ops.parquet"))
    persons = spark.read.parquet(os.path.join(sf001, "vault_persons.parquet"))
    return ops, persons, sequential.dedupe([r.asDict() for r in ops.collect()]), \
        [r.asDict() for r in persons.collect()]


def _first_error(r):
    for f in sequential.STRING_FIELDS:
        if r[f"fields_{f}"] == "":
            return f"empty:{f}"
    if r["fields_email"] is not None and len(r["fields_email"]) > 2500:
        return "too_long:email"
    if r["fields_date_of_birth"] is not None and sequential.date_or_none(r["fields_date_of_birth"]) is None:
        return "bad_date:date_of_birth"
    return None


def test_upsert_matches_brute_force(spark, sf001):
    ops, persons, reqs, prows = _load(spark, sf001)
    got = {r.email: r.asDict() for r in R.upsert(ops, persons).collect()}
    by_email = {p["email"]: p for p in prows if p["email"] is not None}
    groups: dict = {}
    for r in reqs:
        if (r["method"], r["table_name"], r["upsert"]) != ("POST", "persons", "email"):
            continue
        if r["fields_email"] in (None, "") or sequential.any_empty(r):
            continue
        groups.setdefault(r["fields_email"], []).append(r)
    assert set(got) == set(groups)
    for email, rs in groups.items():
        old = by_email.get(email)
        g = got[email]
        assert g["matched"] == (old is not None)
        if old is not None:
            assert g["record_id"] == old["record_id"]
        for f in ("name", "phone_number", "ssn", "card_number", "country", "counter", "profile"):
            vals = [r[f"fields_{f}"] for r in sorted(rs, key=lambda r: r["request_index"])
                    if r[f"fields_{f}"] is not None]
            want = vals[-1] if vals else (old[f] if old else None)
            assert g[f] == want, (email, f)


def test_insert_is_all_or_nothing_per_batch(spark, sf001):
    ops, persons, reqs, _ = _load(spark, sf001)
    got = {r.request_index: r for r in R.insert(ops, persons, b"k").collect()}
    posts = [r for r in reqs if r["method"] == "POST" and r["table_name"] == "persons"]
    bad_batches = {r["batch_id"] for r in posts if _first_error(r)}
    assert set(got) == {r["request_index"] for r in posts}
    for r in posts:
        g = got[r["request_index"]]
        if r["batch_id"] in bad_batches:
            assert g.record_id is None and g.error is not None and g.email_token is None
        else:
            assert g.error is None and g.record_id == sequential.new_id(r["request_index"])
            assert (g.email_token is None) == (r["fields_email"] is None)
    ids = [g.record_id for g in got.values() if g.record_id]
    assert len(ids) == len(set(ids))


def test_insert_reuses_existing_tokens(spark, sf001):
    ops, persons, _, prows = _load(spark, sf001)
    bound = {p["email"]: p["email_token"] for p in prows if p["email"] and p["email_token"]}
    rows = R.insert(ops, persons, b"k").join(ops.select("request_index", "fields_email").distinct(),
                                              "request_index").collect()
    reused = [r for r in rows if r.email_token and r.fields_email in bound]
    assert all(r.email_token == bound[r.fields_email] for r in reused)


def test_continue_on_error_reports_first_rule(spark, sf001):
    ops, _, reqs, _ = _load(spark, sf001)
    got = {r.request_index: r.error for r in R.insert_continue(ops).collect()}
    want = {r["request_index"]: _first_error(r) for r in reqs
            if r["method"] == "POST" and r["table_name"] == "persons"}
    assert got == want
    assert any(v for v in want.values())


def test_ingest_groups_upserts(spark, sf001):
    ops, persons, reqs, prows = _load(spark, sf001)
    got = {r.request_index: r for r in R.ingest(ops, persons).collect()}
    by_email = {p["email"]: p["record_id"] for p in prows if p["email"]}
    for r in reqs:
        if r["method"] != "POST" or r["table_name"] != "persons":
            continue
        g = got[r["request_index"]]
        tokens_given = any(r[f"tokens_{f}"] is not None for f in ("name", "email", "ssn", "card_number"))
        bad = _first_error(r) or (tokens_given and r["token_mode"] in (None, "DISABLE"))
        assert (g.error is not None) == bool(bad)
        if not bad and r["upsert"] == "email" and r["fields_email"] in by_email:
            assert g.record_id == by_email[r["fields_email"]]


def test_written_upserts_have_times(spark, sf001, tmp_out):
    record_jobs.upsert_records_job(spark, sf001, tmp_out)
    persons = {r.record_id: r for r in spark.read.parquet(os.path.join(sf001, "vault_persons.parquet")).collect()}
    last = {}
    for r in spark.read.parquet(os.path.join(sf001, "record_ops.parquet")).collect():
        if r.fields_email:
            last[r.fields_email] = max(r.received_at, last.get(r.fields_email, r.received_at))
    changed = 0
    for r in spark.read.parquet(os.path.join(tmp_out, "persons")).collect():
        assert r.created_at is not None and r.updated_at is not None
        old = persons.get(r.record_id)
        assert old is None or r.created_at == old.created_at
        if old is None or r.updated_at != old.updated_at:
            changed += 1
            assert r.updated_at <= last[r.email]
    assert changed > 200


def test_multi_table_requests(spark, sf001):
    ops, persons, reqs, prows = _load(spark, sf001)
    got = {r.request_index: r for r in R.insert_many(ops, persons).collect()}
    by_email = {p["email"]: p["record_id"] for p in prows if p["email"]}
    shared: dict = {}
    for r in reqs:
        if r["method"] != "POST":
            continue
        g = got[r["request_index"]]
        if r["table_name"] not in ("persons", "cards"):
            assert g.error == "unknown table"
            continue
        if g.error:
            assert g.record_id is None
            continue
        if r["upsert"] == "email" and r["table_name"] == "persons" and r["fields_email"] in by_email:
            assert g.record_id == by_email[r["fields_email"]]
        if r["upsert"]:
            key = (r["table_name"], r[f"fields_{r['upsert']}"])
            if key[1] is not None:
                shared.setdefault(key, set()).add(g.record_id)
    assert all(len(v) == 1 for v in shared.values())


@pytest.mark.parametrize("job", [record_jobs.insert_many_tables_job, record_jobs.insert_continue_on_error_job,
                                 record_jobs.apply_record_batch_job, record_jobs.insert_homogeneous_job,
                                 record_jobs.vault_ingest_batch_job],
                         ids=lambda job: job.__name__)
def test_written_persons_keep_their_columns_and_tokens(spark, sf001, tmp_out, job):
    stored = spark.read.parquet(os.path.join(sf001, "vault_persons.parquet"))
    job(spark, sf001, tmp_out)
    written = spark.read.parquet(os.path.join(tmp_out, "persons"))
    assert written.columns == stored.columns
    before = {r.record_id: r for r in stored.collect()}
    rows = written.collect()
    assert rows and len({r.record_id for r in rows}) == len(rows)
    for r in rows:
        old = before.get(r.record_id)
        assert r.created_at is not None
        assert old is None or r.created_at == old.created_at
        for f in ("email", "ssn", "card_number"):
            assert (r[f] is None) == (r[f"{f}_token"] is None)
            if old is not None and old[f] == r[f] and old[f"{f}_token"]:
                assert r[f"{f}_token"] == old[f"{f}_token"]

"""Updates with supplied tokens against a replay of the requests one by one."""

from __future__ import annotations

import os

from sparkveil.plans import record_jobs

from . import sequential

TOKENIZED = ("name", "email", "ssn", "card_number")


def _error(r, known, bound):
    mode = r["token_mode"] or "DISABLE"
    given = {f for f in TOKENIZED if r[f"fields_{f}"] is not None}
    tokens = {f for f in TOKENIZED if r[f"tokens_{f}"] is not None}
    if sequential.any_empty(r):
        return "empty value"
    if mode == "DISABLE":
        if tokens:
            return "tokens not allowed"
    elif mode in ("ENABLE", "ENABLE_STRICT"):
        if not tokens:
            return "tokens missing"
    if tokens - given or (mode == "ENABLE_STRICT" and given - tokens):
        return "token mismatch"
    if mode not in ("DISABLE", "ENABLE", "ENABLE_STRICT"):
        return "invalid mode"
    if r["record_id"] not in known:
        return "not found"
    if any(bound.get(r[f"tokens_{f}"], set()) - {r[f"fields_{f}"]} for f in tokens):
        return "token taken"
    return None


def test_updates_match_a_replay(spark, sf001, tmp_out):
    def rows(name, folder=sf001, end=".parquet"):
        return [r.asDict() for r in spark.read.parquet(os.path.join(folder, name + end)).collect()]

    report = {r.request_index: r for r in record_jobs.record_update_job(spark, sf001, out_dir=tmp_out).collect()}
    bound, of_value = {}, {}
    for t in rows("token_map"):
        bound.setdefault(t["token"], set()).add(t["value"])
        if t["column_group"] == "email":
            of_value[t["value"]] = min(t["token"], of_value.get(t["value"], t["token"]))
    stored = {p["record_id"]: p for p in rows("vault_persons")}
    state = {k: dict(p) for k, p in stored.items()}
    requests = sorted((r for r in sequential.dedupe(rows("contact_changes")) if r["method"] == "PUT"), key=lambda r: r["request_index"])
    assert set(report) == {r["request_index"] for r in requests}
    for r in requests:
        got, error = report[r["request_index"]], _error(r, state, bound)
        assert got.error == error
        if error:
            assert got.email is None and got.email_token is None
            continue
        record = state[r["record_id"]]
        record.update({f: r[f"fields_{f}"] for f in ("name", "email", "phone_number", "country") if r[f"fields_{f}"] is not None})
        if r["fields_email"] is not None:
            record["email_token"] = r["tokens_email"] or of_value.get(r["fields_email"]) or got.email_token
        assert (got.email, got.email_token) == (record["email"], record["email_token"])
    written = {p["record_id"]: p for p in rows("persons", tmp_out, "")}
    assert set(written) == set(stored)
    for k, p in written.items():
        assert {f: p[f] for f in ("name", "email", "phone_number", "country", "email_token", "created_at")} == \
            {f: state[k][f] for f in ("name", "email", "phone_number", "country", "email_token", "created_at")}
    known = {(t["token"], t["value"]) for t in rows("token_map", tmp_out, "")}
    assert all((r.email_token, r.email) in known for r in report.values() if r.error is None and r.email_token
               and state[r.record_id]["email"] != stored[r.record_id]["email"])

"""Upsert targets and the fate of batched requests, against a replay one by one."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from sparkveil.operators.addresses import holding_times, upsert_targets
from sparkveil.operators.changes import batch_outcomes
from sparkveil.operators.records import STRING_FIELDS

COLUMNS = ("request_index", "batch_id", "table_name", "method", "record_id", "upsert", "continue_on_error", "received_at",
           *(f"fields_{f}" for f in ("name", "email", "phone_number", "ssn", "card_number", "card_expiry", "date_of_birth", "country", "counter", "profile")))


def load(folder, table):
    found = duckdb.sql(f"SELECT DISTINCT {', '.join(COLUMNS)} FROM '{os.path.join(folder, table)}.parquet' ORDER BY request_index").fetchall()
    return [dict(zip(COLUMNS, r)) for r in found]


def empty(request):
    return any(request.get(f"fields_{f}") == "" for f in STRING_FIELDS)


def replay_upserts(persons, requests):
    held, created, out = dict(persons), {}, []
    holders = {}
    for record, email in persons:
        holders.setdefault(email, set()).add(record)
    for r in requests:
        email = r["fields_email"]
        if email is None or empty(r):
            continue
        if r["method"] == "PUT" and r["record_id"] in held:
            holders[held[r["record_id"]]].discard(r["record_id"])
            held[r["record_id"]] = email
            holders.setdefault(email, set()).add(r["record_id"])
        elif r["method"] == "POST" and r["upsert"] == "email":
            if holders.get(email):
                out.append((r["request_index"], email, min(holders[email]), None))
            else:
                out.append((r["request_index"], email, None, created.setdefault(email, r["request_index"])))
    return out


def test_upserts_of_the_tables(spark, sf001):
    persons = duckdb.sql(f"SELECT record_id, email FROM '{sf001}/vault_persons.parquet'").fetchall()
    found = upsert_targets(spark.read.parquet(f"{sf001}/vault_persons.parquet"), spark.read.parquet(f"{sf001}/contact_changes.parquet")).collect()
    assert sorted(map(tuple, found)) == replay_upserts(persons, load(sf001, "contact_changes"))


@pytest.mark.parametrize("first, step", [(0, 1), (4_294_967_290, 37)])
def test_one_busy_address(spark, first, step):
    rng = random.Random(step)
    persons = [(f"r{i:02}", rng.choice(["busy", f"m{i}", None])) for i in range(30)]
    rows = []
    for i in range(1500):
        put = rng.random() < 0.5
        rows.append((first + i * step, "PUT" if put else "POST", f"r{rng.randrange(33):02}" if put else None, None if put else "email",
                     rng.choice(["busy", "busy", "busy", f"m{rng.randrange(40)}", None, ""]), rng.choice(["n", "n", "n", ""])))
    schema = "request_index long, method string, record_id string, upsert string, fields_email string, fields_name string"
    other = ", ".join(f"CAST(NULL AS STRING) AS fields_{f}" for f in STRING_FIELDS if f not in ("email", "name"))
    changes = spark.createDataFrame(rows + rows[:9], schema).selectExpr("*", other.split(", ")[0], *other.split(", ")[1:])
    table = spark.createDataFrame(persons, "record_id string, email string")
    requests = [dict(zip([c.split()[0] for c in schema.split(", ")], r)) for r in rows]
    assert sorted(map(tuple, upsert_targets(table, changes).collect())) == replay_upserts(persons, requests)
    ways = [sorted(map(tuple, holding_times(table, changes, bucket).collect()), key=str) for bucket in (3, 1 << 40)]
    assert ways[0] == ways[1]


def replay_batches(stored, requests):
    batches = {}
    for r in requests:
        batches.setdefault(r["batch_id"], []).append(r)
    out = []
    for batch in sorted(batches.values(), key=lambda b: b[0]["request_index"]):
        careful = not all(r["continue_on_error"] for r in batch)
        before, fates, stop = set(stored), [], None
        for k, r in enumerate(batch):
            method, record = r["method"], r["record_id"]
            if method not in ("POST", "PUT", "GET", "DELETE"):
                error = "unknown method"
            elif method != "POST" and record not in stored and not (method == "DELETE" and record == "*"):
                error = "not found"
            else:
                error = "empty value" if empty(r) else None
            fates.append(("failed", error) if error else ("applied", None))
            if error and careful:
                stop = k
                break
            if method == "DELETE" and not error:
                stored = set() if record == "*" else stored - {record}
        if stop is not None:
            stored = before
            fates = [("rolled_back", None)] * stop + [fates[-1]] + [("not_run", None)] * (len(batch) - stop - 1)
        out += [(r["request_index"], r["batch_id"], *f) for r, f in zip(batch, fates)]
    return sorted(out)


def test_fate_of_every_request(spark, sf001):
    requests = [r for r in load(sf001, "record_ops") if r["table_name"] == "persons"]
    stored = {r for r, in duckdb.sql(f"SELECT record_id FROM '{sf001}/vault_persons.parquet'").fetchall()}
    found = batch_outcomes(spark.read.parquet(f"{sf001}/record_ops.parquet"), spark.read.parquet(f"{sf001}/vault_persons.parquet")).collect()
    assert sorted(map(tuple, found)) == replay_batches(stored, requests)
    assert {r.outcome for r in found} == {"applied", "failed", "rolled_back", "not_run"}

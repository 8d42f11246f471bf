"""Record writes: the Spark folds against request-by-request replays, on
the test tables and on the odd copy (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from sparkveil.operators import changes as C
from sparkveil.operators import records as R

from . import sequential
from .conftest import data_root


def _frames(spark, folder):
    return (spark.read.parquet(os.path.join(folder, "record_ops.parquet")),
            spark.read.parquet(os.path.join(folder, "vault_persons.parquet")))


def _rows(df):
    return [r.asDict() for r in df.collect()]


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_log_fold_matches_replay(spark, folder):
    ops, persons = _frames(spark, os.path.join(data_root(), folder))
    state, failures = C.apply_changes(ops, persons)
    got = {r["record_id"]: {k: r[k] for k in (*sequential.FIELDS, "updated_at")} for r in _rows(state)}
    want = sequential.replay_changes(_rows(persons), _rows(ops))
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])
    assert failures.count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_batches_match_replay(spark, folder):
    ops, persons = _frames(spark, os.path.join(data_root(), folder))
    report, state = C.apply_batches(ops, persons)
    responses, want_state = sequential.replay_batches(_rows(persons), _rows(ops))
    got = {r["request_index"]: (r["applied"], r["error"]) for r in _rows(report)}
    assert got == responses
    got_state = {r["record_id"]: {k: r[k] for k in (*sequential.FIELDS, "updated_at")} for r in _rows(state)}
    assert got_state == want_state


def test_batch_rollback_and_cross_batch_deletes(spark):
    # made up for the test: three batches where a delete in a rolled-back batch
    # must not hide the record from a later batch
    persons = spark.createDataFrame(
        [("r1", "A", "a@x.io", None, None, None, None, None, None, None, None)],
        "record_id string, name string, email string, phone_number string, ssn string, card_number string, "
        "card_expiry string, date_of_birth date, country string, counter bigint, profile string")
    persons = persons.withColumn("updated_at", persons["name"].cast("timestamp_ntz"))
    cols = ["request_index", "batch_id", "table_name", "method", "record_id", "upsert", "continue_on_error",
            *[f"fields_{f}" for f in sequential.FIELDS], "received_at"]
    blank = [None] * len(sequential.FIELDS)
    rows = [
        (1, "b1", "persons", "DELETE", "r1", None, False, *blank, None),
        (2, "b1", "persons", "PATCH", None, None, False, *blank, None),      # fails: rolls b1 back
        (3, "b2", "persons", "GET", "r1", None, False, *blank, None),        # r1 still exists
        (4, "b2", "persons", "DELETE", "r1", None, False, *blank, None),
        (5, "b3", "persons", "GET", "r1", None, True, *blank, None),         # gone now
    ]
    schema = ("request_index long, batch_id string, table_name string, method string, record_id string, "
              "upsert string, continue_on_error boolean, fields_name string, fields_email string, "
              "fields_phone_number string, fields_ssn string, fields_card_number string, "
              "fields_card_expiry string, fields_date_of_birth string, fields_country string, "
              "fields_counter long, fields_profile string, received_at timestamp_ntz")
    ops = spark.createDataFrame(rows, schema)
    report, state = C.apply_batches(ops, persons)
    got = {r.request_index: (r.applied, r.error) for r in report.collect()}
    assert got == {1: (False, None), 2: (False, "unknown method"), 3: (True, None), 4: (True, None),
                   5: (False, "invalid id")}
    assert state.count() == 0
    assert cols


def test_validation_codes(spark, sf001):
    ops, persons = _frames(spark, sf001)
    v = R.validate(ops, persons)
    codes = {c for r in v.collect() for c in r.errors}
    assert {"duplicate:email", "unknown:record_id", "too_long:email", "bad_date:date_of_birth"} <= codes
    assert any(c.startswith("empty:") for c in codes)


def test_stepwise_change_log_resumes(spark, sf001, tmp_out):
    from sparkveil.plans import record_jobs
    one = record_jobs.vault_apply_changes(spark, sf001)
    stepped = record_jobs.vault_apply_changes_job(spark, sf001, tmp_out, requests_per_step=700)
    cols = one.columns
    assert sorted(stepped.select(*cols).collect()) == sorted(one.collect())
    again = record_jobs.vault_apply_changes_job(spark, sf001, tmp_out, requests_per_step=700)
    assert sorted(again.select(*cols).collect()) == sorted(one.collect())


@pytest.mark.parametrize("bucket_size", [3, 50])
def test_update_segmented_scan_is_exact_for_any_bucket(spark, sf001, bucket_size):
    from sparkveil.plans.reference_sql import UPDATE_RECORDS

    from .compare import duck, duck_rows, spark_rows
    ops, persons = _frames(spark, sf001)
    cols, want = duck_rows(duck(sf001), UPDATE_RECORDS)
    assert spark_rows(R.update(ops, persons, bucket_size=bucket_size), cols) == want

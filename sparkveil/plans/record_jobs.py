"""Write jobs over the persons table: inserts, upserts, updates, deletes,
validation, multi-table requests and change logs.

Each ``(spark, data_dir)`` job returns its per-request report (or the next
state where that is the result); the ``*_job`` variants also write the next
table version and side outputs to an output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.operators import changes as C
from sparkveil.operators.addresses import upsert_targets
from sparkveil.operators.audit import path_exists
from sparkveil.operators import records as R
from sparkveil.plans.token_jobs import PERSON_TOKEN_SPECS
from sparkveil.session import read_table, token_key


def _ops(spark, data_dir):
    return read_table(spark, data_dir, "record_ops")


def _persons(spark, data_dir):
    return read_table(spark, data_dir, "vault_persons")


def insert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, all or nothing per batch, with ids and tokens."""
    return R.insert(_ops(spark, data_dir), _persons(spark, data_dir), token_key(spark))


def insert_records_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append inserted rows to a new table version and new tokens to the map."""
    ops, persons = _ops(spark, data_dir), _persons(spark, data_dir)
    report = R.insert(ops, persons, token_key(spark)).persist()
    rows = R.inserted_rows(ops, report)
    tokens = rows.select(F.explode(F.array(
        F.struct(F.col("email_token").alias("token"), F.lit("email").alias("column_group"),
                 F.col("email").alias("value")),
        F.struct(F.col("ssn_token").alias("token"), F.lit("ssn").alias("column_group"),
                 F.col("ssn").alias("value")),
        F.struct(F.col("card_number_token").alias("token"), F.lit("card_number").alias("column_group"),
                 F.col("card_number").alias("value")))).alias("t")).select("t.*") \
        .filter(F.col("token").isNotNull())
    existing = read_table(spark, data_dir, "token_map").select("token")
    new_tokens = tokens.join(existing, "token", "left_anti").distinct()
    new_tokens.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map_additions"))
    persons.unionByName(rows, allowMissingColumns=True) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    return report


def insert_continue_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid inserts go in; invalid ones are reported with their first error."""
    return R.insert_continue(_ops(spark, data_dir))


def insert_continue_on_error_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the table with the valid rows, and the invalid ones to a quarantine output."""
    ops, persons = _ops(spark, data_dir), _persons(spark, data_dir)
    report = R.insert_continue(ops).persist()
    no_tokens = {f"{f}_token": F.lit(None).cast("string") for f in ("email", "ssn", "card_number")}
    rows = R.inserted_rows(ops, report.withColumns(no_tokens))
    R.fill_tokens(persons.unionByName(rows), persons, token_key(spark)) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    bad = report.filter(F.col("error").isNotNull()).drop("record_id").join(R.dedupe(ops), "request_index")
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return report


def insert_homogeneous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert calls that declare all their records to have the same fields."""
    return R.insert_homogeneous(_ops(spark, data_dir))


def insert_homogeneous_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the persons table with the records of all accepted calls."""
    ops, persons = _ops(spark, data_dir), _persons(spark, data_dir)
    report = R.insert_homogeneous(ops)
    calls = report.filter(F.col("error").isNull()).select(F.col("batch_id").alias("_batch"))
    accepted = R.persons_posts(ops).filter(F.col("upsert").isNull()).join(calls, F.col("batch_id").eqNullSafe(F.col("_batch")), "left_semi")
    none = F.lit(None).cast("string")
    rows = accepted.select(R.new_record_id("persons", F.col("request_index")).alias("record_id"), *R.record_values(accepted),
                           *[none.alias(f"{f}_token") for f in ("email", "ssn", "card_number")],
                           F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    R.fill_tokens(persons.unionByName(rows), persons, token_key(spark)).write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    return report


def transient_field_expiry(spark: SparkSession, data_dir: str, as_of: str = "2025-03-01 00:00:00", days: int = 30,
                           out_dir: str | None = None) -> DataFrame:
    """Card numbers and their tokens cleared once their time to live has passed.

    With ``out_dir`` the next persons table and token map are written there.
    """
    persons = _persons(spark, data_dir)
    found = R.expire_field(persons, "card_number", as_of, days)
    if out_dir:
        found.drop("expired").write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
        R.drop_cleared_tokens(read_table(spark, data_dir, "token_map"), persons, found, "card_number") \
            .write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
    return found.select("record_id", "card_number", "card_number_token", "expired")


UPSERT_REPORT = ("email", "record_id", "matched", "name", "phone_number", "ssn", "card_number", "country",
                 "counter", "profile")


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts on the unique e-mail column, latest request winning per field."""
    return R.upsert(_ops(spark, data_dir), _persons(spark, data_dir)).select(*UPSERT_REPORT)


def upsert_records_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    persons = _persons(spark, data_dir)
    up = R.upsert(_ops(spark, data_dir), persons).persist()
    R.merge_upserts(persons, up, PERSON_TOKEN_SPECS, token_key(spark)).write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    return up


def insert_supplied_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts that bring their own tokens, checked against the mode and map."""
    return R.supplied_tokens(_ops(spark, data_dir), read_table(spark, data_dir, "token_map"),
                             token_key(spark))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every POST and PUT checked against the table's rules; nothing written."""
    return R.validate(_ops(spark, data_dir), _persons(spark, data_dir))


def insert_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request set across the persons and cards tables."""
    return R.insert_many(_ops(spark, data_dir), _persons(spark, data_dir))


def insert_many_tables_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each table's new version separately: persons with its inserted
    and upserted rows, and cards built from its requests."""
    ops, persons = _ops(spark, data_dir), _persons(spark, data_dir)
    report = R.insert_many(ops, persons).persist()
    R.fill_tokens(R.ingest_state(ops, persons, report), persons, token_key(spark)) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    ok = report.filter(F.col("error").isNull()).select("request_index", "record_id")
    cards = R.dedupe(ops.filter((F.col("method") == "POST") & (F.col("table_name") == "cards"))).drop("record_id")
    cards.join(ok, "request_index").groupBy("record_id") \
        .agg(*[R.typed(f, R._latest_non_null(f)).alias(f) for f in R.FIELDS]) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "cards"))
    return report


def update_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """PUT requests by id, each row showing the record right after it."""
    return R.update(_ops(spark, data_dir), _persons(spark, data_dir))


def record_update_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes of contact data that may bring their own tokens, each answered
    with the record's e-mail and its token.

    With ``out_dir`` the next persons table and token map are written there.
    """
    tokens = read_table(spark, data_dir, "token_map")
    report, state, new_tokens = C.update_with_tokens(
        read_table(spark, data_dir, "contact_changes"), _persons(spark, data_dir), tokens, token_key(spark))
    if out_dir:
        state.write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
        tokens.unionByName(new_tokens, allowMissingColumns=True).write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
    return report


def delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """DELETE requests: whether each deleted anything."""
    report, _ = R.delete(_ops(spark, data_dir), _persons(spark, data_dir))
    return report


def delete_records_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the surviving table and a token map without unused tokens."""
    report, survivors = R.delete(_ops(spark, data_dir), _persons(spark, data_dir))
    survivors.write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    R.unused_tokens_dropped(read_table(spark, data_dir, "token_map"), survivors) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
    return report


def apply_record_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of mixed requests, each a transaction unless it continues on error."""
    report, _ = C.apply_batches(_ops(spark, data_dir), _persons(spark, data_dir))
    return report


def apply_record_batch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every request of every batch, with the error of each failure."""
    return C.batch_outcomes(_ops(spark, data_dir), _persons(spark, data_dir))


def resolve_upsert_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record that each later upsert on e-mail updates, given every change of address before it."""
    return upsert_targets(_persons(spark, data_dir), read_table(spark, data_dir, "contact_changes"))


def apply_record_batch_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    persons = _persons(spark, data_dir)
    report, state = C.apply_batches(_ops(spark, data_dir), persons)
    R.fill_tokens(state, persons, token_key(spark)).write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    # responses in request order (within a batch, request order is index order)
    report.orderBy("request_index").write.mode("overwrite").parquet(os.path.join(out_dir, "responses"))
    return report


def vault_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons table after folding the change log in request order."""
    state, _ = C.apply_changes(_ops(spark, data_dir), _persons(spark, data_dir))
    return state.select("record_id", "name", "email", "phone_number", "ssn", "card_number", "country",
                        "counter", "profile", "updated_at")


def vault_apply_changes_job(spark: SparkSession, data_dir: str, out_dir: str,
                            requests_per_step: int = 1_000_000) -> DataFrame:
    """Apply the change log in steps of request indexes, committing the state
    after each step; a rerun resumes after the last committed step.

    Step ``k`` covers request indexes [k * n, (k + 1) * n).  Its state is
    written to ``state/step=<k>`` and its failed requests to
    ``failures/step=<k>``; the step is committed once both are written.
    """
    ops = _ops(spark, data_dir)
    state = _persons(spark, data_dir)
    bounds = ops.agg(F.min("request_index").alias("lo"), F.max("request_index").alias("hi")).first()
    if bounds["lo"] is None:
        return state
    first, last = bounds["lo"] // requests_per_step, bounds["hi"] // requests_per_step
    for k in range(first, last + 1):
        done = os.path.join(out_dir, "committed", f"step={k:010d}")
        state_path = os.path.join(out_dir, "state", f"step={k:010d}")
        if path_exists(spark, done):
            state = spark.read.parquet(state_path)
            continue
        step = ops.filter((F.col("request_index") >= k * requests_per_step)
                          & (F.col("request_index") < (k + 1) * requests_per_step))
        nxt, failures = C.apply_changes(step, state)
        R.fill_tokens(nxt, state, token_key(spark)).write.mode("overwrite").parquet(state_path)
        failures.write.mode("overwrite").parquet(os.path.join(out_dir, "failures", f"step={k:010d}"))
        spark.createDataFrame([(k,)], "step long").write.mode("overwrite").json(done)
        state = spark.read.parquet(state_path)
    return state


def vault_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST requests landed: validated, inserted or upserted on e-mail."""
    return R.ingest(_ops(spark, data_dir), _persons(spark, data_dir))


#: Declared schema of the request log; reading with it fails fast on drift.
RECORD_OPS_SCHEMA = (
    "request_index bigint, batch_id string, table_name string, method string, record_id string, "
    "upsert string, token_mode string, continue_on_error boolean, redaction string, "
    "fields_name string, fields_email string, fields_phone_number string, fields_ssn string, "
    "fields_card_number string, fields_card_expiry string, fields_date_of_birth string, "
    "fields_country string, fields_counter bigint, fields_profile string, tokens_name string, "
    "tokens_email string, tokens_ssn string, tokens_card_number string, received_at timestamp_ntz")


def vault_ingest_batch_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The ingest job: read the request log with its declared schema, write
    the next persons table, new tokens and a quarantine of failed requests."""
    ops = spark.read.schema(RECORD_OPS_SCHEMA).parquet(os.path.join(data_dir, "record_ops.parquet"))
    persons = _persons(spark, data_dir)
    report = R.ingest(ops, persons).persist()
    state = R.ingest_state(ops, persons, report)
    state = R.fill_tokens(state, persons, token_key(spark)).persist()
    known = read_table(spark, data_dir, "token_map").select("token")
    new_tokens = state.select(F.explode(F.array(*[
        F.struct(F.col(f"{f}_token").alias("token"), F.lit(f).alias("column_group"), F.col(f).alias("value"))
        for f in ("email", "ssn", "card_number")])).alias("t")).select("t.*") \
        .filter(F.col("token").isNotNull()).join(known, "token", "left_anti").distinct()
    new_tokens.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map_additions"))
    state.write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    report.filter(F.col("error").isNotNull()).drop("record_id").join(R.dedupe(ops), "request_index") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return report


def vault_change_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the change log that failed, with their error: the failure
    report written next to each new persons state."""
    _, failures = C.apply_changes(_ops(spark, data_dir), _persons(spark, data_dir))
    return failures


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST requests the ingest job refuses, with their error and body, as
    written to its quarantine output."""
    ops = _ops(spark, data_dir)
    report = R.ingest(ops, _persons(spark, data_dir)).filter(F.col("error").isNotNull())
    return report.select("request_index", "error").join(
        R.dedupe(ops).drop("record_id"), "request_index")

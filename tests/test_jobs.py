"""Every writing job runs and leaves its outputs in a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from sparkveil.plans import audit_jobs, file_jobs, guard_jobs, read_jobs, record_jobs, text_jobs, token_jobs

WRITERS = [
    (record_jobs.insert_many_tables_job, {"cards", "persons"}),
    (record_jobs.apply_record_batch_job, {"persons", "responses"}),
    (record_jobs.insert_records_job, {"persons", "token_map_additions"}),
    (record_jobs.insert_continue_on_error_job, {"persons", "quarantine"}),
    (record_jobs.upsert_records_job, {"persons"}),
    (record_jobs.delete_records_job, {"persons", "token_map"}),
    (record_jobs.vault_ingest_batch_job, {"persons", "quarantine", "token_map_additions"}),
    (token_jobs.tokenize_columns_job, {"persons_tokenized", "token_map"}),
    (token_jobs.detokenize_request_job_write, {"answers", "failed_requests"}),
    (text_jobs.deidentify_vault_token_job, {"notes", "token_map"}),
    (file_jobs.deidentify_text_files_job, {"entities", "processed", "results"}),
    (file_jobs.file_collection_deidentify_job, {"entities", "processed", "results"}),
    (file_jobs.attach_files_job, {"persons"}),
    (file_jobs.detach_files_job, {"persons"}),
    (audit_jobs.audit_keyset_export_job, {"commits"}),
]

KEYWORD_WRITERS = [
    (record_jobs.transient_field_expiry, {"persons", "token_map"}),
    (token_jobs.vault_tokenize_table, {"persons_tokenized", "token_map"}),
    (token_jobs.transient_expiry_job, {"expired", "token_map"}),
    (token_jobs.erase_subjects, {"erased_ids", "persons", "token_map"}),
    (read_jobs.masked_export, {"persons_masked"}),
    (text_jobs.notes_deidentify_job, {"entities", "processed_notes"}),
    (guard_jobs.transcript_redaction_job, {"transcripts"}),
]


@pytest.mark.parametrize("job,expected", WRITERS, ids=[j.__name__ for j, _ in WRITERS])
def test_writer(spark, sf001, job, expected):
    out = tempfile.mkdtemp(prefix="job-")
    job(spark, sf001, out)
    assert expected <= set(os.listdir(out))


@pytest.mark.parametrize("job,expected", KEYWORD_WRITERS, ids=[j.__name__ for j, _ in KEYWORD_WRITERS])
def test_keyword_writer(spark, sf001, job, expected):
    out = tempfile.mkdtemp(prefix="job-")
    job(spark, sf001, out_dir=out)
    assert expected == set(os.listdir(out))


def test_masked_export_holds_no_plaintext(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-")
    read_jobs.masked_export(spark, sf001, out_dir=out)
    written = spark.read.parquet(os.path.join(out, "persons_masked"))
    persons = spark.read.parquet(os.path.join(sf001, "vault_persons.parquet"))
    for col in ("email", "ssn", "card_number"):
        leaked = written.join(persons.select("record_id", persons[col].alias("_plain")), "record_id") \
            .filter(f"_plain is not null and {col} = _plain")
        assert leaked.count() == 0

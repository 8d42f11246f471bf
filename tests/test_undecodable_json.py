"""JSON uploads that are not UTF-8: reported as unreadable, and no reason for a job to fail."""

from __future__ import annotations

import datetime

import pytest

from sparkveil.plans import file_jobs

AT = datetime.datetime(2025, 3, 30, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads"))
    # Made up for the test: two of the files are deliberately not UTF-8.
    contents = [("bad/a.json", '{"a": "caf\xe9"}'.encode("latin-1")), ("bad/b.jsonl", '{"a": "caf\xe9"}\n'.encode("latin-1")),
                ("good/c.json", b'{"a": "to x@y.io, [SSN_t1]"}')]
    spark.createDataFrame([(i, f"in/{name}", None, None, None, AT, content) for i, (name, content) in enumerate(contents)],
                          "file_id long, path string, record_id string, column_name string, scan_status string, uploaded_at timestamp_ntz, "
                          "content binary").write.parquet(f"{path}/file_uploads.parquet")
    spark.createDataFrame([("t1", "detect", "123-45-6789")], "token string, column_group string, value string") \
        .write.parquet(f"{path}/token_map.parquet")
    return path


def test_routing(spark, folder):
    found = {r.file_id: (r.status, r.message) for r in file_jobs.route_files(spark, folder).collect()}
    assert found == {0: ("FAILED", "unreadable"), 1: ("FAILED", "unreadable"), 2: ("SUCCESS", None)}


def test_json_report(spark, folder):
    found = {r.file_id: (r.status, r.message) for r in file_jobs.json_file_report(spark, folder).collect()}
    assert found == {0: ("FAILED", "unreadable"), 1: ("FAILED", "unreadable"), 2: ("SUCCESS", None)}


def test_restored_tokens(spark, folder):
    found = [tuple(r) for r in file_jobs.file_collection_reidentify(spark, folder).collect()]
    assert found == [(2, 0, "to x@y.io, 123-45-6789", 1)]


def test_collection(spark, folder):
    found = {r.file_id: (r.status, r.output_name, r.entity_count) for r in file_jobs.file_collection_deidentify(spark, folder).collect()}
    assert found == {0: ("FAILED", None, None), 1: ("FAILED", None, None), 2: ("SUCCESS", "processed-c.json", 1)}


def test_run_status(spark, folder):
    found = {r.run_id: (r.status, r.files, r.failed) for r in file_jobs.detect_run_status(spark, folder).collect()}
    assert found == {"bad/2025-03-30": ("FAILED", 2, 2), "good/2025-03-30": ("SUCCESS", 1, 0)}


def test_json_documents(spark, folder):
    found = [tuple(r) for r in file_jobs.deidentify_json_files(spark, folder).collect()]
    assert found == [(2, 0, '{"a": "to [EMAIL_ADDRESS], [SSN_t1]"}')]

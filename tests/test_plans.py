"""Plan shape: the text and token paths stay in the JVM, label formats that
need no state shuffle nothing, and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from sparkveil.plans import audit_jobs, read_jobs, text_jobs, token_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text_jobs.deidentify_entity_only, text_jobs.deidentify_counter,
                                 text_jobs.deidentify_vault_token, text_jobs.entity_report,
                                 text_jobs.text_stats])
def test_text_paths_have_no_shuffle_and_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [text_jobs.detect_entities, text_jobs.detect_contact_details,
                                 text_jobs.pii_type_coverage, text_jobs.planted_entity_recall])
def test_no_filter_searches_the_texts_again(spark, sf001, job):
    lines = _plan(job(spark, sf001)).splitlines()
    assert any("regexp_replace" in line for line in lines)
    assert not [line for line in lines if re.match(r"[ :+*()0-9-]*Filter ", line) and "regexp_replace" in line]


@pytest.mark.parametrize("job", [token_jobs.vault_tokenize_table, token_jobs.detokenize_request_job,
                                 token_jobs.top_customers_by_token, read_jobs.redact_columns])
def test_token_paths_have_no_python(spark, sf001, job):
    assert "EvalPython" not in _plan(job(spark, sf001))


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(audit_jobs.audit_log_search(spark, sf001))
    assert "PushedFilters: [IsNotNull(request_api_name)" in plan
    assert "request_data_content" not in plan      # unused wide column is pruned
    plan = _plan(read_jobs.sql_filter_predicates(spark, sf001))
    assert "GreaterThan(counter,900)" in plan and "profile" not in plan

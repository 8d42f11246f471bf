"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from sparkveil.plans import audit_jobs, file_jobs, guard_jobs, read_jobs, record_jobs, \
    text_jobs, token_jobs
from sparkveil.plans.reference_sql import REFERENCE_SQL

from .compare import diff, duck, duck_rows, spark_rows

QUERY_FUNCTIONS = {}
for module in (audit_jobs, file_jobs, guard_jobs, read_jobs, record_jobs, text_jobs, token_jobs):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            QUERY_FUNCTIONS[name] = getattr(module, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    cols, expected = duck_rows(con, REFERENCE_SQL[name])
    df = QUERY_FUNCTIONS[name](spark, sf001)
    assert set(df.columns) == set(cols), (df.columns, cols)
    got = spark_rows(df, cols)
    assert sum(expected.values()) > 0, "reference returned no rows; the test would test nothing"
    only_spark, only_sql = diff(got, expected)
    assert got == expected, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"

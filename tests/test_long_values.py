"""Very long and malformed values in text and file parsing.  All inputs are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkveil.functions.entities import pattern_for
from sparkveil.operators import records as R
from sparkveil.plans.token_jobs import PERSON_TOKEN_SPECS
from sparkveil.sources import files as S

LONG = 1_000_000


def one(spark, value, build):
    return spark.createDataFrame([(value,)], "v string").select(build(F.col("v")).alias("r")).first()["r"]


def test_million_character_values(spark):
    assert one(spark, '"' + "a\\n" * (LONG // 3) + '"', lambda v: F.size(F.regexp_extract_all(v, F.lit(S.JSON_STRING), 0))) == 1
    for field in ("x" * LONG, '"' + 'a""' * (LONG // 3) + '"'):
        assert one(spark, f"{field},b\nc", lambda v: F.size(S.csv_records(v))) == 2
        assert one(spark, f"{field},b", lambda v: F.size(S.csv_fields(v))) == 2
    domain = "ab." * (LONG // 3)
    assert one(spark, f"x@{domain}com y", lambda v: F.length(F.regexp_extract(v, pattern_for(("email_address",)), 0))) == len(domain) + 5


@pytest.mark.parametrize("text,expected", [
    ("a@b.co, x", "a@b.co"), ("a@b..co", ""), ("a@.b.co", ""), ("a@b.c.de.1", "a@b.c.de"), ("a@b-c.org.", "a@b-c.org"), ("a@b.c", "")])
def test_email_domains(spark, text, expected):
    assert one(spark, text, lambda v: F.regexp_extract(v, pattern_for(("email_address",)), 0)) == expected


def test_csv_empty_fields_and_trailing_text(spark):
    assert one(spark, ",a,b", S.csv_fields) == ["", "a", "b"]
    assert one(spark, '"x,""y""",,', S.csv_fields) == ['x,"y"', "", ""]
    assert [one(spark, t, S.json_parses) for t in ('{"a":1}', '[1, 2]', '{"a":1} xyz', '{"a":1},{"a":2}', "{")] == [True, True, False, False, False]
    assert one(spark, "<a><![CDATA[1]2 b]]></a>", lambda v: F.regexp_extract_all(v, F.lit(S.XML_TEXT), 0)) == ["1]2 b"]


def test_upserts_keep_stored_columns_and_tokens(spark):
    columns = "record_id string, name string, email string, phone_number string, ssn string, card_number string, card_expiry string, " \
              "date_of_birth date, country string, counter long, profile string, email_token string, ssn_token string, card_number_token string, created_at string"
    stored = spark.createDataFrame([("r1", "A", "a@x.de", None, "1", "2", None, None, "DE", 1, None, "te", "ts", "tc", "then"),
                                    ("r2", "B", "b@x.de", None, None, None, None, None, None, None, None, "tb", None, None, "then")], columns)
    upserted = stored.where("record_id = 'r1'").withColumn("ssn", F.lit("9")).union(
        stored.where("record_id = 'r1'").withColumns({"record_id": F.lit("r3"), "email": F.lit("c@x.de")}))
    found = {r["record_id"]: r for r in R.merge_upserts(stored, upserted, PERSON_TOKEN_SPECS, b"key").collect()}
    assert len(found) == 3 and found["r2"] == stored.where("record_id = 'r2'").first()
    assert (found["r1"]["email_token"], found["r1"]["card_number_token"], found["r1"]["created_at"]) == ("te", "tc", "then")
    assert found["r1"]["ssn"] == "9" and found["r1"]["ssn_token"] not in (None, "ts") and found["r3"]["email_token"]

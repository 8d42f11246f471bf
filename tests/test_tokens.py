"""Tokens: keyed hashing, shapes, determinism, joins on tokens, signing."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from sparkveil.functions import crypto
from sparkveil.functions import masks as M
from sparkveil.operators import signing as SG
from sparkveil.operators import tokens as TK
from sparkveil.plans import token_jobs


def test_hmac_equals_python(spark):
    # made up for the test
    df = spark.createDataFrame([("a",), ("é long value " * 20,), ("",)], "v string")
    for key in (b"k", b"x" * 100):
        got = [r[0] for r in df.select(crypto.hmac_hex(key, F.col("v"))).collect()]
        want = [hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in ("a", "é long value " * 20, "")]
        assert got == want


def test_shapes_and_nulls(spark):
    df = spark.createDataFrame([("4111111111111111",), (None,), ("x@y.io",)], "v string")
    rows = df.select(*[TK.token_expr(b"k", F.col("v"), "g", s).alias(s) for s in ("uuid", "card", "email", "hex")]) \
        .collect()
    assert all(v is None for v in rows[1])
    for r in (rows[0], rows[2]):
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.uuid)
        assert re.fullmatch(r"[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}", r.card)
        assert re.fullmatch(r"[0-9a-f]{24}@vault\.invalid", r.email)
        assert re.fullmatch(r"[0-9a-f]{20}", r.hex)


def test_deterministic_tokens_do_not_depend_on_partitioning(spark, sf001):
    a = token_jobs.vault_tokenize_table(spark, sf001)
    p = spark.read.parquet(os.path.join(sf001, "vault_persons.parquet")).repartition(13, "country")
    b = TK.tokenize(p.select("record_id", "email", "ssn", "card_number"), token_jobs.PERSON_TOKEN_SPECS,
                    b"sparkveil-development-key")
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())


def test_equal_values_share_tokens_and_different_values_differ(spark, sf001):
    t = TK.tokenize(spark.read.parquet(os.path.join(sf001, "vault_persons.parquet")),
                    token_jobs.PERSON_TOKEN_SPECS, b"k")
    m = TK.derive_token_map(t, token_jobs.PERSON_TOKEN_SPECS)
    assert TK.collisions(m).count() == 0
    per_value = m.groupBy("column_group", "value").agg(F.countDistinct("token").alias("n"))
    assert per_value.filter("n > 1").count() == 0


def test_per_record_name_tokens_differ(spark, sf001):
    out = token_jobs.tokenize_columns(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "vault_persons.parquet")).select("record_id", "name"), "record_id")
    dup = out.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.count("*").alias("n"), F.countDistinct("name_token").alias("t")).filter("n > 1").collect()
    assert all(r.t == r.n for r in dup)


def test_collision_check_fails_the_job(spark):
    # made up for the test: two values bound to one token
    tm = spark.createDataFrame([("t1", "card_number", "a"), ("t1", "card_number", "b")],
                               "token string, column_group string, value string")
    with pytest.raises(RuntimeError):
        TK.assert_no_collision(tm)


def test_token_join_equals_plaintext_join(spark, sf001):
    joined = token_jobs.token_left_join(spark, sf001)
    c = spark.read.parquet(os.path.join(sf001, "customer.parquet"))
    o = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    plain = c.join(o, c.c_custkey == o.o_custkey, "left")
    assert sorted(r.o_orderkey or -1 for r in joined.collect()) == \
        sorted(r.o_orderkey or -1 for r in plain.collect())


def test_top_customers_ranks_match_plaintext(spark, sf001):
    got = token_jobs.top_customers_by_token(spark, sf001).orderBy("rank").collect()
    c = spark.read.parquet(os.path.join(sf001, "customer.parquet"))
    o = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    plain = (o.groupBy("o_custkey").agg(F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("rev"))
             .join(c, c.c_custkey == F.col("o_custkey")).orderBy(F.desc("rev")).limit(10).collect())
    assert [r.rank for r in got] == list(range(1, 11))
    assert [float(r.revenue) for r in got] == [float(r.rev) for r in plain]
    names = {M_name(r.c_name) for r in plain}
    assert {r.masked_name for r in got} == names


def M_name(v: str) -> str:
    return "*" * len(v) if len(v) < 4 else v[0] + "*" * (len(v) - 3) + v[-2:]


def test_masks_fixture_values(spark):
    row = spark.range(1).select(
        M.mask_last4(F.lit("4111111111111112")), M.mask_last4(F.lit("5550108889")),
        M.mask_name(F.lit("Sundar")), M.mask_name(F.lit("myname")),
        M.mask_email(F.lit("sampleqy@gmail.com")), M.mask_year(F.lit("1990-06-06")),
        M.mask_name(F.lit("Ab")), M.mask_email(F.lit("ab@x.io"))).first()
    assert tuple(row) == ("XXXXXXXXXXXX1112", "XXXXXX8889", "S***ar", "m***me", "s******y@gmail.com",
                          "XXXX-06-06", "**", "**@x.io")


def _b64d(s: str) -> bytes:
    return base64.urlsafe_b64decode(s + "=" * (-len(s) % 4))


def test_signed_credentials_verify_outside_spark(spark):
    # made up for the test: the token, key id and secret are not real credentials
    df = spark.createDataFrame([("tok-1",)], "token string")
    signed = SG.sign(df, "token", "kid", b"secret", 1740787200, 60, "support").first().signed_token
    assert signed.startswith("signed_token_")
    h, p, s = signed[len("signed_token_"):].split(".")
    assert _b64d(s) == hmac.new(b"secret", f"{h}.{p}".encode(), hashlib.sha256).digest()
    claims = json.loads(_b64d(p))
    assert claims["tok"] == "tok-1" and claims["exp"] - claims["iat"] == 60 and claims["ctx"] == "support"
    assert json.loads(_b64d(h)) == {"alg": "HS256", "typ": "JWT"}


def test_signed_credentials_are_checked_in_order(spark):
    # made up for the test: a tampered copy and a copy for another context
    df = spark.createDataFrame([("tok-1",)], "token string")
    good = SG.sign(df, "token", "kid", b"secret", 1000, 60, "support")
    other = SG.sign(df, "token", "kid", b"secret", 1000, 60, "billing")
    tampered = good.withColumn("signed_token", F.regexp_replace("signed_token", r"\.(.)", ".A"))
    out = {}
    for name, frame in (("good", good), ("other", other), ("tampered", tampered)):
        out[name] = [r.error for r in SG.verify(frame, "signed_token", b"secret", "support", 1030).collect()][0]
    late = SG.verify(good, "signed_token", b"secret", "support", 1060).first().error
    assert out == {"good": None, "other": "wrong context", "tampered": "invalid signature"}
    assert late == "expired"


def test_lookup_never_mints(spark, sf001):
    out = token_jobs.token_lookup(spark, sf001)
    tm = spark.read.parquet(os.path.join(sf001, "token_map.parquet")).select("token").distinct()
    assert out.filter(F.col("token").isNotNull()).join(tm, "token", "left_anti").count() == 0
    assert out.filter(~F.col("found")).count() > 0

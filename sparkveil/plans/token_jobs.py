"""Tokenization and detokenization jobs over the vault tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkveil.functions import masks as M
from sparkveil.operators import signing as SG
from sparkveil.operators import tokens as TK
from sparkveil.session import read_table, signing_secret, token_key

#: Token columns the persons table carries, with their group and shape.
PERSON_TOKEN_SPECS = [
    TK.TokenSpec("email", "email", "uuid"),
    TK.TokenSpec("ssn", "ssn", "uuid"),
    TK.TokenSpec("card_number", "card_number", "card"),
]


def tokenize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email tokens deterministic in group ``email``; name tokens per record in
    group ``name``."""
    result, _ = tokenize_columns_with_map(spark, data_dir)
    return result


def tokenize_columns_with_map(spark: SparkSession, data_dir: str):
    specs = [TK.TokenSpec("email", "email", "uuid"),
             TK.TokenSpec("name", "name", "uuid", per_record="record_id")]
    p = read_table(spark, data_dir, "vault_persons").select("record_id", "name", "email")
    t = TK.tokenize(p, specs, token_key(spark))
    return t.select("record_id", "name_token", "email_token"), TK.derive_token_map(t, specs)


def tokenize_columns_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the token map, then the tokenized table."""
    result, tmap = tokenize_columns_with_map(spark, data_dir)
    tmap.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "persons_tokenized"))
    return result


def shaped_tokens(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Card tokens shaped like a card number, email tokens like an address,
    SSN tokens like a UUID; fails on a collision inside a group."""
    specs = [TK.TokenSpec("card_number", "card_number", "card"),
             TK.TokenSpec("email", "email", "email"),
             TK.TokenSpec("ssn", "ssn", "uuid")]
    p = read_table(spark, data_dir, "vault_persons").select("record_id", "email", "ssn", "card_number")
    t = TK.tokenize(p, specs, token_key(spark))
    if check:
        TK.assert_no_collision(TK.derive_token_map(t, specs))
    return t.select("record_id", "card_number_token", "email_token", "ssn_token")


def vault_tokenize_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         check: bool = True) -> DataFrame:
    """Tokenize email, ssn and card_number, each in its own group.

    With ``out_dir``: the token map is written first, then the tokenized
    table without plaintext columns; a shaped-token collision fails the job
    before anything is written.
    """
    p = read_table(spark, data_dir, "vault_persons")
    t = TK.tokenize(p.select("record_id", "email", "ssn", "card_number"), PERSON_TOKEN_SPECS,
                    token_key(spark))
    tmap = TK.derive_token_map(t, PERSON_TOKEN_SPECS)
    if check or out_dir:
        TK.assert_no_collision(tmap)
    result = t.select("record_id", "email_token", "ssn_token", "card_number_token")
    if out_dir:
        tmap.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
        result.write.mode("overwrite").parquet(os.path.join(out_dir, "persons_tokenized"))
    return result


def token_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing tokens for e-mail and card values in POST requests; none minted."""
    ops = read_table(spark, data_dir, "record_ops").filter(F.col("method") == "POST")
    pairs = ops.select(F.explode(F.array(
        F.struct(F.lit("email").alias("column_group"), F.col("fields_email").alias("value")),
        F.struct(F.lit("card_number").alias("column_group"), F.col("fields_card_number").alias("value")),
    )).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    return TK.lookup(pairs, read_table(spark, data_dir, "token_map"))


def detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct requested token that exists, with its value masked."""
    req = read_table(spark, data_dir, "detok_requests").select("token").distinct()
    out = TK.detokenize(req, read_table(spark, data_dir, "token_map"), fixed_level=M.MASKED)
    return (out.filter(F.col("error").isNull())
            .select("token", "column_group", "value_type", "value"))


def detokenize_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detokenize request answered at its level, errors per row."""
    req = read_table(spark, data_dir, "detok_requests")
    out = TK.detokenize(req, read_table(spark, data_dir, "token_map"))
    return out.select("req_id", "token", "value", "value_type", "error")


def failed_request_set(answers: DataFrame) -> DataFrame:
    """Requests that do not continue on error and got an error."""
    return answers.filter((F.col("continue_on_error") == F.lit(False)) & F.col("error").isNotNull())


def detokenize_request_job_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "detok_requests")
    out = TK.detokenize(req, read_table(spark, data_dir, "token_map")).persist()
    out.select("req_id", "token", "value", "value_type", "error") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "answers"))
    failed_request_set(out).select("req_id", "caller", "token", "error") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "failed_requests"))
    return out.select("req_id", "token", "value", "value_type", "error")


def detokenize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call (caller, day): requests, unknown tokens, whether the call fails
    as a whole, and how many requests resolve."""
    req = read_table(spark, data_dir, "detok_requests")
    known = read_table(spark, data_dir, "token_map").select(F.col("token").alias("_t")).distinct()
    j = req.join(known, req["token"] == known["_t"], "left")
    unknown = F.col("_t").isNull()
    strict = F.coalesce(F.col("continue_on_error") == F.lit(False), F.lit(False))
    calls = j.groupBy("caller", F.to_date("requested_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(unknown, 1)).alias("unknown"),
        F.max(unknown & strict).alias("failed"),
        F.count(F.when(~unknown, 1)).alias("_known"))
    return calls.select("caller", "day", "requests", "unknown", F.col("failed").cast("boolean"),
                        F.when(F.col("failed"), F.lit(0)).otherwise(F.col("_known")).cast("long")
                        .alias("resolved"))


def token_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: distinct values and tokens, colliding tokens and values with
    several tokens."""
    tm = read_table(spark, data_dir, "token_map").select("token", "column_group", "value").dropDuplicates()
    per_token = tm.groupBy("column_group", "token").agg(F.countDistinct("value").alias("nv"))
    cross = tm.select("token", "column_group").distinct().groupBy("token") \
        .agg(F.count("*").alias("ng"))
    tok = per_token.join(cross, "token").groupBy("column_group").agg(
        F.count("*").alias("tokens"),
        F.count(F.when((F.col("nv") > 1) | (F.col("ng") > 1), 1)).alias("colliding"))
    per_value = tm.groupBy("column_group", "value").agg(F.countDistinct("token").alias("nt"))
    val = per_value.groupBy("column_group").agg(
        F.count("*").alias("values"),
        F.count(F.when(F.col("nt") > 1, 1)).alias("multi_token_values"))
    return val.join(tok, "column_group", "full").select(
        "column_group", F.coalesce("values", F.lit(0)).alias("values"),
        F.coalesce("tokens", F.lit(0)).alias("tokens"),
        F.coalesce("colliding", F.lit(0)).alias("colliding"),
        F.coalesce("multi_token_values", F.lit(0)).alias("multi_token_values"))


def token_heavy_hitters_approx(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most requested tokens in one pass.

    Counting is a map-side-combined aggregate, so the shuffle carries at most
    one row per distinct token per task, and the top-k is a bounded
    ``TakeOrderedAndProject``.  Counts are exact, which satisfies any
    approximation bound.
    """
    req = read_table(spark, data_dir, "detok_requests")
    counts = req.groupBy("token").agg(F.count("*").alias("est_requests"))
    return counts.orderBy(F.desc("est_requests"), F.asc("token")).limit(top)


def token_roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored token of a person resolves to the record's own value?"""
    p = read_table(spark, data_dir, "vault_persons")
    cells = p.select("record_id", F.explode(F.array(
        F.struct(F.lit("email").alias("column"), F.col("email").alias("v"), F.col("email_token").alias("t")),
        F.struct(F.lit("ssn").alias("column"), F.col("ssn").alias("v"), F.col("ssn_token").alias("t")),
        F.struct(F.lit("card_number").alias("column"), F.col("card_number").alias("v"),
                 F.col("card_number_token").alias("t")),
    )).alias("c")).select("record_id", "c.*").filter(F.col("v").isNotNull())
    tm = (read_table(spark, data_dir, "token_map")
          .select(F.col("column_group").alias("column"), F.col("token").alias("t"), F.col("value"))
          .dropDuplicates())
    # a token may map to several values; it is ok if any equals the record's
    j = cells.join(tm, ["column", "t"], "left")
    agg = j.groupBy("record_id", "column").agg(
        F.max(F.col("value") == F.col("v")).alias("any_equal"),
        F.count("value").alias("n"))
    return agg.select("record_id", "column",
                      F.when(F.col("n") == 0, "missing").when(F.col("any_equal"), "ok")
                      .otherwise("mismatch").alias("status"))


def transient_expiry(token_map: DataFrame, as_of) -> DataFrame:
    """Token-map rows still live at ``as_of``: no expiry or a later one."""
    tm = token_map.select("token", "column_group", "value", "expires_at").dropDuplicates()
    return tm.filter(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))


def transient_expiry_job(spark: SparkSession, data_dir: str, as_of: str = "2025-02-15 00:00:00",
                         out_dir: str | None = None) -> DataFrame:
    """The token map after removing transient tokens expired at ``as_of``.

    With ``out_dir`` the surviving map is written to ``out_dir/token_map`` and
    the number of expired rows to ``out_dir/expired``.
    """
    tm = read_table(spark, data_dir, "token_map")
    ts = F.to_timestamp_ntz(F.lit(as_of))
    live = transient_expiry(tm, ts)
    if out_dir:
        live.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
        expired = (tm.select("token", "column_group", "value", "expires_at").dropDuplicates()
                   .filter(F.col("expires_at").isNotNull() & (F.col("expires_at") <= ts))
                   .agg(F.count("*").alias("expired"), F.lit(as_of).alias("as_of")))
        expired.write.mode("overwrite").json(os.path.join(out_dir, "expired"))
    return live


# --- joins on tokens ------------------------------------------------------------

CUSTOMER_KEY_GROUP = "customer_key"
CUSTOMER_NAME_GROUP = "customer_name"
RECORD_ID_GROUP = "record_id"


def top_customers_by_token(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top customers by total order value, joined and ranked on key tokens.

    Orders are summed per key before it is tokenized, so each key is hashed once
    and the join sees one row per customer.  Only the winners' name tokens are
    resolved (a join with ``top`` rows), and their names are shown masked.
    """
    key = token_key(spark)
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_name") \
        .filter(F.col("c_custkey").isNotNull())
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_totalprice") \
        .filter(F.col("o_custkey").isNotNull())
    ct = cust.select(
        TK.token_expr(key, F.col("c_custkey"), CUSTOMER_KEY_GROUP).alias("cust_token"),
        TK.token_expr(key, F.col("c_name"), CUSTOMER_NAME_GROUP).alias("name_token"))
    name_map = cust.select(
        TK.token_expr(key, F.col("c_name"), CUSTOMER_NAME_GROUP).alias("name_token"),
        F.col("c_name").alias("value"))
    revenue = (orders.groupBy("o_custkey").agg(F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
               .select(TK.token_expr(key, F.col("o_custkey"), CUSTOMER_KEY_GROUP).alias("cust_token"), "revenue"))
    ct = ct.withColumnRenamed("cust_token", "_ct")
    ranked = (revenue.join(ct, TK.token_join_condition(revenue, ct, "cust_token", "_ct"), "inner")
              .drop("_ct").orderBy(F.desc("revenue"), F.asc("cust_token")).limit(top))
    # ``ranked`` holds at most ``top`` rows, so one window partition is fine
    winners = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("cust_token"))).cast("int"))
    nm = name_map.withColumnRenamed("name_token", "_nt")
    named = winners.join(nm, TK.token_join_condition(winners, nm, "name_token", "_nt"), "left")
    # customers of one name share a token
    return named.dropDuplicates(["rank"]).select("rank", "cust_token", "revenue", M.mask_name(F.col("value")).alias("masked_name"))


def _record_token(key, col):
    return TK.token_expr(key, col, RECORD_ID_GROUP)


def token_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes joined to their subjects on record-id tokens."""
    key = token_key(spark)
    notes = read_table(spark, data_dir, "notes").filter(F.col("record_id").isNotNull()).select(
        "note_id", _record_token(key, F.col("record_id")).alias("record_token"))
    persons = read_table(spark, data_dir, "vault_persons").filter(F.col("record_id").isNotNull()).select(
        _record_token(key, F.col("record_id")).alias("p_token"), "country")
    j = notes.join(persons, TK.token_join_condition(notes, persons, "record_token", "p_token"), "inner")
    return j.select("note_id", "record_token", "country")


def token_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its orders, if any, joined on a key token."""
    key = token_key(spark)
    cust = read_table(spark, data_dir, "customer").select(
        TK.token_expr(key, F.col("c_custkey"), CUSTOMER_KEY_GROUP).alias("cust_token"), "c_mktsegment")
    orders = read_table(spark, data_dir, "orders").filter(F.col("o_custkey").isNotNull()).select(
        TK.token_expr(key, F.col("o_custkey"), CUSTOMER_KEY_GROUP).alias("o_token"),
        "o_orderkey", "o_totalprice")
    return cust.join(orders, TK.token_join_condition(cust, orders, "cust_token", "o_token"), "left").select(
        "cust_token", "c_mktsegment", "o_orderkey", "o_totalprice")


def token_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with the notes about them, if any, on record-id tokens."""
    key = token_key(spark)
    notes = read_table(spark, data_dir, "notes").filter(F.col("record_id").isNotNull()).select(
        "note_id", _record_token(key, F.col("record_id")).alias("n_token"))
    persons = read_table(spark, data_dir, "vault_persons").select(
        _record_token(key, F.col("record_id")).alias("record_token"))
    return notes.join(persons, TK.token_join_condition(notes, persons, "n_token", "record_token"), "right") \
        .select("record_token", "note_id")


def token_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files paired with notes about the same subject, unmatched rows
    of both sides kept, on record-id tokens."""
    key = token_key(spark)
    files = read_table(spark, data_dir, "file_uploads").select(
        "file_id", _record_token(key, F.col("record_id")).alias("f_token"))
    notes = read_table(spark, data_dir, "notes").select(
        "note_id", _record_token(key, F.col("record_id")).alias("n_token"))
    j = files.join(notes, files["f_token"] == notes["n_token"], "full")
    return j.select(F.coalesce("f_token", "n_token").alias("record_token"), "file_id", "note_id")


# --- erasure ------------------------------------------------------------------------

ERASABLE_GROUPS = ("email", "ssn", "card_number")


def erase(persons: DataFrame, token_map: DataFrame, subjects: DataFrame):
    """Erase subjects and the tokens only they used.

    Returns (surviving persons, surviving token map, erased ids).  Tokens of
    groups email, ssn and card_number survive only while a surviving record
    still carries them; transient and text tokens are untouched.
    """
    erased = persons.select("record_id").join(subjects.select("record_id").distinct(), "record_id", "left_semi")
    survivors = persons.join(erased, "record_id", "left_anti")
    used = survivors.select(F.explode(F.array(
        F.struct(F.lit("email").alias("column_group"), F.col("email_token").alias("token")),
        F.struct(F.lit("ssn").alias("column_group"), F.col("ssn_token").alias("token")),
        F.struct(F.lit("card_number").alias("column_group"), F.col("card_number_token").alias("token")),
    )).alias("u")).select("u.*").filter(F.col("token").isNotNull()).distinct()
    tm = token_map.select("token", "column_group", "value", "expires_at").dropDuplicates()
    erasable = tm.filter(F.col("column_group").isin(*ERASABLE_GROUPS))
    kept = erasable.join(used, ["column_group", "token"], "left_semi")
    out_map = tm.filter(~F.col("column_group").isin(*ERASABLE_GROUPS)).unionByName(kept)
    return survivors, out_map, erased


def erase_subjects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase the records named by DELETE requests; return the surviving token map."""
    ops = read_table(spark, data_dir, "record_ops")
    subjects = ops.filter((F.col("method") == "DELETE") & F.col("record_id").isNotNull()
                          & (F.col("record_id") != "*")).select("record_id")
    persons = read_table(spark, data_dir, "vault_persons")
    survivors, out_map, erased = erase(persons, read_table(spark, data_dir, "token_map"), subjects)
    if out_dir:
        survivors.write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
        out_map.write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
        erased.write.mode("overwrite").parquet(os.path.join(out_dir, "erased_ids"))
    return out_map


# --- signed credentials ------------------------------------------------------------

#: Issue time of the credentials the signing job hands out (2025-03-01 00:00:00 UTC).
SIGN_ISSUED_AT = 1740787200
SIGN_KEY_ID = "kid-test"
SIGN_CONTEXT = "support"
SIGN_TTL = 60


def sign_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card token wrapped in a signed credential bound to a context."""
    toks = (read_table(spark, data_dir, "vault_persons").select(F.col("card_number_token").alias("token"))
            .filter(F.col("token").isNotNull()).distinct())
    return SG.sign(toks, "token", SIGN_KEY_ID, signing_secret(spark), SIGN_ISSUED_AT,
                   SIGN_TTL, SIGN_CONTEXT).select("token", "signed_token")


def resolve_signed(credentials: DataFrame, token_map: DataFrame, secret: bytes,
                   expected_context: str, as_of: int) -> DataFrame:
    """Resolve signed credentials to plain values when valid.

    Adds ``value`` (PLAIN_TEXT from the token map) and ``error`` (``invalid
    signature``, ``wrong context`` or ``expired``).
    """
    v = SG.verify(credentials, "signed_token", secret, expected_context, as_of)
    tm = token_map.select(F.col("token").alias("tok"), F.col("value").alias("_v")).dropDuplicates(["tok"])
    j = v.join(tm, "tok", "left")
    return j.withColumn("value", F.when(F.col("error").isNull(), F.col("_v"))).drop("_v", "tok")

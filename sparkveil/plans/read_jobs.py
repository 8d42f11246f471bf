"""Reads of the persons table: gets, projections, redaction, masks, policy
views, paging and SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkveil.functions import masks as M
from sparkveil.operators import cards as CD
from sparkveil.operators import views as V
from sparkveil.operators.exposure import group_sizes
from sparkveil.session import read_table

PERSON_VALUE_COLUMNS = ("name", "email", "phone_number", "ssn", "card_number", "card_expiry",
                        "date_of_birth", "country", "counter", "profile")


def _persons(spark, data_dir):
    return read_table(spark, data_dir, "vault_persons")


def _ops(spark, data_dir):
    return read_table(spark, data_dir, "record_ops")


def _get_ids(spark, data_dir):
    return (_ops(spark, data_dir).filter(F.col("method") == "GET")
            .select("record_id").filter(F.col("record_id").isNotNull()).distinct())


def get_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records named by GET requests, at the default redaction level."""
    p = _persons(spark, data_dir).join(_get_ids(spark, data_dir), "record_id", "left_semi")
    view = V.policy_view(p, V.PERSONS_POLICY)
    return view.select("record_id", "name", "email", "phone_number", "ssn", "card_number",
                       "country", "date_of_birth")


def get_by_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose unique e-mail equals one from upsert requests, as plain text."""
    vals = (_ops(spark, data_dir)
            .filter((F.col("method") == "POST") & (F.col("upsert") == "email") & F.col("fields_email").isNotNull())
            .select(F.col("fields_email").alias("email")).distinct())
    p = _persons(spark, data_dir).join(vals, "email", "left_semi")
    return p.select("email", "record_id", "name", "phone_number")


def get_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records named by GET requests with tokens in place of tokenized values."""
    p = _persons(spark, data_dir).join(_get_ids(spark, data_dir), "record_id", "left_semi")
    return p.select("record_id", "name", "country", F.col("email_token").alias("email"),
                    F.col("ssn_token").alias("ssn"), F.col("card_number_token").alias("card_number"))


def project(df: DataFrame, fields: list[str], id_col: str = "record_id") -> DataFrame:
    """Only the requested fields (plus the id); an empty list is an error."""
    if not fields:
        raise ValueError("fields must not be empty")
    unknown = [f for f in fields if f not in df.columns]
    if unknown:
        raise ValueError(f"unknown fields {unknown}")
    return df.select(id_col, *[f for f in fields if f != id_col])


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with only name, country and counter."""
    view = V.policy_view(_persons(spark, data_dir), V.PERSONS_POLICY)
    return project(view, ["name", "country", "counter"])


KNOWN_TABLES = ("persons", "cards")
EXACT_LEVELS = (M.DEFAULT, M.PLAIN_TEXT, M.MASKED, M.REDACTED)


def get_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests across tables, each at its own level, errors per request.

    The ``cards`` table is known but empty.
    """
    req = (_ops(spark, data_dir).filter(F.col("method") == "GET")
           .select("request_index", "table_name", "record_id", "redaction")
           .dropDuplicates(["request_index"]))
    persons = _persons(spark, data_dir).select(F.col("record_id").alias("_rid"), F.col("name").alias("_name"))
    j = req.join(persons, (F.col("table_name") == "persons") & (F.col("record_id") == F.col("_rid")), "left")
    level = F.coalesce(F.col("redaction"), F.lit(M.DEFAULT))
    # Requests are checked before any table is read.
    error = (F.when(~level.isin(*EXACT_LEVELS), F.lit("invalid redaction"))
             .when(~F.col("table_name").isin(*KNOWN_TABLES), F.lit("unknown table"))
             .when(F.col("_rid").isNull(), F.lit("not found")))
    name = V.redact_column_by(F.col("_name"), level, V.PERSONS_POLICY.of("name"))
    return j.select("request_index", "table_name", "record_id",
                    F.when(error.isNull(), name).alias("name"), error.alias("error"))


def redact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each GET request's record at the requested level, per column policy."""
    req = (_ops(spark, data_dir).filter(F.col("method") == "GET")
           .select("request_index", "record_id", "redaction").dropDuplicates(["request_index"]))
    p = _persons(spark, data_dir).select("record_id", "name", "email", "ssn", "card_number")
    j = req.join(p, "record_id", "inner")
    level = F.coalesce(F.col("redaction"), F.lit(M.DEFAULT))
    bad = ~level.isin(*EXACT_LEVELS)
    cols = [F.when(~bad, V.redact_column_by(F.col(c), level, V.PERSONS_POLICY.of(c))).alias(c)
            for c in ("name", "email", "ssn", "card_number")]
    return j.select("request_index", "record_id", *cols,
                    F.when(bad, F.lit("invalid redaction")).alias("error"))


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person column under its partial mask."""
    p = _persons(spark, data_dir)
    return p.select("record_id", M.mask_last4(F.col("card_number")).alias("card_number"),
                    M.mask_email(F.col("email")).alias("email"), M.mask_name(F.col("name")).alias("name"),
                    M.mask_year(F.col("date_of_birth")).alias("date_of_birth"))


def masked_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The persons table for sharing: tokenized columns redacted, names,
    phones and birth dates masked, no token or profile columns."""
    p = _persons(spark, data_dir)
    out = p.select(
        "record_id", M.mask_name(F.col("name")).alias("name"),
        M.redact(F.col("email"), M.REDACTED).alias("email"),
        M.mask_last4(F.col("phone_number")).alias("phone_number"),
        M.redact(F.col("ssn"), M.REDACTED).alias("ssn"),
        M.redact(F.col("card_number"), M.REDACTED).alias("card_number"),
        M.mask_year(F.col("date_of_birth")).alias("date_of_birth"),
        "country", "counter")
    if out_dir:
        out.write.mode("overwrite").parquet(os.path.join(out_dir, "persons_masked"))
    return out


def masked_export_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which combinations of columns in the masked export still single people out."""
    return group_sizes(masked_export(spark, data_dir), ["name", "phone_number", "date_of_birth", "country", "counter"])


SUPPORT_CAPS = {"name": M.MASKED, "email": M.MASKED, "phone_number": M.PLAIN_TEXT,
                "ssn": M.REDACTED, "card_number": M.REDACTED, "country": M.PLAIN_TEXT}


def support_view(persons: DataFrame, country: str) -> DataFrame:
    """The persons table as role ``support`` sees it in a country context."""
    if not country or not country.replace("_", "").isalnum():
        raise ValueError("context values must match [a-zA-Z0-9_]+")
    v = V.policy_view(persons, V.PERSONS_POLICY, caps=SUPPORT_CAPS,
                      row_filter=F.col("country") == F.lit(country))
    return v.select("record_id", "name", "email", "phone_number", "ssn", "card_number", "country")


def policy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role ``support`` with context country US; registered as ``persons_support``."""
    v = support_view(_persons(spark, data_dir), "US")
    v.createOrReplaceTempView("persons_support")
    return spark.table("persons_support")


def ordered_page(df: DataFrame, order: list, offset: int, limit: int) -> DataFrame:
    """One page of a total order, with 1-based positions offset+1...

    ``orderBy().offset().limit()`` plans as a bounded top-k; the page (at most
    ``limit`` rows) is then numbered in one small window.
    """
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))


def get_ordered_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records 51 to 75 by record id, descending."""
    p = _persons(spark, data_dir).select("record_id", "name")
    return ordered_page(p, [F.desc("record_id")], 50, 25).select("position", "record_id", "name")


# --- SQL over the default view ---------------------------------------------------

def register_persons(spark: SparkSession, data_dir: str, name: str = "persons") -> None:
    """Register the default persons view (no token columns) for SQL."""
    V.policy_view(_persons(spark, data_dir), V.PERSONS_POLICY).createOrReplaceTempView(name)


def sql_policy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELECT over the default persons view; writes are refused."""
    register_persons(spark, data_dir)
    return V.query(spark, "SELECT record_id, name, email, country FROM persons")


def sql_filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison and boolean predicates with SQL three-valued logic."""
    register_persons(spark, data_dir)
    return V.query(spark, "SELECT record_id, counter, country FROM persons "
                          "WHERE (counter > 900 AND NOT country = 'US') OR counter = 7")


def sql_like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive and case-sensitive pattern matches on names."""
    register_persons(spark, data_dir)
    return V.query(spark, "SELECT record_id, name, name LIKE 'Th%' AS starts_th FROM persons "
                          "WHERE name ILIKE '%thai%'")


def sql_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by missing and present values."""
    register_persons(spark, data_dir)
    return V.query(spark, "SELECT record_id, card_number FROM persons "
                          "WHERE phone_number IS NULL AND card_number IS NOT NULL")


def sql_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table aggregates (partial per task, one final merge)."""
    register_persons(spark, data_dir)
    return V.query(spark, "SELECT COUNT(*) AS n, COUNT(counter) AS n_counter, SUM(counter) AS sum_counter, "
                          "AVG(counter) AS avg_counter, MIN(date_of_birth) AS min_dob, "
                          "MAX(date_of_birth) AS max_dob FROM persons")


def sql_redaction_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """REDACTION(value, level, mask) inside SQL hides more, never less."""
    register_persons(spark, data_dir)
    V.register_redaction_function(spark)
    return V.query(spark, "SELECT record_id, redaction(phone_number, 'MASKED', 'last4') AS phone, "
                          "redaction(name, 'MASKED', 'name') AS name, "
                          "redaction(email, 'PLAIN_TEXT', NULL) AS email FROM persons")


def sql_limit_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 51 to 75 by (created_at, record_id), via SQL LIMIT and OFFSET."""
    register_persons(spark, data_dir)
    page = V.query(spark, "SELECT record_id, name, created_at FROM persons "
                          "ORDER BY created_at, record_id LIMIT 25 OFFSET 50")
    w = Window.orderBy("created_at", "record_id")
    return page.select((F.row_number().over(w) + 50).cast("int").alias("position"),
                       "record_id", "name", "created_at")


# --- card metadata ------------------------------------------------------------

def bin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer metadata for every distinct card number in write requests."""
    cards = (_ops(spark, data_dir).select(F.col("fields_card_number").alias("card_number"))
             .filter(F.col("card_number").isNotNull() & (F.col("card_number") != "")).distinct())
    out = CD.lookup_bins(cards, F.regexp_replace("card_number", "[^0-9]", ""),
                         read_table(spark, data_dir, "bin_ranges"))
    return out.select("card_number", "bin", *CD.BIN_FIELDS, "card_last_four_digits")


def card_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored card enriched from the BIN table; no plaintext card out."""
    p = _persons(spark, data_dir).filter(F.col("card_number").isNotNull()) \
        .select("record_id", "card_number", "card_expiry")
    out = CD.lookup_bins(p, F.regexp_replace("card_number", "[ -]", ""),
                         read_table(spark, data_dir, "bin_ranges"))
    return out.select("record_id", "bin", *CD.BIN_FIELDS, "card_last_four_digits", "card_expiry")

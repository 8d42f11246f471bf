"""Text jobs over the vault's case notes, shared documents and web pages.

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns a
DataFrame.  Jobs that also persist outputs take an ``out_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions import entities as E
from sparkveil.functions.offsets import item_starts
from sparkveil.operators import dictionary as D
from sparkveil.operators import text as T
from sparkveil.operators.spans import replace_spans
from sparkveil.session import read_table, token_key
from sparkveil.sources import files as S


def _notes(spark, data_dir):
    return read_table(spark, data_dir, "notes")


def detect_entities(spark: SparkSession, data_dir: str, types=E.DEFAULT_TYPES) -> DataFrame:
    """Pattern entities (SSN, card, e-mail, IP) in every note, with offsets."""
    E.validate_types(types)
    return T.detect(_notes(spark, data_dir), "note_id", "text", types)


def detect_cue_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities recognised by a cue word before them (birth dates, ages,
    account and routing numbers, CVVs, expiries, passwords, user names)."""
    return T.detect_cues(_notes(spark, data_dir), "note_id", "text")


def detect_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers, dates, times, web addresses and amounts of money in every note."""
    return T.find_spans(_notes(spark, data_dir), "note_id", "text", E.CONTACT_TYPES)


def detect_asset_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank accounts, vehicle ids, coordinates and file names in every case report."""
    return T.find_spans(read_table(spark, data_dir, "reports"), "report_id", "text", E.ASSET_TYPES)


def detect_clinical_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses, durations, date intervals, blood types and percentages in every case report."""
    return T.find_spans(read_table(spark, data_dir, "reports"), "report_id", "text", E.CLINICAL_TYPES)


def detect_identity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passport, licence and member numbers, addresses and date parts in every case report."""
    return T.detect_documents(read_table(spark, data_dir, "reports"), "report_id", "text")


def detect_dictionary_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, places, drugs and other shapeless entities from the term table."""
    return D.find_terms(_notes(spark, data_dir), "note_id", "text",
                        read_table(spark, data_dir, "entity_terms"))


#: Caller terms for open-ended types (a request parameter, not vault data).
OPEN_ENDED_TERMS = (
    ("refund", "event"), ("outage", "event"), ("audit", "event"), ("migration", "project"),
    ("renewal", "project"), ("premium plan", "product"), ("card", "product"),
    ("increase", "trend"), ("decline", "trend"), ("revenue", "financial_metric"),
)
OPEN_ENDED_TYPES = ("corporate_action", "effect", "event", "financial_metric",
                    "physical_attribute", "product", "project", "trend")


def detect_open_ended(df: DataFrame, key_col: str, text_col: str, terms: DataFrame,
                      spans: DataFrame | None = None) -> DataFrame:
    """Tag open-ended types from caller terms and caller spans.

    ``terms`` has (term, entity_type); ``spans`` has (key, entity, start_index,
    end_index) and its values are sliced from the text.  Both are unioned and
    overlaps resolved as for dictionary types.
    """
    bad = terms.filter(~F.lower("entity_type").isin(list(OPEN_ENDED_TYPES))).limit(1).count()
    if bad:
        raise ValueError("open-ended detection takes only open-ended entity types")
    found = D.find_terms(df, key_col, text_col, terms)
    if spans is not None:
        sliced = (spans.join(df.select(key_col, text_col), key_col)
                  .filter((F.col("start_index") >= 0) & (F.col("end_index") > F.col("start_index"))
                          & (F.col("end_index") <= F.length(text_col)))
                  .select(key_col, F.upper("entity").alias("entity"),
                          F.expr(f"substring({text_col}, start_index + 1, end_index - start_index)").alias("value"),
                          F.col("start_index").cast("int"), F.col("end_index").cast("int")))
        found = D.resolve_overlaps(found.unionByName(sliced), key_col)
    return found


def detect_open_ended_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ended types (product, project, trend, event...) in notes from
    caller-supplied terms; overlapping caller spans would be unioned in."""
    terms = spark.createDataFrame(list(OPEN_ENDED_TERMS), "term string, entity_type string")
    return detect_open_ended(_notes(spark, data_dir), "note_id", "text", terms)


def _deid(spark, data_dir, opts, table="notes", key="note_id", text="text", keep_blank=False):
    return T.deidentify_text(read_table(spark, data_dir, table), key, text, opts, keep_blank)


def deidentify_entity_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected entity in notes replaced by its label, such as [SSN]."""
    d = _deid(spark, data_dir, T.DeidOptions())
    return d.select("note_id", "processed_text")


def deidentify_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared documents with labels numbered per distinct value: [EMAIL_ADDRESS_2]."""
    d = _deid(spark, data_dir, T.DeidOptions(default_format=T.ENTITY_UNQ_COUNTER),
              table="documents", key="doc_id")
    return d.select("doc_id", "processed_text", (F.size("spans") > 0).alias("changed"))


def deidentify_vault_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes with reversible vault tokens [TYPE_token]."""
    d = _deid(spark, data_dir, T.DeidOptions(default_format=T.VAULT_TOKEN, key=token_key(spark)))
    return d.select("note_id", "processed_text")


def deidentify_vault_token_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Vault-token de-identification that writes the processed notes and the
    token map (map first, so every written reference resolves)."""
    d = _deid(spark, data_dir, T.DeidOptions(default_format=T.VAULT_TOKEN, key=token_key(spark)))
    d = d.persist()
    T.token_map_rows(d).write.mode("overwrite").parquet(os.path.join(out_dir, "token_map"))
    d.select("note_id", "processed_text").write.mode("overwrite").parquet(os.path.join(out_dir, "notes"))
    return d.select("note_id", "processed_text")


TOKEN_FORMATS = {"CREDIT_CARD": T.ENTITY_ONLY, "EMAIL_ADDRESS": T.ENTITY_UNQ_COUNTER,
                 "SSN": T.VAULT_TOKEN}


def deidentify_token_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """A replacement format per type: cards by label, e-mails numbered, SSNs as tokens."""
    d = _deid(spark, data_dir, T.DeidOptions(token_format=TOKEN_FORMATS, key=token_key(spark)))
    return d.select("note_id", "processed_text",
                    F.size(F.filter("spans", lambda s: s["kind"] == T.ENTITY_UNQ_COUNTER))
                    .cast("int").alias("email_labels"))


def deidentify_allow_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify notes but keep spans an allow pattern matches, wholly or in part."""
    d = _deid(spark, data_dir, T.DeidOptions(allow_regex=(r"postbox[.]test",)))
    return d.select("note_id", "processed_text",
                    F.size(F.filter("spans", lambda s: s["kind"] == "plain")).cast("int").alias("allowed"))


def deidentify_restrict_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """[RESTRICTED] for spans a restrict pattern matches whole, unless allowed."""
    d = _deid(spark, data_dir, T.DeidOptions(restrict_regex=(r"4[0-9]{15}",),
                                             allow_regex=(r"203[.]0[.]113",)))
    return d.select("note_id", "processed_text",
                    F.size(F.filter("spans", lambda s: s["kind"] == "restricted")).cast("int")
                    .alias("restricted"))


def entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every replaced entity with its offsets in the original and processed note."""
    d = _deid(spark, data_dir, T.DeidOptions())
    return T.entity_rows(d, "note_id").select(
        "note_id", "entity", "value", "start_index", "end_index", "processed_start", "processed_end")


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and character counts of every note's input text."""
    n = _notes(spark, data_dir)
    return n.select("note_id", E.word_count(F.col("text")).alias("word_count"),
                    E.char_count(F.col("text")).alias("char_count"))


def shift_dates(spark: SparkSession, data_dir: str, min_days: int = 5, max_days: int = 30) -> DataFrame:
    """Dates in notes moved forward by a per-subject number of days."""
    n = _notes(spark, data_dir).filter(~E.is_blank(F.col("text")))
    subject = F.coalesce(F.concat(F.lit("r:"), F.col("record_id")),
                         F.concat(F.lit("n:"), F.col("note_id").cast("string")))
    days = T.shift_days(token_key(spark), subject, min_days, max_days)
    n = n.withColumn("shift_days", days)
    return n.select("note_id", T.shift_dates(n, "text", F.col("shift_days")).alias("shifted_text"),
                    "shift_days")


#: Types found by shape or by the words before them, beside those of the term tables.
SHAPED_TYPES = ("ssn", "credit_card", "phone_number", "email_address", "ip_address", "dob", "account_number", "password")


def _notes_and_reports(spark, data_dir) -> DataFrame:
    """Notes and reports under one key: a structure of source and id."""
    def keyed(table: str, source: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            F.struct(F.lit(source).alias("source"), F.col(f"{source}_id").cast("long").alias("source_id")).alias("key"), "text")
    return keyed("notes", "note").unionByName(keyed("reports", "report"))


def _all_types_replaced(spark, data_dir) -> DataFrame:
    caller_terms = read_table(spark, data_dir, "caller_terms").select("term", "entity_type")
    terms = read_table(spark, data_dir, "entity_terms").select("term", "entity_type").unionByName(caller_terms)
    spans = (read_table(spark, data_dir, "caller_spans")
             .join(caller_terms.select("entity_type").distinct(), "entity_type")
             .select(F.struct(F.lit("report").alias("source"), F.col("report_id").cast("long").alias("source_id")).alias("key"),
                     F.col("entity_type").alias("entity"), "start_index", "end_index"))
    return replace_spans(_notes_and_reports(spark, data_dir), "key", "text", SHAPED_TYPES, terms.filter(~E.is_blank(F.col("term"))), spans)


def deidentify_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes and reports without names, birth dates, places, passwords and a
    caller's own terms as well as numbers and addresses."""
    return _all_types_replaced(spark, data_dir).select("key.*", "processed_text", F.size("entities").cast("int").alias("entities"))


def deidentify_all_types_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the texts of :func:`deidentify_all_types`, and one row per replaced
    entity with its type, value and offsets in both texts."""
    path = os.path.join(out_dir, "texts")
    _all_types_replaced(spark, data_dir).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.select("key.*", F.inline("entities")).write.mode("overwrite").parquet(os.path.join(out_dir, "entities"))
    return written.select("key.*", "processed_text", F.size("entities").cast("int").alias("entities"))


def research_release(spark: SparkSession, data_dir: str, min_days: int = 5, max_days: int = 30) -> DataFrame:
    """Notes and text files for a study: personal data labelled, and each
    subject's dates moved by one amount everywhere, so that intervals survive."""
    def rows(df: DataFrame, source: str, text) -> DataFrame:
        own = F.concat(F.lit(f"{source}:"), F.col(f"{source}_id").cast("string"))
        subject = F.coalesce(F.concat(F.lit("r:"), F.col("record_id")), own)
        return df.select(F.struct(F.lit(source).alias("source"), F.col(f"{source}_id").cast("long").alias("source_id")).alias("key"),
                         text.alias("text"), T.shift_days(token_key(spark), subject, min_days, max_days).alias("shift_days"))

    files = read_table(spark, data_dir, "file_uploads").filter(F.lower("path").endswith(".txt"))
    texts = rows(_notes(spark, data_dir), "note", F.col("text")).unionByName(rows(files, "file", S.decoded(F.col("content"))))
    found = T.deidentify_text(texts, "key", "text", T.DeidOptions(types=("date", *E.DEFAULT_TYPES), shift_col="shift_days"))
    dates = F.size(F.filter("spans", lambda s: s["kind"] == T.SHIFTED))
    return found.select("key.*", "processed_text", "shift_days", dates.cast("int").alias("dates"), (F.size("spans") - dates).cast("int").alias("labels"))


def research_release_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the texts of :func:`research_release`, notes and files apart."""
    path = os.path.join(out_dir, "texts")
    research_release(spark, data_dir).write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.parquet(path)


def deidentify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages, markup included, with personal data replaced by labels."""
    p = read_table(spark, data_dir, "pages").filter(F.col("html").isNotNull())
    d = T.deidentify_text(p, "page_id", "html", T.DeidOptions(), keep_blank=True)
    return d.select("page_id", F.coalesce("processed_text", "_text").alias("processed_html"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("int").alias("spans"))


def pii_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern type: notes affected, spans and distinct values."""
    spans = T.detect(_notes(spark, data_dir), "note_id", "text").filter(F.col("entity").isNotNull())
    return spans.groupBy("entity").agg(
        F.countDistinct("note_id").alias("notes"), F.count("*").alias("spans"),
        F.countDistinct("value").alias("distinct_values"))


def planted_entity_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of detection on known vault values that occur in notes.

    Occurrences of each known value are found by a dictionary match of the
    vault's values (an equi-join on candidate substrings, no pairing of every
    note with every value), then compared with detected spans by offsets.
    """
    persons = read_table(spark, data_dir, "vault_persons")
    known = (persons.select(F.explode(F.array(
        F.struct(F.trim("email").alias("term"), F.lit("email_address").alias("entity_type")),
        F.struct(F.trim("ssn").alias("term"), F.lit("ssn").alias("entity_type")),
        F.struct(F.trim("card_number").alias("term"), F.lit("credit_card").alias("entity_type")))).alias("k"))
        .select("k.*").filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct())
    notes = _notes(spark, data_dir).filter(F.col("text").isNotNull())
    planted = planted_occurrences(notes, "note_id", "text", known)
    detected = T.detect(notes, "note_id", "text", ("email_address", "ssn", "credit_card")) \
        .filter(F.col("entity").isNotNull())
    j = planted.join(detected.select("note_id", "entity", "start_index", "end_index",
                                     F.lit(True).alias("hit")),
                     ["note_id", "entity", "start_index", "end_index"], "left")
    types = spark.createDataFrame([("EMAIL_ADDRESS",), ("SSN",), ("CREDIT_CARD",)], "entity string")
    agg = j.groupBy("entity").agg(F.count("*").alias("planted"),
                                  F.count("hit").alias("found"))
    return (types.join(agg, "entity", "left")
            .select("entity", F.coalesce("planted", F.lit(0)).alias("planted"),
                    F.coalesce("found", F.lit(0)).alias("found"))
            .withColumn("recall", F.when(F.col("planted") > 0, F.col("found") / F.col("planted"))))


def planted_occurrences(notes: DataFrame, key_col: str, text_col: str, known: DataFrame) -> DataFrame:
    """Every occurrence of a known value not touching an ASCII letter or digit.

    A known value that starts and ends with an ASCII letter or digit can only
    occur from the start of an ASCII alphanumeric run to the end of one, so
    it is found by the run-candidate join of :mod:`sparkveil.operators.dictionary`.
    Other values (such as an address starting with ``_``) are matched at every
    position not preceded by an ASCII letter or digit, for their lengths only.
    """
    run = "[A-Za-z0-9]+"
    regular = known.filter(F.col("term").rlike(f"^{run}(?:.*{run})?$"))
    irregular = known.filter(~F.col("term").rlike(f"^{run}(?:.*{run})?$"))
    hits = D.term_hits(notes, key_col, text_col, regular, "entity", run=run) \
        .select(key_col, "entity", "start_index", "end_index")
    lengths = [r[0] for r in irregular.select(F.length("term")).distinct().collect()]
    if lengths:
        text = F.col(text_col)
        pieces = F.split(text, r"(?<![A-Za-z0-9])(?=.)", -1)
        offs = item_starts(F.concat(F.array(F.lit("")), F.transform(pieces, lambda p: F.lit(""))),
                           pieces)
        lens = F.array(*[F.lit(n) for n in sorted(lengths)])
        cand = (notes.select(key_col, text_col, F.explode(offs).alias("s"))
                .select(key_col, "s", F.explode(lens).alias("n"), text_col)
                .select(key_col, F.col("s").cast("int").alias("start_index"), "n",
                        F.substring(text, F.col("s") + 1, F.col("n")).alias("term"),
                        F.substring(text, F.col("s") + F.col("n") + 1, 1).alias("_after"))
                .filter((F.length("term") == F.col("n")) & ~F.col("_after").rlike("[A-Za-z0-9]")))
        extra = cand.join(irregular, "term").select(
            key_col, F.upper("entity_type").alias("entity"), "start_index",
            (F.col("start_index") + F.col("n")).cast("int").alias("end_index"))
        hits = hits.unionByName(extra)
    return hits.distinct()


def notes_deidentify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered labels in every note with counts and errors (blank notes kept)."""
    d = _deid(spark, data_dir, T.DeidOptions(default_format=T.ENTITY_UNQ_COUNTER), keep_blank=True)
    ok = F.col("error").isNull()
    return d.select("note_id", "processed_text",
                    F.when(ok, F.size("spans")).cast("int").alias("entity_count"),
                    F.when(ok, E.word_count(F.col("_text"))).alias("word_count"),
                    F.when(ok, E.char_count(F.col("_text"))).alias("char_count"),
                    "error", "spans")


def notes_deidentify_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The notes job: processed notes plus an entity report per span; error
    rows stay in the output instead of failing the job."""
    d = notes_deidentify(spark, data_dir)
    if out_dir:
        d = d.persist()
        d.drop("spans").write.mode("overwrite").parquet(os.path.join(out_dir, "processed_notes"))
        T.entity_rows(d, "note_id").select(
            "note_id", "entity", "value", "start_index", "end_index", "processed_start",
            "processed_end").write.mode("overwrite").parquet(os.path.join(out_dir, "entities"))
    return d.drop("spans")


def notes_reidentify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore vault tokens embedded in notes: cards redacted, e-mails masked,
    every other type plain."""
    tm = read_table(spark, data_dir, "token_map").filter(F.col("column_group") == T.DETECT_GROUP)
    return T.reidentify_text(_notes(spark, data_dir), "note_id", "text", tm,
                             T.ReidLevels(redacted=("CREDIT_CARD",), masked=("EMAIL_ADDRESS",)))


def reidentify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: vault-token de-identification, then re-identification with
    cards redacted, giving the notes with card spans as *REDACTED*."""
    d = _deid(spark, data_dir, T.DeidOptions(default_format=T.VAULT_TOKEN, key=token_key(spark)))
    # the de-identified notes feed both the token map and the texts to restore
    d = d.persist()
    tm = T.token_map_rows(d)
    back = T.reidentify_text(d.select("note_id", F.col("processed_text").alias("text")),
                             "note_id", "text", tm, T.ReidLevels(redacted=("CREDIT_CARD",)))
    return back.select("note_id", "text")


def notes_entity_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity side output of the notes job: one row per numbered label,
    with its value and offsets in the original and processed note."""
    d = notes_deidentify(spark, data_dir)
    return T.entity_rows(d, "note_id").select(
        "note_id", "entity", "value", "replacement", "start_index", "end_index",
        "processed_start", "processed_end")

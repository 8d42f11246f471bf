"""Audit-log jobs: searches, pages, exports and access rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions.entities import ASCII_AFTER, ASCII_BEFORE, PATTERNS
from sparkveil.operators import audit as A
from sparkveil.session import read_table, scratch_path


def _log(spark, data_dir):
    return read_table(spark, data_dir, "audit_events")


def audit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """READ events on records or tokens tagged pii or phi, in a half-open range."""
    flt = A.AuditFilter(equals={"action_type": "READ", "resource_type": ("RECORD", "TOKEN")},
                        tags=("pii", "phi"), start="2025-01-15 00:00:00", end="2025-02-15 00:00:00")
    ev = A.search(_log(spark, data_dir), flt, ["context_actor", "request_api_name", "request_timestamp"])
    return ev.select(F.col("context_change_id").alias("change_id"), F.col("context_actor").alias("actor"),
                     F.col("request_api_name").alias("api_name"), F.col("request_timestamp").alias("timestamp"))


def audit_sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events 101 to 200 by response code descending (NULL last), then change id."""
    p = A.sorted_page(_log(spark, data_dir), "response.code", True, 100, 100, ["response_code"])
    return p.select("position", F.col("context_change_id").alias("change_id"),
                    F.col("response_code").alias("code"))


def audit_keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 events after cursor (2025-02-01 00:00:00, '') and the next cursor."""
    ev = A.distinct_events(_log(spark, data_dir), ["request_timestamp"])
    p = A.keyset_page(ev, "2025-02-01 00:00:00", "", 25)
    return p.select("position", F.col("context_change_id").alias("change_id"),
                    F.col("request_timestamp").alias("timestamp"), "next_timestamp", "next_change_id")


def audit_keyset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its keyset page (25 per page) and position."""
    ev = A.distinct_events(_log(spark, data_dir), ["request_timestamp"])
    out = A.keyset_export(ev, 25)
    return out.select(F.col("context_change_id").alias("change_id"), "page", "position",
                      F.col("request_timestamp").alias("timestamp"))


def audit_keyset_export_job(spark: SparkSession, data_dir: str, out_dir: str,
                            pages_per_chunk: int = 10_000) -> int:
    """Write the keyset export to ``out_dir`` in page order, resuming after a stop."""
    ev = A.distinct_events(_log(spark, data_dir), ["request_timestamp"])
    return A.export_pages(ev, out_dir, 25, pages_per_chunk)


DETOKENIZE_API = "V1.Detokenize"


def audit_actor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor and UTC day: calls, detokenize calls, errors and records touched."""
    ev = A.distinct_events(_log(spark, data_dir), ["context_actor", "request_timestamp", "request_api_name",
                                                   "response_code", "resource_ids"])
    ev = ev.withColumns({"actor": F.col("context_actor"), "day": F.to_date("request_timestamp")})
    counts = ev.groupBy("actor", "day").agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("request_api_name") == DETOKENIZE_API, 1)).alias("detokenize"),
        F.count(F.when(F.col("response_code") >= 400, 1)).alias("errors"))
    touched = (ev.select("actor", "day", F.explode("resource_ids").alias("rid"))
               .filter(F.col("rid").isNotNull()).distinct()
               .groupBy("actor", "day").agg(F.count("*").alias("resources")))
    # the actor may be NULL (a group of its own), so the join is NULL-safe
    t = touched.select(F.col("actor").alias("_a"), F.col("day").alias("_d"), "resources")
    j = counts.join(t, counts["actor"].eqNullSafe(t["_a"]) & (counts["day"] == t["_d"]), "left")
    return j.select("actor", "day", "events", "detokenize", "errors",
                    F.coalesce("resources", F.lit(0)).alias("resources"))


def audit_distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct records or tokens touched per vault, one pass (HyperLogLog++)."""
    touched = _log(spark, data_dir).select(F.col("request_vault_id").alias("vault_id"), F.explode_outer("resource_ids").alias("id"))
    return touched.groupBy("vault_id").agg(F.approx_count_distinct("id", 0.01).alias("est_distinct"))


def audit_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 response latency (ms) per API name."""
    ev = A.distinct_events(_log(spark, data_dir), ["request_api_name", "request_timestamp",
                                                   "response_timestamp"])
    ev = ev.filter(F.col("response_timestamp").isNotNull())
    lat = (F.unix_micros(F.col("response_timestamp").cast("timestamp"))
           - F.unix_micros(F.col("request_timestamp").cast("timestamp"))) / F.lit(1000.0)
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], 10000)
    agg = ev.groupBy(F.col("request_api_name").alias("api_name")).agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("api_name", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                      F.col("q")[2].alias("p99_ms"))


def audit_record_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored record: distinct readers, reads and the last read."""
    flt = A.AuditFilter(equals={"action_type": "READ"}, max_response_code=400)
    ev = A.search(_log(spark, data_dir), flt, ["context_actor", "request_timestamp", "resource_ids"])
    touches = ev.select("context_change_id", "context_actor", "request_timestamp",
                        F.explode(F.array_distinct("resource_ids")).alias("record_id"))
    persons = read_table(spark, data_dir, "vault_persons").select("record_id")
    per = (touches.join(persons, "record_id", "left_semi").groupBy("record_id")
           .agg(F.countDistinct("context_actor").alias("readers"), F.count("*").alias("reads"),
                F.max("request_timestamp").alias("last_read")))
    return persons.join(per, "record_id", "left").select(
        "record_id", F.coalesce("readers", F.lit(0)).alias("readers"),
        F.coalesce("reads", F.lit(0)).alias("reads"), "last_read")


def audit_log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful detokenize calls in February, newest first, events 11 to 60."""
    flt = A.AuditFilter(equals={"api_name": DETOKENIZE_API}, start="2025-02-01 00:00:00",
                        end="2025-03-01 00:00:00", max_response_code=400)
    ev = A.search(_log(spark, data_dir), flt, ["context_actor", "request_timestamp", "request_vault_id",
                                                "response_code", "resource_ids"])
    p = A.page(ev, [F.desc("request_timestamp"), F.asc("context_change_id")], 10, 50)
    return p.select("position", F.col("context_change_id").alias("change_id"),
                    F.col("context_actor").alias("actor"), F.col("request_timestamp").alias("timestamp"),
                    F.col("request_vault_id").alias("vault_id"), F.col("response_code").alias("code"),
                    "resource_ids")


def audit_archive_search(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Store the whole log by day, then find the refused calls of three weeks in it."""
    path = archive_dir or scratch_path(spark, "audit-archive")
    A.write_archive(_log(spark, data_dir), path)
    flt = A.AuditFilter(equals={"response_message": "Permission denied"}, start="2025-02-03 18:00:00", end="2025-02-24 06:00:00")
    found = A.search_archive(spark, path, flt, ["context_change_id", "account_id", "context_actor", "request_api_name", "request_timestamp", "resource_ids"])
    return found.withColumnsRenamed({"context_change_id": "change_id", "context_actor": "actor", "request_api_name": "api_name",
                                     "request_timestamp": "timestamp"})


def audit_refused_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of refused calls per actor, and whether the actor got through soon after."""
    return A.refused_bursts(_log(spark, data_dir))


def subject_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything held about each stored person: notes, mentions of the SSN in
    notes, files, requests, and accesses to the record or its tokens."""
    persons = read_table(spark, data_dir, "vault_persons").filter(F.col("record_id").isNotNull())
    notes = read_table(spark, data_dir, "notes")

    def held(table: DataFrame, source: str, item: str, at: str, key=F.col("record_id")) -> DataFrame:
        return table.select(key.alias("key"), F.lit(source).alias("source"), F.col(item).cast("string").alias("item_id"), F.col(at).alias("at"))

    by_id = held(notes, "note", "note_id", "created_at") \
        .unionByName(held(read_table(spark, data_dir, "file_uploads"), "file", "file_id", "uploaded_at")) \
        .unionByName(held(read_table(spark, data_dir, "record_ops"), "request", "request_index", "received_at"))
    ssn = f"{ASCII_BEFORE}{PATTERNS['ssn']}{ASCII_AFTER}"
    mentions = held(notes, "mention", "note_id", "created_at", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ssn), 0))))
    accesses = held(_log(spark, data_dir), "access", "context_change_id", "request_timestamp", F.explode("resource_ids"))
    ids = persons.select("record_id", F.col("record_id").alias("key")).distinct()
    numbers = persons.select("record_id", F.col("ssn").alias("key")).distinct()
    names = persons.select("record_id", F.explode(F.array("record_id", "email_token", "ssn_token", "card_number_token")).alias("key")).distinct()
    found = [items.join(keys, "key") for items, keys in ((by_id, ids), (mentions, numbers), (accesses, names))]
    return found[0].unionByName(found[1]).unionByName(found[2]).select("record_id", "source", "item_id", "at").distinct()

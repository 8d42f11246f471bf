"""Jobs over uploaded files: de-identification by format, routing, runs,
re-identification, and the persons file column."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.operators import files as FO
from sparkveil.operators import text as T
from sparkveil.operators.references import restore_files
from sparkveil.sources import files as S
from sparkveil.sources.named_files import write_named_files
from sparkveil.session import read_table, token_key


def _uploads(spark, data_dir):
    return read_table(spark, data_dir, "file_uploads")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reader each upload goes to, and whether it could be read."""
    r = S.route(_uploads(spark, data_dir))
    return r.select("file_id", "format", "status", "message")


def _of_format(spark, data_dir, *formats):
    u = _uploads(spark, data_dir)
    return u.filter(S.extension(F.col("path")).isin(*formats))


def deidentify_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every .txt upload de-identified, with its output name."""
    d = FO.deidentify_files(_of_format(spark, data_dir, "txt"), FO.LeafRewriter())
    return d.select("file_id", "output_name", "status",
                    F.when(F.col("status") == "SUCCESS", F.col("processed")).alias("processed_text"))


def deidentify_text_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    d = FO.deidentify_files(_of_format(spark, data_dir, "txt"), FO.LeafRewriter()).persist()
    FO.write_processed(d, out_dir)
    return d.select("file_id", "output_name", "status",
                    F.when(F.col("status") == "SUCCESS", F.col("processed")).alias("processed_text"))


CSV_COLUMNS = ("record_id", "name", "email", "phone_number", "note")


def deidentify_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field below the header of every CSV upload, de-identified."""
    rw = FO.LeafRewriter()
    u = S.route(_of_format(spark, data_dir, "csv")).filter(F.col("status") == "SUCCESS")
    header, rows = FO.csv_rows(F.col("text"))
    t = u.select("file_id", header.alias("_h"), F.posexplode(rows).alias("_i", "_r"))
    cols = [F.when(F.array_position("_h", c) > 0,
                   rw.rewrite(F.element_at("_r", F.array_position("_h", c).cast("int")))).alias(c)
            for c in CSV_COLUMNS]
    return t.select("file_id", (F.col("_i") + 1).cast("int").alias("row_number"), *cols)


def deidentify_csv_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write processed CSV files with the same header."""
    d = FO.deidentify_files(_of_format(spark, data_dir, "csv"), FO.LeafRewriter())
    FO.write_processed(d, out_dir)
    return deidentify_csv_files(spark, data_dir)


def deidentify_csv_files_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact bytes of every processed CSV upload: only personal data has changed."""
    files = S.route(_of_format(spark, data_dir, "csv")).filter(F.col("status") == "SUCCESS")
    return files.select("file_id", F.concat(F.lit("processed-"), S.file_name(F.col("path"))).alias("output_name"),
                        FO.csv(F.col("text"), FO.LeafRewriter())[0].cast("binary").alias("content"))


def deidentify_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """String values of JSON and JSON-lines uploads de-identified, one row per
    document; keys, numbers and structure unchanged."""
    rw = FO.LeafRewriter()
    u = S.route(_of_format(spark, data_dir, "json", "jsonl")).filter(F.col("status") == "SUCCESS")
    single = F.array(F.struct(F.lit(0).alias("doc_index"),
                              FO.json(F.col("text"), rw)[0].alias("processed_json"),
                              FO.json(F.col("text"), rw)[1].alias("count")))
    docs = F.when(F.col("format") == "json", single).otherwise(FO.jsonl_docs(F.col("text"), rw))
    return u.select("file_id", F.inline(docs)).select(
        "file_id", F.col("doc_index").cast("int"), "processed_json")


def json_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side report of JSON uploads: SUCCESS or FAILED per file."""
    return S.route(_of_format(spark, data_dir, "json", "jsonl")).select("file_id", "status", "message")


def deidentify_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per <record> of well-formed XML uploads, fields de-identified."""
    rw = FO.LeafRewriter()
    u = S.route(_of_format(spark, data_dir, "xml")).filter(F.col("status") == "SUCCESS")
    recs = S.xml_records(F.col("text"))["record"]
    t = u.select("file_id", F.posexplode(recs).alias("position", "r"))
    return t.select("file_id", F.col("position").cast("int"), rw.rewrite(F.col("r._id")).alias("id"),
                    *[rw.rewrite(F.coalesce(F.col(f"r.{c}"), F.lit(""))).alias(c)
                      for c in ("name", "email", "note")])


def file_collection_deidentify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload de-identified by format, one result row per file."""
    d = FO.deidentify_files(_uploads(spark, data_dir), FO.LeafRewriter())
    return _collection_result(d)


def _collection_result(d: DataFrame) -> DataFrame:
    """Result rows: the output name is given only where a processed copy is
    written (SUCCESS)."""
    msg = F.when(F.col("message") == "unsupported format", F.lit("unsupported")).otherwise(F.col("message"))
    out_name = F.when(F.col("status") == "SUCCESS", F.col("output_name"))
    return d.select("file_id", "path", F.col("format").alias("extension"), "status",
                    out_name.alias("output_name"), "entity_count", msg.alias("message"))


def file_collection_deidentify_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write processed-<file name> per success, entity side outputs and results."""
    d = FO.deidentify_files(_uploads(spark, data_dir), FO.LeafRewriter()).persist()
    FO.write_processed(d, out_dir)
    return _collection_result(d)


def detect_run_status(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                      expiry_days: int = 60) -> DataFrame:
    """De-identification runs (folder and upload day): status, counts, size."""
    r = S.route(_uploads(spark, data_dir))
    seg = F.split(F.col("path"), "/").getItem(1)
    day = F.to_date("uploaded_at")
    runs = r.groupBy(seg.alias("_seg"), day.alias("_day")).agg(
        F.count("*").alias("files"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
        (F.sum(F.octet_length("content")) / F.lit(1024.0)).alias("size_kb"))
    expired = F.datediff(F.to_date(F.lit(as_of)), F.col("_day")) > expiry_days
    status = (F.when(expired, F.lit("UNKNOWN")).when(F.col("failed") > 0, F.lit("FAILED"))
              .otherwise(F.lit("SUCCESS")))
    return runs.select(F.concat_ws("/", "_seg", F.date_format("_day", "yyyy-MM-dd")).alias("run_id"),
                       status.alias("status"), "files", "failed", "size_kb")


def reidentify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of .txt uploads: vault-token de-identification, then
    re-identification as plain text, restoring the original content."""
    rw = FO.LeafRewriter(key=token_key(spark))
    d = FO.deidentify_files(_of_format(spark, data_dir, "txt"), rw).filter(F.col("status") == "SUCCESS")
    d = d.persist()
    tmap = (d.select(F.inline("spans"))
            .select(T.text_token(rw.key, F.col("entity"), F.col("value")).alias("token"), "value")
            .dropDuplicates(["token"]))
    back = T.reidentify_text(d.select("file_id", F.col("processed").alias("text")), "file_id", "text", tmap)
    return back.select("file_id", F.col("text").alias("restored_text"), F.col("restored").alias("tokens"))


def _restored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = read_table(spark, data_dir, "token_map").filter(F.col("column_group") == T.DETECT_GROUP)
    return restore_files(_uploads(spark, data_dir), tokens)


def _restored_leaves(files: DataFrame) -> DataFrame:
    return files.select("file_id", F.posexplode("leaves").alias("leaf_index", "leaf")).select("file_id", "leaf_index", "leaf.text", "leaf.restored")


def file_collection_reidentify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts in uploaded files in which vault tokens were restored."""
    return _restored_leaves(_restored_files(spark, data_dir))


def file_collection_reidentify_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each restored file under its own path, and a report of all files."""
    path = os.path.join(out_dir, "results")
    _restored_files(spark, data_dir).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_named_files(written.filter(F.size("leaves") > 0).select(F.col("path").alias("name"), F.col("restored").cast("binary").alias("content")),
                      os.path.join(out_dir, "files"))
    return _restored_leaves(written)


# --- file column ----------------------------------------------------------------------------

def attach_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads stored in the records' file column, latest upload winning."""
    att = FO.attachments(_uploads(spark, data_dir), read_table(spark, data_dir, "vault_persons"))
    return att.select("file_id", "record_id", "name", "size", "attached", "error")


def attach_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    persons = read_table(spark, data_dir, "vault_persons")
    att = FO.attachments(_uploads(spark, data_dir), persons).persist()
    FO.attach(persons, att).write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    return att.select("file_id", "record_id", "name", "size", "attached", "error")


def detach_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infected attachments removed from their records, one row per removal."""
    att = FO.attachments(_uploads(spark, data_dir), read_table(spark, data_dir, "vault_persons"))
    gone = att.filter(F.col("attached") & (F.col("scan_status") == "SCAN_INFECTED"))
    return gone.select("record_id", "file_id", F.lit(True).alias("deleted"))


def detach_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    persons = read_table(spark, data_dir, "vault_persons")
    att = FO.attachments(_uploads(spark, data_dir), persons).persist()
    kept = att.filter(~(F.col("scan_status") == "SCAN_INFECTED") | F.col("scan_status").isNull())
    FO.attach(persons, kept).write.mode("overwrite").parquet(os.path.join(out_dir, "persons"))
    return detach_files(spark, data_dir)


def release_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached files with their scan status; content only for clean scans."""
    att = FO.attachments(_uploads(spark, data_dir), read_table(spark, data_dir, "vault_persons"))
    a = att.filter("attached")
    clean = F.coalesce(F.col("scan_status") == "SCAN_CLEAN", F.lit(False))
    return a.select("record_id", "file_id", "scan_status", clean.alias("released"),
                    F.when(clean, F.col("content")).alias("content"))


def deidentify_persons_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons table treated as a spreadsheet: every string cell with
    personal data of a pattern type replaced by its label, token columns
    left out."""
    p = read_table(spark, data_dir, "vault_persons").drop("email_token", "ssn_token", "card_number_token")
    return FO.deidentify_table(p, FO.LeafRewriter())

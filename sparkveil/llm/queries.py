"""The operators applied to the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkveil.llm import byte_pairs, decontamination, host_quality, language, lexical_search, line_dedup, \
    near_duplicates as near, secrets, shards, token_files, toxicity
from sparkveil.session import read_table, scratch_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 85% of their five-word shingles."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents; a document's host is its source."""
    return host_quality.judge_documents(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    found = shards.assign_shards(read_table(spark, data_dir, "documents"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file, read it back and digest each document's ids."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_file(read_table(spark, data_dir, "documents"), path,
                                 token_files.default_tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_digests(spark.read.parquet(path))


def _part(buckets: int) -> Column:
    """A fixed part number from 0 to ``buckets - 1`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    trees = language.fit_languages(docs.where(_part(4) != 2))
    found = language.predict_languages(docs, trees)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where((_part(5) != 0) & F.col("toxic").isNotNull())
    # The bounded choice of labelled rows comes first, so that few texts are looked up.
    chosen = toxicity.choose_labelled(labels)
    machine = toxicity.train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    found = toxicity.score_documents(docs, machine)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its lines that repeat an earlier line of the corpus, and where that first stands."""
    docs = read_table(spark, data_dir, "documents")
    found = line_dedup.repeated_lines(docs).groupBy("id").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("line", "first_id"))).alias("repeats"))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_repeated_lines"), "repeats.line", F.col("repeats.first_id").alias("first_doc_ids"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and digest both forms."""
    ranks = byte_pairs.read_ranks(token_files.default_tokenizer("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_documents(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: numbers of the three common kinds, and where each secret stands."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    common = [rule.kind for rule in secrets.RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the words they share."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

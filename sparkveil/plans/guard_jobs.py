"""Guardrail and transcript jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions import entities as E
from sparkveil.operators import guardrails as G
from sparkveil.operators import transcripts as TR
from sparkveil.session import read_table

#: Topics conversations must not touch (a caller parameter).
CONVERSATION_DENY_TOPICS = ("thtion", "erlich", "refund")
#: Topics case notes must not touch (a caller parameter).
NOTE_DENY_TOPICS = ("refund", "password")


def guardrail_deny_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation turns that touch a denied topic, passed or failed."""
    c = read_table(spark, data_dir, "conversations").filter(F.col("text").isNotNull())
    per_row = c.select("conv_id", "turn", G.denied(F.col("text"), CONVERSATION_DENY_TOPICS).alias("d"))
    turns = per_row.groupBy("conv_id", "turn").agg(F.max("d").alias("denied_topic"))
    return turns.select("conv_id", "turn", "denied_topic", G.validation(F.col("denied_topic")).alias("validation"))


def guardrail_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document: held-out for labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return G.toxicity_scores(docs, "doc_id", "text", read_table(spark, data_dir, "labels"))


def guardrail_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes screened for denied topics and toxicity."""
    docs = read_table(spark, data_dir, "documents")
    model = G.fit_toxicity(docs, "doc_id", "text", read_table(spark, data_dir, "labels"))
    notes = read_table(spark, data_dir, "notes").filter(~E.is_blank(F.col("text"))).select("note_id", "text")
    scored = G.apply_toxicity(model, notes, "text")
    d = G.denied(F.col("text"), NOTE_DENY_TOPICS)
    return scored.select("note_id", d.alias("denied_topic"), "toxic",
                         G.validation(d, F.col("toxic")).alias("validation"))


def transcript_redaction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call transcripts with labels numbered consistently across each call."""
    red = TR.redact_calls(read_table(spark, data_dir, "call_segments"))
    if out_dir:
        red = red.persist()
        TR.write_transcripts(red, os.path.join(out_dir, "transcripts"))
    return red.select("call_id", "segment", "speaker", "redacted_text")


def bleep_interval_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded, merged audio intervals to bleep in each call."""
    return TR.bleep_intervals(read_table(spark, data_dir, "call_segments"))

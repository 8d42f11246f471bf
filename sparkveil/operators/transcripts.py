"""Call transcripts: labels numbered across a whole call, and bleep intervals.

A call's segments are separate rows, and one call may be very long.  Numbering distinct values by first
appearance across the call needs only the spans, not the texts: spans are
exploded to small rows, their first (segment, offset) per (call, type,
value) is a map-side-combined minimum, and the per-call rank runs over
distinct values only.  Replacements are gathered per segment and joined
back to the segments once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkveil.functions import entities as E


def dedupe_segments(segments: DataFrame) -> DataFrame:
    """Repeated segments are identical copies: one row per (call_id, segment)."""
    return segments.dropDuplicates()


def redact_calls(segments: DataFrame, types=E.DEFAULT_TYPES, segment_bucket: int = 256) -> DataFrame:
    """Each segment with spans replaced by ``[TYPE_n]``, n numbering distinct
    values of a type across the call (by segment, then offset)."""
    seg = E.with_spans(dedupe_segments(segments), "text", types, matches="_m")
    text = F.col("text")
    spans = (seg.filter(text.isNotNull())
             .select("call_id", "segment", F.posexplode("_m").alias("_i", "value"))
             .withColumn("entity", E._classify(F.col("value"), types)))
    first = (spans.groupBy("call_id", "entity", "value")
             .agg(F.min(F.struct("segment", "_i")).alias("_first")))
    # number distinct values by first appearance: a row number inside
    # (call, type, segment bucket) plus the count of earlier buckets' values,
    # so a call with very many distinct values is spread over tasks
    first = first.withColumn("_b", F.floor(F.col("_first.segment") / segment_bucket))
    per_bucket = first.groupBy("call_id", "entity", "_b").agg(F.count("*").alias("_bn"))
    earlier = Window.partitionBy("call_id", "entity").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("call_id", "entity", "_b",
                              F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_carry"))
    numbered = first.join(carry, ["call_id", "entity", "_b"]).withColumn(
        "_n", F.col("_carry") + F.row_number().over(
            Window.partitionBy("call_id", "entity", "_b").orderBy("_first")))
    reps = (spans.join(numbered.select("call_id", "entity", "value", "_n"), ["call_id", "entity", "value"])
            .select("call_id", "segment", "_i",
                    F.concat(F.lit("["), F.col("entity"), F.lit("_"), F.col("_n").cast("string"),
                             F.lit("]")).alias("_rep")))
    per_seg = reps.groupBy("call_id", "segment").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_rep"))).alias("_reps"))
    j = seg.join(per_seg, ["call_id", "segment"], "left")
    replaced = F.transform("_m", lambda m, i: F.coalesce(F.element_at(F.col("_reps"), i), m))
    return j.select("call_id", "segment", "speaker", "start_ms", "end_ms",
                    F.when(text.isNull(), None).otherwise(E.splice(F.col("_gaps"), replaced))
                    .alias("redacted_text"))


def write_transcripts(redacted: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write each call's transcript, plain and by speaker, as text.

    Rows are range-partitioned on (call, segment) and sorted within tasks, and
    written partitioned by call: a call's transcript is its folder's part
    files read in name order.  A very long call is spread over several tasks
    by segment range instead of being gathered into one row.
    """
    rows = redacted.filter(F.col("redacted_text").isNotNull())
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(n, "call_id", "segment").sortWithinPartitions("call_id", "segment")
    (ordered.select("call_id", F.col("redacted_text").alias("value"))
     .write.mode("overwrite").partitionBy("call_id").text(f"{out_dir}/plain"))
    (ordered.select("call_id", F.concat(F.col("speaker"), F.lit(": "), F.col("redacted_text")).alias("value"))
     .write.mode("overwrite").partitionBy("call_id").text(f"{out_dir}/by_speaker"))


def bleep_intervals(segments: DataFrame, start_pad_ms: int = 250, end_pad_ms: int = 500,
                    types=E.DEFAULT_TYPES, bucket_ms: int = 600_000) -> DataFrame:
    """Padded intervals of segments holding personal data, merged per call
    where they overlap or touch.

    Islands: in (start, end) order an interval opens a new island when its
    start exceeds the largest end of the earlier intervals.  That running
    maximum, and the running count of islands, are computed as segmented
    scans over start-time buckets, so a very long call is spread over tasks:
    windows run per (call, bucket), and each bucket's carry-in comes from a
    window over one row per bucket.
    """
    seg = dedupe_segments(segments).filter(F.col("text").isNotNull() & (F.col("end_ms") >= F.col("start_ms")))
    text = F.col("text")
    hit = seg.filter(E.might_match(text, types) & E.chosen(text, types, lambda p: text.rlike(p)))
    iv = hit.select("call_id", F.greatest(F.col("start_ms") - start_pad_ms, F.lit(0)).alias("s"),
                    (F.col("end_ms") + end_pad_ms).alias("e"))
    iv = iv.withColumn("_b", F.floor(F.col("s") / bucket_ms))
    in_bucket = Window.partitionBy("call_id", "_b").orderBy("s", "e")
    per_bucket = iv.groupBy("call_id", "_b").agg(F.max("e").alias("_bmax"))
    earlier = Window.partitionBy("call_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("call_id", "_b", F.max("_bmax").over(earlier).alias("_carry"))
    iv = iv.join(carry, ["call_id", "_b"])
    prev_in = F.max("e").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    prev_max = F.greatest(prev_in, F.col("_carry"))
    iv = iv.withColumn("_new", F.when(prev_max.isNull() | (F.col("s") > prev_max), 1).otherwise(0))
    # island number = running count of island starts, again per bucket plus carry-in
    starts_in = iv.groupBy("call_id", "_b").agg(F.sum("_new").alias("_bn"))
    carry_n = starts_in.select("call_id", "_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_cn"))
    iv = iv.join(carry_n, ["call_id", "_b"]).withColumn(
        "_island", F.col("_cn") + F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    return iv.groupBy("call_id", "_island").agg(
        F.min("s").alias("bleep_start_ms"), F.max("e").alias("bleep_end_ms"),
        F.count("*").alias("segments")).drop("_island")

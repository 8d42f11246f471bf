"""Which record an upsert on e-mail finds, while addresses move between records.

Each record holds an address from the request that gives it until the next one
that changes it.  An upsert looks for the records that hold its address at that
point.  Pairing every upsert with every holder of its address would be quadratic
for a busy one.  Instead, time is cut into blocks of 1, 16, 256, ... requests.  A
holding time is covered by a few blocks, as large as possible, and of all records
that cover a block with an address only the best is kept.  An upsert lies in just
one block of each size, so it is an ordinary join on address and block, whose keys
also spread a busy address over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkveil.operators import records as R

#: Requests of one record that are ordered together.
BUCKET = 1 << 16


def holding_times(persons: DataFrame, changes: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """One row (record_id, email, start, end) for each stretch of requests before
    which a stored record holds an address; the last has no end."""
    puts = R.dedupe(changes.filter((F.col("method") == "PUT") & F.col("fields_email").isNotNull() & ~R.any_empty()))
    stored = persons.select("record_id", "email", F.lit(0).cast("long").alias("start"))
    moved = (puts.select("record_id", F.col("fields_email").alias("email"), (F.col("request_index") + 1).alias("start"))
             .join(persons.select("record_id"), "record_id", "left_semi"))
    every = stored.unionByName(moved).withColumn("_bucket", F.floor(F.col("start") / bucket))
    # The next change of a record is in the same bucket, or the first of its next one.
    order = Window.partitionBy("record_id", "_bucket").orderBy("start")
    first = every.groupBy("record_id", "_bucket").agg(F.min("start").alias("_first"))
    after = first.select("record_id", "_bucket", F.lead("_first").over(Window.partitionBy("record_id").orderBy("_bucket")).alias("_after"))
    return (every.withColumn("_next", F.lead("start").over(order)).join(after, ["record_id", "_bucket"])
            .select("record_id", "email", "start", F.coalesce("_next", "_after").alias("end")).filter(F.col("email").isNotNull()))


def _blocks(start: Column, end: Column, sizes: int) -> Column:
    """The fewest blocks that make up the times from start to before end, as (size, block)."""
    def sized(k: int, first: Column, end: Column) -> Column:
        blocks = F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<long>"))
        return F.transform(blocks, lambda block: F.struct(F.lit(k).alias("size"), block.alias("block")))

    parts = []
    for k in range(sizes):
        first, last = F.shiftright(start + ((1 << 4 * k) - 1), 4 * k), F.shiftright(end, 4 * k)
        # What whole blocks of the next size cover is left to them.
        low, high = F.shiftright(start + ((1 << 4 * k + 4) - 1), 4 * k + 4) * 16, F.shiftright(end, 4 * k + 4) * 16
        inner = (low < high) if k < sizes - 1 else F.lit(False)
        parts += [sized(k, first, F.when(inner, low).otherwise(last)), sized(k, high, F.when(inner, last).otherwise(high))]
    return F.concat(*parts)


def upsert_targets(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """The record that each upsert on e-mail updates or creates.

    Returns request_index, email, ``record_id`` (a stored record, the smallest id
    if several hold the address) and ``created_by`` (else, the request that
    created the record: an earlier one, or the upsert itself).
    """
    posts = R.dedupe(changes.filter((F.col("method") == "POST") & (F.col("upsert") == "email")
                                    & F.col("fields_email").isNotNull() & ~R.any_empty())
                     .select("request_index", F.col("fields_email").alias("email")))
    last = changes.agg(F.max("request_index")).first()[0] or 0
    sizes = max(1, -(-(last + 2).bit_length() // 4))
    held = holding_times(persons, changes).withColumn("end", F.coalesce("end", F.lit(1 << 4 * sizes)))
    best = (held.select("record_id", "email", F.inline(_blocks(F.col("start"), F.col("end"), sizes)))
            .groupBy("email", "size", "block").agg(F.min("record_id").alias("record_id")))
    places = F.array(*[F.struct(F.lit(k).alias("size"), F.shiftright("request_index", 4 * k).alias("block")) for k in range(sizes)])
    target = (posts.select("request_index", "email", F.inline(places)).join(best, ["email", "size", "block"])
              .groupBy("request_index").agg(F.min("record_id").alias("record_id")))
    found = posts.join(target, "request_index", "left")
    # A created record keeps its address, so there is at most one for each.
    created = found.filter(F.col("record_id").isNull()).groupBy("email").agg(F.min("request_index").alias("_created"))
    return found.join(created, "email", "left").select(
        "request_index", "email", "record_id", F.when(F.col("record_id").isNull(), F.col("_created")).alias("created_by"))

"""Shards of near-equal size that never split a group of equal texts.

Texts are ordered by a hash, and all texts of one hash bucket form an atomic
group.  Binary search finds the smallest capacity at which the ordered groups
fit into the shards, checked by filling shards greedily.  The cuts then follow
the average of what is left, within that capacity.

A group that alone exceeds the average sets the capacity and stays whole.
Missing cases: a NULL text has no bytes; repeated rows each get a slot; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from sparkveil.session import cut_lineage

#: Number of atomic groups; their sizes are all that the driver sees.
GROUPS = 1 << 16
#: Bytes that each document takes besides its text.
ROW_BYTES = 8


def _fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Greedy cuts: for each shard, the group after its last one."""
    cuts, start = [], 0
    for _ in range(shards):
        start = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + capacity, "right"))
        cuts.append(start)
    return cuts


def cut_groups(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut ordered group sizes into contiguous shards with the smallest possible maximum.

    Returns, for each shard, the number of the group after its last one.
    """
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # The same filling from the far end gives the earliest cuts that still work out.
    backward = _fill(np.cumsum(sizes[::-1]), low, shards)
    cuts, start = [], 0
    for k in range(shards):
        done = ends[start - 1] if start else 0
        aim = done + (ends[-1] - done) / (shards - k)
        near = int(np.searchsorted(ends, aim))
        if near < len(ends) and ends[near] - aim <= aim - (ends[near - 1] if near else 0):
            near += 1
        latest = int(np.searchsorted(ends, done + low, "right"))
        earliest = len(sizes) - (backward[shards - k - 2] if k < shards - 1 else 0)
        next_group = int(np.searchsorted(ends, done, "right")) + 1  # no shard stays empty while rows are left
        start = min(max(near, earliest, next_group), latest)
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    Slots count from 0 within a shard, in the order of group and id.
    """
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.pmod(F.xxhash64(data), F.lit(GROUPS)).cast("int").alias("group")), "sizes")
    sizes, counts = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    for group, size, count in rows.groupBy("group").agg(F.sum("size"), F.count("*")).collect():
        sizes[group], counts[group] = size, count
    cuts = cut_groups(sizes, shards)
    before = np.concatenate([[0], np.cumsum(counts)])[[0, *cuts[:-1]]]

    # Place of each row in the whole order: its place in a sorted part, after the parts before.
    placed = cut_lineage(rows.repartitionByRange("group", "id").sortWithinPartitions("group", "id").withColumn(
        "place", F.monotonically_increasing_id()), "order")
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    parts = parts.select(F.col("part").alias("in_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    shard = F.lit(0)
    for cut in cuts[:-1]:
        shard = shard + (F.col("group") >= cut).cast("int")
    start = F.element_at(F.array(*(F.lit(int(b)) for b in before)), F.col("shard") + 1)
    return placed.withColumn("shard", shard).join(parts, part == F.col("in_part")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("earlier") + place - start).cast("long").alias("slot"))

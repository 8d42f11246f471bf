"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles over lower-cased words.
Its sketch keeps, for each of many hash functions, the minimum over the set as
an exponential variable, truncated to a power of a base near one.  Registers of
similar sets agree often, so documents that agree on all registers of a band
are candidates.  The likelihood of both sketches then rules out pairs far below
the threshold, and the full sets of the rest decide.

Large groups never form all their pairs:

* equal sets are collapsed to their smallest id first;
* each band compares its members with one pivot, chosen anew per band;
* where a band's members stay in different components, only those stay open
  whose sets can still reach the threshold, judged by how many of their shingles
  occur outside their own component; they are compared with the member that
  shares most, until that finds no more links, and at last with each other, where
  bitmaps of the sets allow enough shingles in common.

Missing cases: a NULL or wordless text has an empty set and no link; one with
fewer words than a shingle has its whole word sequence as its only shingle.
Ids must be unique; ties fall to the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sparkveil.llm import text_bytes as tb
from sparkveil.llm.components import connected_components
from sparkveil.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Base of the register scale and rate of the exponential variables.
BASE, RATE = 1.02, 64.0
_SEEDS = (np.random.RandomState(7).randint(1, 2**62, REGISTERS).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
#: A pair is dropped unseen only if its sketches are this many log units
#: likelier at another similarity than at the threshold (five standard deviations).
DOUBT = 12.5
#: Long integers in the bitmap of a set.
MAP_WORDS = 32


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's hashes begin."""
    raw = tb.LOWER[raw]
    found = tb.words(raw, offsets)
    hashes = tb.span_hashes(tb.prefix_sums(raw), found.start, found.end)
    row = tb.row_of(found.first)
    grams = tb.windows(hashes, SHINGLE_WORDS)
    whole = row[:len(grams)] == row[len(row) - len(grams):]
    rows, values = row[:len(grams)][whole], grams[whole]
    count = np.diff(found.first)
    few = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(few):
        short = [tb.windows(hashes[a:b], b - a) for a, b in zip(found.first[few], found.first[few + 1])]
        rows, values = np.concatenate([rows, few]), np.concatenate([values, *short])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[fresh], values[fresh]
    return values, np.searchsorted(rows, np.arange(len(offsets)))


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers (rows by REGISTERS) of non-empty sets."""
    low = np.empty((len(first) - 1, REGISTERS), np.uint64)
    for k, seed in enumerate(_SEEDS):
        low[:, k] = np.minimum.reduceat(values * seed, first[:-1])
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2**-53))
    return np.clip(np.floor(1 - np.log(exponential / RATE) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id, n_shingles, set_key, bands, sketch``; the last three are NULL for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, offsets in tb.slices(batch.column(1)):
                values, first = shingle_sets(raw, offsets)
                size = np.diff(first)
                full = np.flatnonzero(size)
                keys, bands, sketch = ([None] * (end - start) for _ in range(3))
                if len(full):
                    begins = np.append(first[:-1][full], len(values))
                    found = registers(values, begins)
                    sums = np.stack([np.add.reduceat(values, begins[:-1]), np.add.reduceat(tb.mix(values), begins[:-1])], 1)
                    parts = found.reshape(len(full), BANDS, BAND_REGISTERS).astype(np.uint64)
                    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
                    for k in range(BAND_REGISTERS):
                        band = tb.mix(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k] + np.uint64(1))
                    for i, key, b, s in zip(full, sums, band.view(np.int64), found):
                        keys[i], bands[i], sketch[i] = key.tobytes(), b, s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(size, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                    names=["id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sketches (rows of registers) of sets of known sizes leave the threshold possible.

    The counts of larger, smaller and equal registers have a likelihood for
    each similarity; a pair passes if the likeliest is at or above the
    threshold, or not clearly likelier than the threshold itself.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    tried = np.minimum(np.append(np.linspace(0.02, 0.999, 50), threshold)[None, :], most * 0.9999)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = chance(u - v * tried), chance(v - u * tried)
    fit = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))
    best = fit[:, :-1].argmax(1)
    return ((tried[np.arange(len(fit)), best] >= threshold) | (fit.max(1) - fit[:, -1] <= DOUBT)) & (most[:, 0] >= threshold - 1e-9)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose sketches leave a similarity of ``percent`` possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                               for k in (2, 3))
                passed = np.zeros(batch.num_rows, bool)
                sizes = [batch.column(k).to_numpy().astype(float) for k in (4, 5)]
                for i in range(0, len(passed), 4096):
                    part = slice(i, i + 4096)
                    passed[part] = may_reach(left[part], right[part], sizes[0][part], sizes[1][part], percent / 100)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(passed))

    one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("size_a"))
    two = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("size_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b", "size_a", "size_b") \
        .mapInArrow(run, "a long, b long")


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have at least ``percent`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, offsets in tb.slices(batch.column(2)):
                left = shingle_sets(raw, offsets)
                part = batch.slice(start, end - start)
                for s, e, other, bounds in tb.slices(part.column(3)):
                    right = shingle_sets(other, bounds)
                    salt = tb.mix(np.arange(s + 1, e + 1, dtype=np.uint64))
                    own = slice(left[1][s], left[1][e])
                    both = np.concatenate([left[0][own] ^ salt[tb.row_of(left[1][s:e + 1])], right[0] ^ salt[tb.row_of(right[1])]])
                    rows = np.concatenate([tb.row_of(left[1][s:e + 1]), tb.row_of(right[1])])
                    order = np.argsort(both, kind="stable")
                    twice = rows[order[1:]][both[order[1:]] == both[order[:-1]]]
                    common = np.bincount(twice, minlength=e - s)
                    union = np.diff(left[1][s:e + 1]) + np.diff(right[1]) - common
                    keep = pa.array((100 * common >= percent * union) & (union > 0))
                    yield pa.RecordBatch.from_arrays([part.column(0)[s:e], part.column(1)[s:e]], names=["a", "b"]).filter(keep)

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _outside_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """For each member, how many of its shingles also occur in another component,
    and a bitmap of their hashes in MAP_WORDS long integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, raw, offsets in tb.slices(batch.column(2)):
                values, first = shingle_sets(raw, offsets)
                row = pa.array(tb.row_of(first) + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(values.view(np.int64))],
                    names=["id", "component", "shingle"])

    each = members.join(texts, "id").select("id", "component", "text").mapInArrow(run, "id long, component long, shingle long")
    shared = each.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select(F.col("shingle").alias("shared"))
    return each.join(shared, F.col("shingle") == F.col("shared")).groupBy("id").agg(
        F.count("*").alias("outside"), *(F.expr(
            f"bit_or(if(shingle & {MAP_WORDS - 1} = {k}, shiftleft(1L, cast(shiftrightunsigned(shingle, 58) as int)), 0L))"
        ).alias(f"map_{k}") for k in range(MAP_WORDS)))


def _open_members(members: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Members of keys that span several components, if their sets could still
    reach the threshold with a document of another component."""
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select(F.col("key").alias("split_key"))
    placed = cut_lineage(placed.join(split, F.col("key") == F.col("split_key"), "left_semi"), "open")
    outside = _outside_shingles(placed.select("id", "component").distinct(), texts)
    return cut_lineage(placed.join(outside, "id").where(100 * F.col("outside") >= percent * F.col("n_shingles")), "open")


def _remaining_pairs(able: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of open members that no pivot has compared, each from the first key they share."""
    able = able.join(sketches.select("id", "bands"), "id").select("id", "component", "key", "n_shingles", "outside", "pivot",
                       F.slice("bands", F.lit(1), F.col("band")).alias("earlier"), *(f"map_{k}" for k in range(MAP_WORDS)))
    other = able.select(*(F.col(c).alias(f"other_{c}") for c in able.columns))

    def only(one: str, two: str) -> Column:
        """Bits of one bitmap that the other lacks; each stands for a shingle not in common."""
        return reduce(add, (F.bit_count(F.col(f"{one}map_{k}").bitwiseAND(F.bitwise_not(f"{two}map_{k}"))) for k in range(MAP_WORDS)))

    def possible(common: Column) -> Column:
        return 100 * common >= percent * (F.col("n_shingles") + F.col("other_n_shingles") - common)

    common = F.least(F.col("outside") - only("", "other_"), F.col("other_outside") - only("other_", ""))
    return able.join(other, (F.col("key") == F.col("other_key")) & (F.col("id") > F.col("other_id"))
                     & (F.col("component") != F.col("other_component"))
                     & (F.col("id") != F.col("pivot")) & (F.col("other_id") != F.col("pivot"))
                     & possible(F.least("outside", "other_outside"))
                     & ~F.arrays_overlap("earlier", "other_earlier") & possible(common)) \
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: set size, class id and whether it stands for its class.

    Documents are linked if 100 * intersection >= percent * union of their
    sets; ``component_id`` is the smallest id reachable over links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = cut_lineage(sketch_documents(docs, id_col, text_col), "sketches")
    groups = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
    leaders = groups.select(F.col("leader").alias("id"))
    sketches = sketched.join(leaders, "id", "left_semi")

    # Members of each band key that more than one set has, with the key's pivot.
    # A document's list of keys stays behind, or it would be shuffled once for each of them.
    banded = sketches.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    order = F.struct(F.xxhash64("id", "band").alias("by"), F.col("id").alias("id"))
    keys = banded.groupBy("key").agg(F.count("*").alias("n"), F.min(order).alias("pivot")).where("n > 1") \
        .select(F.col("key").alias("shared_key"), F.col("pivot.id").alias("pivot"))
    members = cut_lineage(banded.join(keys, F.col("key") == F.col("shared_key")).select(
        "id", "n_shingles", "band", "key", "pivot"), "bands")

    # Texts are read again for documents with candidates only.
    texts = cut_lineage(texts.join(members.select("id").distinct(), "id", "left_semi"), "candidates")

    def confirm(pairs: DataFrame) -> DataFrame:
        return cut_lineage(confirmed_links(likely_pairs(pairs, sketches, percent), texts, percent), "links")

    links = confirm(members.where("id <> pivot").select(
        F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct())
    able = members
    while True:
        components = connected_components(links)
        # More links only take shingles out of reach, so what was closed once stays closed.
        able = _open_members(able.select(*members.columns), components, texts, percent)
        if able.isEmpty():
            break
        # The member that shares most of its set is compared with those of other components.
        central = F.struct((F.col("outside") / F.col("n_shingles")).alias("share"), "id", "component")
        hubs = able.groupBy("key").agg(F.max(central).alias("hub")).select(
            F.col("key").alias("hub_key"), F.col("hub.id").alias("hub"), F.col("hub.component").alias("hub_component"))
        more = confirm(able.join(hubs, F.col("key") == F.col("hub_key")).where("component <> hub_component").select(
            F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct())
        if more.isEmpty():
            more = confirm(_remaining_pairs(able, sketches, percent))
            if not more.isEmpty():
                components = connected_components(links.union(more))
            break
        links = links.union(more)

    found = groups.join(components, F.col("leader") == F.col("id"), "left").select(
        F.col("set_key").alias("group_key"), F.coalesce("component", "leader").alias("component_id"))
    joined = sketched.select("id", "n_shingles", "set_key").join(found, F.col("set_key") == F.col("group_key"), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))

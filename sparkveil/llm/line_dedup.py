"""Lines that repeat an earlier line of the corpus, exactly or nearly.

Two lines are similar if they differ in at most a tenth of their words (see
:mod:`sparkveil.llm.line_words`), so that long lines may differ in more places,
or by a few edits of single bytes, which also serves lines of few words.

For the latter, each line is split into one segment more than the edits allowed.  Two lines
within that distance then share a whole segment at nearly the same place, so
the segments of each line are looked up among the few substrings of other lines
that could match them, given both lengths.  Candidates must also agree in the
parity of their bytes (an edit changes at most two), which leaves almost only
true pairs; a banded bit-parallel edit distance decides.  Similar lines form
classes, and only the earliest line of a class stays.

Lines under MIN_BYTES repeat another line only if they equal it.  Distances are
in bytes of UTF-8.  The earliest line is the one with the smallest document id,
then the first in its text.  Missing cases: a NULL text has no lines; lines
without a word are left alone; later copies of a document lose all their other
lines; documents need unique ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import line_words, text_bytes as tb
from sparkveil.llm.components import connected_components
from sparkveil.session import cut_lineage

EDITS, MIN_BYTES = 2, 40
#: Bytes of lines that are compared at once.
COMPARED_BYTES = 1 << 20
_PARITY = np.uint64(1) << (np.arange(256) % 64).astype(np.uint64)


def _worded_lines(raw: np.ndarray, offsets: np.ndarray) -> tuple[tb.Words, np.ndarray]:
    """All lines that aren't empty, and which of them have a word."""
    lines = tb.runs(raw != 10, offsets)
    before = np.concatenate([[0], np.cumsum(~tb.SPACE[raw])])
    return lines, before[lines.end] > before[lines.start]


def _segments(size: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each segment of lines of the given sizes; later ones take the rest."""
    short, longer = size // (edits + 1), size % (edits + 1)
    starts, at = [], np.zeros_like(size)
    for i in range(edits + 1):
        length = short + (i >= edits + 1 - longer)
        starts.append((at, length))
        at = at + length
    return starts


def segment_keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (line numbers, keys, whether these are the lines' own segments).

    A line probes the segments of lines that are as long or up to ``edits``
    bytes shorter, at the places where an alignment within budget can put them.
    """
    size, number = end - start, np.arange(len(start))
    for shorter in range(edits + 1):
        for i, (at, length) in enumerate(_segments(size - shorter, edits)):
            code = tb.mix(((size - shorter) * (edits + 1) + i).astype(np.uint64))
            low = np.maximum(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            for shift in range(int(low), high + 1):
                fits = (at + shift >= 0) & (at + shift + length <= size)
                first = (start + at + shift)[fits]
                keys = tb.span_hashes(sums, first, first + length[fits]) ^ code[fits]
                if shorter == 0 and shift == 0:
                    yield number[fits], keys, True
                yield number[fits], keys, False


def _table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def find_lines(docs: DataFrame) -> DataFrame:
    """Document, number and hash of each line with a word, and the sketch of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, raw, offsets in tb.slices(batch.column(1)):
                lines, worded = _worded_lines(raw, offsets)
                row = tb.row_of(lines.first)
                number = np.cumsum(raw == 10)[lines.start] if len(lines.start) else lines.start
                before = np.concatenate([[0], np.cumsum(raw == 10)])[offsets[:-1]]
                sums, start, end = tb.prefix_sums(raw), lines.start[worded], lines.end[worded]
                words, low, high = line_words.sketches(raw, sums, start, end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[worded] + first)), pa.array((number - before[row])[worded].astype(np.int32)),
                     pa.array(tb.span_hashes(sums, start, end).view(np.int64)), pa.array(words.astype(np.int32)), pa.array(low.view(np.int64)),
                     pa.array(high.view(np.int64))], names=["id", "line", "key", *line_words.SKETCH])

    return docs.mapInArrow(run, "id long, line int, key long, words int, low long, high long")


def candidate_lines(docs: DataFrame, edits: int) -> DataFrame:
    """Pairs of different hashes of long lines that share a segment and agree in parity.

    Lines of many words are found by their pieces instead; a line may have as
    many words more than a similar one as there are edits.
    """
    many = line_words.byte_edit_words(edits) + edits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in tb.slices(batch.column(1)):
                lines, worded = _worded_lines(raw, offsets)
                long = worded & (lines.end - lines.start >= MIN_BYTES)
                if long.any():
                    first = line_words.split_words(raw, lines.start)[0]
                    long &= np.searchsorted(first, lines.end) - np.searchsorted(first, lines.start) < many
                start, end = lines.start[long], lines.end[long]
                if not len(start):
                    continue
                sums = tb.prefix_sums(raw)
                key = tb.span_hashes(sums, start, end)
                # reduceat needs ends between starts; the gaps' values are dropped.
                parity = np.bitwise_xor.reduceat(np.append(_PARITY[raw], np.uint64(0)), np.column_stack([start, end]).ravel())[::2]
                for number, segment, own in segment_keys(sums, start, end, edits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(segment.view(np.int64)), pa.array(key[number].view(np.int64)), pa.array(parity[number].view(np.int64)),
                         pa.array(np.full(len(number), own))], names=["segment", "key", "parity", "own"])

    rows = cut_lineage(docs.mapInArrow(run, "segment long, key long, parity long, own boolean"), "segments")
    own = rows.where("own").select("segment", "key", "parity").distinct()
    probe = rows.where("not own").select(F.col("segment").alias("probed"), F.col("key").alias("other"), F.col("parity").alias("other_parity")).distinct()
    return own.join(probe, (F.col("segment") == F.col("probed")) & (F.col("key") != F.col("other"))
                    & (F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2 * edits)) \
        .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def _differing(one: bytes, two: bytes) -> tuple[bytes, bytes]:
    """What is left of two lines without their common start and end; their distance stays the same."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
    least = min(len(a), len(b))
    unequal = a[:least] != b[:least]
    start = int(unequal.argmax()) if unequal.any() else least
    unequal = a[len(a) - least + start:][::-1] != b[len(b) - least + start:][::-1]
    end = int(unequal.argmax()) if unequal.any() else least - start
    return one[start:len(a) - end], two[start:len(b) - end]


def within_distance(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair of lines is within ``edits`` edits.

    Pairs are compared where they differ, and those of like length together, so
    that a very long line doesn't widen the others.
    """
    pairs = [_differing(a, b) for a, b in zip(left, right)]
    size = np.array([max(map(len, pair)) for pair in pairs], np.int64)
    order = np.argsort(size, kind="stable")
    close = np.zeros(len(pairs), bool)
    at = 0
    while at < len(order):
        # As many pairs as stay within the bound when all are as long as the last of them.
        fits = size[order[at:]] * np.arange(1, len(order) - at + 1) <= COMPARED_BYTES
        end = at + max(1, int(fits.argmin()) if not fits.all() else len(fits))
        part = order[at:end]
        close[part] = _banded([pairs[i][0] for i in part], [pairs[i][1] for i in part], edits)
        at = end
    return close


def _banded(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair is within ``edits`` edits.

    For each number of edits, one bit per diagonal of the band says whether it
    can be reached; all pairs advance together by one byte at a time, until none
    can be reached any more.
    """
    size = np.array([[len(a), len(b)] for a, b in zip(left, right)], np.int64).reshape(-1, 2)
    width = 2 * edits + 1
    most = int(size.max(initial=0))
    a = np.array([np.frombuffer(x.ljust(most, b"\xfe"), np.uint8) for x in left], np.uint8).reshape(-1, most)
    b = np.array([np.frombuffer(b"\xff" * edits + x.ljust(most + edits, b"\xff"), np.uint8) for x in right], np.uint8).reshape(-1, most + 2 * edits)
    band = (1 << width) - 1
    reached = [np.full(len(left), 1 << edits, np.int64)]
    for _ in range(edits):
        reached.append((reached[-1] | reached[-1] << 1) & band)
    shift = size[:, 1] - size[:, 0]
    goal = np.where(np.abs(shift) <= edits, 1 << np.clip(shift + edits, 0, width), 0)
    done = np.zeros(len(left), bool)
    for i in range(most + 1):
        done |= (size[:, 0] == i) & (reached[-1] & goal > 0)
        if i == most or not reached[-1].any():
            break
        equal = sum((a[:, i] == b[:, i + d]).astype(np.int64) << d for d in range(width))
        new = [reached[0] & equal]
        for e in range(1, edits + 1):
            new.append(((reached[e] & equal) | reached[e - 1] | reached[e - 1] >> 1 | new[e - 1] << 1) & band)
        reached = new
    return done


def line_texts(keys: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes (``content``) of the lines with the given hashes."""
    places = lines.join(keys.distinct(), "key").groupBy("key").agg(F.min(F.struct("id", "line")).alias("at")).select("key", "at.id", "at.line")
    # Written first, so that a short list is sent to the texts rather than the texts to it.
    by_text = cut_lineage(places.groupBy("id").agg(F.collect_list(F.struct("key", "line")).alias("wanted")), "places")
    found = docs.join(by_text, "id").select(F.split("text", "\n").alias("all"), "wanted") \
        .select(F.explode(F.transform("wanted", lambda w: F.struct(w["key"].alias("key"), F.encode(F.get("all", w["line"]), "utf-8").alias("content")))).alias("found"))
    return cut_lineage(found.select("found.*"), "lines")


def similar_lines(pairs: DataFrame, lines: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """The pairs of line hashes whose lines are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                left, right = part.column(2).to_pylist(), part.column(3).to_pylist()
                close = line_words.within_words(left, right)
                rest = [i for i in np.flatnonzero(~close) if abs(len(left[i]) - len(right[i])) <= edits]
                close[rest] = within_distance([left[i] for i in rest], [right[i] for i in rest], edits)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(close))

    texts = line_texts(pairs.select(F.explode(F.array("a", "b")).alias("key")), lines, docs)
    one = texts.select(F.col("key").alias("a"), F.col("content").alias("line_a"))
    two = texts.select(F.col("key").alias("b"), F.col("content").alias("line_b"))
    return cut_lineage(pairs.join(one, "a").join(two, "b").select("a", "b", "line_a", "line_b").mapInArrow(run, "a long, b long"), "links")


def line_classes(docs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Hash (``id``) and class (``component``) of each line that is similar to another one.

    The lines at a piece are first compared with one of them, and then only with
    those that no chain of similar lines connects, so large classes don't form all their pairs.
    """
    groups = line_words.lines_by_piece(docs, lines, MIN_BYTES, edits)
    pairs = candidate_lines(docs, edits).union(line_words.pivot_pairs(groups, edits)).distinct()
    links = similar_lines(cut_lineage(pairs, "pairs"), lines, docs, edits)
    classes = cut_lineage(connected_components(links), "classes")
    more = similar_lines(cut_lineage(line_words.uncompared_pairs(groups, classes, edits), "pairs"), lines, docs, edits)
    return connected_components(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS) -> DataFrame:
    """One row for each line that repeats an earlier one: ``id, line`` (counted from
    0) and ``first_id``, the document that holds the earliest line of its class."""
    rows = _table(docs, id_col, text_col)
    lines = cut_lineage(find_lines(rows), "lines")
    classes = line_classes(rows, lines, edits)
    keys = lines.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("at")) \
        .join(classes.select(F.col("id").alias("member"), "component"), F.col("key") == F.col("member"), "left") \
        .where("n > 1 or component is not null").withColumn("class", F.coalesce("component", "key"))
    firsts = keys.groupBy("class").agg(F.min("at").alias("first")).select(F.col("class").alias("of"), "first")
    found = keys.join(firsts, F.col("class") == F.col("of")).select(F.col("key").alias("repeated"), "first")
    return lines.join(found, F.col("key") == F.col("repeated")).where(F.struct("id", "line") != F.col("first")) \
        .select("id", "line", F.col("first.id").alias("first_id"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS) -> DataFrame:
    """The documents without their repeated lines; one that loses its last word is dropped."""
    gone = repeated_lines(docs, id_col, text_col, edits).groupBy("id").agg(F.collect_set("line").alias("gone_lines")) \
        .select(F.col("id").alias("gone_id"), "gone_lines")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("gone_lines", i)), "\n")
    joined = docs.join(gone, docs[id_col].cast("long") == gone["gone_id"], "left")
    text = F.when(F.col("gone_lines").isNull(), F.col(text_col)).otherwise(kept)
    return joined.withColumn(text_col, text).where(F.col("gone_lines").isNull() | F.col(text_col).rlike(r"\S")).select(docs.columns)

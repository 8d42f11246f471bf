"""Pairs of lines that differ in at most a tenth of their words.

A word is a run of bytes without a blank; a character of three or more bytes is
a word of its own, as scripts with such characters often have no blanks.  The
shorter line sets the budget: one word in ten may be replaced, added or missing.

An edited word changes at most PIECE_WORDS of a line's pieces (runs of that many
words).  So if all pieces stand in one fixed order, similar lines share one of
their first ``PIECE_WORDS * budget + 1`` pieces, and only these are looked up.
Any order is right; pieces seen often come last, so that few lines which merely
share a common passage meet.  Those that do are told apart by the parities of
their words, before any text is read.

An edited byte can join or part two words, which changes one piece more.  Lines
of ``byte_edit_words`` words or more keep a piece after that many edits of bytes,
so the same pieces find them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkveil.llm import text_bytes as tb
from sparkveil.session import cut_lineage

WORDS_PER_EDIT, PIECE_WORDS = 10, 3
#: Columns that tell most unlike lines apart without their texts.
SKETCH = ("words", "low", "high")
#: Pieces are counted in this many counters, by their hash.
COUNTER_BITS = 20
#: Cells of the comparison tables that are filled at once.
COMPARED_CELLS = 1 << 21


def byte_edit_words(edits: int) -> int:
    """From this number of words on, lines within ``edits`` edits of bytes share a piece they are looked up by."""
    return max(WORDS_PER_EDIT, (PIECE_WORDS + 1) * edits + PIECE_WORDS)


def split_words(raw: np.ndarray, line_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word."""
    inside, follows = ~tb.SPACE[raw], (raw & 0xC0) == 0x80
    wide = lead = raw >= 0xE0
    for _ in range(3):
        lead = follows & np.append(False, lead[:-1])
        wide = wide | lead
    begins = ~np.append(False, inside[:-1]) | (~follows & (wide | np.append(False, wide[:-1])))
    begins[line_start] = True
    begins &= inside
    return np.flatnonzero(begins), np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True)) + 1


def _pieces(raw: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and line of each piece of the given lines, and the lines' numbers of words."""
    word_start, word_end = split_words(raw, start)
    line = np.searchsorted(start, word_start, "right") - 1
    known = (line >= 0) & (word_start < end[line])
    word_start, word_end, line = word_start[known], word_end[known], line[known]
    size = np.bincount(line, minlength=len(start))
    pieces = tb.windows(tb.span_hashes(sums, word_start, word_end), PIECE_WORDS)
    whole = (line[:len(pieces)] == line[len(line) - len(pieces):]) & (size[line[:len(pieces)]] >= WORDS_PER_EDIT)
    return pieces[whole], line[:len(pieces)][whole], size


def common_pieces(docs: DataFrame) -> np.ndarray:
    """For each counter, a level that grows with the number of its pieces; 0 for all but the fullest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, raw, offsets in tb.slices(batch.column(1)):
                lines = tb.runs(raw != 10, offsets)
                if len(lines.start):
                    pieces = _pieces(raw, tb.prefix_sums(raw), lines.start, lines.end)[0]
                    counts += np.bincount((pieces >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
        full = np.flatnonzero(counts > 16 * max(1, counts.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], names=["counter", "n"])

    levels = np.zeros(1 << COUNTER_BITS, np.uint64)
    for counter, n in docs.mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        levels[counter] = int(n).bit_length()
    return levels


def first_pieces(raw: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray, levels: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces by which each line is looked up, and their lines."""
    pieces, line, size = _pieces(raw, sums, start, end)
    pieces = levels[pieces >> np.uint64(64 - COUNTER_BITS)] << np.uint64(56) | pieces >> np.uint64(8)
    order = np.lexsort((pieces, line))
    pieces, line = pieces[order], line[order]
    fresh = np.ones(len(line), bool)
    fresh[1:] = (line[1:] != line[:-1]) | (pieces[1:] != pieces[:-1])
    pieces, line = pieces[fresh], line[fresh]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    first = place <= np.maximum(PIECE_WORDS * (size[line] // WORDS_PER_EDIT), (PIECE_WORDS + 1) * edits)
    return pieces[first], line[first]


def sketches(raw: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each line, and the parities of its words by hash: 128 bits in two halves.  Every line needs a word."""
    word_start, word_end = split_words(raw, start)
    first = np.searchsorted(word_start, start)
    if not len(start):
        return first, first.astype(np.uint64), first.astype(np.uint64)
    place = tb.span_hashes(sums, word_start, word_end) >> np.uint64(57)
    bit = np.uint64(1) << (place & np.uint64(63))
    halves = [np.bitwise_xor.reduceat(np.where(place >> np.uint64(6) == half, bit, np.uint64(0)), first) for half in (0, 1)]
    return np.searchsorted(word_start, end) - first, halves[0], halves[1]


def lines_by_piece(docs: DataFrame, lines: DataFrame, min_bytes: int, edits: int) -> DataFrame:
    """The different lines (``key`` and its sketch) at each ``piece`` that several are looked up by, and the piece's smallest key ``pivot``."""
    levels = common_pieces(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in tb.slices(batch.column(1)):
                found = tb.runs(raw != 10, offsets)
                long = found.end - found.start >= min_bytes
                start, end = found.start[long], found.end[long]
                if len(start):
                    sums = tb.prefix_sums(raw)
                    # Copies of a line within the slice are looked up once.
                    key, once = np.unique(tb.span_hashes(sums, start, end), return_index=True)
                    order = np.argsort(once)
                    key, start, end = key[order], start[once[order]], end[once[order]]
                    pieces, line = first_pieces(raw, sums, start, end, levels, edits)
                    yield pa.RecordBatch.from_arrays([pa.array(pieces.view(np.int64)), pa.array(key[line].view(np.int64))], names=["piece", "key"])

    at_piece = Window.partitionBy("piece")
    shared = docs.mapInArrow(run, "piece long, key long") \
        .select("piece", "key", F.min("key").over(at_piece).alias("pivot"), F.max("key").over(at_piece).alias("last")) \
        .where("pivot < last").select("piece", "key", "pivot").distinct()
    known = lines.groupBy("key").agg(*(F.min(c).alias(c) for c in SKETCH))
    return cut_lineage(cut_lineage(shared, "pieces").join(known, "key"), "pieces")


def _alike(edits: int) -> Column:
    """Whether sketches allow two lines to be similar: an edited word changes two parities, an edited byte at most three."""
    budget = F.floor(F.least("words", "other_words") / WORDS_PER_EDIT)
    changed = F.bit_count(F.col("low").bitwiseXOR(F.col("other_low"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("other_high")))
    return (F.abs(F.col("words") - F.col("other_words")) <= F.greatest(budget, F.lit(edits))) & (changed <= F.greatest(2 * budget, F.lit(3 * edits)))


def _others(groups: DataFrame, *columns: str) -> DataFrame:
    return groups.select(*(F.col(c).alias(f"other_{c}") for c in ("piece", "key", *SKETCH, *columns)))


def pivot_pairs(groups: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a, b`` of each piece's pivot and the lines there that may be similar to it."""
    return groups.where("key <> pivot").join(_others(groups.where("key = pivot")), (F.col("piece") == F.col("other_piece")) & _alike(edits)) \
        .select(F.col("pivot").alias("a"), F.col("key").alias("b")).distinct()


def uncompared_pairs(groups: DataFrame, components: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a, b`` of lines at one piece that may be similar and that no link connects yet, without those of its pivot."""
    placed = groups.where("key <> pivot").join(components.select(F.col("id").alias("member"), "component"), F.col("key") == F.col("member"), "left") \
        .select("piece", "key", *SKETCH, F.coalesce("component", "key").alias("component"))
    return placed.join(_others(placed, "component"), (F.col("piece") == F.col("other_piece")) & (F.col("component") < F.col("other_component")) & _alike(edits)) \
        .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct()


def _word_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each line's words begin."""
    raw = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(line) + 1 for line in lines])])
    start, end = split_words(raw, bounds[:-1])
    return tb.span_hashes(tb.prefix_sums(raw), start, end), np.searchsorted(start, bounds)


def within_words(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Whether each pair of lines differs in at most a tenth of the shorter one's words."""
    (a, first_a), (b, first_b) = _word_hashes(left), _word_hashes(right)
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    budget = np.minimum(size_a, size_b) // WORDS_PER_EDIT
    close = np.zeros(len(left), bool)
    # An edit changes the counts of at most two words, so most unlike pairs need no alignment.
    counts = [np.bincount(np.repeat(np.arange(len(left)), size) << 10 | (words >> np.uint64(54)).astype(np.int64), minlength=len(left) << 10)
              for words, size in ((a, size_a), (b, size_b))]
    able = np.flatnonzero(np.abs(counts[0] - counts[1]).reshape(len(left), -1).sum(axis=1) <= 2 * budget)
    able = able[np.argsort(size_a[able], kind="stable")]
    at = 0
    while at < len(able):
        cells = (size_a[able[at:]] + 1) * (2 * budget[able[at:]] + 1)
        fits = np.maximum.accumulate(cells) * np.arange(1, len(cells) + 1) <= COMPARED_CELLS
        part = able[at:at + max(1, int(fits.argmin()) if not fits.all() else len(fits))]
        close[part] = _reachable(a, first_a[part], size_a[part], b, first_b[part], size_b[part], budget[part])
        at += len(part)
    return close


def _reachable(a: np.ndarray, first_a: np.ndarray, size_a: np.ndarray, b: np.ndarray, first_b: np.ndarray, size_b: np.ndarray,
               budget: np.ndarray) -> np.ndarray:
    """Whether each pair can be aligned to its end: for each number of edits, how far each diagonal gets."""
    most, length = int(budget.max()), int(size_a.max())
    shift = np.arange(-most, most + 1)
    place = np.arange(length + 1)
    words_a = a[np.minimum(first_a[:, None] + place, len(a) - 1)] if len(a) else np.zeros((len(first_a), length + 1), np.uint64)
    # Where each diagonal's next unequal words stand, from every place.
    stops = np.empty((len(first_a), len(shift), length + 1), np.int32)
    for k, d in enumerate(shift):
        other = place + d
        equal = (place < size_a[:, None]) & (other >= 0) & (other < size_b[:, None])
        if len(b):
            equal &= words_a == b[np.clip(first_b[:, None] + other, 0, len(b) - 1)]
        stops[:, k] = np.minimum.accumulate(np.where(equal, length, place)[:, ::-1], axis=1)[:, ::-1]
    last = np.minimum(size_a[:, None], size_b[:, None] - shift)
    row, column = np.arange(len(first_a))[:, None], np.arange(len(shift))
    goal = most + size_b - size_a
    far = np.full((len(first_a), len(shift)), -1, np.int64)
    far[:, most] = stops[:, most, 0]
    done = far[row[:, 0], goal] >= size_a
    for edits in range(1, most + 1):
        new = np.where(far >= 0, far + 1, -1)
        new[:, 1:] = np.maximum(new[:, 1:], far[:, :-1])
        new[:, :-1] = np.maximum(new[:, :-1], np.where(far[:, 1:] >= 0, far[:, 1:] + 1, -1))
        new = np.minimum(new, last)
        far = np.where((new >= 0) & (new + shift >= 0), stops[row, column, np.clip(new, 0, length)], -1)
        done |= (far[row[:, 0], goal] >= size_a) & (edits <= budget)
    return done

"""Benchmark passages in documents, exact or with a few edits.

Every stretch of WINDOW_BYTES of a benchmark item is searched for, or the whole
item if it is shorter.  By the q-gram lemma, a text within the edit budget of
such a window shares a minimum number of its q-grams, and they lie within a
narrow band of diagonals (place in the text less place in the item).  Shared
q-grams are counted per item and band; where they reach the minimum, the windows
that hold enough of them are verified by banded alignment, neighbouring bands
together.  Letters A to Z count as lower case, and distances are in bytes of UTF-8.

Texts that share very many q-grams with the items, such as forms full of blanks,
are searched in overlapping parts, and long periodic stretches in them are
shortened first.  A match is shorter than either, so none is lost.

The benchmark is worked through in blocks of bounded size, each sent to all
tasks, so it may be of any size.  Missing cases: a NULL text holds no passage;
items under MIN_BYTES are too short to tell from chance and are left out; an
item that occurs twice is reported under each of its ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import text_bytes as tb

Q, SHORT_Q = 8, 4
WINDOW_BYTES, EDIT_SHARE, MIN_BYTES = 100, 0.06, 40
#: Bytes of benchmark text that a task holds at once.
BLOCK_BYTES = 1 << 20
#: Windows of an item that are aligned at once.
ALIGNED = 64
#: Neighbouring bands that are aligned together.
JOINED_BANDS = 64
#: Pairs of equal q-grams that are held at once; past them, a text is searched in parts.
PAIRS = 1 << 20
#: More bytes of text than any match covers.
REACH = 2 * WINDOW_BYTES
#: A multiple of the usual periods of ruled lines and filler text.
PERIOD = 840
LEAK_SCHEMA = "doc_id long, item_id long, start long, edits int"


class Block(NamedTuple):
    items: list[np.ndarray]
    item_ids: np.ndarray
    #: Sorted q-grams with the item and the place each comes from.
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    #: Whether a q-gram's short hash occurs at all.
    present: np.ndarray


def grams_of(raw: np.ndarray, size: int = Q) -> np.ndarray:
    """Each run of eight (or four) bytes as one number."""
    x = raw.astype(np.uint64)
    for step in (1, 2, 4)[:size.bit_length() - 1]:
        x = x[:-step] | (x[step:] << np.uint64(8 * step)) if len(x) > step else x[:0]
    return x


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def edit_budget(size: int) -> int:
    return int(size * EDIT_SHARE)


def index_items(items: list[tuple[int, bytes]]) -> Block:
    texts = [tb.LOWER[np.frombuffer(text, np.uint8)] for _, text in items]
    grams = [grams_of(t) for t in texts]
    every = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    present = np.zeros(1 << 22, bool)
    present[_short(every)] = True
    size = [len(g) for g in grams]
    place = np.concatenate([*map(np.arange, size), np.zeros(0, np.int64)]).astype(np.int64)
    return Block(texts, np.array([i for i, _ in items], np.int64), every[order], np.repeat(np.arange(len(grams)), size)[order], place[order], present)


def align(text: np.ndarray, window: np.ndarray, low: int, high: int, start: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn a stretch of text into the window, and where the stretch
    ends, over alignments whose diagonals lie from ``low`` to ``high``.

    Several windows of one item can be rows of ``window``, with their places in the item as ``start``.
    """
    slope = np.arange(high - low + 1, dtype=np.int32)
    cost = np.zeros((*window.shape[:-1], len(slope)), np.int32)
    diagonals = np.expand_dims(start, -1) + np.arange(low, high + 1)
    for i in range(window.shape[-1]):
        at = diagonals + i
        inside = (at >= 0) & (at < len(text))
        step = cost + ~(inside & (text[np.clip(at, 0, len(text) - 1)] == window[..., i, None]))
        step[..., :-1] = np.minimum(step[..., :-1], cost[..., 1:] + 1)
        cost = np.minimum.accumulate(step - slope, axis=-1) + slope
    return cost.min(-1), start + low + cost.argmin(-1) + window.shape[-1]


def best_window(text: np.ndarray, item: np.ndarray, places: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
    """Edits and start in the text of the closest window of an item, if one is within its budget.

    ``places`` are those of the q-grams shared on diagonals from ``low`` to ``high``.
    """
    size = min(WINDOW_BYTES, len(item))
    budget, most = edit_budget(size), size - Q + 1
    places = np.unique(places)
    starts = np.arange(len(item) - size + 1)
    shared = np.minimum(np.searchsorted(places, starts + most) - np.searchsorted(places, starts), most)
    enough = shared >= most - budget * Q
    starts, shared = starts[enough], shared[enough]
    if len(starts):
        # The same bound for shorter q-grams rules out windows that share little more than a blank or a ruled line.
        reach = text[max(0, starts[0] + low - budget):max(0, starts[-1] + high + size + budget)]
        known = np.append(0, np.cumsum(np.isin(grams_of(item, SHORT_Q), grams_of(reach, SHORT_Q))))
        enough = known[starts + size - SHORT_Q + 1] - known[starts] >= size - SHORT_Q + 1 - budget * SHORT_Q
        starts, shared = starts[enough], shared[enough]
    order = np.argsort(-shared, kind="stable")
    best = None
    for at in range(0, len(order), ALIGNED):
        part = order[at:at + ALIGNED]
        # An edit changes at most Q q-grams, so windows that share fewer can't be closer than this.
        if best and (best[0] == 0 or most - shared[part[0]] > best[0] * Q):
            break
        windows = item[starts[part, None] + np.arange(size)]
        edits, end = align(text, windows, low - budget - 1, high + budget + 1, starts[part])
        near = edits <= budget
        found = min(zip(edits[near].tolist(), (end[near] - size).tolist()), default=None)
        best = min(filter(None, (best, found)), default=None)
    return best


def shorten(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text without the inner part of long stretches that repeat every PERIOD
    bytes, and the place in the whole text of each byte that is left.

    Every passage of up to REACH bytes is still there.
    """
    other = np.flatnonzero(text[PERIOD:] != text[:-PERIOD])
    begin, end = np.append(0, other + 1), np.append(other, max(0, len(text) - PERIOD)) + PERIOD
    surplus = (end - begin - 2 * REACH) // PERIOD - 1
    left = np.ones(len(text), bool)
    for b, n in zip(begin[surplus > 0] + REACH + PERIOD, surplus[surplus > 0]):
        left[b:b + n * PERIOD] = False
    place = np.flatnonzero(left)
    return text[place], place


def _in_parts(block: Block, raw: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """As find_in_slice, from halves of the texts or of a single text."""
    if len(offsets) > 2:
        middle = min(max(1, int(np.searchsorted(offsets, offsets[-1] // 2))), len(offsets) - 2)
        cut = offsets[middle]
        return find_in_slice(block, raw[:cut], offsets[:middle + 1]) + [
            (row + middle, *rest) for row, *rest in find_in_slice(block, raw[cut:], offsets[middle:] - cut)]
    text, place = shorten(raw)
    cut = len(text) // 2
    parts = [(0, text)] if len(text) < len(raw) else [(0, text[:cut + REACH]), (cut, text[cut:])]
    best: dict[int, tuple[int, int]] = {}
    for begin, part in parts:
        for _, item_id, start, edits in find_in_slice(block, part, np.array([0, len(part)])):
            match = edits, int(place[begin + start])
            best[item_id] = min(best.get(item_id, match), match)
    return [(0, item_id, start, edits) for item_id, (edits, start) in best.items()]


def find_in_slice(block: Block, raw: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(row, item id, start, edits) of the best match of each item in each text."""
    raw = tb.LOWER[raw]
    grams = grams_of(raw)
    at = np.flatnonzero(block.present[_short(grams)])
    row = np.searchsorted(offsets, at, "right") - 1
    whole = at + Q <= offsets[row + 1]
    at, row = at[whole], row[whole]
    first, last = (np.searchsorted(block.grams, grams[at], side) for side in ("left", "right"))
    times = last - first
    if times.sum() > PAIRS and (len(offsets) > 2 or len(raw) > 4 * REACH):
        return _in_parts(block, raw, offsets)
    source = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at, row, item, place = np.repeat(at, times), np.repeat(row, times), block.item[source], block.place[source]
    if not len(at):
        return []
    size = np.array([len(t) for t in block.items], np.int64)
    # The shared q-grams of a match spread over no more diagonals than a band has, so two neighbouring bands hold them all.
    width, longest = edit_budget(WINDOW_BYTES) + 1, int(size.max())
    bands = (len(raw) + longest) // width + 2
    key = (row * len(size) + item) * bands + (at - offsets[row] - place + longest) // width
    order = np.argsort(key, kind="stable")
    key = key[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    end = np.append(begin[1:], len(key))
    next_too = np.append(key[begin[1:]] == key[begin[:-1]] + 1, False)
    end = np.where(next_too, np.append(end[1:], len(key)), end)
    window = np.minimum(size, WINDOW_BYTES)
    least = (window - Q + 1 - (window * EDIT_SHARE).astype(np.int64) * Q)[item[order[begin]]]
    kept = np.flatnonzero(end - begin >= least)
    # A q-gram that repeats counts once, by its places in the text as in the item.
    kept = kept[[min(len(np.unique(at[order[begin[k]:end[k]]])), len(np.unique(place[order[begin[k]:end[k]]]))) >= least[k]
                 for k in kept] if len(kept) else []]
    band, number = key[begin[kept]], np.arange(len(kept))
    fresh = np.append(True, np.diff(band) != 1)[:len(kept)]
    fresh |= (number - np.maximum.accumulate(np.where(fresh, number, 0))) % JOINED_BANDS == 0
    heads = np.flatnonzero(fresh)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for head, tail in zip(heads, np.append(heads[1:], len(kept)) - 1):
        b, e = begin[kept[head]], end[kept[tail]]
        r, i = int(row[order[b]]), int(item[order[b]])
        low, high = (int(band[k] % bands) * width - longest for k in (head, tail))
        best = best_window(raw[offsets[r]:offsets[r + 1]], block.items[i], place[order[b:e]], low, high + 2 * width - 1)
        if best:
            pair = (r, int(block.item_ids[i]))
            found[pair] = min(found.get(pair, best), best)
    return [(r, item_id, max(0, start), edits) for (r, item_id), (edits, start) in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage:
    where the passage starts (in bytes) and its distance from the item."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def search(items: list[tuple[int, bytes]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(index_items(items))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, raw, offsets in tb.slices(batch.column(1)):
                    found = find_in_slice(shared.value, raw, offsets)
                    row, item, start, edits = zip(*found) if found else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row, pa.int64()) if not row else pa.array(np.array(row) + first)),
                         pa.array(item, pa.int64()), pa.array(start, pa.int64()), pa.array(edits, pa.int32())],
                        names=["doc_id", "item_id", "start", "edits"])

        return rows.mapInArrow(run, LEAK_SCHEMA)

    found, block, held = [], [], 0
    usable = benchmark.where(F.octet_length(item_text_col) >= MIN_BYTES).select(F.col(item_col).cast("long"), F.col(item_text_col).cast("binary"))
    for item_id, text in usable.toLocalIterator():
        block.append((-1 if item_id is None else item_id, bytes(text)))
        held += len(text)
        if held >= BLOCK_BYTES:
            found.append(search(block))
            block, held = [], 0
    if block or not found:
        found.append(search(block))
    return reduce(DataFrame.union, found)


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["leaking_id"], "left_anti")

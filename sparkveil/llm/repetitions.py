"""Stretches of text that repeat the same words over and over, and texts without them.

A run is a stretch of consecutive words that repeats with a smallest period q, at
least four times and over six words, and that can't be extended on either side.

Runs are found from suffix trees of the words and of their reversal.  The lowest
common ancestor of two leaves, read in constant time from a tour of the tree,
tells how far two places agree.  Every run has a Lyndon root: from some place on,
it is the longest Lyndon word, which ends where the next smaller (or, in the
opposite order of words, the next greater) suffix starts.  So these pairs of
places, extended in both directions, give all runs.

Building trees is slow, and few texts repeat themselves.  In a run of period q,
every three words recur within q words, for all but its last q + 1 places.  Only
stretches for which this holds are built into trees; no run lies outside them.

Missing cases: a NULL or empty text has no words and no runs; ids may be NULL or
repeated; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import text_bytes as tb

#: Fewest words of a run, and fewest times its period fits.
LEAST_WORDS, LEAST_TIMES = 6, 4
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Tree(NamedTuple):
    """A suffix tree as its tour needs it."""

    #: Suffixes in the order in which the tour meets their leaves, and the reverse of that.
    order: np.ndarray
    rank: np.ndarray
    #: lowest[k][i]: least depth of the nodes that the tour passes from leaf i to leaf i + 2**k.
    lowest: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that suffixes ``a`` and ``b`` share at their start: the depth of the lowest common ancestor."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return out


def suffix_tree(words: np.ndarray) -> Tree:
    """Ukkonen's tree of a sequence of word numbers, toured with smaller words first."""
    n = len(words) + 1
    text = [*(words + 1).tolist(), 0]
    many = max(text) + 1
    # Edges lead from a node and a first word to a node, whose own edge covers text[start:end].
    child: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, word in enumerate(text):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            key = node * many + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if last:
                    link[last] = node
                last = 0
            else:
                size = min(end[below], i + 1) - start[below]
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if text[start[below] + length] == word:
                    length += 1
                    if last:
                        link[last] = node
                    break
                split = len(start)
                start += [start[below], i]
                end += [start[below] + length, n]
                link += [0, 0]
                child[key] = split
                child[split * many + word] = split + 1
                start[below] += length
                child[split * many + text[start[below]]] = below
                if last:
                    link[last] = split
                last = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return _tour(child, np.array(end) - np.array(start), many, n)


def _tour(child: dict[int, int], size: np.ndarray, many: int, n: int) -> Tree:
    keys, nodes = np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
    child.clear()
    by_key = np.argsort(keys)
    first = np.searchsorted(keys[by_key] // many, np.arange(len(size) + 1)).tolist()
    nodes = nodes[by_key].tolist()
    sizes = size.tolist()
    order, between, lowest = [], [], 0
    path = [(first[0], first[1], 0)]
    while path:
        at, stop, depth = path.pop()
        lowest = min(lowest, depth)
        if at == stop:
            continue
        path.append((at + 1, stop, depth))
        below = nodes[at]
        if first[below] == first[below + 1]:
            order.append(n - depth - sizes[below])
            between.append(lowest)
            lowest = n
        else:
            path.append((first[below], first[below + 1], depth + sizes[below]))
    found = np.array(order)
    rank = np.empty(n, np.int64)
    rank[found] = np.arange(n)
    levels = [np.array(between[1:], np.int32)]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return Tree(found, rank, levels)


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place, the next one with a smaller rank, or the end."""
    n = len(rank)
    found = [n] * n
    for i in range(n - 2, -1, -1):
        j = i + 1
        while j < n and rank[j] > rank[i]:
            j = found[j]
        found[i] = j
    return found


def runs_of(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence of word numbers."""
    n = len(words)
    tree = suffix_tree(words)
    rank = tree.rank[:n]
    place = np.arange(n)
    root_end = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    pairs = np.unique(np.stack([np.concatenate([place, place]), root_end], 1)[root_end < n], axis=0)
    if not len(pairs):
        return np.zeros((0, 3), np.int64)
    a, b = pairs.T
    right = tree.common(a, b)
    del tree
    # Before places a and b, the words agree as far as the reversed text does from there.
    left = suffix_tree(words[::-1]).common(n - a, n - b)
    period = b - a
    found = np.stack([a - left, period + left + right, period], 1)
    return np.unique(found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)], axis=0)


def _stretches(words: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words of one row each that hold all runs, with a word on either side."""
    n = len(words)
    three = tb.windows(words, 3)
    whole = row[:len(three)] == row[n - len(three):]
    # How far on the same three words of the row come again.
    key = np.where(whole, three ^ tb.mix(row[:len(three)].astype(np.uint64) + np.uint64(1)), tb.mix(np.arange(len(three), dtype=np.uint64)))
    order = np.argsort(key, kind="stable")
    again = np.full(len(three), n, np.int64)
    same = key[order][1:] == key[order][:-1]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    again[~whole] = n
    cover = np.zeros(n + 1, np.int64)
    shortest = 1
    while shortest * LEAST_TIMES <= n:
        longest = 2 * shortest - 1
        near = np.concatenate([[False], again <= longest, [False]])
        first = np.flatnonzero(near[1:] & ~near[:-1])
        end = np.flatnonzero(near[:-1] & ~near[1:])
        enough = end - first >= max(LEAST_WORDS, LEAST_TIMES * shortest) - shortest - 2
        np.add.at(cover, first[enough], 1)
        np.add.at(cover, np.minimum(end[enough] + longest + 2, n), -1)
        shortest *= 2
    held = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
    for first, end in zip(np.flatnonzero(held[1:] & ~held[:-1]), np.flatnonzero(held[:-1] & ~held[1:])):
        # A stretch may reach into the next rows.
        last_row = row[end - 1]
        for r in range(row[first], last_row + 1):
            low, high = np.searchsorted(row, [r, r + 1])
            yield max(low, first - 1), min(high, end + 1)


def find_in_slice(raw: np.ndarray, offsets: np.ndarray) -> tuple[tb.Words, np.ndarray]:
    """The words of a slice of texts, and rows (start, length, period) of their runs, with starts counted over the slice."""
    found = tb.words(raw, offsets)
    hashes = tb.span_hashes(tb.prefix_sums(raw), found.start, found.end)
    runs = [np.zeros((0, 3), np.int64)]
    for low, high in _stretches(hashes, tb.row_of(found.first)) if len(hashes) >= LEAST_WORDS else ():
        if high - low >= LEAST_WORDS:
            runs.append(runs_of(np.unique(hashes[low:high], return_inverse=True)[1]) + [low, 0, 0])
    return found, np.concatenate(runs)


def _collapse(raw: np.ndarray, found: tb.Words, runs: np.ndarray) -> pa.Array:
    """The texts' words joined by single spaces, less those that stand in a run after its first period."""
    dropped = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    first = np.searchsorted(kept, found.first)
    size = found.end[kept] - found.start[kept] + 1
    # Each word takes the byte behind it along as its space, but for a row's last word.
    size[first[1:][first[1:] > first[:-1]] - 1] -= 1
    begin = np.cumsum(size) - size
    source = np.arange(size.sum()) + np.repeat(found.start[kept] - begin, size)
    text = np.append(raw, np.uint8(0))[source]
    text[tb.SPACE[text]] = 32
    ends = np.append(begin, size.sum())[first]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)]).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, its number of words, its ``runs`` by start and period, and
    ``collapsed``, its words joined by single spaces with each run cut down to its first period.

    Starts, lengths and periods count words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, offsets in tb.slices(batch.column(1)):
                found, runs = find_in_slice(raw, offsets)
                runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
                row = np.searchsorted(found.first, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - found.first[row], runs[:, 1], runs[:, 2]]
                borders = np.searchsorted(row, np.arange(len(found.first))).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(borders), pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in fields], fields=list(RUN_TYPE.value_type)), type=RUN_TYPE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(found.first), pa.int64()), listed, _collapse(raw, found, runs)],
                    names=["id", "n_words", "runs", "collapsed"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(plain.dtypes)["id"]
    found = plain.mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)

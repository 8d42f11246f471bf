"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are alike in the measure in which they share subsequences of three
bytes, where gaps count less the longer they are.  An insult with letters put
in, left out or changed therefore stays close to its plain form.  A sentence is
the sum of its words; its kernel is approximated from a few landmark words
(Nyström), so a trained machine comes down to one weight per landmark and one
number per different word.  A text is as toxic as its worst sentence.

Missing cases: a text without words scores the lowest value a text can get;
without labels of both kinds every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import text_bytes as tb
from sparkveil.session import cut_lineage

SUBSEQUENCE, DECAY, SHARPNESS = 3, 0.8, 3
#: Longer words are cut into overlapping pieces of this many bytes.
PIECE_BYTES = 16
LANDMARKS = 64
#: Labelled texts of each kind that a machine is trained on, chosen by hash.
TRAINING_TEXTS = 2000
TRAINING_ROUNDS = 3
#: Added to the landmarks' own kernel, and the penalty on weights; both spread weight over similar landmarks.
SMOOTHING, PENALTY = 1.0, 10.0
REMEMBERED_WORDS = 1_000_000
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
#: Bytes that count within words: small letters and those of other alphabets.  The rest are gaps.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:97] = _LETTERS[123:128] = 0
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\"'()")] = True


class Machine(NamedTuple):
    landmarks: np.ndarray
    #: Weight of the kernel with each landmark, and the sentence threshold.
    weights: np.ndarray
    bias: float
    #: Slope and offset that turn a margin into a probability.
    slope: float
    offset: float


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weighted count of common subsequences along the last axis; paddings must differ."""
    shape = np.broadcast_shapes(a.shape[:-1], b.shape[:-1])
    zero = np.zeros(shape, np.float32)
    # partial[n][j]: subsequences of n bytes in a's prefix and the first j bytes of b, weighted to their ends.
    partial = [[np.ones(shape, np.float32)] * (b.shape[-1] + 1)] + [[zero] * (b.shape[-1] + 1) for _ in range(SUBSEQUENCE - 1)]
    total = zero.copy()
    for i in range(a.shape[-1]):
        hits = [(a[..., i] == b[..., j]) * np.float32(DECAY**2) for j in range(b.shape[-1])]
        for j, hit in enumerate(hits):
            total += hit * partial[-1][j]
        for n in range(SUBSEQUENCE - 1, 0, -1):
            ending = zero
            for j, hit in enumerate(hits):
                ending = np.float32(DECAY) * ending + hit * partial[n - 1][j]
                partial[n][j + 1] = np.float32(DECAY) * partial[n][j + 1] + ending
    return total


def _subsequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all subsequences of words of one width, and the weight of each."""
    at = np.array(list(combinations(range(words.shape[1]), SUBSEQUENCE)))
    return words[:, at], np.float32(DECAY) ** (at[:, -1] - at[:, 0] + 1)


def likeness(pieces: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of words (rows of bytes, padded with 0) with landmarks, 1 for equal ones.

    Only subsequences that some landmark has are summed; they are few.
    """
    out = np.zeros((len(pieces), len(landmarks)), np.float32)
    known = np.unique(landmarks[landmarks > 0])
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    scale = (len(known) + 1) ** np.arange(SUBSEQUENCE)
    found, weight = _subsequences(landmarks)
    found = symbol[found]
    owner, which = np.nonzero((found > 0).all(-1))
    codes, row = np.unique(found[owner, which] @ scale, return_inverse=True)
    slot = np.full((len(known) + 1) ** SUBSEQUENCE, -1, np.int32)
    slot[codes] = np.arange(len(codes))
    table = np.zeros((len(codes), len(landmarks)), np.float32)
    np.add.at(table, (row, owner), weight[which])
    norm = np.sqrt(subsequence_kernel(landmarks, np.where(landmarks == 0, 1, landmarks)))

    length = ((pieces > 0) * np.arange(1, pieces.shape[1] + 1)).max(1, initial=0)
    for size in range(SUBSEQUENCE, pieces.shape[1] + 1):
        same = np.flatnonzero(length == size)
        for start in range(0, len(same), 4096):
            at = same[start:start + 4096]
            own = pieces[at, :size]
            parts, weight = _subsequences(symbol[own])
            # A byte that no landmark has makes the code meaningless, so it is masked.
            hits = np.where((parts > 0).all(-1), slot[parts @ scale], -1)
            word, which = np.nonzero(hits >= 0)
            if len(word):
                begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                sums = np.add.reduceat(table[hits[word, which]] * weight[which, None], begins)
                self_norm = np.sqrt(subsequence_kernel(own, np.where(own == 0, 1, own)))[word[begins]]
                out[at[word[begins]]] = sums / np.maximum(self_norm[:, None] * norm, 1e-9)
    return out**SHARPNESS


def find_pieces(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, hash, sentence and text of each word or piece; ``raw`` is in lower case."""
    found = tb.words(raw, offsets)
    row = tb.row_of(found.first)
    start, end = found.start, found.end.copy()
    ends_sentence = _STOPS[raw[end - 1]] if len(end) else np.zeros(0, bool)
    begins = np.ones(len(start), bool)
    if len(start) > 1:
        lines = np.cumsum(raw == 10)
        begins[1:] = ends_sentence[:-1] | (row[1:] != row[:-1]) | (lines[start[1:]] != lines[start[:-1]])
    sentence = np.cumsum(begins) - 1
    for _ in range(3):
        end -= (end - start > 1) & _MARKS[raw[end - 1]]
    step = PIECE_BYTES // 2
    pieces = np.maximum(1, -(-(end - start - step) // step))
    word = np.repeat(np.arange(len(start)), pieces)
    start = start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * step
    end = np.minimum(end[word], start + PIECE_BYTES)
    return start, end, tb.span_hashes(tb.prefix_sums(raw), start, end), sentence[word], row[word]


def piece_bytes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    at = start[:, None] + np.arange(PIECE_BYTES)
    return np.where(at < end[:, None], _LETTERS[raw[np.minimum(at, len(raw) - 1)]], 0) if len(start) else np.zeros((0, PIECE_BYTES), np.uint8)


def _worst_sentences(docs: DataFrame, landmarks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Label and summed likeness to the landmarks of each text's sentence that weighs most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, offsets in tb.slices(batch.column(1)):
                raw = tb.LOWER[raw]
                start, end, key, sentence, row = find_pieces(raw, offsets)
                _, at, which = np.unique(key, return_index=True, return_inverse=True)
                like = likeness(piece_bytes(raw, start[at], end[at]), landmarks)
                out = np.zeros((last - first, len(landmarks)), np.float32)
                if len(start):
                    begins = np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))
                    sums = np.add.reduceat(like[which], begins)
                    order = np.argsort(sums @ weights, kind="stable")
                    out[row[begins][order]] = sums[order]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array([x.tobytes() for x in out], pa.binary())], names=["label", "features"])

    rows = docs.select("label", "text").mapInArrow(run, "label int, features binary").collect()
    return np.array([[r[0], *np.frombuffer(r[1], np.float32)] for r in rows], np.float64)


def _descend(gradient_and_curvature, size: int) -> np.ndarray:
    """Minimise a convex function of few variables by damped Newton steps."""
    w = np.zeros(size)
    for _ in range(60):
        gradient, curvature = gradient_and_curvature(w)
        step = np.linalg.solve(curvature + 1e-6 * np.eye(size), gradient)
        w -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def choose_labelled(labels: DataFrame, texts: int = TRAINING_TEXTS, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """At most ``texts`` rows of each label, chosen by a hash of their id."""
    rows = labels.select(id_col, F.col(label_col).cast("int").alias(label_col))
    return reduce(DataFrame.union, (rows.where(F.col(label_col) == k).orderBy(F.xxhash64(id_col), id_col).limit(texts) for k in (0, 1)))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Machine | None:
    """Fit on all rows of ``labelled``, which :func:`choose_labelled` bounds."""
    chosen = cut_lineage(labelled.where(F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")).where("label in (0, 1)").repartition(24), "labelled")
    counts = dict(chosen.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    # Landmarks: the words whose share of texts differs most between the labels, in standard deviations.
    each = chosen.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?\"'()]+"))).alias("word"))
    share = [F.sum((F.col("label") == k).cast("int")) / counts[k] for k in (0, 1)]
    both = F.count("*") / (counts[0] + counts[1])
    apart = (share[1] - share[0]) / F.sqrt(both * (1 - both) + 0.001)
    words = each.where(F.length("word") >= SUBSEQUENCE).groupBy("word").agg(apart.alias("apart")) \
        .orderBy(F.desc("apart"), "word").limit(LANDMARKS).collect()
    raw = [_LETTERS[list(w["word"].encode()[:PIECE_BYTES])].tobytes() for w in words]
    if not raw:
        return None
    landmarks = np.array([list(w.ljust(max(map(len, raw)), b"\0")) for w in raw], np.uint8)

    values, vectors = np.linalg.eigh(likeness(np.pad(landmarks, ((0, 0), (0, PIECE_BYTES - landmarks.shape[1]))), landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 0) + SMOOTHING) @ vectors.T
    ridge = np.diag([PENALTY] * len(landmarks) + [1e-3])
    weights = np.array([w["apart"] for w in words]) ** 2
    # Labels are given to texts: each round takes the sentence that the last machine finds worst.
    for _ in range(TRAINING_ROUNDS):
        data = _worst_sentences(chosen, landmarks, weights)
        y, x = data[:, 0] * 2 - 1, np.column_stack([data[:, 1:] @ whiten, np.ones(len(data))])

        def hinge(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            inside = y * (x @ w) < 1
            return ridge @ w + 2 * x[inside].T @ (x[inside] @ w - y[inside]), ridge + 2 * x[inside].T @ x[inside]

        w = _descend(hinge, x.shape[1])
        weights = whiten @ w[:-1]
    margin = np.column_stack([x @ w, np.ones(len(y))])

    def logistic(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin @ v, -30, 30)))
        return margin.T @ (p - (y > 0)) + 0.1 * v, (margin * (p * (1 - p))[:, None]).T @ margin + 0.1 * np.eye(2)

    slope, offset = _descend(logistic, 2)
    return Machine(landmarks, weights, float(w[-1]), float(slope), float(offset))


_known: dict[bytes, dict[int, float]] = {}


def score_documents(docs: DataFrame, machine: Machine | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a text is toxic, from 0 to 1, and its margin, for each whole text."""
    if machine is None:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known.setdefault(machine.weights.tobytes(), {})
        for batch in batches:
            for first, last, raw, offsets in tb.slices(batch.column(1)):
                raw = tb.LOWER[raw]
                start, end, key, sentence, row = find_pieces(raw, offsets)
                keys, at, which = np.unique(key, return_index=True, return_inverse=True)
                listed = keys.tolist()
                value = np.array([known.get(k, np.nan) for k in listed], float)
                new = np.flatnonzero(np.isnan(value))
                value[new] = likeness(piece_bytes(raw, start[at[new]], end[at[new]]), machine.landmarks) @ machine.weights
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update((listed[i], value[i]) for i in new.tolist())
                margin = np.full(last - first, machine.bias)
                if len(start):
                    begins = np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))
                    np.maximum.at(margin, row[begins], np.add.reduceat(value[which], begins) + machine.bias)
                score = 1 / (1 + np.exp(-np.clip(machine.slope * margin + machine.offset, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(score), pa.array(margin)],
                                                 names=["id", "score", "margin"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double, margin double").withColumnRenamed("id", id_col)

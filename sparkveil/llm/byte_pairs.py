"""Byte-level byte-pair encoding of whole texts, and decoding.

A pattern splits a text into pieces.  Each different piece is encoded once per
worker: starting from its single bytes, neighbours are joined in the order of
the rank that the joined bytes have in the vocabulary, until no neighbours form
a ranked token.  Decoding puts the tokens' bytes together again.

Missing cases: a NULL or empty text has no ids and decodes to no bytes; a
decoded id outside the vocabulary is an error.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from sparkveil.llm import text_bytes as tb

#: How texts are split before encoding with these vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED_PIECES = 700_000

_remembered: dict[int, dict[str, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary from lines of a token in Base64 and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the lowest-ranked pair is joined first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    waiting = [(ranks[piece[i:i + 2]], i, 2) for i in range(len(parts) - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, left, size = heapq.heappop(waiting)
        right = after[left]
        # An entry is out of date if either part has been joined since.
        if parts[left] is None or right == len(parts) or len(parts[left]) + len(parts[right]) != size:
            continue
        parts[left] += parts[right]
        parts[right] = None
        following = after[left] = after[right]
        if following < len(parts):
            before[following] = left
            joined = parts[left] + parts[following]
            if joined in ranks:
                heapq.heappush(waiting, (ranks[joined], left, len(joined)))
        if before[left] >= 0:
            joined = parts[before[left]] + parts[left]
            if joined in ranks:
                heapq.heappush(waiting, (ranks[joined], before[left], len(joined)))
    return [ranks[p] for p in parts if p is not None]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = PATTERN) -> DataFrame:
    """The id and the token ids (``ids``) of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = shared.value, regex.compile(pattern)
        known = _remembered.setdefault(hash((pattern, len(vocabulary), *list(vocabulary)[-50:])), {})
        for batch in batches:
            for first, last, _, _ in tb.slices(batch.column(1)):
                found = [split.findall(text or "") for text in batch.column(1)[first:last].to_pylist()]
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                for piece in set().union(*found).difference(known):
                    known[piece] = array("i", merge_piece(piece.encode(), vocabulary)).tobytes()
                ids = [b"".join(map(known.__getitem__, pieces)) for pieces in found]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Replace the ids of each row by the bytes they stand for (``decoded``)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}
        for batch in batches:
            column = batch.column(len(others))
            for start in range(0, batch.num_rows, 500):
                texts = [b"".join(map(token.__getitem__, ids or ())) for ids in map(_plain, column[start:start + 500])]
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[start:start + 500] for k in range(len(others))), pa.array(texts, pa.binary())],
                                                 names=[*others, "decoded"])

    types = dict(encoded.dtypes)
    return encoded.select(*others, ids_col).mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in others), "decoded binary"]))


def _plain(ids: pa.ListScalar) -> list[int] | None:
    return ids.values.to_numpy().tolist() if ids.is_valid else None

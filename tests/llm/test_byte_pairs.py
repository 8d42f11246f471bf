"""Ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random
import time

import pytest
import tiktoken

from sparkveil.llm import byte_pairs as bp
from sparkveil.llm.token_files import default_tokenizer
from tests.llm.texts import SCHEMA, documents


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_round_trip(spark, name):
    ranks = bp.read_ranks(default_tokenizer(name))
    library = tiktoken.Encoding("own", pat_str=bp.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = ["<|endoftext|> it's we'LL  \n\n  x ", "   \x85a\x1c b", "12,345٣½ x²", "a" * 5000, "ab" * 999,
           "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x3000), 0x1F600])) for _ in range(3000))]
    rows = documents() + [(700 + i, t, None, None, 0) for i, t in enumerate(odd)]
    encoded = bp.encode_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in bp.decode_documents(encoded, ranks).collect()}
    assert decoded == {r[0]: (r[1] or "").encode() for r in rows}


def test_long_pieces_take_little_time():
    ranks = bp.read_ranks(default_tokenizer("byte_bpe_50k.tiktoken"))
    start = time.process_time()
    piece = bytes(random.Random(1).choices(b"etaoinshr", k=200_000))
    assert len(bp.merge_piece(piece, ranks)) > 1000 and time.process_time() - start < 20

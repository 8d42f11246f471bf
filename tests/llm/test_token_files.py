"""Token files: exact round trips against the tokenizer's own ids."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkveil.llm import token_files as tf
from tests.llm.texts import SCHEMA, documents


def test_grammar_restores_ids():
    rng = np.random.RandomState(1)
    for ids in ([], [2], [5] * 999 + [2], [5, 6] * 300 + [2], rng.zipf(1.3, 30_000) % 900 + 3, [7, 7, 7, 2] * 50):
        ids = np.array(ids, np.uint32)
        rules, symbols = tf.compress(ids, 2, 1000)
        assert (tf.expand(symbols, rules, 1000) == ids).all() and len(symbols) <= len(ids)
        lengths = tf.rule_lengths(rules, 1000)
        assert [len(tf.expand(np.array([1000 + k]), rules, 1000)) for k in range(len(rules))] == lengths.tolist()
    assert len(tf.compress(np.array([5, 6] * 300, np.uint32), 2, 1000)[1]) < 60


def test_words_of_a_part_of_an_array():
    file = tf.default_tokenizer("word_bpe_49k.json")
    texts = pa.array(["Ünder É. first", "Second, tëxt. A'S b.,c", None, "三. 1,000.5 X"] * 3)
    with open(file, encoding="utf-8") as f:
        ids, sizes = tf.WordEncoder(f.read()).encode(texts[1:8])
    tokenizer = Tokenizer.from_file(file)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:8].to_pylist()]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))


def test_words_of_letters_are_encoded_together(monkeypatch):
    file = tf.default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = tf.WordEncoder(f.read())
    encoder.known = {}
    asked = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    monkeypatch.setattr(tf, "JOINED_WORDS", 50)
    # Lower-casing the dotted capital I gives two parts, so its group is encoded word by word.
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"] + ["\u0130zmir", "x1", "don't", "\u3000", "stra\u00dfe", "\u4e09\u56db"]
    ids, sizes = encoder.encode(pa.array(words))
    expected = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert len(asked) == 3 + 1 + 3 + 3


def test_words_before_punctuation_are_encoded_once():
    file = tf.default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = tf.WordEncoder(f.read())
    texts = ["river river!! river&&& river) [river] river's river_ River...", "\u00e9t\u00e9~ e\u0301t\u00e9- o'clock x='s don't! a\u0338=\u0338 {b}"]
    ids, sizes = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert {w for w in encoder.known if "river" in w} == {"river", "[river", "river's"}


def test_tasks_of_a_worker_share_the_encoder():
    definitions = []
    for _ in range(2):
        with open(tf.default_tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
            definitions.append(f.read())
    assert tf._worker_encoder(definitions[0]) is tf._worker_encoder(definitions[1])


def test_file_round_trip(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_IDS", 900)
    rows = documents() + [(800, "It's <|endoftext|> we'll é  x y, İ ΑΣ ok", None, None, 0)]
    file = tf.default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    tf.write_token_file(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{tmp_out}/t", file)
    blocks = spark.read.parquet(f"{tmp_out}/t")
    found = {r["doc_id"]: r for r in tf.read_token_file(blocks).collect()}
    digests = {r["doc_id"]: r for r in tf.id_digests(tf.read_token_file(blocks)).collect()}
    assert {r["doc_id"]: r for r in tf.read_digests(blocks).collect()} == digests
    start = 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[doc_id]["start"], found[doc_id]["ids"]) == (start, ids)
        assert digests[doc_id]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert digests[doc_id]["n_tokens"] == len(ids)
        start += len(ids)
    for doc_id in (1, 70, 800):
        assert tf.read_document(blocks, doc_id) == found[doc_id]["ids"]
    with pytest.raises(KeyError):
        tf.read_document(blocks, -5)


def test_empty_table(spark, tmp_out):
    tf.write_token_file(spark.createDataFrame([], SCHEMA), f"{tmp_out}/t", tf.default_tokenizer("word_bpe_49k.json"))
    assert tf.read_token_file(spark.read.schema(tf.FILE_SCHEMA).parquet(f"{tmp_out}/t")).collect() == []


def test_no_frequent_pair_is_left():
    ids = np.tile(np.arange(1000, 1000 + 2048), 16)
    rules, symbols = tf.compress(ids, 2, 5000)
    _, often = np.unique(np.column_stack([symbols[:-1], symbols[1:]]), axis=0, return_counts=True)
    assert often.max(initial=0) < tf.MIN_COUNT
    assert (tf.expand(symbols, rules, 5000) == ids).all()

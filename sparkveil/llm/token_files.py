"""Token files: a corpus as token ids in key order, compressed by pair grammars.

Rows of a token file are blocks of consecutive documents.  Within a block,
frequent pairs of neighbouring ids are replaced by new symbols again and again
(Re-Pair).  The block stores the rules, the number of ids each rule stands for
and, per document, where its symbols end, so one document can be decoded
without the rest.  End ids are never part of a pair, so no symbol reaches over two documents.

Missing cases: a NULL or empty text becomes the end id alone; documents with
equal keys each keep a place of their own; an empty table gives an empty file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from sparkveil.llm import text_bytes as tb

#: Ids in a block, apart from a longer document; bounds a task's memory.
BLOCK_IDS = 1 << 19
#: How often a pair must occur in a block to be replaced.
MIN_COUNT = 8
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Words of letters that the tokenizer gets as one text.
JOINED_WORDS = 200
#: Bytes of text encoded at once.
ENCODE_BYTES = 1 << 21
FILE_SCHEMA = ("part int, block int, doc_ids array<long>, n_ids array<int>, symbol_ends array<int>, "
               "first_symbol int, rules binary, rule_lengths binary, symbols binary, symbol_bytes int")

DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _joined(words: pa.Array) -> bytes:
    """Words without white space, parted by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")[0].as_buffer().to_pybytes()


class WordEncoder:
    """Encodes texts by encoding each different space-separated word once.

    This gives the tokenizer's own result if no token of it spans white space.
    A tokenizer that lower-cases is taken to part letters from punctuation too,
    so that fewer words differ.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs one worker per core already; the library's own threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.folds = '"Lowercase"' in definition
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Find and remember the ids of new words.

        Words of letters go to the tokenizer many at a time, as one call for each
        takes longer than its work.  Each has at least one token that ends a word,
        so if there are as many of these as words, they part the words' ids.
        """
        learnt = {}
        single = [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        groups = [letters[i:i + JOINED_WORDS] for i in range(0, len(letters), JOINED_WORDS)]
        if not self.ends_word.any():
            single, groups = words, []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group):
                raw, start = ids.tobytes(), 0
                for word, end in zip(group, (4 * ends).tolist()):
                    learnt[word] = raw[start:end]
                    start = end
            else:
                single += group
        for word, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            learnt[word] = array("I", found.ids).tobytes()
        self.known.update(learnt)
        return learnt

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.folds:
            # Lower-casing comes second, as pyarrow's ascii_lower misreads arrays cut from a longer one.
            # Apostrophes stay, as they can begin a token such as 's.
            texts = pc.ascii_lower(pc.replace_substring_regex(texts, r"(\pL)([!-&(-/:-@\[-`{-~])", r"\1 \2"))
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        # One long string, split again, is much faster than a Python string from each Arrow value.
        distinct = _joined(coded.dictionary).decode().split(" ") if len(coded.dictionary) else []
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        ids = list(map(self.known.get, distinct))
        missing = [i for i, found in enumerate(ids) if found is None]
        for start in range(0, len(missing), 20_000):
            part = missing[start:start + 20_000]
            learnt = self._learn([distinct[i] for i in part])
            for i in part:
                ids[i] = learnt[distinct[i]]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        place = coded.indices.to_numpy()
        each = size[place]
        ends = np.cumsum(each)
        out = flat[np.repeat((np.cumsum(size) - size)[place] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.asarray(split.offsets) - split.offsets[0].as_py()]
        return out, np.diff(bounds)


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of a worker share, with the words it remembers."""
    return WordEncoder(definition)


def compress(ids: np.ndarray, end_id: int, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols; rule k defines ``first_symbol + k``) and the shortened sequence."""
    x, rules = ids.astype(np.uint32), []
    room = 65536 - first_symbol if first_symbol < 65536 else 1 << 20
    fresh = 0
    while len(x) > 1 and len(rules) < room:
        # Once all frequent pairs have been replaced, only pairs with a newer symbol can be frequent.
        if fresh:
            new = x >= fresh
            place = np.flatnonzero(new[:-1] | new[1:])
            left, right = x[place], x[place + 1]
        else:
            left, right = x[:-1], x[1:]
        # As numpy's own index type, or each use below would convert them.
        bucket = ((left * np.uint32(0x9E3779B1) ^ right * np.uint32(0xC2B2AE3D)) >> np.uint32(14)).astype(np.intp)
        bucket[(left == end_id) | (right == end_id)] = 1 << 18
        counts = np.bincount(bucket, minlength=(1 << 18) + 1)
        counts[-1] = 0
        # Pairs at least a quarter as frequent as the most frequent are replaced together;
        # if the fullest buckets hold only rare pairs, all others are looked at too.
        for least in (max(MIN_COUNT, counts.max() // 4), MIN_COUNT):
            at = np.flatnonzero((counts >= least).take(bucket))
            pairs, which, often = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at], return_inverse=True, return_counts=True)
            chosen = np.flatnonzero(often >= MIN_COUNT)
            if len(chosen):
                break
        else:
            break
        if fresh:
            at = place[at]
        if least == MIN_COUNT:
            fresh = first_symbol + len(rules)
        chosen = np.sort(chosen[np.argsort(-often[chosen], kind="stable")][:room - len(rules)])
        number = np.full(len(pairs), -1)
        number[chosen] = np.arange(len(chosen))
        at, which = at[number[which] >= 0], number[which][number[which] >= 0]
        # Of pairs that overlap in a row, every other one is replaced.
        begins = np.ones(len(at), bool)
        begins[1:] = at[1:] != at[:-1] + 1
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run_start) % 2 == 0
        x[at[free]] = which[free] + (first_symbol + len(rules))
        keep = np.ones(len(x), bool)
        keep[at[free] + 1] = False
        x = x[keep]
        rules += [(int(p) >> 32, int(p) & 0xFFFFFFFF) for p in pairs[chosen]]
    return np.array(rules, np.uint32).reshape(-1, 2), x


def rule_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule stands for."""
    length: list[int] = []
    for pair in rules.tolist():
        length.append(sum(length[s - first_symbol] if s >= first_symbol else 1 for s in pair))
    return np.array(length, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Ids that a stretch of symbols stands for."""
    if len(symbols) <= len(rules):
        return _expand_in_turn(symbols, rules, first_symbol)
    # Each rule is expanded once and then copied to all its places.
    length = np.concatenate([np.ones(first_symbol, np.int64), rule_lengths(rules, first_symbol)])
    flat = np.concatenate([np.arange(first_symbol, dtype=np.uint32), _expand_in_turn(np.arange(first_symbol, len(length)), rules, first_symbol)])
    size = length[symbols]
    shift = (np.cumsum(length) - length)[symbols] - (np.cumsum(size) - size)
    return flat[np.repeat(shift, size) + np.arange(size.sum())]


def _expand_in_turn(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Replace symbols by their pairs until only ids are left."""
    x = symbols.astype(np.uint32)
    while (ruled := x >= first_symbol).any():
        place = np.cumsum(1 + ruled) - 1 - ruled
        out = np.empty(len(x) + int(ruled.sum()), np.uint32)
        out[place[~ruled]] = x[~ruled]
        pair = rules[x[ruled] - first_symbol]
        out[place[ruled]], out[place[ruled] + 1] = pair[:, 0], pair[:, 1]
        x = out
    return x


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id`` and write the ids in ascending key order."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    first_symbol = Tokenizer.from_str(definition).get_vocab_size()

    def block(part: int, number: int, keys: list, sizes: list, ids: list) -> pa.RecordBatch:
        ids = np.concatenate(ids)
        rules, symbols = compress(ids, end_id, first_symbol)
        lengths = rule_lengths(rules, first_symbol)
        covered = np.ones(len(symbols), np.int64)
        covered[symbols >= first_symbol] = lengths[symbols[symbols >= first_symbol] - first_symbol]
        sizes = np.concatenate(sizes)
        ends = np.searchsorted(np.cumsum(covered), np.cumsum(sizes)) + 1
        width = 2 if first_symbol + len(rules) <= 65536 else 4
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": number, "doc_ids": np.concatenate(keys), "n_ids": sizes, "symbol_ends": ends,
            "first_symbol": first_symbol, "rules": rules.tobytes(), "rule_lengths": lengths.tobytes(),
            "symbols": symbols.astype(f"<u{width}").tobytes(), "symbol_bytes": width}],
            schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                              ("n_ids", pa.list_(pa.int32())), ("symbol_ends", pa.list_(pa.int32())),
                              ("first_symbol", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
                              ("symbols", pa.binary()), ("symbol_bytes", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(definition)
        keys, sizes, ids, held, part, number = [], [], [], 0, 0, 0
        for batch in batches:
            for start, end, _, _ in tb.slices(batch.column(1), ENCODE_BYTES):
                found, size = encoder.encode(batch.column(1)[start:end])
                ids.append(np.insert(found, np.cumsum(size), end_id).astype(np.uint32))
                sizes.append(size + 1)
                keys.append(batch.column(0)[start:end].to_numpy())
                part = batch.column(2)[0].as_py()
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block(part, number, keys, sizes, ids)
                    keys, sizes, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield block(part, number, keys, sizes, ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id()) \
        .mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_file(blocks: DataFrame) -> DataFrame:
    """Decode a token file: key, place of the first id in the whole corpus, and ids."""
    return _decode(blocks, lambda batch: batch, "doc_id long, start long, ids array<int>")


def read_digests(blocks: DataFrame) -> DataFrame:
    """Decode a token file and digest each document's ids in the same step, as :func:`id_digests` does."""
    return _decode(blocks, _digest, DIGEST_SCHEMA)


def _decode(blocks: DataFrame, finish: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    size = F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = blocks.select("part", "block", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = parts.select(F.col("part").alias("in_part"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = Window.partitionBy("part").orderBy("block")
    starts = sizes.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(before, F.col("part") == F.col("in_part")) \
        .select(F.col("part").alias("in_part"), F.col("block").alias("in_block"), (F.col("before") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, n_ids = batch.column(0)[i].values, batch.column(1)[i].values.to_numpy()
                first_symbol, width, start = (batch.column(k)[i].as_py() for k in (2, 5, 6))
                rules = np.frombuffer(batch.column(3)[i].as_buffer(), np.uint32).reshape(-1, 2)
                ids = expand(np.frombuffer(batch.column(4)[i].as_buffer(), f"<u{width}"), rules, first_symbol).view(np.int32)
                ends = np.cumsum(n_ids, dtype=np.int64)
                for at in range(0, len(ends), 1000):
                    last = ends[at:at + 1000]
                    first = last - n_ids[at:at + 1000]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(first, last[-1]) - first[0], pa.int32()), pa.array(ids[first[0]:last[-1]]))
                    yield finish(pa.RecordBatch.from_arrays([doc_ids[at:at + 1000], pa.array(first + start), lists], names=["doc_id", "start", "ids"]))

    return blocks.join(starts, (F.col("part") == F.col("in_part")) & (F.col("block") == F.col("in_block"))) \
        .select("doc_ids", "n_ids", "first_symbol", "rules", "symbols", "symbol_bytes", "start") \
        .mapInArrow(run, schema)


def read_document(blocks: DataFrame, doc_id: int) -> list[int]:
    """Ids of one document, decoding only its own symbols."""
    place = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    found = blocks.where(F.array_contains("doc_ids", F.lit(doc_id))).withColumn("place", place).select(
        "first_symbol", "rules", "symbols", "symbol_bytes", F.col("symbol_ends")[F.col("place") - 1].alias("end"),
        F.when(F.col("place") > 1, F.col("symbol_ends")[F.greatest(F.col("place") - 2, F.lit(0))]).otherwise(0).alias("begin")).first()
    if found is None:
        raise KeyError(doc_id)
    symbols = np.frombuffer(found["symbols"], f"<u{found['symbol_bytes']}")[found["begin"]:found["end"]]
    return expand(symbols, np.frombuffer(found["rules"], np.uint32).reshape(-1, 2), found["first_symbol"]).tolist()


def _digest(batch: pa.RecordBatch) -> pa.RecordBatch:
    lists = batch.column(2)
    ids, ends = lists.values.to_numpy().astype("<u4", copy=False), np.asarray(lists.offsets)
    crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
    return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(crc, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])


def id_digests(decoded: DataFrame) -> DataFrame:
    """Number and CRC-32 (over little-endian 32-bit ids) of each document's ids."""
    return decoded.mapInArrow(lambda batches: map(_digest, batches), DIGEST_SCHEMA)


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Files written back byte for byte: CSV edits, restored tokens, and the sink that names files."""

from __future__ import annotations

import csv
import io
import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from sparkveil.sources import files as S
from sparkveil.sources.named_files import write_named_files

SCHEMA = "file_id long, path string, content binary"


def test_json_with_a_repeated_key_is_readable(spark):
    texts = ['{"a": 1, "a": 2}', '{"a": 1, "a": }', '{"a": 1} x', '[NaN]', '"x"', '{"b": {"a": "1.2.3.4", "a": 2}}']
    rows = spark.createDataFrame([(i, f"{i}.{e}", t.encode()) for i, t in enumerate(texts) for e in ("json", "jsonl")], SCHEMA)
    good = {r.path for r in S.route(rows).collect() if r.status == "SUCCESS"}
    assert good == {f"{i}.{e}" for i in (0, 4, 5) for e in ("json", "jsonl")}


VALUES = {"t1": 'O\'Neil, "Bo"\n<b> & [X_t2]', "t2": "plain", "T2": "other case"}
REF = "see [NAME_t1] and [SSN_t2], not [SSN_t9] or [A_B_T2]"


def restored(text):
    return text.replace("[NAME_t1]", "\0").replace("[SSN_t2]", "plain").replace("[A_B_T2]", "other case").replace("\0", VALUES["t1"])


def test_files_get_their_names_or_none_is_left(spark, tmp_out):
    rows = spark.createDataFrame([("a/n.txt", b"1"), ("b/n.txt", b"2"), ("/c.bin", None)], "name string, content binary").repartition(3)
    write_named_files(rows, tmp_out)

    def written():
        return {os.path.relpath(os.path.join(d, f), tmp_out): open(os.path.join(d, f), "rb").read() for d, _, fs in os.walk(tmp_out) for f in fs}

    expected = {"a/n.txt": b"1", "b/n.txt": b"2", "c.bin": b""}
    assert written() == expected and sorted(os.listdir(tmp_out)) == ["a", "b", "c.bin"]
    failing = rows.select(F.concat(F.lit("d/"), "name").alias("name"), F.when(F.col("name") == "b/n.txt", F.raise_error(F.lit("lost"))).otherwise(F.col("content")).cast("binary").alias("content"))
    for bad in (failing, rows.select(F.lit("same").alias("name"), "content"), rows.select(F.lit("../up").alias("name"), "content")):
        with pytest.raises(Exception):
            write_named_files(bad, tmp_out)
        assert written() == expected and sorted(os.listdir(tmp_out)) == ["a", "b", "c.bin"]

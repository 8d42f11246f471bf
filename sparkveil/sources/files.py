"""Uploaded file collections: formats, decoding and structure.

Files arrive as rows (path, content bytes), from an upload table or from
``spark.read.format('binaryFile')`` over a folder (:func:`read_folder`).  Every
step below is a column expression over the content, so a collection of any
size is processed in parallel, one file per row, with no per-file job.

Structure is recovered with Spark's own parsers where they fit a column:
``from_xml`` (with a corrupt-record column for well-formedness),
``try_parse_json`` for validity, ``from_json`` / ``to_json`` to decode and
re-encode JSON string literals, and ``from_csv`` per CSV record.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

SUPPORTED = ("txt", "csv", "json", "jsonl", "xml")


def read_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files of a folder as (path, content) rows."""
    r = spark.read.format("binaryFile")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.option("recursiveFileLookup", "true").load(path).select("path", "content")


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the path."""
    return F.when(F.instr(path, ".") > 0, F.lower(F.substring_index(path, ".", -1))).otherwise(F.lit(""))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def decoded(content: Column) -> Column:
    """Content as a string, or NULL when it is not valid UTF-8."""
    s = content.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def jsonl_lines(text: Column) -> Column:
    """Non-empty lines of a JSON-lines text."""
    return F.filter(F.split(text, r"\r?\n", -1), lambda l: F.trim(l) != "")


def json_parses(text: Column) -> Column:
    """Whether a text is one JSON value; as the only item of an array, text after it is an error too."""
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_parse_json(text).isNotNull() & items.isNotNull() & F.try_variant_get(items, "$[1]", "string").isNull()


def jsonl_parses(text: Column) -> Column:
    return F.forall(jsonl_lines(text), json_parses)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


@F.arrow_udf(BooleanType())
def _reads_as_json(texts: pa.Array) -> pa.Array:
    def reads(value: str | None) -> bool | None:
        try:
            return value if value is None else bool([json.loads(v, parse_constant=_no_constant) for v in json.loads(value)])
        except (ValueError, RecursionError):
            return False

    return pa.array(map(reads, texts.to_pylist()), pa.bool_())


def has_repeated_keys(fmt: Column, text: Column) -> Column:
    """Whether a JSON or JSON-lines text that :func:`json_parses` refuses is
    well formed all the same; objects with a repeated key are."""
    # A file that is not UTF-8 has no text to look at.
    values = F.when(fmt == "json", F.when(text.isNotNull() & ~json_parses(text), F.array(text))).when(fmt == "jsonl", F.when(~jsonl_parses(text), jsonl_lines(text)))
    return F.coalesce(_reads_as_json(F.to_json(values)), F.lit(False))


#: XML record shape of uploaded collections: ``<record id=...>`` rows.
XML_SCHEMA = ("record array<struct<_id string, name string, email string, note string>>, "
              "_corrupt_record string")


def xml_records(text: Column) -> Column:
    """Parsed document: struct of ``record`` array and ``_corrupt_record``."""
    return F.from_xml(text, XML_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record",
                                         "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"})


def xml_parses(text: Column) -> Column:
    return xml_records(text)["_corrupt_record"].isNull()


def parses(fmt: Column, text: Column) -> Column:
    """Whether a decoded text parses fully in its format (txt and csv always)."""
    return (F.when(fmt == "json", json_parses(text))
            .when(fmt == "jsonl", jsonl_parses(text))
            .when(fmt == "xml", xml_parses(text))
            .otherwise(F.lit(True)))


def route(df: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Add ``format``, ``text``, ``status`` and ``message``.

    Checks in order: unsupported format, empty file, not UTF-8 or not
    parseable (json, jsonl, xml).
    """
    fmt = extension(F.col(path_col))
    out = df.withColumns({"format": fmt, "text": decoded(F.col(content_col))})
    message = (F.when(~F.col("format").isin(*SUPPORTED), F.lit("unsupported format"))
               .when(F.length(F.col(content_col)) == 0, F.lit("empty file"))
               .when(F.col("text").isNull(), F.lit("unreadable"))
               .when(~(parses(F.col("format"), F.col("text")) | F.col("_repeated_keys")), F.lit("unreadable")))
    out = out.withColumn("_repeated_keys", has_repeated_keys(F.col("format"), F.col("text")))
    return out.withColumns({"message": message,
                            "status": F.when(message.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))}).drop("_repeated_keys")


# --- CSV ---------------------------------------------------------------------------

#: One CSV field.  A quote is special only as a field's first character; an unclosed one runs to the end.
#: Repetitions here and below are possessive, so a long value needs no deep stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|[^",\r\n][^,\r\n]*+)?+'
_CSV_LINE = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def csv_records(text: Column) -> Column:
    """The records of a CSV text, without line ends and blank lines."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_CSV_LINE}"), 0)


def csv_fields(record: Column) -> Column:
    """A CSV record as an array of fields, quotes removed and doubled quotes
    undone; empty fields are ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})"), 1)
    quoted = r'(?s)^"((?:[^"]++|"")*+)"?+(.*)$'
    return F.transform(raw, lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, quoted, 2))).otherwise(f))


def csv_header(text: Column) -> Column:
    """The first line of a CSV text with its line end, which stands outside quotes."""
    return F.regexp_extract(text, rf"^{_CSV_LINE}(?:\r\n|[\r\n])?", 0)


#: What stands between separators: a quoted part with its quotes, or characters up to the next separator.
CSV_PART = r'"(?:[^"]++|"")*+(?:"|\z)|[^",\r\n][^,\r\n]*+'


def csv_quote(field: Column) -> Column:
    """A field written back: quoted when it holds a comma, quote or line break."""
    return F.when(field.rlike('[",\r\n]'),
                  F.concat(F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"'))).otherwise(field)


# --- JSON ---------------------------------------------------------------------------

#: A JSON string literal.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def json_decode_string(lit: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), lit, F.lit("]")), "array<string>")[0]


def json_encode_string(s: Column) -> Column:
    j = F.to_json(F.array(s))
    return F.substr(j, F.lit(2), F.length(j) - 2)


def json_string_tokens(text: Column):
    """(gaps, string literals, is_value flags) of a JSON text.

    A literal is a key when the next non-space character after it is ``:``.
    """
    gaps = F.split(text, JSON_STRING, -1)
    lits = F.regexp_extract_all(text, F.lit(JSON_STRING), 0)
    is_value = F.transform(lits, lambda l, i: ~F.element_at(gaps, i + 2).rlike(r"^\s*:"))
    return gaps, lits, is_value


# --- XML ----------------------------------------------------------------------------

#: Element text between tags or in a CDATA section, and attribute values (double or single quoted).
XML_TEXT = r"(?<=<!\[CDATA\[)(?:[^\]]++|\](?!\]>))++|(?<=>)[^<]+(?=<)"
XML_ATTR = r"(?<==\")[^\"]*(?=\")|(?<==')[^']*(?=')"

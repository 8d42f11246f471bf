"""Replacing the finds of any detectors in text, each found span by itself.

Pattern and cue types are looked for at every place of a text, dictionary terms
through a join on words, and callers may add spans of their own.  All of them
meet in one table of spans.  Where spans overlap, the earliest start wins, then
the longest, then the type that is first in the alphabet; only then is the text
rewritten, once, by the offsets of the spans that are left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from sparkveil.functions import entities as E
from sparkveil.operators import dictionary as D

_ENTITY = pa.struct([("entity", pa.string()), ("value", pa.string()), ("start_index", pa.int32()), ("end_index", pa.int32()),
                     ("processed_start", pa.int32()), ("processed_end", pa.int32())])
_RESULT = pa.struct([("processed_text", pa.string()), ("entities", pa.list_(_ENTITY))])
_SPANS = "array<struct<entity:string,start_index:int,end_index:int>>"

#: A name is a given name, one space and a family name.
NAME_PARTS = ("NAME", "NAME_GIVEN", "NAME_FAMILY")


def _labelled(found: Column, entity: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        F.lit(entity).alias("entity"), s["start_index"].alias("start_index"),
        (s["start_index"] + F.length(s["value"])).cast("int").alias("end_index")))


def pattern_spans(text: Column, types: Sequence[str]) -> Column:
    """Spans of pattern and cue types in a text, overlapping ones included, as
    (entity, start_index, end_index) structs; none touches an ASCII letter or digit."""
    parts = []
    for name in types:
        if name in E.CUES:
            cue, value = E.CUES[name]
            found = E.every_start(text, f"(?<=(?i:{re.escape(cue)})){value}{E.ASCII_AFTER}")
            might = F.contains(F.lower(text), F.lit(cue))
        else:
            found = E.chosen(text, (name,), lambda pattern: E.every_start(text, pattern))
            might = E.might_match(text, (name,))
        if name == "bank_account":
            found = F.filter(found, lambda s: E.iban_is_valid(s["value"]))
        if name == "dob":
            found = F.filter(found, lambda s: F.try_to_date(s["value"], "yyyy-MM-dd").isNotNull())
        parts.append(F.when(might, _labelled(found, name.upper())).otherwise(
            F.array().cast(_SPANS)))
    return F.concat(*parts)


def _rewrite(text: str, spans: list[dict] | None) -> dict:
    """One text with its spans resolved and replaced, and what became of them."""
    whole, first, second = NAME_PARTS
    found = [(s["start_index"], s["end_index"], s["entity"]) for s in spans or () if 0 <= s["start_index"] < s["end_index"] <= len(text)]
    family: dict[int, int] = {}
    for start, end, entity in found:
        if entity == second:
            family[start] = max(end, family.get(start, 0))
    found += [(start, family[end + 1], whole) for start, end, entity in found if entity == first and end + 1 in family and text[end] == " "]
    found.sort(key=lambda s: (s[0], -s[1], s[2]))
    done, size, pieces, entities = 0, 0, [], []
    for start, end, entity in found:
        if start < done:
            continue
        label = f"[{entity}]"
        pieces += [text[done:start], label]
        size += start - done
        entities.append(dict(zip(_ENTITY.names, (entity, text[start:end], start, end, size, size + len(label)))))
        size += len(label)
        done = end
    return {"processed_text": "".join([*pieces, text[done:]]), "entities": entities}


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = pa.array(map(_rewrite, batch.column(1).to_pylist(), batch.column(2).to_pylist()), _RESULT)
        yield pa.RecordBatch.from_arrays([batch.column(0), *done.flatten()], names=[batch.schema.names[0], *_RESULT.names])


def replace_spans(texts: DataFrame, key_col: str, text_col: str, types: Sequence[str] = (), terms: DataFrame | None = None,
                  spans: DataFrame | None = None) -> DataFrame:
    """Each non-blank text with every span replaced by its ``[TYPE]``.

    ``types`` are pattern and cue types; ``terms`` has (term, entity_type), and a
    given name followed by a family name counts as one name; ``spans`` has the
    key, entity, start_index and end_index of spans found elsewhere, of which
    those outside their text are left out.  Returns key, ``processed_text`` and
    ``entities``: type, value and offsets in both texts.
    """
    texts = texts.select(key_col, text_col).filter(~E.is_blank(F.col(text_col)))
    columns = (key_col, "entity", "start_index", "end_index")
    far = []
    if terms is not None:
        far += [hits.select(*columns) for hits in (D.term_hits(texts, key_col, text_col, terms),
                                                   D.irregular_term_hits(texts, key_col, text_col, terms)) if hits is not None]
    if spans is not None:
        far.append(spans.select(key_col, F.upper("entity").alias("entity"), F.col("start_index").cast("int"), F.col("end_index").cast("int")))
    near = pattern_spans(F.col(text_col), types) if types else F.array().cast(_SPANS)
    if far:
        every = far[0]
        for more in far[1:]:
            every = every.unionByName(more)
        # No more spans meet in a row than its text holds.
        gathered = every.groupBy(F.col(key_col).alias("_key")).agg(F.collect_list(F.struct(*columns[1:])).alias("_far"))
        texts = texts.join(gathered, F.col(key_col) == F.col("_key"), "left")
        near = F.concat(near, F.coalesce("_far", F.array().cast(_SPANS)))
    return texts.select(key_col, text_col, near.alias("_near")).mapInArrow(_rewrite_batches, StructType(
        [texts.schema[key_col], *from_arrow_type(_RESULT).fields]))

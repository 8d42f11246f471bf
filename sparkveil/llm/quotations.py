"""Conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, one level per mark.  The passages that
a message quotes are hashed after normalising case and white space and looked
up among the messages' own passages.  The earliest message with the quoted text
and the same text below it is the one answered; failing that, the earliest
owner of most quoted paragraphs.  Following the answers back to their start
gives the conversations, in reply order and without quotes.

Ids ascend in time, so a message answers only one with a smaller id.  Equal
messages count as the first of them.  Missing cases: a NULL or empty text
quotes nothing and starts a conversation; so does a message whose quotes aren't
found; repeated rows with one id are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sparkveil.session import cut_lineage

_MARKS = "^>[> ]*"


def _level(line: Column) -> Column:
    """Number of quote marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), " ", ""))


def at_level(text: Column, level: int) -> Column:
    """The lines of one quote level, without their marks; level 0 is the author's own text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: _level(line) == level)
    return F.array_join(F.transform(lines, lambda line: F.regexp_replace(line, _MARKS, "")) if level else lines, "\n")


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _paragraphs(text: Column) -> Column:
    """Hashes of the different paragraphs of a text."""
    parts = F.transform(F.split(text, r"\n\s*\n"), _normal)
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def find_answered(messages: DataFrame) -> DataFrame:
    """Add ``parent_id``, the message that each row of ``id, own, quoted, below`` answers."""
    keyed = messages.select("id", F.xxhash64(_normal(F.col("own")), _normal(F.col("quoted"))).alias("said"),
                            F.when(_normal(F.col("quoted")) != "", F.xxhash64(_normal(F.col("quoted")), _normal(F.col("below")))).alias("quote"),
                            _paragraphs(F.col("own")).alias("own_parts"), _paragraphs(F.col("quoted")).alias("quoted_parts"))
    # One row per passage, so a passage that many messages share links each of them once.
    whole = keyed.groupBy("said").agg(F.min("id").alias("whole_id"))
    linked = cut_lineage(keyed.join(whole.select(F.col("said").alias("answered"), "whole_id"), F.col("quote") == F.col("answered"), "left")
                         .withColumn("whole_id", F.when(F.col("whole_id") < F.col("id"), F.col("whole_id"))), "quotes")
    parts = linked.select("id", F.explode("own_parts").alias("part")).groupBy("part").agg(F.min("id").alias("owner"))
    rest = linked.where("whole_id is null and quote is not null").select("id", F.explode("quoted_parts").alias("quoted_part"))
    votes = rest.join(parts, F.col("quoted_part") == F.col("part")).where("owner < id").groupBy("id", "owner").count()
    best = votes.groupBy("id").agg(F.max(F.struct("count", (-F.col("owner")).alias("first"))).alias("best"))
    return linked.select("id", "whole_id").join(best, "id", "left").select(
        "id", F.coalesce("whole_id", -F.col("best.first")).alias("parent_id"))


def _roots(answers: DataFrame) -> DataFrame:
    """First message of each conversation and how many answers lie between; each
    round doubles the steps taken, so long conversations need few rounds."""
    first = answers.where("parent_id is null").select("id", F.col("id").alias("root"), F.lit(0).cast("long").alias("depth"))
    reached = answers.where("parent_id is not null").select(
        "id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("open"))
    while True:
        reached = cut_lineage(reached, "roots")
        open_rows = reached.where("open")
        if open_rows.isEmpty():
            return first.union(reached.select("id", "root", "depth"))
        further = reached.select(F.col("id").alias("at"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("more_open"))
        moved = open_rows.join(further, F.col("root") == F.col("at"), "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("more_open", F.lit(False)).alias("open"))
        reached = reached.where("not open").union(moved)


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message: ``conversation_id`` (its first message), ``depth`` (its
    place in reply order), ``message_id, parent_id`` and ``text`` without quotes."""
    text = F.col(text_col).cast("string")
    levels = messages.select(F.col(id_col).cast("long").alias("id"), at_level(text, 0).alias("own"), at_level(text, 1).alias("quoted"),
                             at_level(text, 2).alias("below")).dropDuplicates(["id"])
    levels = cut_lineage(levels, "levels")
    answers = cut_lineage(find_answered(levels), "answers")
    roots = _roots(answers)
    return levels.select("id", "own").join(answers, "id").join(roots, "id").select(
        F.col("root").alias("conversation_id"), "depth", F.col("id").alias("message_id"), "parent_id",
        F.regexp_replace("own", r"\s+$", "").alias("text"))

"""How far combinations of columns single out rows of a table that is to be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sizes(df: DataFrame, columns: list[str], small: int = 5) -> DataFrame:
    """One row per non-empty set of columns: how many groups of equal rows it makes,
    how many rows are alone in theirs, and how many are in groups of under ``small``.

    NULL equals NULL.  Equal rows are counted first, so only different
    combinations are multiplied by the number of sets.
    """
    columns = sorted(columns)
    sets = 2 ** len(columns) - 1

    def weight(i: int) -> int:
        return 2 ** (len(columns) - 1 - i)

    rows = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    groups = rows.cube(*columns).agg(F.sum("_rows").alias("_size"), F.grouping_id().alias("_left_out"))
    counts = groups.groupBy("_left_out").agg(
        F.count("*").alias("groups"), F.count(F.when(F.col("_size") == 1, 1)).alias("unique_records"),
        F.sum(F.when(F.col("_size") < small, F.col("_size"))).alias("exposed_records"))
    names = F.concat_ws(",", *(F.when(F.col("id").bitwiseAND(F.lit(weight(i))) == 0, F.lit(c)) for i, c in enumerate(columns)))
    every = df.sparkSession.range(sets).select("id", names.alias("column_set"))
    return every.join(counts, F.col("id") == F.col("_left_out"), "left").select(
        "column_set", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("groups", "unique_records", "exposed_records")))

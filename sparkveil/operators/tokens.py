"""Tokenization, token maps, lookup and detokenization.

A deterministic token is a keyed hash of (column group, value): equal values
of one group share a token in every run, on every partitioning, with no
lookup and no state, so columns tokenized in one group stay joinable.  A
per-record token also hashes the record id.  The token map (token, group,
value, value_type) is derived with ``unpivot`` + ``distinct`` and is never
collected or broadcast: it grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.functions import crypto
from sparkveil.functions import masks as M


@dataclass(frozen=True)
class TokenSpec:
    """How one column is tokenized.

    ``group`` scopes the token; ``shape`` is ``uuid``, ``card``, ``email`` or
    ``hex``; ``per_record`` names the record-id column for per-record tokens.
    """

    column: str
    group: str
    shape: str = "uuid"
    per_record: str | None = None
    out: str | None = None

    @property
    def out_col(self) -> str:
        return self.out or f"{self.column}_token"


def token_expr(key: bytes, value: Column, group: str, shape: str = "uuid",
               record_id: Column | None = None) -> Column:
    """Token of a value (NULL stays NULL)."""
    v = value.cast("string")
    h = (crypto.digest(key, "det", group, v) if record_id is None
         else crypto.digest(key, "rec", group, record_id.cast("string"), v))
    return crypto.shaped(h, shape)


def tokenize(df: DataFrame, specs: list[TokenSpec], key: bytes) -> DataFrame:
    """Add one token column per spec."""
    cols = {}
    for s in specs:
        rid = F.col(s.per_record) if s.per_record else None
        cols[s.out_col] = token_expr(key, F.col(s.column), s.group, s.shape, rid)
    return df.withColumns(cols)


def derive_token_map(tokenized: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Distinct (token, column_group, value, value_type) rows of a tokenized frame."""
    parts = []
    for s in specs:
        parts.append(tokenized.select(
            F.col(s.out_col).alias("token"), F.lit(s.group).alias("column_group"),
            F.col(s.column).cast("string").alias("value"),
            F.lit(_value_type(dict(tokenized.dtypes)[s.column])).alias("value_type")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("token").isNotNull()).distinct()


def _value_type(spark_type: str) -> str:
    if spark_type in ("bigint", "int", "smallint", "tinyint"):
        return "INTEGER"
    if spark_type in ("double", "float") or spark_type.startswith("decimal"):
        return "FLOAT"
    if spark_type == "boolean":
        return "BOOL"
    if spark_type.startswith("timestamp"):
        return "DATETIME"
    if spark_type == "date":
        return "DATE"
    if spark_type.startswith("array"):
        return "ARRAY"
    if spark_type.startswith(("struct", "map")):
        return "JSON"
    return "STRING"


def collisions(token_map: DataFrame) -> DataFrame:
    """Tokens bound to two or more different values within a group."""
    return (token_map.groupBy("column_group", "token")
            .agg(F.countDistinct("value").alias("values"))
            .filter(F.col("values") > 1))


def assert_no_collision(token_map: DataFrame) -> None:
    """Fail the job if two different values of a group share a token."""
    bad = collisions(token_map).limit(1).collect()
    if bad:
        raise RuntimeError(f"token collision in group {bad[0]['column_group']!r}; "
                           "re-key or widen the token shape")


def distinct_map(token_map: DataFrame) -> DataFrame:
    """The token map with identical repeated rows counted once."""
    return token_map.dropDuplicates()


def lookup(requests: DataFrame, token_map: DataFrame) -> DataFrame:
    """Existing tokens for (column_group, value) pairs; never mints one.

    Output: column_group, value, token (NULL if none), found, error
    (``empty value`` for an empty string).
    """
    tm = (token_map.select("column_group", "value", "token").dropDuplicates()
          .groupBy("column_group", "value").agg(F.min("token").alias("token")))
    r = requests.select("column_group", "value").distinct()
    j = r.join(tm, ["column_group", "value"], "left")
    empty = F.col("value") == ""
    return j.select(
        "column_group", "value",
        F.when(empty, None).otherwise(F.col("token")).alias("token"),
        (~empty & F.col("token").isNotNull()).alias("found"),
        F.when(empty, F.lit("empty value")).alias("error"))


#: Level each column group is configured to show by default.
GROUP_DEFAULT_LEVEL = {"email": M.REDACTED, "ssn": M.REDACTED, "card_number": M.REDACTED,
                       "detect": M.REDACTED, "otp": M.PLAIN_TEXT}


def group_default_level(group: Column) -> Column:
    expr = F.lit(M.REDACTED)
    for g, lvl in GROUP_DEFAULT_LEVEL.items():
        expr = F.when(group == g, F.lit(lvl)).otherwise(expr)
    return expr


def normalize_level(level: Column) -> Column:
    """Trim and upper-case a requested level; NULL means DEFAULT."""
    return F.coalesce(F.upper(F.trim(level)), F.lit(M.DEFAULT))


def detokenize(requests: DataFrame, token_map: DataFrame, token_col: str = "token",
               level_col: str | None = "redaction", fixed_level: str | None = None) -> DataFrame:
    """Resolve tokens under a redaction level given per row (or fixed).

    Adds ``value``, ``value_type``, ``column_group`` and ``error``: ``Invalid
    redaction`` for a level that is not one of the four, else ``Token Not
    Found`` for a token not in the map.  Tokens match exactly.

    The requests are left-joined to the distinct map on the token; a very hot
    token is split by adaptive skew-join handling.
    """
    # repeated map rows are identical copies (one value per token)
    tm = (token_map.select(F.col("token").alias("_tok"), "column_group", "value", "value_type")
          .dropDuplicates())
    j = requests.join(tm, F.col(token_col) == F.col("_tok"), "left")
    lvl = F.lit(fixed_level) if fixed_level else normalize_level(F.col(level_col))
    lvl = F.when(lvl == M.DEFAULT, group_default_level(F.col("column_group"))).otherwise(lvl)
    found = F.col("_tok").isNotNull()
    shown = (F.when(lvl == M.PLAIN_TEXT, F.col("value"))
             .when(lvl == M.REDACTED, F.lit(M.REDACTED_TEXT))
             .when(lvl == M.MASKED, M.group_mask(F.col("value"), F.col("column_group"))))
    raw_level = normalize_level(F.col(level_col)) if fixed_level is None else F.lit(fixed_level)
    level_bad = ~raw_level.isin(M.DEFAULT, M.REDACTED, M.MASKED, M.PLAIN_TEXT)
    error = (F.when(level_bad, F.lit("Invalid redaction"))
             .when(~found, F.lit("Token Not Found")))
    ok = error.isNull()
    return j.select(
        *requests.columns,
        F.when(ok, F.col("column_group")).alias("column_group"),
        F.when(ok, shown).alias("value"),
        F.when(ok, F.col("value_type")).alias("value_type"),
        error.alias("error"))



def token_join_condition(left: DataFrame, right: DataFrame, left_token: str, right_token: str):
    """NULL-safe equality of two token columns, for joins on tokens.

    A plain equi-join makes Catalyst infer ``token IS NOT NULL`` filters on
    the sides that cannot keep unmatched rows; such a filter sits below the
    projection that computes the token, so the keyed hash would run twice per
    row.  Callers instead drop rows whose *raw value* is NULL on those sides
    (a cheap filter that reaches the Parquet scan; a token is NULL exactly
    when its value is) and join with this NULL-safe condition, for which no
    filter is inferred.  The result equals the plain equi-join's.
    """
    return left[left_token].eqNullSafe(right[right_token])

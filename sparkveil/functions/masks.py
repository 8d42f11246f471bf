"""Partial masks and redaction levels as column expressions.

Masks count code points (Spark string functions do), so an accented letter is
one character.  NULL stays NULL, and a value too short for its rule to hide
anything is masked whole.

Mask outputs (value -> masked):

* ``last4``  ``4111111111111112`` -> ``XXXXXXXXXXXX1112``
* ``name``   ``Sundar`` -> ``S***ar``
* ``email``  ``sampleqy@gmail.com`` -> ``s******y@gmail.com``
* ``year``   ``1990-06-06`` -> ``XXXX-06-06``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Redaction levels.
DEFAULT = "DEFAULT"
REDACTED = "REDACTED"
MASKED = "MASKED"
PLAIN_TEXT = "PLAIN_TEXT"
LEVELS = (DEFAULT, REDACTED, MASKED, PLAIN_TEXT)

#: What a redacted value reads as.
REDACTED_TEXT = "*REDACTED*"


def mask_last4(v: Column, fill: str = "X") -> Column:
    """All but the last four characters become ``fill``."""
    n = F.length(v)
    return (F.when(v.isNull(), None)
            .when(n <= 4, F.repeat(F.lit(fill), n))
            .otherwise(F.concat(F.repeat(F.lit(fill), n - 4),
                                F.substring(v, -4, 4))))


def mask_name(v: Column) -> Column:
    """Keep the first character and the last two; ``*`` for the rest."""
    n = F.length(v)
    return (F.when(v.isNull(), None)
            .when(n < 4, F.repeat(F.lit("*"), n))
            .otherwise(F.concat(F.substring(v, 1, 1), F.repeat(F.lit("*"), n - 3),
                                F.substring(v, -2, 2))))


def mask_email(v: Column) -> Column:
    """Keep the domain and both ends of the local part; ``*`` in between.

    The local part is the text before the first ``@`` (the whole value if there
    is none).  A local part of two or fewer characters is masked whole.
    """
    at = F.instr(v, "@")
    local = F.when(at > 0, F.substring_index(v, "@", 1)).otherwise(v)
    domain = F.when(at > 0, F.concat(F.lit("@"), F.substring(v, at + 1, 1 << 30))) \
        .otherwise(F.lit(""))
    n = F.length(local)
    masked_local = (F.when(n <= 2, F.repeat(F.lit("*"), n))
                    .otherwise(F.concat(F.substring(local, 1, 1),
                                        F.repeat(F.lit("*"), n - 2),
                                        F.substring(local, -1, 1))))
    return F.when(v.isNull(), None).otherwise(F.concat(masked_local, domain))


def mask_year(v: Column) -> Column:
    """Hide the year of a date: ``XXXX-MM-DD``."""
    d = v.cast("date")
    return F.when(d.isNull(), None).otherwise(
        F.concat(F.lit("XXXX-"), F.date_format(d, "MM-dd")))


MASKS = {
    "last4": mask_last4,
    "name": mask_name,
    "email": mask_email,
    "year": mask_year,
}


def mask(v: Column, kind: str) -> Column:
    try:
        return MASKS[kind](v)
    except KeyError:
        raise ValueError(f"unknown mask {kind!r}") from None


def redact(v: Column, level: str, mask_kind: str | None = None) -> Column:
    """Apply a fixed redaction level to a string column."""
    if level == PLAIN_TEXT:
        return v.cast("string") if not isinstance(v, str) else v
    if level == REDACTED:
        return F.when(v.isNull(), None).otherwise(F.lit(REDACTED_TEXT))
    if level == MASKED:
        if mask_kind is None:
            return F.when(v.isNull(), None).otherwise(F.lit(REDACTED_TEXT))
        return mask(v, mask_kind)
    raise ValueError(f"unknown redaction level {level!r}")


def redact_by(v: Column, level: Column, mask_kind: str | None,
              default_level: str) -> Column:
    """Redaction with the level given per row; ``DEFAULT`` or NULL use
    ``default_level``.  Unknown levels give NULL (callers report them)."""
    lvl = F.when(level.isNull() | (level == DEFAULT), F.lit(default_level)).otherwise(level)
    return (F.when(lvl == PLAIN_TEXT, v.cast("string"))
            .when(lvl == REDACTED, redact(v, REDACTED))
            .when(lvl == MASKED, redact(v, MASKED, mask_kind))
            .otherwise(F.lit(None).cast("string")))


def group_mask(value: Column, group: Column) -> Column:
    """Mask of a token-map value by its column group: email masks keep the
    ends of the local part, all other groups keep the last four characters."""
    return F.when(group == "email", mask_email(value)).otherwise(mask_last4(value))

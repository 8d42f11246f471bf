"""De-identification and re-identification of text columns.

Every operator takes a DataFrame with a key column and a text column and
returns a DataFrame; nothing is collected.  Detection, replacement and
splicing run row by row in one narrow stage.  Only the token map (a join on
the token) and re-identification (a join on the token, then one join back on
the key) shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.functions import crypto
from sparkveil.functions import entities as E
from sparkveil.functions import masks as M

#: Replacement formats for a detected span.
ENTITY_ONLY = "entity_only"              # [SSN]
ENTITY_UNQ_COUNTER = "entity_unq_counter"  # [SSN_1]
VAULT_TOKEN = "vault_token"              # [SSN_0a1b2c...]
FORMATS = (ENTITY_ONLY, ENTITY_UNQ_COUNTER, VAULT_TOKEN)
#: What happens to dates if they are shifted.
SHIFTED = "shifted"

#: Column group under which tokens minted inside text are stored.
DETECT_GROUP = "detect"
#: Length of a token minted inside text, in hex digits.
TEXT_TOKEN_LENGTH = 20

#: A reference left by vault-token de-identification: [TYPE_token].
REFERENCE = r"\[([A-Z_]+)_([A-Za-z0-9]+)\]"


@dataclass(frozen=True)
class DeidOptions:
    """Options of a de-identification run.

    ``token_format`` maps an upper-case type to a format and overrides
    ``default_format``.  ``allow_regex`` keeps a span in plain text when it
    matches anywhere inside; ``restrict_regex`` writes ``[RESTRICTED]`` when it
    matches the whole span.  Allow beats restrict.  With ``shift_col``, the name
    of a column with a number of days, dates move that far forward and keep
    their layout instead of becoming labels.
    """

    types: tuple[str, ...] = E.DEFAULT_TYPES
    default_format: str = ENTITY_ONLY
    token_format: dict = field(default_factory=dict)
    allow_regex: tuple[str, ...] = ()
    restrict_regex: tuple[str, ...] = ()
    key: bytes | None = None
    shift_col: str | None = None

    def __post_init__(self):
        E.validate_types(self.types)
        for f in (self.default_format, *self.token_format.values()):
            if f not in FORMATS:
                raise ValueError(f"unknown token format {f!r}")
        uses_tokens = self.default_format == VAULT_TOKEN or VAULT_TOKEN in self.token_format.values()
        if uses_tokens and not self.key:
            raise ValueError("vault_token format needs a key")


def text_token(key: bytes, entity: Column, value: Column) -> Column:
    """Deterministic token of (type, value) for use inside text."""
    return crypto.hex_shape(crypto.digest(key, DETECT_GROUP, entity, value), TEXT_TOKEN_LENGTH)


def _any_rlike(m: Column, patterns, anchored: bool) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | m.rlike(f"^(?:{p})$" if anchored else p)
    return cond


def annotate(df: DataFrame, text_col: str, opts: DeidOptions) -> DataFrame:
    """Add ``_gaps``, ``_matches``, ``_types``, ``_kinds`` and ``_reps``.

    ``_kinds`` is ``plain``, ``restricted`` or the format applied to a span.
    """
    out = E.with_spans(df, text_col, opts.types)
    out = out.withColumn("_types", E.labels(F.col("_matches"), opts.types))

    def kind(m, t):
        fmt = F.lit(opts.default_format)
        for typ, f in opts.token_format.items():
            fmt = F.when(t == typ.upper(), F.lit(f)).otherwise(fmt)
        if opts.shift_col:
            fmt = F.when(t == "DATE", F.lit(SHIFTED)).otherwise(fmt)
        k = F.when(_any_rlike(m, opts.restrict_regex, True), F.lit("restricted")).otherwise(fmt)
        if opts.allow_regex:
            k = F.when(_any_rlike(m, opts.allow_regex, False), F.lit("plain")).otherwise(k)
        return F.when(t.isNull(), F.lit("plain")).otherwise(k)

    out = out.withColumn("_kinds", F.zip_with("_matches", "_types", kind))
    # counters number distinct values among spans that use the counter format
    z = F.arrays_zip(F.col("_matches").alias("m"), F.col("_types").alias("t"),
                     F.col("_kinds").alias("k"))
    ctr_keys = F.transform(F.filter(z, lambda x: x["k"] == ENTITY_UNQ_COUNTER),
                           lambda x: F.concat(x["t"], F.lit("\u0001"), x["m"]))
    out = out.withColumn("_ctr", F.array_distinct(ctr_keys))

    def rep(x):
        t, m, k = x["t"], x["m"], x["k"]
        key_ = F.concat(t, F.lit("\u0001"), m)
        n = F.size(F.filter(F.slice(F.col("_ctr"), 1, F.greatest(F.array_position(F.col("_ctr"), key_).cast("int"), F.lit(0))),
                            lambda d: d.startswith(F.concat(t, F.lit("\u0001")))))
        token = text_token(opts.key, t, m) if opts.key else F.lit(None).cast("string")
        moved = moved_date(m, F.col(opts.shift_col)) if opts.shift_col else m
        return (F.when(k == "plain", m)
                .when(k == SHIFTED, moved)
                .when(k == "restricted", F.lit("[RESTRICTED]"))
                .when(k == ENTITY_UNQ_COUNTER, F.concat(F.lit("["), t, F.lit("_"), n.cast("string"), F.lit("]")))
                .when(k == VAULT_TOKEN, F.concat(F.lit("["), t, F.lit("_"), token, F.lit("]")))
                .otherwise(F.concat(F.lit("["), t, F.lit("]"))))

    return out.withColumn("_reps", F.transform(z, rep)).drop("_ctr")


def processed(df: DataFrame) -> Column:
    """The processed text of an annotated frame."""
    return E.splice(F.col("_gaps"), F.col("_reps"))


def deidentify_text(df: DataFrame, key_col: str, text_col: str, opts: DeidOptions,
                    keep_blank: bool = False) -> DataFrame:
    """Replace detected spans; one row per non-blank text.

    Output: key, ``processed_text``, ``spans`` (array of entity, value, start
    and end in the input, processed start and end) and counts.  With
    ``keep_blank`` blank rows stay, with NULL results and an ``error``.
    """
    base = df.select(key_col, text_col, *([opts.shift_col] if opts.shift_col else []))
    if not keep_blank:
        base = base.filter(~E.is_blank(F.col(text_col)))
    a = annotate(base, text_col, opts)
    starts = E.starts_of(F.col("_gaps"), F.col("_matches"))
    pstarts = E.starts_of(F.col("_gaps"), F.col("_reps"))
    a = a.withColumns({"_starts": starts, "_pstarts": pstarts})
    spans = F.transform(
        F.arrays_zip(F.col("_types").alias("entity"), F.col("_matches").alias("value"),
                     F.col("_starts").alias("s"), F.col("_pstarts").alias("ps"),
                     F.col("_reps").alias("rep"), F.col("_kinds").alias("kind")),
        lambda x: F.struct(
            x["entity"].alias("entity"), x["value"].alias("value"),
            x["s"].alias("start_index"), (x["s"] + F.length(x["value"])).cast("int").alias("end_index"),
            x["ps"].alias("processed_start"), (x["ps"] + F.length(x["rep"])).cast("int").alias("processed_end"),
            x["rep"].alias("replacement"), x["kind"].alias("kind")))
    blank = E.is_blank(F.col(text_col))
    out = a.select(
        key_col, *([opts.shift_col] if opts.shift_col else []),
        F.when(blank, None).otherwise(processed(a)).alias("processed_text"),
        F.when(blank, None).otherwise(spans).alias("spans"),
        F.when(blank, F.lit("blank text")).alias("error"),
        F.col(text_col).alias("_text"),
    )
    return out


def entity_rows(deid: DataFrame, key_col: str) -> DataFrame:
    """One row per replaced span of a :func:`deidentify_text` result."""
    return deid.select(key_col, F.inline_outer(F.col("spans"))).filter(F.col("entity").isNotNull())


def token_map_rows(deid: DataFrame) -> DataFrame:
    """Token-map rows (column_group, entity, token, value) of vault-token spans,
    without repeats."""
    rows = deid.select(F.inline(F.col("spans"))).filter(F.col("kind") == VAULT_TOKEN)
    tok = F.regexp_extract(F.col("replacement"), REFERENCE, 2)
    return (rows.select(F.lit(DETECT_GROUP).alias("column_group"), F.col("entity"),
                        tok.alias("token"), F.col("value"))
            .dropDuplicates(["token", "entity", "value"]))


def detect(df: DataFrame, key_col: str, text_col: str, types=E.DEFAULT_TYPES) -> DataFrame:
    """One row per span (entity, value, start_index, end_index, error); a blank
    text gives one row with NULL entity and error ``blank text``."""
    blank = E.is_blank(F.col(text_col))
    df = E.with_spans(df.select(key_col, text_col), text_col, types)
    spans = E.span_structs(F.col("_gaps"), F.col("_matches"), types)
    blank_row = F.array(F.struct(F.lit(None).cast("string").alias("entity"),
                                 F.lit(None).cast("string").alias("value"),
                                 F.lit(None).cast("int").alias("start_index"),
                                 F.lit(None).cast("int").alias("end_index")))
    # Before an inner generator, Spark filters out empty arrays, and to do so it
    # would search every text once more; the outer one only adds an empty row.
    return (df.select(key_col, F.when(blank, blank_row).otherwise(spans).alias("s"),
                      F.when(blank, F.lit("blank text")).alias("error"))
            .select(key_col, F.inline_outer(F.col("s")), "error")
            .filter(F.col("entity").isNotNull() | F.col("error").isNotNull()))


def find_spans(df: DataFrame, key_col: str, text_col: str, types=E.DEFAULT_TYPES) -> DataFrame:
    """The spans of :func:`detect` alone, without rows for blank texts."""
    return detect(df, key_col, text_col, types).filter(F.col("entity").isNotNull()).drop("error")


# --- re-identification -----------------------------------------------------

@dataclass(frozen=True)
class ReidLevels:
    """Per-type redaction when restoring tokens: upper-case type names."""

    redacted: tuple[str, ...] = ()
    masked: tuple[str, ...] = ()
    plain_text: tuple[str, ...] = ()

    def level(self, t: Column) -> Column:
        lvl = F.lit(M.PLAIN_TEXT)
        for names, name in ((self.plain_text, M.PLAIN_TEXT), (self.masked, M.MASKED),
                            (self.redacted, M.REDACTED)):
            if names:
                lvl = F.when(t.isin(list(names)), F.lit(name)).otherwise(lvl)
        return lvl


def _restore(value: Column, entity: Column, levels: ReidLevels) -> Column:
    lvl = levels.level(entity)
    masked = F.when(entity == "EMAIL_ADDRESS", M.mask_email(value)).otherwise(M.mask_last4(value))
    return (F.when(lvl == M.REDACTED, F.lit(M.REDACTED_TEXT))
            .when(lvl == M.MASKED, masked)
            .otherwise(value))


def reidentify_text(df: DataFrame, key_col: str, text_col: str, token_map: DataFrame,
                    levels: ReidLevels = ReidLevels()) -> DataFrame:
    """Restore ``[TYPE_token]`` references from a token map.

    ``token_map`` needs ``token`` and ``value``.  Unknown tokens stay as they
    are.  Returns key, ``text`` (restored) and ``restored`` (references
    replaced).

    Plan: references are exploded to (key, position, token) rows, joined to
    the map on the token, gathered per key, and joined back to the texts once.
    """
    base = df.select(key_col, text_col).filter(F.col(text_col).isNotNull())
    refs = (base.filter(F.instr(F.col(text_col), "[") > 0)
            .select(key_col, F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(REFERENCE), 0))
                    .alias("pos", "ref"))
            .select(key_col, "pos",
                    F.regexp_extract("ref", REFERENCE, 1).alias("entity"),
                    F.regexp_extract("ref", REFERENCE, 2).alias("token")))
    tm = token_map.select("token", "value").dropDuplicates(["token"])
    hits = (refs.join(tm, "token", "inner")
            .select(key_col, "pos", _restore(F.col("value"), F.col("entity"), levels).alias("rep")))
    per_doc = hits.groupBy(key_col).agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "rep"))).alias("_reps"))
    joined = base.join(per_doc, key_col, "left")
    matches = F.regexp_extract_all(F.col(text_col), F.lit(REFERENCE), 0)
    gaps = F.split(F.col(text_col), REFERENCE, -1)
    reps = F.transform(matches, lambda m, i: F.coalesce(F.element_at(F.col("_reps"), i), m))
    # a text with nothing to restore is returned as it is, without re-splitting
    restored = F.when(F.col("_reps").isNull(), F.col(text_col)).otherwise(E.splice(gaps, reps))
    return joined.select(
        key_col,
        restored.alias("text"),
        F.coalesce(F.size(F.map_keys(F.col("_reps"))), F.lit(0)).cast("int").alias("restored"))


# --- dates -------------------------------------------------------------------

#: Dates written yyyy-MM-dd or dd/MM/yyyy, not touching a letter or digit.
DATE_PATTERN = (r"(?<![\p{L}\p{N}])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
                r"(?![\p{L}\p{N}])")


def shift_days(key: bytes, subject: Column, min_days: int, max_days: int) -> Column:
    """One shift per subject in [min_days, max_days], from a keyed hash."""
    if not (0 < min_days <= max_days):
        raise ValueError("date shift needs 0 < min_days <= max_days")
    h = F.conv(F.substring(crypto.digest(key, "date_shift", subject), 1, 12), 16, 10).cast("long")
    return (F.lit(min_days) + F.pmod(h, F.lit(max_days - min_days + 1))).cast("int")


def moved_date(date: Column, days: Column) -> Column:
    """A date ``days`` later in the same layout; what isn't a valid date stays."""
    iso, day_first = F.try_to_date(date, "yyyy-MM-dd"), F.try_to_date(date, "dd/MM/yyyy")
    return (F.when(date.contains("-") & iso.isNotNull(), F.date_format(F.date_add(iso, days), "yyyy-MM-dd"))
            .when(date.contains("/") & day_first.isNotNull(), F.date_format(F.date_add(day_first, days), "dd/MM/yyyy"))
            .otherwise(date))


def shift_dates(df: DataFrame, text_col: str, days: Column) -> Column:
    """The text with every valid date moved forward ``days``, same layout."""
    text = F.col(text_col)
    return E.splice(F.split(text, DATE_PATTERN, -1),
                    F.transform(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 0), lambda m: moved_date(m, days)))


# --- cue entities -------------------------------------------------------------

def cue_pattern(types=None) -> str:
    """Alternation of ``(?<=cue)value`` for the chosen cue types.

    The cue is a look-behind, so the match, and so the span, is the value
    only, and a cue inside an earlier value is still seen.
    """
    types = tuple(types or E.CUES)
    parts = []
    for t in types:
        cue, value = E.CUES[t]
        value = value.replace(r"(?U)\S+", r"(?U:\S+)")
        parts.append(f"(?<=(?i:{_quote(cue)})){value}")
    return "|".join(f"(?:{p})" for p in parts)


def _quote(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in s)


def detect_cues(df: DataFrame, key_col: str, text_col: str, types=None) -> DataFrame:
    """One row per cue entity: key, entity, value, start_index, end_index."""
    types = tuple(types or E.CUES)
    for t in types:
        if t not in E.CUES:
            raise ValueError(f"entity type {t!r} has no cue detector")
    pattern = cue_pattern(types)
    text = F.col(text_col)
    sp = E.find(text, pattern)
    starts = E.starts_of(sp.gaps, sp.matches)

    def label(s):
        expr = F.lit(None).cast("string")
        for t in reversed(types):
            cue = E.CUES[t][0]
            n = len(cue)
            before = F.lower(F.substring(text, s + 1 - n, n))
            expr = F.when((s >= n) & (before == cue), F.lit(t.upper())).otherwise(expr)
        return expr

    spans = F.zip_with(sp.matches, starts, lambda m, s: F.struct(
        label(s).alias("entity"), m.alias("value"), s.alias("start_index"),
        (s + F.length(m)).cast("int").alias("end_index")))
    out = (df.select(key_col, text_col).filter(~E.is_blank(text))
           .select(key_col, F.inline(spans)))
    # a date of birth must be a real calendar date
    return out.filter((F.col("entity") != "DOB") | F.try_to_date("value", "yyyy-MM-dd").isNotNull())


def detect_documents(df: DataFrame, key_col: str, text_col: str, types=tuple(E.DOCUMENT_CUES)) -> DataFrame:
    """Document numbers, addresses and date parts behind their cues, one row
    per span: key, entity, value, start_index, end_index.

    A cue never follows a letter or digit, and no ASCII letter or digit
    follows a value.  Each type is looked for by itself, as a street is also
    part of an address.
    """
    text = F.col(text_col)

    def spans(kind: str) -> Column:
        cue, value = E.DOCUMENT_CUES[kind]
        found = E.find(text, rf"(?<=(?<![\p{{L}}\p{{N}}])(?i:{cue}))(?:{value}){E.ASCII_AFTER}")
        return F.zip_with(found.matches, E.starts_of(found.gaps, found.matches), lambda m, s: F.struct(
            F.lit(kind.upper()).alias("entity"), m.alias("value"), s.alias("start_index"),
            (s + F.length(m)).cast("int").alias("end_index")))

    return df.select(key_col, text_col).filter(~E.is_blank(text)).select(key_col, F.inline(F.concat(*map(spans, types))))

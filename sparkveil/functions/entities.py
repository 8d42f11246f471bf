"""Entity detection and text splicing as column expressions.

Detection runs one Java regular expression, the alternation of every chosen
type, over each text.  ``regexp_extract_all`` gives the matches and ``split``
with the same pattern gives the n+1 gaps around n matches; offsets are running
sums of code-point lengths.  Everything stays in the JVM, in one narrow stage.

Overlaps resolve as a left-to-right scan does: the earliest start wins, and at
one start the longest match.  Alternatives are ordered so that, at a shared
start, the longer type comes first (an e-mail address always outruns the
digits of an SSN or card number that begins it).

A span never touches an ASCII letter or digit on either side.  Offsets are
0-based, half-open, in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundaries: a span is never preceded or followed by an ASCII letter or digit.
ASCII_BEFORE = r"(?<![A-Za-z0-9])"
ASCII_AFTER = r"(?![A-Za-z0-9])"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

#: Labels joined by single dots; one character at a time, so that a long domain needs no deep stack.
_DOMAIN = r"(?!\.)(?:(?!\.\.)[A-Za-z0-9.-])+\.[A-Za-z]{2,}"

# Calendar dates that exist, 29 February in leap years only.
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_ISO_DATE = (r"(?:[0-9]{4}-(?:(?:0[13578]|1[02])-(?:0[1-9]|[12][0-9]|3[01])|(?:0[469]|11)-(?:0[1-9]|[12][0-9]|30)"
             r"|02-(?:0[1-9]|1[0-9]|2[0-8]))|" + _LEAP_YEAR + r"-02-29)")
_DAY_FIRST_DATE = (r"(?:(?:(?:0[1-9]|[12][0-9]|3[01])/(?:0[13578]|1[02])|(?:0[1-9]|[12][0-9]|30)/(?:0[469]|11)"
                   r"|(?:0[1-9]|1[0-9]|2[0-8])/02)/[0-9]{4}|29/02/" + _LEAP_YEAR + ")")
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"

#: Pattern-tier entity shapes, in matching priority order: of two types that
#: can begin at one place, the one with the longer spans comes first.
PATTERNS: dict[str, str] = {
    "url": r"(?i:https?)://[^ \t\n\x0B\f\r]*[A-Za-z0-9/]",
    # local part, '@', dot-separated labels, the last of two or more letters
    "email_address": r"[A-Za-z0-9._%+-]+@" + _DOMAIN,
    # a run of name characters up to its last known extension
    "filename": r"(?<![A-Za-z0-9_.-])[A-Za-z0-9_.-]+\.(?i:pdf|docx|xlsx|csv|txt|jpg|png)",
    # two dates in one layout
    "date_interval": f"{_ISO_DATE}(?: to | until | and ){_ISO_DATE}|{_DAY_FIRST_DATE}(?: to | until | and ){_DAY_FIRST_DATE}",
    "date": f"{_ISO_DATE}|{_DAY_FIRST_DATE}",
    "phone_number": (r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}"
                     r"|[0-9]{3}-[0-9]{3}-[0-9]{4}|\+1[0-9]{10}"),
    # IBAN without spaces; its check digits are tested as well (see iban_is_valid)
    "bank_account": r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
    # 17 digits and capitals other than I, O and Q, at least one of each
    "vehicle_id": r"(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-HJ-NPR-Z0-9]{17}",
    # latitude within 90 and longitude within 180 degrees, two or more decimals
    "location_coordinate": (r"-?(?:0?[0-8]?[0-9]\.[0-9]{2,}|0?90\.0{2,}), ?"
                            r"-?(?:(?:0?[0-9]{1,2}|1[0-7][0-9])\.[0-9]{2,}|180\.0{2,})"),
    "time": r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?",
    "money": r"[$\u20ac\u00a3](?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{2})?",
    "dose": _NUMBER + " ?(?i:mg|mcg|g|ml)",
    "duration": r"[0-9]+ (?i:minute|hour|day|week|month|year)(?i:s)?",
    "statistics": _NUMBER + " ?%",
    "blood_type": r"(?:AB|A|B|O)[+-]",
    # ddd-dd-dddd
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    # 16 digits, plain or four groups of four joined by one space or one hyphen
    "credit_card": r"[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}",
    # four dot-separated numbers 0 to 255 without leading zeros
    "ip_address": _OCTET + r"(?:\." + _OCTET + r"){3}",
}

#: Groups of types that belong together.
CONTACT_TYPES = ("phone_number", "date", "time", "url", "money")
ASSET_TYPES = ("bank_account", "vehicle_id", "location_coordinate", "filename")
CLINICAL_TYPES = ("dose", "duration", "date_interval", "blood_type", "statistics")
#: The four types the text jobs use by default.
DEFAULT_TYPES = ("email_address", "ssn", "credit_card", "ip_address")

#: Every entity type name the vault defines (requests use lower case).
ALL_ENTITY_TYPES = (
    "account_number", "age", "all", "bank_account", "blood_type", "condition",
    "corporate_action", "credit_card", "credit_card_expiration", "cvv", "date",
    "date_interval", "dob", "dose", "driver_license", "drug", "duration",
    "effect", "email_address", "event", "filename", "financial_metric",
    "gender", "healthcare_number", "injury", "ip_address", "language",
    "location", "location_address", "location_address_street", "location_city",
    "location_coordinate", "location_country", "location_state", "location_zip",
    "marital_status", "medical_code", "medical_process", "money", "month",
    "name", "name_family", "name_given", "name_medical_professional",
    "numerical_pii", "occupation", "organization", "organization_id",
    "organization_medical_facility", "origin", "passport_number", "password",
    "phone_number", "physical_attribute", "political_affiliation", "product",
    "project", "religion", "routing_number", "sexuality", "ssn", "statistics",
    "time", "trend", "url", "username", "vehicle_id", "year", "zodiac_sign",
)

#: Cue-tier types: a cue word (any case) directly before the value; the span
#: is the value only.  (cue, value pattern)
CUES: dict[str, tuple[str, str]] = {
    "dob": ("born on ", r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"),
    "age": ("aged ", r"[0-9]{1,3}(?![0-9])"),
    "account_number": ("account no. ", r"[0-9]{6,17}(?![0-9])"),
    "routing_number": ("routing ", r"[0-9]{9}(?![0-9])"),
    "cvv": ("cvv ", r"[0-9]{3,4}(?![0-9])"),
    "credit_card_expiration": ("exp ", r"(?:0[1-9]|1[0-2])/[0-9]{2}(?![0-9])"),
    "password": ("password: ", r"(?U)\S+"),
    "username": ("username ", r"[A-Za-z0-9_]+"),
}


_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_STREET = r"[0-9]+ \p{L}+ (?:Street|Road|Lane|Avenue)"
_ZIP = "[0-9]{5}(?:-[0-9]{4})?"

#: Documents, memberships, addresses and date parts: a cue (a pattern, any
#: case) and the value right behind it.  Spans of different types may overlap.
DOCUMENT_CUES: dict[str, tuple[str, str]] = {
    "passport_number": (r"passport no\. ", "[A-Z][0-9]{7,9}"),
    "driver_license": ("driver license ", "[A-Z][0-9]{6,8}"),
    "healthcare_number": (r"health insurance no\. ", "[A-Z][0-9]{9}"),
    "organization_id": ("company id ", "[A-Za-z]+-[0-9]+"),
    "medical_code": ("ICD ", r"[A-Z][0-9]{2}(?:\.[0-9]{1,2})?"),
    "numerical_pii": ("member number ", "[0-9]{5,12}"),
    "location_address_street": ("lives at ", _STREET),
    "location_zip": ("ZIP ", _ZIP),
    "location_address": ("lives at ", f"{_STREET}, ZIP {_ZIP}"),
    "month": ("(?:in|since) ", _MONTHS),
    "year": (f"(?:in|since) (?-i:{_MONTHS}) ", "[0-9]{4}"),
    "day": ("(?:on|every) ", "(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"),
}


def validate_types(types: tuple[str, ...] | list[str]) -> tuple[str, ...]:
    """Refuse unknown names and types without a pattern, before any job runs."""
    if not types:
        raise ValueError("no entity types requested")
    out = []
    for t in types:
        t = t.lower()
        if t not in ALL_ENTITY_TYPES:
            raise ValueError(f"unknown entity type {t!r}")
        if t == "all":
            out.extend(PATTERNS)
            continue
        if t not in PATTERNS:
            raise ValueError(f"entity type {t!r} has no pattern detector")
        out.append(t)
    return tuple(p for p in PATTERNS if p in out)


#: Longest e-mail local part tried by the everyday pattern.  A text in which
#: a longer run of local-part characters meets an ``@`` is matched with the
#: unbounded pattern instead (see :func:`needs_long_local`), so results are
#: the same; the bound only keeps junk such as a long ``a.a.a.a...`` run from
#: costing time quadratic in the run length.
LOCAL_PART_BOUND = 256
LONG_LOCAL_PART = ("[A-Za-z0-9._%+-]{" + str(LOCAL_PART_BOUND + 1) + "}@"
                   + _DOMAIN)


def pattern_for(types=DEFAULT_TYPES, long_local: bool = False) -> str:
    """One alternation over the chosen pattern types, with ASCII boundaries."""
    types = validate_types(types)
    parts = []
    for t in types:
        p = PATTERNS[t]
        if t == "email_address" and not long_local:
            p = p.replace("[A-Za-z0-9._%+-]+@", "[A-Za-z0-9._%+-]{1," + str(LOCAL_PART_BOUND) + "}@", 1)
        parts.append(f"(?:{p})")
    return f"{ASCII_BEFORE}(?:{'|'.join(parts)}){ASCII_AFTER}"


def needs_long_local(text: Column, types=DEFAULT_TYPES) -> Column:
    """Whether a text may hold an e-mail whose local part exceeds the bound."""
    if "email_address" not in validate_types(types):
        return F.lit(False)
    return F.coalesce((F.instr(text, "@") > 0) & text.rlike(LONG_LOCAL_PART), F.lit(False))


def chosen(text: Column, types, build) -> Column:
    """``build(pattern)`` with the bounded pattern, or the unbounded one for
    the rare text that needs it; each branch compiles its pattern once."""
    return F.when(needs_long_local(text, types), build(pattern_for(types, long_local=True))) \
        .otherwise(build(pattern_for(types)))


#: Characters every match of a type must contain somewhere; a text without
#: any of them cannot hold a span, so the full expression is skipped for it.
ANCHORS = {t: "[0-9]" for t in PATTERNS} | {"email_address": "@", "url": ":", "filename": ".", "blood_type": "[+-]"}

# Sentinels (private-use code points) that mark matches for a one-pass split.
_OPEN, _CLOSE = "\ue000", "\ue001"


@dataclass(frozen=True)
class Spans:
    """Column expressions describing the spans found in one text."""

    gaps: Column      # array<string>: n + 1 pieces around the n matches
    matches: Column   # array<string>: the n matched values


def find(text: Column, pattern: str) -> Spans:
    """Gaps and matches as two independent expressions (two regex passes)."""
    return Spans(gaps=F.split(text, pattern, -1),
                 matches=F.regexp_extract_all(text, F.lit(pattern), 0))


def might_match(text: Column, types=DEFAULT_TYPES) -> Column:
    """Cheap test that rules out texts which cannot hold a span."""
    cond = F.lit(False)
    for a in sorted({ANCHORS[t] for t in validate_types(types)}):
        cond = cond | (F.instr(text, a) > 0 if len(a) == 1 else text.rlike(a))
    return cond


def with_spans(df, text_col: str, types=DEFAULT_TYPES, gaps: str = "_gaps",
               matches: str = "_matches"):
    """Add gap and match arrays for ``text_col`` with one pass of the pattern.

    Each match is wrapped in sentinels by one ``regexp_replace``; splitting on
    the sentinels gives gaps and matches alternately.  Texts that cannot hold
    a span (no anchor character) skip the pattern entirely, and the rare text
    that already holds a sentinel falls back to two passes.
    """
    text = F.col(text_col)
    clean = (F.instr(text, _OPEN) == 0) & (F.instr(text, _CLOSE) == 0)
    marked = chosen(text, types, lambda p: F.regexp_replace(text, p, _OPEN + "$0" + _CLOSE))
    pieces = (F.when(text.isNull(), None)
              .when(~might_match(text, types), F.array(text))
              .when(clean, F.split(marked, f"[{_OPEN}{_CLOSE}]", -1)))
    out = df.withColumn("_pieces", pieces)
    out = out.withColumns({
        gaps: F.when(F.col("_pieces").isNotNull(), F.filter("_pieces", lambda x, i: i % 2 == 0))
        .otherwise(chosen(text, types, lambda p: find(text, p).gaps)),
        matches: F.when(F.col("_pieces").isNotNull(), F.filter("_pieces", lambda x, i: i % 2 == 1))
        .otherwise(chosen(text, types, lambda p: find(text, p).matches)),
    })
    return out.drop("_pieces")


#: A running sum copies the array it has built so far with every step, so it is
#: built in blocks of this many items, which are then joined.
_BLOCK = 256


def starts_of(gaps: Column, items: Column) -> Column:
    """Start offset of every item when ``gaps[0] item[0] gaps[1] item[1] ...``
    are concatenated: a running sum of code-point lengths."""
    def step(piece: Column) -> Column:
        return F.length(piece["g"]) + F.coalesce(F.length(piece["m"]), F.lit(0))

    def block_starts(block: Column, start: Column) -> Column:
        return F.aggregate(
            block, F.struct(start.alias("pos"), F.array().cast("array<int>").alias("out")),
            lambda a, x: F.struct((a["pos"] + step(x)).alias("pos"),
                                  F.concat(a["out"], F.array(a["pos"] + F.length(x["g"]))).alias("out")))["out"]

    def all_starts(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK)),
                             lambda at: F.slice(pieces, at, _BLOCK))
        return F.aggregate(
            blocks, F.struct(F.lit(0).alias("pos"), F.array().cast("array<array<int>>").alias("out")),
            lambda a, b: F.struct(F.aggregate(b, a["pos"], lambda total, x: total + step(x)).alias("pos"),
                                  F.concat(a["out"], F.array(block_starts(b, a["pos"]))).alias("out")),
            lambda a: F.flatten(a["out"]))

    # The pieces are zipped once and bound to a name, not zipped again for every block.
    pieces = F.array(F.arrays_zip(gaps.alias("g"), items.alias("m")))
    return F.when(F.size(items) >= 0, F.slice(F.transform(pieces, all_starts)[0], 1, F.greatest(F.size(items), F.lit(0))))


def every_start(text: Column, pattern: str) -> Column:
    """The longest match at every place where one starts, as (value, start_index)
    structs; unlike in a search from left to right, matches may overlap."""
    here = f"(?=({pattern}))"

    def placed(found: Column) -> Column:
        pieces, values = found["pieces"], found["values"]
        # The text is cut where a match starts, so each piece but the first starts with one;
        # a match at the very start cuts off no empty piece.
        lead = F.when(F.size(pieces) == F.size(values), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
        starts = starts_of(F.concat(lead, pieces), F.transform(values, lambda v: F.lit("")))
        return F.arrays_zip(values.alias("value"), starts.alias("start_index"))

    found = F.struct(F.split(text, here, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(here), 1).alias("values"))
    return F.transform(F.array(found), placed)[0]


def splice(gaps: Column, replacements: Column) -> Column:
    """Rebuild a text from its gaps and one replacement per match."""
    reps = F.concat(replacements, F.array(F.lit("")))
    return F.array_join(F.zip_with(gaps, reps, lambda g, r: F.concat(g, r)), "")


def span_structs(gaps: Column, matches: Column, types=DEFAULT_TYPES) -> Column:
    """array<struct<entity, value, start_index, end_index>> of the spans."""
    starts = starts_of(gaps, matches)
    spans = F.zip_with(
        matches, starts,
        lambda m, s: F.struct(
            _classify(m, types).alias("entity"),
            m.alias("value"),
            s.alias("start_index"),
            (s + F.length(m)).cast("int").alias("end_index")))
    return F.filter(spans, lambda s: s["entity"].isNotNull())


def iban_is_valid(value: Column) -> Column:
    """Whether an account number's check digits are right: with its first four
    characters moved to the end and letters read as 10 to 35, it leaves 1 modulo 97."""
    moved = F.concat(F.substring(value, 5, 40), F.substring(value, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: (
        (rest * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.coalesce(F.conv(c, 36, 10).cast("int"), F.lit(0))) % 97)) == 1


def _classify(m: Column, types) -> Column:
    types = validate_types(types)
    expr = None
    for t in types:
        cond = m.rlike(f"^(?:{PATTERNS[t]})$")
        if t == "bank_account":
            cond = cond & iban_is_valid(m)
        expr = F.when(cond, F.lit(t.upper())) if expr is None else expr.when(cond, F.lit(t.upper()))
    return expr


def labels(matches: Column, types=DEFAULT_TYPES) -> Column:
    """Upper-case type of every match; NULL if its check digits are wrong."""
    return F.transform(matches, lambda m: _classify(m, types))


def counter_labels(types_arr: Column, values: Column) -> Column:
    """``[TYPE_n]`` for every span: n numbers the distinct values of a type in
    order of first appearance, from 1."""
    keys = F.zip_with(types_arr, values, lambda t, v: F.concat(t, F.lit("\u0001"), v))
    distinct = F.array_distinct(keys)
    return F.zip_with(
        types_arr, keys,
        lambda t, k: F.concat(
            F.lit("["), t, F.lit("_"),
            F.size(F.filter(F.slice(distinct, 1, F.array_position(distinct, k).cast("int")),
                            lambda d: d.startswith(F.concat(t, F.lit("\u0001"))))).cast("string"),
            F.lit("]")))


def entity_only_labels(types_arr: Column) -> Column:
    return F.transform(types_arr, lambda t: F.concat(F.lit("["), t, F.lit("]")))


# --- text statistics --------------------------------------------------------

def word_count(text: Column) -> Column:
    """Maximal runs of non-white-space (Unicode white space; U+200B is not)."""
    return F.when(text.isNull(), None).otherwise(
        F.regexp_count(text, F.lit(r"(?U)\S+")).cast("int"))


def char_count(text: Column) -> Column:
    """Code points."""
    return F.length(text).cast("int")


def is_blank(text: Column) -> Column:
    """NULL, empty or only white space."""
    return text.isNull() | ~text.rlike(r"(?U)\S")

"""Record writes as pure DataFrame steps: validate, insert, upsert, update,
delete, and ordered change logs.

Every operator takes the current table (and requests) and returns the next
state or a per-request report; saving is an ordinary Parquet write to a new
path.  Nothing here depends on task order: new record ids are keyed hashes of
(table, request index), so a retried task produces the same ids.

Requests carry body fields as ``fields_<name>`` columns (NULL = not given)
and caller tokens as ``tokens_<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkveil.functions import crypto
from sparkveil.operators.tokens import TokenSpec, token_expr, tokenize

#: Value fields of the persons table, in request order.
FIELDS = ("name", "email", "phone_number", "ssn", "card_number", "card_expiry",
          "date_of_birth", "country", "counter", "profile")
STRING_FIELDS = tuple(f for f in FIELDS if f != "counter")
TOKEN_FIELDS = ("name", "email", "ssn", "card_number")
MAX_UNIQUE_LENGTH = 2500
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def fcol(name: str) -> Column:
    return F.col(f"fields_{name}")


def dedupe(ops: DataFrame) -> DataFrame:
    """Resent requests are identical copies, so whole-row de-duplication keeps
    one row per request index (a hash aggregate, no sort)."""
    return ops.dropDuplicates()


def valid_date(s: Column) -> Column:
    return s.rlike(DATE_SHAPE) & F.try_to_date(s, "yyyy-MM-dd").isNotNull()


def violations(ops: DataFrame) -> Column:
    """Sorted array of rule codes a request breaks: ``empty:<field>``,
    ``too_long:email``, ``bad_date:date_of_birth``."""
    codes = [F.when(fcol(f) == "", F.lit(f"empty:{f}")) for f in STRING_FIELDS]
    codes.append(F.when(F.length(fcol("email")) > MAX_UNIQUE_LENGTH, F.lit("too_long:email")))
    codes.append(F.when(fcol("date_of_birth").isNotNull() & ~valid_date(fcol("date_of_birth")),
                        F.lit("bad_date:date_of_birth")))
    return F.array_sort(F.filter(F.array(*codes), lambda c: c.isNotNull()))


def first_violation(ops: DataFrame) -> Column:
    """The first rule broken, in the order empty field, too long, bad date."""
    empties = F.filter(F.array(*[F.when(fcol(f) == "", F.lit(f"empty:{f}")) for f in STRING_FIELDS]),
                       lambda c: c.isNotNull())
    return (F.when(F.size(empties) > 0, empties[0])
            .when(F.length(fcol("email")) > MAX_UNIQUE_LENGTH, F.lit("too_long:email"))
            .when(fcol("date_of_birth").isNotNull() & ~valid_date(fcol("date_of_birth")),
                  F.lit("bad_date:date_of_birth")))


def any_empty(ops: DataFrame | None = None) -> Column:
    cond = F.lit(False)
    for f in STRING_FIELDS:
        cond = cond | F.coalesce(fcol(f) == "", F.lit(False))
    return cond


def new_record_id(table: str, request_index: Column) -> Column:
    """A UUID-shaped id from (table, request index): stable under retries."""
    h = F.sha2(F.concat(F.lit(f"record|{table}|"), request_index.cast("string")), 256)
    return crypto.uuid_shape(h)


def typed(field: str, value: Column) -> Column:
    """A request field's string value in the persons column's type (a bad
    date becomes NULL rather than failing the job)."""
    if field == "date_of_birth":
        return F.when(valid_date(value), F.try_to_date(value, "yyyy-MM-dd"))
    if field == "counter":
        return value.cast("long")
    return value


def record_values(ops: DataFrame) -> list[Column]:
    """Request fields typed as the persons table's columns."""
    out = []
    for f in FIELDS:
        c = fcol(f)
        if f == "date_of_birth":
            c = F.when(valid_date(c), F.try_to_date(c, "yyyy-MM-dd"))
        out.append(c.alias(f))
    return out


# --- token bindings -------------------------------------------------------------

def bindings(persons: DataFrame, field: str) -> DataFrame:
    """Existing (value, token) pairs of one tokenized column."""
    return (persons.select(F.col(field).alias("_v"), F.col(f"{field}_token").alias("_t"))
            .filter(F.col("_v").isNotNull() & F.col("_t").isNotNull())
            .groupBy("_v").agg(F.min("_t").alias(f"_{field}_bound")))


def with_tokens(df: DataFrame, persons: DataFrame, key: bytes, fields=("email", "ssn", "card_number"),
                value_prefix: str = "fields_") -> DataFrame:
    """Add ``<field>_token``: the token already bound to the value, else a new
    deterministic one (card-shaped for card numbers)."""
    out = df
    for f in fields:
        b = bindings(persons, f)
        out = out.join(b, out[f"{value_prefix}{f}"] == b["_v"], "left").drop("_v")
        shape = "card" if f == "card_number" else "uuid"
        minted = token_expr(key, F.col(f"{value_prefix}{f}"), f, shape)
        out = out.withColumn(f"{f}_token", F.coalesce(F.col(f"_{f}_bound"), minted)).drop(f"_{f}_bound")
    return out


def fill_tokens(state: DataFrame, persons: DataFrame, key: bytes, fields=("email", "ssn", "card_number")) -> DataFrame:
    """Give every value of a tokenized column of the next table a token: its
    row's own, else the one that stored rows bind to the value, else a new one."""
    own = state.withColumnsRenamed({f"{f}_token": f"_own_{f}" for f in fields})
    out = with_tokens(own, persons, key, fields, value_prefix="")
    return out.withColumns({f"{f}_token": F.when(F.col(f).isNotNull(), F.coalesce(f"_own_{f}", f"{f}_token")) for f in fields}) \
        .select(*persons.columns)


def kept_token(field: str, new: Column, old_prefix: str = "") -> Column:
    """The stored token of a field, as long as no new value replaces the stored one."""
    return F.when(new.isNull() | (new == F.col(f"{old_prefix}{field}")), F.col(f"{field}_token")).alias(f"{field}_token")


# --- inserts -------------------------------------------------------------------------

def persons_posts(ops: DataFrame) -> DataFrame:
    return dedupe(ops.filter((F.col("method") == "POST") & (F.col("table_name") == "persons")))


def insert(ops: DataFrame, persons: DataFrame, key: bytes) -> DataFrame:
    """All-or-nothing per batch: a batch with any invalid request inserts
    nothing.  Report: request_index, batch_id, record_id, tokens, error."""
    posts = persons_posts(ops).withColumn("_err", first_violation(ops))
    bad_batches = posts.filter(F.col("_err").isNotNull()).select("batch_id").distinct() \
        .withColumn("_batch_bad", F.lit(True))
    j = posts.join(bad_batches, "batch_id", "left")
    err = F.coalesce(F.col("_err"), F.when(F.col("_batch_bad"), F.lit("batch failed")))
    j = j.withColumn("error", err)
    j = with_tokens(j, persons, key)
    ok = F.col("error").isNull()
    return j.select(
        "request_index", "batch_id",
        F.when(ok, new_record_id("persons", F.col("request_index"))).alias("record_id"),
        *[F.when(ok, F.col(f"{f}_token")).alias(f"{f}_token") for f in ("email", "ssn", "card_number")],
        "error")


def inserted_rows(ops: DataFrame, report: DataFrame) -> DataFrame:
    """The persons rows a successful insert report adds."""
    ok = report.filter(F.col("error").isNull()).select("request_index", "record_id", "email_token",
                                                       "ssn_token", "card_number_token")
    body = ops.dropDuplicates(["request_index"]).select("request_index", "received_at", *record_values(ops))
    return ok.join(body, "request_index").select(
        "record_id", *FIELDS, "email_token", "ssn_token", "card_number_token",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def insert_continue(ops: DataFrame) -> DataFrame:
    """Each valid request inserted, each invalid one reported; upsert ignored."""
    posts = persons_posts(ops).withColumn("error", first_violation(ops))
    return posts.select("request_index",
                        F.when(F.col("error").isNull(), new_record_id("persons", F.col("request_index")))
                        .alias("record_id"), "error")


def insert_homogeneous(ops: DataFrame) -> DataFrame:
    """Insert calls whose records must all give the same fields.

    A batch's requests without an upsert column form one call, those with one
    another, which is refused.  Report per call: batch_id, with_upsert, requests,
    differing_fields (given by some requests only) and error.
    """
    posts = persons_posts(ops)
    calls = posts.groupBy("batch_id", F.col("upsert").isNotNull().alias("with_upsert")).agg(
        F.count("*").alias("requests"), F.max(any_empty()).alias("_empty"), *[F.count(fcol(f)).alias(f"_n_{f}") for f in FIELDS])
    differing = F.filter(F.array(*[F.when(F.col(f"_n_{f}").between(1, F.col("requests") - 1), F.lit(f)) for f in sorted(FIELDS)]),
                         lambda f: f.isNotNull())
    return calls.select("batch_id", "with_upsert", "requests", differing.alias("differing_fields"),
                        F.when(F.col("with_upsert"), "upsert not supported").when(F.col("_empty"), "empty value")
                        .when(F.size(differing) > 0, "fields differ").alias("error"))


def _latest_non_null(field: str) -> Column:
    """Value of the highest request index that gives the field (partial-aggregatable)."""
    return F.max(F.when(fcol(field).isNotNull(), F.struct(F.col("request_index"), fcol(field).alias("v"))))["v"]


UPSERT_FIELDS = ("name", "phone_number", "ssn", "card_number", "card_expiry", "date_of_birth",
                 "country", "counter", "profile")


def upsert(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """Upsert on the unique email column; latest request wins per field.

    Requests are first reduced per email with a map-side-combinable
    aggregate, so a very hot email costs one row per task before the
    shuffle.  The result is outer-joined to existing records on email.
    """
    posts = persons_posts(ops).filter((F.col("upsert") == "email") & F.col("fields_email").isNotNull()
                                      & (F.col("fields_email") != "") & ~any_empty())
    agg = posts.groupBy(F.col("fields_email").alias("email")).agg(
        F.min("request_index").alias("_first"), F.min("received_at").alias("created_at"), F.max("received_at").alias("updated_at"),
        *[_latest_non_null(f).alias(f"_n_{f}") for f in UPSERT_FIELDS])
    old = persons.select("email", F.col("record_id").alias("_old_id"),
                         *[F.col(f).alias(f"_o_{f}") for f in UPSERT_FIELDS]) \
        .filter(F.col("email").isNotNull())
    j = agg.join(old, "email", "left")
    matched = F.col("_old_id").isNotNull()
    cols = []
    for f in UPSERT_FIELDS:
        new = F.col(f"_n_{f}")
        if f == "date_of_birth":
            new = F.when(valid_date(new), F.try_to_date(new, "yyyy-MM-dd"))
        cols.append(F.coalesce(new, F.col(f"_o_{f}")).alias(f))
    return j.select("email", F.coalesce("_old_id", new_record_id("persons", F.col("_first"))).alias("record_id"),
                    matched.alias("matched"), *cols, "created_at", "updated_at")


def merge_upserts(persons: DataFrame, upserted: DataFrame, specs: list[TokenSpec], key: bytes) -> DataFrame:
    """The next persons table, with the stored columns.

    A matched row keeps what the upsert doesn't change, its time of creation and
    the tokens of unchanged values included; new values get new tokens.  The time
    of update is that of the last request.
    """
    times = [c for c in ("created_at", "updated_at") if c in upserted.columns]
    new = tokenize(upserted.select("record_id", "email", *times, *UPSERT_FIELDS), specs, key)
    new = new.select(F.col("record_id").alias("_id"), *(F.col(c).alias(f"_n_{c}") for c in new.columns if c != "record_id"))
    given = F.col("_id").isNotNull()
    spec_of = {s.out_col: s.column for s in specs}

    def next_value(c: str) -> Column:
        if c in spec_of:
            same = F.col(spec_of[c]).eqNullSafe(F.col(f"_n_{spec_of[c]}")) & F.col("record_id").isNotNull()
            return F.when(given & ~same, F.col(f"_n_{c}")).otherwise(F.col(c))
        if c == "created_at" and c in times:
            return F.coalesce(F.col(c), F.col(f"_n_{c}"))
        return F.when(given, F.col(f"_n_{c}")).otherwise(F.col(c)) if f"_n_{c}" in new.columns else F.col(c)

    joined = persons.join(new, F.col("record_id") == F.col("_id"), "full")
    return joined.select(F.coalesce("record_id", "_id").alias("record_id"),
                         *(next_value(c).alias(c) for c in persons.columns if c != "record_id"))


# --- validation ---------------------------------------------------------------------

def validate(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """Violations of every POST and PUT to persons, without writing anything."""
    req = dedupe(ops.filter(F.col("method").isin("POST", "PUT") & (F.col("table_name") == "persons")))
    ids = persons.select(F.col("record_id").alias("_known"))
    emails = persons.select(F.col("email").alias("_e")).filter(F.col("_e").isNotNull()).distinct()
    plain_post = (F.col("method") == "POST") & F.col("upsert").isNull() & F.col("fields_email").isNotNull()
    post_counts = (req.filter(plain_post).groupBy(F.col("fields_email").alias("_pe"))
                   .agg(F.count("*").alias("_n")))
    j = (req.join(ids, F.col("record_id") == F.col("_known"), "left")
         .join(emails, F.col("fields_email") == F.col("_e"), "left")
         .join(post_counts, F.col("fields_email") == F.col("_pe"), "left"))
    put = F.col("method") == "PUT"
    extra = F.array(
        F.when(put & F.col("record_id").isNull(), F.lit("missing:record_id")),
        F.when(put & F.col("record_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown:record_id")),
        F.when(plain_post & (F.col("_e").isNotNull() | (F.col("_n") > 1)), F.lit("duplicate:email")))
    errs = F.array_sort(F.concat(violations(ops), F.filter(extra, lambda c: c.isNotNull())))
    return j.select("request_index", "method", (F.size(errs) == 0).alias("valid"), errs.alias("errors"))


# --- multi-table inserts ---------------------------------------------------------------

#: Known tables and their unique (upsert) column.
TABLE_UPSERT = {"persons": "email", "cards": "card_number"}


def insert_many(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """One request set over several tables, each with its own upsert column."""
    posts = dedupe(ops.filter(F.col("method") == "POST"))
    known = F.col("table_name").isin(*TABLE_UPSERT)
    table_upsert = F.lit(None).cast("string")
    for t, c in TABLE_UPSERT.items():
        table_upsert = F.when(F.col("table_name") == t, F.lit(c)).otherwise(table_upsert)
    bad_upsert = F.col("upsert").isNotNull() & (F.col("upsert") != table_upsert)
    error = (F.when(~known, F.lit("unknown table"))
             .when(any_empty(), F.lit("empty value"))
             .when(bad_upsert, F.lit("invalid upsert column")))
    key_val = (F.when(F.col("upsert") == "email", fcol("email"))
               .when(F.col("upsert") == "card_number", fcol("card_number")))
    j = posts.withColumns({"error": error, "_key": key_val})
    existing = persons.select(F.col("email").alias("_key"), F.col("record_id").alias("_existing")) \
        .filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("_existing").alias("_existing")) \
        .withColumn("_tbl", F.lit("persons"))
    j = j.join(existing, (F.col("table_name") == F.col("_tbl")) & (j["_key"] == existing["_key"]), "left") \
        .drop(existing["_key"])
    shared = F.sha2(F.concat(F.lit("upsert|"), F.col("table_name"), F.lit("|"), F.col("_key")), 256)
    rid = (F.when(F.col("_existing").isNotNull(), F.col("_existing"))
           .when(F.col("_key").isNotNull(), crypto.uuid_shape(shared))
           .otherwise(new_record_id("any", F.col("request_index"))))
    return j.select("request_index", "table_name",
                    F.when(F.col("error").isNull(), rid).alias("record_id"), "error")


# --- updates ----------------------------------------------------------------------------

def running_values(requests: DataFrame, values: dict[str, Column], bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``_r_<name>``: the last non-NULL value among the record's requests so far.

    This is a segmented scan, so that one very busy record does not land in one
    task: requests are cut into request-index buckets; inside a (record, bucket)
    a window keeps the running value, and each bucket's carry-in is the last
    value of the record's earlier buckets (a window over one row per bucket).
    """
    j = requests.withColumns({f"_v_{n}": v for n, v in values.items()}) \
        .withColumn("_bucket", F.floor(F.col("request_index") / bucket_size))
    within = Window.partitionBy("record_id", "_bucket").orderBy("request_index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_in_bucket = j.groupBy("record_id", "_bucket").agg(*[
        F.max(F.when(F.col(f"_v_{n}").isNotNull(), F.struct("request_index", F.col(f"_v_{n}").alias("v"))))["v"]
        .alias(f"_b_{n}") for n in values])
    earlier = Window.partitionBy("record_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select("record_id", "_bucket", *[
        F.last(f"_b_{n}", ignorenulls=True).over(earlier).alias(f"_c_{n}") for n in values])
    j = j.withColumns({f"_w_{n}": F.last(f"_v_{n}", ignorenulls=True).over(within) for n in values})
    return j.join(carry, ["record_id", "_bucket"], "left").withColumns(
        {f"_r_{n}": F.coalesce(f"_w_{n}", f"_c_{n}") for n in values})


def update(ops: DataFrame, persons: DataFrame, show=("phone_number", "country", "counter", "profile"),
           bucket_size: int = 1 << 16):
    """PUT requests in request-index order; each row shows the record right
    after the request (NULL when it failed).
    """
    puts = dedupe(ops.filter((F.col("method") == "PUT") & (F.col("table_name") == "persons")))
    old = persons.select(F.col("record_id").alias("_rid"), *[F.col(f).alias(f"_o_{f}") for f in show])
    j = puts.join(old, F.col("record_id") == F.col("_rid"), "left")
    error = (F.when(F.col("_rid").isNull(), F.lit("not found"))
             .when(any_empty(), F.lit("empty value")))
    ok = F.col("error").isNull()
    j = j.withColumn("error", error)
    j = running_values(j, {f: F.when(ok, fcol(f)) for f in show}, bucket_size)
    cols = [F.when(ok, F.coalesce(F.col(f"_r_{f}"), F.col(f"_o_{f}"))).alias(f) for f in show]
    return j.select("request_index", "record_id", *cols, "error")


# --- deletes ----------------------------------------------------------------------------

def delete(ops: DataFrame, persons: DataFrame):
    """DELETE requests: per-request report and the surviving table.

    ``*`` deletes every record.
    """
    dels = dedupe(ops.filter((F.col("method") == "DELETE") & (F.col("table_name") == "persons")))
    ids = persons.select(F.col("record_id").alias("_known"))
    j = dels.join(ids, F.col("record_id") == F.col("_known"), "left")
    star = F.col("record_id") == "*"
    deleted = star | F.col("_known").isNotNull()
    report = j.select("request_index", "record_id", F.coalesce(deleted, F.lit(False)).alias("deleted"),
                      F.when(~F.coalesce(deleted, F.lit(False)), F.lit("invalid id")).alias("error"))
    wipe = dels.filter(star).limit(1).count() > 0
    if wipe:
        survivors = persons.limit(0)
    else:
        survivors = persons.join(dels.select("record_id"), "record_id", "left_anti")
    return report, survivors


def unused_tokens_dropped(token_map: DataFrame, survivors: DataFrame) -> DataFrame:
    """The token map without non-transient tokens that no surviving record uses."""
    used = survivors.select(F.explode(F.array(
        F.struct(F.lit("email").alias("column_group"), F.col("email_token").alias("token")),
        F.struct(F.lit("ssn").alias("column_group"), F.col("ssn_token").alias("token")),
        F.struct(F.lit("card_number").alias("column_group"), F.col("card_number_token").alias("token")),
    )).alias("u")).select("u.*").filter(F.col("token").isNotNull()).distinct()
    tm = token_map.dropDuplicates()
    groups = ("email", "ssn", "card_number")
    kept = tm.filter(F.col("column_group").isin(*groups)).join(used, ["column_group", "token"], "left_semi")
    return tm.filter(~F.col("column_group").isin(*groups)).unionByName(kept)


# --- caller-supplied tokens ---------------------------------------------------------------

TOKEN_MODES = ("DISABLE", "ENABLE", "ENABLE_STRICT")


def taken_tokens(requests: DataFrame, token_map: DataFrame) -> DataFrame:
    """Requests (request_index, ``_conflict``) that bring a token bound to another value."""
    supplied = requests.select("request_index", F.explode(F.array(*[
        F.struct(F.col(f"tokens_{f}").alias("token"), fcol(f).alias("value")) for f in TOKEN_FIELDS
    ])).alias("s")).select("request_index", "s.*").filter(F.col("token").isNotNull())
    tm = token_map.select("token", F.col("value").alias("_bound")).dropDuplicates()
    return (supplied.join(tm, "token")
            .filter(~F.col("_bound").eqNullSafe(F.col("value")))
            .select("request_index").distinct().withColumn("_conflict", F.lit(True)))


def supplied_tokens(ops: DataFrame, token_map: DataFrame, key: bytes) -> DataFrame:
    """Inserts that bring their own tokens, checked against the token mode and
    the token map.  Report: request_index, token_mode, email_token, error."""
    any_token = F.lit(False)
    for f in TOKEN_FIELDS:
        any_token = any_token | F.col(f"tokens_{f}").isNotNull()
    posts = persons_posts(ops).filter(any_token | F.col("token_mode").isNotNull())
    mode = F.coalesce(F.col("token_mode"), F.lit("DISABLE"))
    missing_for_value = F.lit(False)
    token_without_value = F.lit(False)
    for f in TOKEN_FIELDS:
        missing_for_value = missing_for_value | (fcol(f).isNotNull() & F.col(f"tokens_{f}").isNull())
        token_without_value = token_without_value | (fcol(f).isNull() & F.col(f"tokens_{f}").isNotNull())
    conflicts = taken_tokens(posts, token_map)
    j = posts.join(conflicts, "request_index", "left")
    error = (F.when((mode == "DISABLE") & any_token, F.lit("tokens not allowed with DISABLE"))
             .when(mode.isin("ENABLE", "ENABLE_STRICT") & ~any_token, F.lit("tokens required"))
             .when((mode == "ENABLE_STRICT") & missing_for_value, F.lit("token missing for a field"))
             .when(token_without_value, F.lit("token for a missing field"))
             .when(F.col("_conflict"), F.lit("token bound to another value"))
             .when(~mode.isin(*TOKEN_MODES), F.lit("invalid token mode")))
    j = j.withColumn("error", error)
    email_token = F.coalesce(F.col("tokens_email"), token_expr(key, fcol("email"), "email", "uuid"))
    return j.select("request_index", "token_mode",
                    F.when(F.col("error").isNull() & fcol("email").isNotNull(), email_token).alias("email_token"),
                    "error")


# --- ingest ---------------------------------------------------------------------------------

def ingest(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """Land POST requests: validate, then insert or upsert on e-mail.

    A request fails on an empty field, an over-long e-mail, a bad birth date,
    or a token given while the token mode is NULL or DISABLE.  Valid upserts
    of one e-mail share one record: the existing record with that e-mail if
    there is one, else one new record.  Every other valid request creates a
    record.  Report: request_index, record_id, error.

    An upsert whose e-mail matches no stored record but a valid plain insert
    updates the record that insert creates (the earliest one).
    """
    posts = persons_posts(ops)
    any_token = F.lit(False)
    for f in TOKEN_FIELDS:
        any_token = any_token | F.col(f"tokens_{f}").isNotNull()
    mode_off = F.col("token_mode").isNull() | (F.col("token_mode") == "DISABLE")
    error = F.coalesce(first_violation(posts), F.when(mode_off & any_token, F.lit("tokens not allowed")))
    posts = posts.withColumn("error", error)
    ok = F.col("error").isNull()
    is_upsert = ok & F.coalesce(F.col("upsert") == "email", F.lit(False)) & fcol("email").isNotNull()
    groups = (posts.filter(is_upsert).groupBy(fcol("email").alias("_ge"))
              .agg(F.min("request_index").alias("_gfirst")))
    existing = (persons.filter(F.col("email").isNotNull())
                .groupBy(F.col("email").alias("_ge")).agg(F.min("record_id").alias("_existing")))
    # a plain insert of the same e-mail creates the record the upserts then update
    plain = (posts.filter(ok & ~F.coalesce(F.col("upsert") == "email", F.lit(False)) & fcol("email").isNotNull())
             .groupBy(fcol("email").alias("_ge")).agg(F.min("request_index").alias("_plain")))
    gid = groups.join(existing, "_ge", "left").join(plain, "_ge", "left").select(
        "_ge", F.coalesce("_existing", new_record_id("persons", F.coalesce("_plain", "_gfirst"))).alias("_gid"))
    j = posts.join(gid, is_upsert & (fcol("email") == F.col("_ge")), "left")
    rid = (F.when(~ok, F.lit(None))
           .when(F.col("_gid").isNotNull(), F.col("_gid"))
           .otherwise(new_record_id("persons", F.col("request_index"))))
    return j.select("request_index", rid.alias("record_id"), "error")


def ingest_state(ops: DataFrame, persons: DataFrame, report: DataFrame) -> DataFrame:
    """The next persons table after an ingest: upserted records take the
    latest non-NULL value per field, new records their request's values."""
    ok = report.filter(F.col("error").isNull()).select("request_index", "record_id")
    body = persons_posts(ops).drop("record_id").join(ok, "request_index")
    agg = body.groupBy("record_id").agg(
        *[_latest_non_null(f).alias(f"_n_{f}") for f in FIELDS],
        F.max(F.struct("request_index", "received_at"))["received_at"].alias("_at"))
    old = persons.select("record_id", *[F.col(f).alias(f"_o_{f}") for f in FIELDS], "created_at",
                         "email_token", "ssn_token", "card_number_token")
    j = agg.join(old, "record_id", "left")
    cols = [F.coalesce(typed(f, F.col(f"_n_{f}")), F.col(f"_o_{f}")).alias(f) for f in FIELDS]
    tokens = [kept_token(f, F.col(f"_n_{f}"), "_o_") for f in ("email", "ssn", "card_number")]
    changed = j.select("record_id", *cols, *tokens, F.coalesce("created_at", "_at").alias("created_at"),
                       F.col("_at").alias("updated_at"))
    keep = persons.join(changed.select("record_id"), "record_id", "left_anti")
    return keep.unionByName(changed, allowMissingColumns=True)


# --- fields with a time to live ----------------------------------------------------------------

def expire_field(persons: DataFrame, field: str, as_of: str, days: int) -> DataFrame:
    """The table with a field and its token cleared where the row's last update
    is ``days`` or more before ``as_of``; ``expired`` tells where that cleared anything."""
    due = F.coalesce(F.col("updated_at") + F.make_dt_interval(days=F.lit(days)) <= F.to_timestamp_ntz(F.lit(as_of)), F.lit(False))
    held = F.col(field).isNotNull() | F.col(f"{field}_token").isNotNull()
    rows = persons.dropDuplicates().withColumns({"_due": due, "expired": due & held})
    return rows.withColumns({c: F.when(~F.col("_due"), F.col(c)) for c in (field, f"{field}_token")}).drop("_due")


def drop_cleared_tokens(token_map: DataFrame, before: DataFrame, after: DataFrame, field: str) -> DataFrame:
    """The token map without a field's tokens that rows held before and none holds after."""
    token = F.col(f"{field}_token").alias("_gone")
    gone = before.select(token).filter("_gone is not null").distinct().join(after.select(token).distinct(), "_gone", "left_anti")
    return token_map.join(gone, (F.col("token") == F.col("_gone")) & (F.col("column_group") == field), "left_anti")

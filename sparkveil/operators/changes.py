"""Ordered change logs: mixed POST, PUT, GET and DELETE requests.

A change log looks sequential, but its only cross-request dependencies are
narrow: a request on id X depends on earlier deletes of X and on earlier
``*`` deletes; an upsert on e-mail e depends on who holds e at that moment.
So instead of replaying requests one by one, both operators here compute,
per id and per e-mail, where those dependencies end (``first delete``,
``first *``, holding intervals), with joins and windows keyed by id or e-mail.
The final state is then a per-record ``max(struct(order, value))`` fold,
which combines map-side, so a hot record or e-mail costs one row per task
before the shuffle.

Transactional batches (:func:`apply_batches`) add one coupling: a batch that
fails rolls back all its requests, and whether it fails may depend on
deletes in earlier batches.  Outcomes are computed by iterating the
per-batch equations to their fixed point; as each batch depends only on
earlier ones, the iteration is exact after at most (longest dependency
chain + 1) rounds, typically two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkveil.operators import records as R
from sparkveil.operators.tokens import token_expr
from sparkveil.session import cut_lineage

METHODS = ("POST", "PUT", "GET", "DELETE")
NEEDS_ID = ("PUT", "GET", "DELETE")
BIG = 1 << 62


def _persons_requests(ops: DataFrame) -> DataFrame:
    return R.dedupe(ops.filter(F.col("table_name") == "persons"))


def _intrinsic_error(known_col: str = "_known") -> Column:
    """Failures that do not depend on the order of requests."""
    method = F.col("method")
    star = F.col("record_id") == "*"
    return (F.when(~method.isin(*METHODS), F.lit("unknown method"))
            .when(method.isin(*NEEDS_ID) & F.col("record_id").isNull(), F.lit("missing id"))
            .when(R.any_empty(), F.lit("empty value"))
            .when((method == "DELETE") & star, F.lit(None))
            .when(method.isin(*NEEDS_ID) & F.col(known_col).isNull(), F.lit("invalid id")))


def _with_known(req: DataFrame, persons: DataFrame) -> DataFrame:
    ids = persons.select(F.col("record_id").alias("_known"))
    return req.join(ids, F.col("record_id") == F.col("_known"), "left")


# --- transactional batches ------------------------------------------------------------

def _batch_requests(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """Requests on persons with what decides their fate, but for other batches.

    ``_brank`` is the batch's smallest request index, which orders batches
    without a global ranking; ``_wdel`` and ``_wstar`` are the first deletes of
    the same id and of all records inside the batch.
    """
    req = _persons_requests(ops)
    batches = req.groupBy("batch_id").agg(
        F.min("request_index").alias("_brank"),
        F.min(F.coalesce(F.col("continue_on_error"), F.lit(False)).cast("int")).alias("_cont"))
    r = (_with_known(req, persons).join(batches, "batch_id")
         .withColumns({"_ierr": _intrinsic_error(), "_empty": R.any_empty()}))
    r = r.withColumns({
        "_is_del": (F.col("method") == "DELETE") & F.col("_ierr").isNull() & (F.col("record_id") != "*"),
        "_is_star": (F.col("method") == "DELETE") & F.col("_ierr").isNull() & (F.col("record_id") == "*"),
        "_on_id": F.col("method").isin(*NEEDS_ID) & (F.col("record_id") != "*"),
    })
    r = cut_lineage(r.select("request_index", "batch_id", "method", "record_id", "_brank", "_cont",
                             "_ierr", "_empty", "_is_del", "_is_star", "_on_id"))
    w_del = (r.filter("_is_del").groupBy("record_id", "_brank")
             .agg(F.min("request_index").alias("_wdel")))
    w_star = r.filter("_is_star").groupBy("_brank").agg(F.min("request_index").alias("_wstar"))
    return cut_lineage(r.join(w_del, ["record_id", "_brank"], "left").join(w_star, "_brank", "left"))


def _settle(base: DataFrame, error_of) -> DataFrame:
    """Requests with ``error`` and ``applied``; ``error_of`` takes whether the
    record was deleted before.

    Whether a batch fails may depend on deletes in earlier ones, so the outcomes
    are worked out again until the deletes stay the same.
    """
    applied_dels = base.filter("_is_del").select("record_id", "_brank")   # optimistic start
    applied_star = base.filter("_is_star").select("_brank")
    # a batch is settled once all before it are, so every round settles one at least
    changed = 1
    while changed:
        prior_id = applied_dels.groupBy("record_id").agg(F.min("_brank").alias("_pdel"))
        prior_star = applied_star.agg(F.min("_brank").alias("_pstar"))
        e = base.join(prior_id, "record_id", "left").crossJoin(prior_star)
        gone = F.col("_on_id") & ((F.col("_pdel") < F.col("_brank")) | (F.col("_pstar") < F.col("_brank"))
                                  | (F.col("_wdel") < F.col("request_index")) | (F.col("_wstar") < F.col("request_index")))
        e = e.withColumn("error", error_of(F.coalesce(gone, F.lit(False))))
        failed_batches = (e.filter(F.col("error").isNotNull() & (F.col("_cont") == 0))
                          .select("_brank").distinct().withColumn("_rolled", F.lit(True)))
        e = e.join(failed_batches, "_brank", "left").withColumn(
            "applied", F.col("error").isNull() & F.col("_rolled").isNull())
        e = cut_lineage(e.drop("_pdel", "_pstar", "_rolled"))
        new_dels = e.filter(F.col("applied") & F.col("_is_del")).select("record_id", "_brank")
        new_star = e.filter(F.col("applied") & F.col("_is_star")).select("_brank")
        changed = (new_dels.exceptAll(applied_dels).limit(1).count()
                   + applied_dels.exceptAll(new_dels).limit(1).count()
                   + new_star.exceptAll(applied_star).limit(1).count()
                   + applied_star.exceptAll(new_star).limit(1).count())
        applied_dels, applied_star, outcome = new_dels, new_star, e
    return outcome


def apply_batches(ops: DataFrame, persons: DataFrame):
    """Run batches of mixed requests, in order, each all-or-nothing unless it
    continues on error.

    Returns (report, next_state).  The report has request_index, batch_id,
    method, applied and error; the state is the persons table after all
    batches.
    """
    outcome = _settle(_batch_requests(ops, persons), lambda gone: F.coalesce(F.col("_ierr"), F.when(gone, F.lit("invalid id"))))
    report = outcome.select("request_index", "batch_id", "method", "applied", "error")
    order = F.struct(F.col("_brank").alias("b"), F.col("request_index").alias("r"))
    # The rounds above carry no field values; they are joined to the requests that count.
    bodies = _persons_requests(ops).select(F.col("request_index"), *[R.fcol(f) for f in R.FIELDS], "received_at")
    applied = outcome.filter("applied").withColumn("_order", order).join(bodies, "request_index")
    return report, _fold_state(persons, applied)


def batch_outcomes(ops: DataFrame, persons: DataFrame) -> DataFrame:
    """What became of every request of every batch.

    A batch that doesn't continue on error ends at its first failure: that
    request is ``failed``, those before it are ``rolled_back`` and those after
    it ``not_run``.  All others are ``applied``, or ``failed`` by themselves.
    """
    missing = F.coalesce(F.col("_ierr").isin("missing id", "invalid id"), F.lit(False))
    unknown_id = F.col("method").isin(*NEEDS_ID) & F.coalesce(~F.col("_known_id"), F.lit(False))

    def error(gone: Column) -> Column:
        return (F.when(F.col("_ierr") == "unknown method", F.col("_ierr"))
                .when(gone | missing | unknown_id, F.lit("not found")).when(F.col("_empty"), F.lit("empty value")))

    ids = persons.select(F.col("record_id").alias("_stored"))
    base = _batch_requests(ops, persons)
    base = base.join(ids, F.col("record_id") == F.col("_stored"), "left").withColumn(
        "_known_id", F.col("_stored").isNotNull() | ((F.col("method") == "DELETE") & (F.col("record_id") == "*"))).drop("_stored")
    settled = _settle(base, error)
    ends = settled.filter(F.col("error").isNotNull() & (F.col("_cont") == 0)).groupBy("_brank").agg(F.min("request_index").alias("_end"))
    at = F.col("request_index")
    outcome = (F.when(F.col("_end").isNull(), F.when(F.col("error").isNull(), "applied").otherwise("failed"))
               .when(at < F.col("_end"), "rolled_back").when(at > F.col("_end"), "not_run").otherwise("failed"))
    return settled.join(ends, "_brank", "left").withColumn("outcome", outcome).select(
        "request_index", "batch_id", "outcome", F.when(F.col("outcome") == "failed", F.col("error")).alias("error"))


def _fold_state(persons: DataFrame, applied: DataFrame) -> DataFrame:
    """Persons after applied POST/PUT/DELETE requests ordered by ``_order``."""
    last_star = applied.filter(F.col("_is_star")).agg(F.max("_order").alias("_star"))
    deleted = applied.filter(F.col("_is_del")).select("record_id").distinct()
    survivors = (persons.join(deleted, "record_id", "left_anti")
                 .crossJoin(last_star).filter(F.col("_star").isNull()).drop("_star"))
    puts = applied.filter(F.col("method") == "PUT")
    kept = _updated(survivors, puts, "_order")
    posts = (applied.filter(F.col("method") == "POST").crossJoin(last_star)
             .filter(F.col("_star").isNull() | (F.col("_order") > F.col("_star"))))
    created = posts.select(R.new_record_id("persons", F.col("request_index")).alias("record_id"),
                           *R.record_values(posts), F.col("received_at").alias("created_at"),
                           F.col("received_at").alias("updated_at"))
    return kept.unionByName(created.select(*[c for c in created.columns if c in kept.columns]), allowMissingColumns=True)


def _updated(state: DataFrame, updates: DataFrame, order: str) -> DataFrame:
    """Rows after their updates: each field has the value of the last update
    that gives one.  A token stays with its value and is NULL after a change."""
    upd = updates.groupBy("record_id").agg(
        *[F.max(F.when(R.fcol(f).isNotNull(), F.struct(F.col(order), R.fcol(f).alias("v"))))["v"]
          .alias(f"_u_{f}") for f in R.FIELDS],
        F.max(F.struct(F.col(order), F.col("received_at").alias("v")))["v"].alias("_u_at"))
    return state.join(upd, "record_id", "left").select(
        "record_id", *[F.coalesce(R.typed(f, F.col(f"_u_{f}")), F.col(f)).alias(f) for f in R.FIELDS],
        *[R.kept_token(f, F.col(f"_u_{f}")) for f in R.FIELDS if f"{f}_token" in state.columns],
        *[c for c in state.columns if c == "created_at"], F.coalesce("_u_at", "updated_at").alias("updated_at"))


# --- change log with upserts ---------------------------------------------------------------

def apply_changes(ops: DataFrame, persons: DataFrame):
    """Fold the persons requests of a change log, in request-index order,
    into the next persons table.

    POST creates a record, unless ``upsert = 'email'`` and a record holds that
    exact e-mail at that moment; then it updates that record like a PUT.
    PUT overwrites the fields it gives; DELETE removes a record, ``*``
    removes all.  A request that fails changes nothing.

    Returns (next_state, failures) where failures has request_index and error.
    """
    req = _with_known(_persons_requests(ops), persons).withColumn("_ierr", _intrinsic_error())
    req = req.withColumn("_ri", F.col("request_index"))
    req = req.select("request_index", "_ri", "method", "record_id", "upsert", "_known",
                     "_ierr", *[R.fcol(f) for f in R.FIELDS], "received_at")
    ok0 = F.col("_ierr").isNull()
    is_del = ok0 & (F.col("method") == "DELETE") & (F.col("record_id") != "*")
    is_star = ok0 & (F.col("method") == "DELETE") & (F.col("record_id") == "*")
    # where each initial record's life ends
    star_times = req.filter(is_star).select(F.col("_ri").alias("_st"))
    first_star = star_times.agg(F.min("_st").alias("_fstar"))
    first_del = req.filter(is_del).groupBy("record_id").agg(F.min("_ri").alias("_fdel"))
    life = (persons.select("record_id", "email").join(first_del, "record_id", "left").crossJoin(first_star)
            .withColumn("_end", F.least(F.coalesce("_fdel", F.lit(BIG)), F.coalesce("_fstar", F.lit(BIG)))))
    j = req.join(life.select("record_id", "_fdel", "_end"), "record_id", "left").crossJoin(first_star)
    on_id = F.col("method").isin(*NEEDS_ID) & (F.col("record_id") != "*")
    alive = (F.col("_ri") < F.col("_end")) | ((F.col("_ri") == F.col("_fdel"))
                                                & (F.col("_fdel") < F.coalesce("_fstar", F.lit(BIG))))
    err = F.coalesce(F.col("_ierr"), F.when(on_id & ~F.coalesce(alive, F.lit(False)), F.lit("invalid id")))
    # every later branch (holders, upserts, updates, failures) reads the
    # resolved requests, so they are materialised once in the shared folder
    j = cut_lineage(j.withColumn("error", err))
    ok = F.col("error").isNull()

    # e-mail holding intervals of initial records: initial e-mail, then PUT e-mails
    puts_email = j.filter(ok & (F.col("method") == "PUT") & R.fcol("email").isNotNull()) \
        .select("record_id", F.col("_ri").alias("_from"), R.fcol("email").alias("email"))
    starts = (life.filter(F.col("email").isNotNull())
              .select("record_id", F.lit(-1).cast("long").alias("_from"), "email")
              .unionByName(puts_email))
    w = Window.partitionBy("record_id").orderBy("_from")
    holds = (starts.withColumn("_to", F.lead("_from").over(w))
             .join(life.select("record_id", "_end"), "record_id")
             .withColumn("_to", F.least(F.coalesce("_to", F.lit(BIG)), F.col("_end")))
             .select(F.col("email").alias("_hemail"), F.col("record_id").alias("_holder"), "_from", "_to"))

    posts = j.filter(ok & (F.col("method") == "POST"))
    upserts = posts.filter(F.coalesce(F.col("upsert") == "email", F.lit(False)) & R.fcol("email").isNotNull())
    a_hold = (upserts.select("_ri", R.fcol("email").alias("_e"))
              .join(holds, (F.col("_e") == F.col("_hemail")) & (F.col("_from") < F.col("_ri"))
                    & (F.col("_ri") < F.col("_to")))
              .groupBy("_ri").agg(F.min("_holder").alias("_a_target")))
    # epochs between '*' deletes; '*' requests are administrative and few, so
    # their times are gathered into one small array
    epoch_of = star_times.agg(F.sort_array(F.collect_list("_st")).alias("_stars"))
    posts = posts.join(a_hold, "_ri", "left").crossJoin(epoch_of).withColumn(
        "_epoch", F.size(F.filter("_stars", lambda s: s < F.col("_ri")))).drop("_stars")
    upsert_flag = F.coalesce(F.col("upsert") == "email", F.lit(False)) & R.fcol("email").isNotNull()
    candidate = ~upsert_flag | F.col("_a_target").isNull()
    first_creator = (posts.filter(candidate & R.fcol("email").isNotNull())
                     .groupBy(R.fcol("email").alias("_ce"), F.col("_epoch").alias("_cep"))
                     .agg(F.min("_ri").alias("_creator")))
    posts = posts.join(first_creator, (R.fcol("email") == F.col("_ce")) & (F.col("_epoch") == F.col("_cep")),
                       "left")
    target = (F.when(~upsert_flag, F.lit(None))
              .when(F.col("_a_target").isNotNull(), F.col("_a_target"))
              .when(F.col("_creator") < F.col("_ri"), R.new_record_id("persons", F.col("_creator"))))
    posts = posts.withColumn("_target", target)
    updates = (j.filter(ok & (F.col("method") == "PUT")).select("record_id", "_ri", "received_at",
                                                                 *[R.fcol(f) for f in R.FIELDS])
               .unionByName(posts.filter(F.col("_target").isNotNull())
                            .select(F.col("_target").alias("record_id"), "_ri", "received_at",
                                    *[R.fcol(f) for f in R.FIELDS])))
    creates = posts.filter(F.col("_target").isNull())
    # a created record lives until the next '*'
    last_star = star_times.agg(F.max("_st").alias("_lstar"))
    created = (creates.select(R.new_record_id("persons", F.col("_ri")).alias("record_id"), "_ri",
                              *R.record_values(creates), F.col("received_at").alias("created_at"),
                              F.col("received_at").alias("updated_at"))
               .crossJoin(last_star)
               .filter(F.col("_lstar").isNull() | (F.col("_ri") > F.col("_lstar"))).drop("_lstar"))
    initial = persons.join(life.filter(F.col("_end") < BIG).select("record_id"), "record_id", "left_anti")
    final = _updated(initial.unionByName(created.select(*[c for c in created.columns if c in initial.columns]), allowMissingColumns=True), updates, "_ri")
    other_tables = (R.dedupe(ops.filter(F.col("table_name") != "persons"))
                    .select("request_index", F.lit("unknown table").alias("error")))
    failures = j.filter(~ok).select("request_index", "error").unionByName(other_tables)
    return final, failures


# --- updates that bring their own tokens ----------------------------------------------------

def update_with_tokens(ops: DataFrame, persons: DataFrame, token_map: DataFrame, key: bytes):
    """PUT requests in request-index order, which may supply tokens as their token mode allows.

    A given value gets the supplied token, else the one that the token map has
    for it, else a new one.  Returns (report, next persons table, new token-map
    rows); the report shows each record's e-mail and token right after the request.
    """
    puts = R.dedupe(ops.filter(F.col("method") == "PUT"))
    mode = F.coalesce("token_mode", F.lit("DISABLE"))
    given = {f: (R.fcol(f).isNotNull(), F.col(f"tokens_{f}").isNotNull()) for f in R.TOKEN_FIELDS}
    any_token, stray, lacking = F.lit(False), F.lit(False), F.lit(False)
    for value, token in given.values():
        any_token, stray, lacking = any_token | token, stray | (token & ~value), lacking | (value & ~token)
    old = persons.select(F.col("record_id").alias("_known"), F.col("email").alias("_o_email"), F.col("email_token").alias("_o_token"))
    j = puts.join(old, F.col("record_id") == F.col("_known"), "left").join(R.taken_tokens(puts, token_map), "request_index", "left")
    error = (F.when(R.any_empty(), "empty value")
             .when((mode == "DISABLE") & any_token, "tokens not allowed")
             .when(mode.isin("ENABLE", "ENABLE_STRICT") & ~any_token, "tokens missing")
             .when(stray | ((mode == "ENABLE_STRICT") & lacking), "token mismatch")
             .when(~mode.isin(*R.TOKEN_MODES), "invalid mode")
             .when(F.col("_known").isNull(), "not found")
             .when(F.col("_conflict"), "token taken"))
    j = j.withColumn("error", error)
    fields = ("email", "ssn", "card_number")
    for f in fields:
        bound = token_map.filter(F.col("column_group") == f).groupBy(F.col("value").alias(f"_value_{f}")).agg(F.min("token").alias(f"_bound_{f}"))
        j = j.join(bound, R.fcol(f) == F.col(f"_value_{f}"), "left")
        minted = token_expr(key, R.fcol(f), f, "card" if f == "card_number" else "uuid")
        j = j.withColumn(f"_token_{f}", F.when(R.fcol(f).isNotNull(), F.coalesce(f"tokens_{f}", f"_bound_{f}", minted)))
    j = cut_lineage(j)
    ok = F.col("error").isNull()
    seen = R.running_values(j, {"email": F.when(ok, R.fcol("email")), "token": F.when(ok, F.col("_token_email"))})
    report = seen.select("request_index", "record_id", F.when(ok, F.coalesce("_r_email", "_o_email")).alias("email"),
                         F.when(ok, F.coalesce("_r_token", "_o_token")).alias("email_token"), "error")

    applied = j.filter(ok)
    latest = applied.groupBy(F.col("record_id").alias("_id")).agg(*[
        F.max(F.when(F.col(f"_token_{f}").isNotNull(), F.struct("request_index", F.col(f"_token_{f}").alias("v"))))["v"].alias(f"_new_{f}")
        for f in fields])
    # A token is replaced whenever its field is given, even by an equal value.
    state = _updated(persons, applied, "request_index").drop(*[f"{f}_token" for f in fields]) \
        .join(persons.select("record_id", *[f"{f}_token" for f in fields]), "record_id") \
        .join(latest, F.col("record_id") == F.col("_id"), "left") \
        .withColumns({f"{f}_token": F.coalesce(f"_new_{f}", f"{f}_token") for f in fields}).select(*persons.columns)
    tokens = applied.select(F.explode(F.array(
        F.struct(F.col("tokens_name").alias("token"), F.lit("name").alias("column_group"), R.fcol("name").alias("value")),
        *[F.struct(F.col(f"_token_{f}").alias("token"), F.lit(f).alias("column_group"), R.fcol(f).alias("value")) for f in fields]
    )).alias("t")).select("t.*").filter("token is not null").distinct()
    return report, state, tokens.join(token_map.select("token", "column_group", "value"), ["token", "column_group", "value"], "left_anti")

"""Request-by-request replays of change logs: the slow, obvious statement of
what the Spark fold must produce."""

from __future__ import annotations

import datetime as dt
import hashlib

FIELDS = ("name", "email", "phone_number", "ssn", "card_number", "card_expiry", "date_of_birth",
          "country", "counter", "profile")
STRING_FIELDS = tuple(f for f in FIELDS if f != "counter")
METHODS = ("POST", "PUT", "GET", "DELETE")


def new_id(ri: int) -> str:
    h = hashlib.sha256(f"record|persons|{ri}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def date_or_none(s):
    if s is None or len(s) != 10 or s[4] != "-" or s[7] != "-":
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def body(r) -> dict:
    out = {}
    for f in FIELDS:
        v = r[f"fields_{f}"]
        if f == "date_of_birth":
            v = date_or_none(v)
        if v is not None:
            out[f] = v
    return out


def any_empty(r) -> bool:
    return any(r[f"fields_{f}"] == "" for f in STRING_FIELDS)


def dedupe(ops):
    seen = {}
    for r in ops:
        seen.setdefault(r["request_index"], r)
    return [seen[k] for k in sorted(seen)]


def replay_changes(persons, ops):
    """Final persons state (record_id -> values) after the change log."""
    state = {p["record_id"]: {**{f: p[f] for f in FIELDS}, "updated_at": p["updated_at"], "_created": -1}
             for p in persons}
    for r in dedupe([o for o in ops if o["table_name"] == "persons"]):
        m, rid = r["method"], r["record_id"]
        if m not in METHODS or (m in ("PUT", "GET", "DELETE") and rid is None) or any_empty(r):
            continue
        if m == "DELETE" and rid == "*":
            state.clear()
            continue
        if m in ("PUT", "GET", "DELETE"):
            if rid not in state or m == "GET":
                continue
            if m == "DELETE":
                del state[rid]
            else:
                state[rid].update(body(r))
                state[rid]["updated_at"] = r["received_at"]
            continue
        email = r["fields_email"]
        if r["upsert"] == "email" and email is not None:
            initial = sorted(k for k, v in state.items() if v["email"] == email and v["_created"] < 0)
            created = sorted((v["_created"], k) for k, v in state.items()
                             if v["email"] == email and v["_created"] >= 0)
            target = initial[0] if initial else (created[0][1] if created else None)
            if target is not None:
                state[target].update(body(r))
                state[target]["updated_at"] = r["received_at"]
                continue
        rec = {f: None for f in FIELDS}
        rec.update(body(r))
        rec["updated_at"] = r["received_at"]
        rec["_created"] = r["request_index"]
        state[new_id(r["request_index"])] = rec
    return {k: {f: v[f] for f in (*FIELDS, "updated_at")} for k, v in state.items()}


def replay_batches(persons, ops):
    """(responses by request index, final state) of transactional batches."""
    state = {p["record_id"]: {**{f: p[f] for f in FIELDS}, "updated_at": p["updated_at"]} for p in persons}
    reqs = dedupe([o for o in ops if o["table_name"] == "persons"])
    batches: dict = {}
    for r in reqs:
        batches.setdefault(r["batch_id"], []).append(r)
    order = sorted(batches, key=lambda b: (min(r["request_index"] for r in batches[b]), b))
    responses = {}
    for b in order:
        rs = sorted(batches[b], key=lambda r: r["request_index"])
        cont = all(r["continue_on_error"] is True for r in rs)
        snapshot = {k: dict(v) for k, v in state.items()}
        failed, out = False, []
        for r in rs:
            m, rid = r["method"], r["record_id"]
            if m not in METHODS:
                err = "unknown method"
            elif m in ("PUT", "GET", "DELETE") and rid is None:
                err = "missing id"
            elif any_empty(r):
                err = "empty value"
            elif m == "DELETE" and rid == "*":
                err = None
            elif m in ("PUT", "GET", "DELETE") and rid not in state:
                err = "invalid id"
            else:
                err = None
            if err is None:
                if m == "DELETE" and rid == "*":
                    state.clear()
                elif m == "DELETE":
                    del state[rid]
                elif m == "PUT":
                    state[rid].update(body(r))
                    state[rid]["updated_at"] = r["received_at"]
                elif m == "POST":
                    rec = {f: None for f in FIELDS}
                    rec.update(body(r))
                    rec["updated_at"] = r["received_at"]
                    state[new_id(r["request_index"])] = rec
            failed = failed or err is not None
            out.append((r["request_index"], err))
        if failed and not cont:
            state = snapshot
            for ri, err in out:
                responses[ri] = (False, err)
        else:
            for ri, err in out:
                responses[ri] = (err is None, err)
    return responses, state

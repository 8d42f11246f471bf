"""Signed, short-lived token credentials (HS256 JSON web tokens).

A credential is ``signed_token_`` + ``header.payload.signature`` with
base64url parts and an HMAC-SHA256 signature, built and verified entirely in
Spark expressions.  It binds a token to a context and a lifetime so it can be
handed to a caller that may only resolve it in that context before it
expires.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.functions import crypto

PREFIX = "signed_token_"
HEADER = crypto.b64url(json.dumps({"alg": "HS256", "typ": "JWT"}, separators=(",", ":")).encode())
CLAIMS_SCHEMA = ("iss string, key string, aud string, iat long, exp long, sub string, "
                 "tok string, ctx string")


def b64url(c: Column) -> Column:
    """base64url without padding or line breaks."""
    return F.regexp_replace(F.translate(F.base64(c), "+/", "-_"), r"[=\r\n]", "")


def b64url_decode(c: Column) -> Column:
    return F.unbase64(F.translate(c, "-_", "+/"))


def _signature(secret: bytes, signing_input: Column) -> Column:
    return b64url(crypto.hmac_bytes(secret, signing_input))


def sign(df: DataFrame, token_col: str, key_id: str, secret: bytes, issued_at: int,
         ttl_seconds: int = 60, context: str | None = None, audience: str = "vault") -> DataFrame:
    """Add ``signed_token`` for every token; ``issued_at`` is epoch seconds."""
    if ttl_seconds <= 0:
        raise ValueError("lifetime must be positive")
    claims = F.struct(
        F.lit(key_id).alias("iss"), F.lit(key_id).alias("key"), F.lit(audience).alias("aud"),
        F.lit(issued_at).cast("long").alias("iat"),
        F.lit(issued_at + ttl_seconds).cast("long").alias("exp"),
        F.lit(key_id).alias("sub"), F.col(token_col).alias("tok"),
        F.lit(context).cast("string").alias("ctx"))
    payload = b64url(F.encode(F.to_json(claims), "UTF-8"))
    signing_input = F.concat(F.lit(HEADER), F.lit("."), payload)
    return df.withColumn("signed_token", F.concat(
        F.lit(PREFIX), signing_input, F.lit("."), _signature(secret, signing_input)))


def verify(df: DataFrame, signed_col: str, secret: bytes, expected_context: str | None,
           as_of: int) -> DataFrame:
    """Add ``tok`` (the bound token, when valid) and ``error``.

    Checks, in order: the signature (``invalid signature``), the context
    (``wrong context``) and the lifetime, ``as_of`` before ``exp``
    (``expired``).
    """
    body = F.when(F.col(signed_col).startswith(PREFIX),
                  F.expr(f"substring({signed_col}, {len(PREFIX) + 1})"))
    parts = F.split(body, r"\.", -1)
    h, p, s = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    well_formed = (F.size(parts) == 3) & (h == HEADER)
    good_sig = well_formed & (s == _signature(secret, F.concat(h, F.lit("."), p)))
    claims = F.from_json(F.decode(b64url_decode(p), "UTF-8"), CLAIMS_SCHEMA)
    out = df.withColumns({"_ok": F.coalesce(good_sig, F.lit(False)),
                          "_c": F.when(F.coalesce(good_sig, F.lit(False)), claims)})
    ctx_ok = (F.col("_c.ctx") == F.lit(expected_context)) if expected_context is not None \
        else F.col("_c.ctx").isNull()
    error = (F.when(~F.col("_ok"), F.lit("invalid signature"))
             .when(~F.coalesce(ctx_ok, F.lit(False)), F.lit("wrong context"))
             .when(~(F.lit(as_of) < F.col("_c.exp")), F.lit("expired")))
    return out.withColumn("error", error) \
        .withColumn("tok", F.when(F.col("error").isNull(), F.col("_c.tok"))) \
        .drop("_ok", "_c")

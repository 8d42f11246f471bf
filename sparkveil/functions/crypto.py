"""Keyed hashing and token shapes as Spark column expressions.

Tokens are HMAC-SHA256 (RFC 2104) digests built from two ``sha2`` calls, so
they run inside whole-stage codegen with no Python worker.  The padded key
halves appear as literals in the query plan (and so in event logs); deploy
with event logs in restricted storage.

A message is length-prefixed part by part, so ``("ab", "c")`` and
``("a", "bc")`` never hash alike.
"""

from __future__ import annotations

import base64
import hashlib
import hmac as _hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[str, str]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    ipad = bytes(b ^ 0x36 for b in key).hex()
    opad = bytes(b ^ 0x5C for b in key).hex()
    return ipad, opad


def hmac_hex(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a string or binary column, as 64 lower-case hex digits."""
    ipad, opad = _pads(key)
    inner = F.sha2(F.concat(F.unhex(F.lit(ipad)), message.cast("binary")), 256)
    return F.sha2(F.concat(F.unhex(F.lit(opad)), F.unhex(inner)), 256)


def hmac_bytes(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 as 32 raw bytes."""
    return F.unhex(hmac_hex(key, message))


def message(*parts: Column | str) -> Column:
    """Length-prefixed concatenation ``len:part|len:part...`` of string parts;
    NULL if any part is NULL."""
    pieces = []
    for i, p in enumerate(parts):
        c = F.lit(p) if isinstance(p, str) else p.cast("string")
        if i:
            pieces.append(F.lit("|"))
        pieces += [F.length(c).cast("string"), F.lit(":"), c]
    return F.concat(*pieces)


def digest(key: bytes, *parts: Column | str) -> Column:
    """Keyed hex digest of several parts; NULL if any part is NULL.

    Every step propagates NULL on its own, with no conditional around the
    hash, so Catalyst computes the digest once per row even when a token
    shape reads it several times (common subexpressions are only shared
    outside conditional branches).
    """
    return hmac_hex(key, message(*parts))


def uuid_shape(hex_digest: Column) -> Column:
    """Format 32 hex digits as ``8-4-4-4-12``."""
    h = hex_digest
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-"),
                    F.substring(h, 13, 4), F.lit("-"), F.substring(h, 17, 4), F.lit("-"),
                    F.substring(h, 21, 12))


def card_shape(hex_digest: Column) -> Column:
    """Sixteen digits in four groups of four joined by ``-``.

    Takes 60 bits of the digest (fits a signed long) modulo 10^16.
    """
    n = F.pmod(F.conv(F.substring(hex_digest, 1, 15), 16, 10).cast("long"),
               F.lit(10 ** 16))
    d = F.lpad(n.cast("string"), 16, "0")
    return F.concat(F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 4), F.lit("-"),
                    F.substring(d, 9, 4), F.lit("-"), F.substring(d, 13, 4))


def email_shape(hex_digest: Column) -> Column:
    """An address made of 24 hex digits at a reserved, non-routable domain."""
    return F.concat(F.substring(hex_digest, 1, 24), F.lit("@vault.invalid"))


def hex_shape(hex_digest: Column, length: int = 20) -> Column:
    """The first ``length`` hex digits, as used for tokens inside text."""
    return F.substring(hex_digest, 1, length)


SHAPES = {
    "uuid": uuid_shape,
    "card": card_shape,
    "email": email_shape,
    "hex": hex_shape,
}


def shaped(hex_digest: Column, shape: str) -> Column:
    """Apply a named token shape (``uuid``, ``card``, ``email``, ``hex``)."""
    try:
        fn = SHAPES[shape]
    except KeyError:
        raise ValueError(f"unknown token shape {shape!r}") from None
    return fn(hex_digest)


# --- plain-Python counterparts, for verifying tokens outside Spark ----------

def py_message(*parts: str) -> bytes:
    return "|".join(f"{len(p)}:{p}" for p in parts).encode("utf-8")


def py_hmac_hex(key: bytes, data: bytes) -> str:
    return _hmac.new(key, data, hashlib.sha256).hexdigest()


def b64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode("ascii")

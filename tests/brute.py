"""Plain-Python statements of the detection and replacement rules, used as
brute-force references for the Spark operators."""

from __future__ import annotations

import re

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
TYPES = {
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "SSN": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "CREDIT_CARD": r"[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}",
    "IP_ADDRESS": OCTET + r"(?:\." + OCTET + r"){3}",
}


def spans(text: str, types=("EMAIL_ADDRESS", "SSN", "CREDIT_CARD", "IP_ADDRESS")):
    """Candidates of each type on their own, then the earliest start wins and,
    at one start, the longest match."""
    cands = []
    for label in types:
        pat = re.compile(r"(?<![A-Za-z0-9])(?:" + TYPES[label] + r")(?![A-Za-z0-9])")
        for m in pat.finditer(text):
            cands.append((m.start(), -(m.end() - m.start()), label, m.group()))
    cands.sort()
    kept, end = [], -1
    for start, neg_len, label, value in cands:
        if start >= end:
            kept.append((label, value, start, start - neg_len))
            end = start - neg_len
    return kept


def replace(text: str, rep) -> str:
    out, pos = [], 0
    for i, (label, value, s, e) in enumerate(spans(text)):
        out.append(text[pos:s])
        out.append(rep(i, label, value))
        pos = e
    out.append(text[pos:])
    return "".join(out)


def counter_labels(text: str) -> str:
    seen: dict = {}

    def rep(i, label, value):
        key = (label, value)
        if key not in seen:
            seen[key] = sum(1 for k in seen if k[0] == label) + 1
        return f"[{label}_{seen[key]}]"
    return replace(text, rep)


def is_blank(text) -> bool:
    return text is None or text.strip() == "" and not any(c == "​" for c in text)

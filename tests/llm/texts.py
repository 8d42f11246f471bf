"""Made-up documents for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(2 + k % 5)) for k in (rng.randrange(size) for _ in range(n))]


def documents(seed: int = 3) -> list[tuple]:
    """Plain texts, exact copies, a chain of ever more edited copies, and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(sentence(rng, rng.randrange(30, 120))) for _ in range(40)]
    base = sentence(rng, 150)
    for _ in range(30):
        base = list(base)
        base[rng.randrange(len(base))] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(base))
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        texts.append("  ".join(copy).upper())
    texts += [texts[0], texts[0], texts[1], None, "", "  \n\t ", "one", "One", "two words", "a b c d", "a b c d e",
              "a b c d e", "é x ß 日本 \U0001f600 end", "line one here\nline one here\n\n\nline two", "x " * 500, "y" * 3000,
              "| # $ & <b> *bold* % |\n| # $ & <b> *bold* % |", "tail\x0bwith\x0cfeeds\x1cand breaks"]
    return [(i + 1, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]

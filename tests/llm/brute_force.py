"""What the corpus operators should return, worked out one row at a time."""

from __future__ import annotations

import re

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8"))


def without_repeats(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, bytes]]:
    """Words, removed words and what is left of each text."""
    seen: set[tuple[bytes, ...]] = set()
    out = {}
    for doc_id in sorted(texts):
        own = words(texts[doc_id])
        grams = [tuple(own[i : i + size]) for i in range(len(own) - size + 1)]
        gone = {i + k for i, g in enumerate(grams) if g in seen for k in range(size)}
        seen.update(grams)
        out[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def shingles(text: str | None, size: int) -> frozenset[tuple[bytes, ...]]:
    own = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    if len(own) < size:
        return frozenset([tuple(own)] if own else [])
    return frozenset(tuple(own[i : i + size]) for i in range(len(own) - size + 1))


def groups(ids: list[int], linked) -> dict[int, int]:
    """The least id that links lead to from each one; every pair is tried."""
    least = {i: i for i in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least

"""Where strings of a repetitive text occur again, from a run-compressed Burrows-Wheeler transform.

The transform lists the symbol before each suffix, the suffixes in order. In repetitive text it has
few runs of equal symbols. Only at the ends of runs is a suffix compared with its neighbour in that
order; everywhere else its match is one symbol shorter than that of the position before it, so
lengths stream through the text from one sampled run end to the next.
"""

from __future__ import annotations

import numpy as np

_PACKED = 4  # symbols of nine bits that the first keys hold
_PLACE_BITS = 21  # two ranks and a place fill one integer, which sorts much faster than keys with their places beside them
MOST_SYMBOLS = 1 << _PLACE_BITS


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort((keys << _PLACE_BITS) | np.arange(len(keys)))
    order = ordered & (MOST_SYMBOLS - 1)
    ordered >>= _PLACE_BITS
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return order, ranks


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The order of all suffixes, and the ranks of the strings of 4, 8, 16, ... symbols at each place."""
    if len(symbols) >= MOST_SYMBOLS:
        raise ValueError(f"an index holds fewer than {MOST_SYMBOLS} symbols")
    padded = np.r_[symbols.astype(np.int64), np.zeros(_PACKED, np.int64)]
    keys = np.zeros(len(symbols), dtype=np.int64)
    for step in range(_PACKED):
        keys = (keys << 9) | padded[step : step + len(symbols)]
    order, ranks = _ranks(keys)
    length, levels = _PACKED, [(_PACKED, ranks.astype(np.int32))]
    while len(symbols) and ranks[order[-1]] < len(symbols) - 1:
        following = np.zeros(len(symbols), dtype=np.int64)
        following[:-length] = ranks[length:] + 1
        order, ranks = _ranks((ranks << _PLACE_BITS) | following)
        length *= 2
        levels.append((length, ranks.astype(np.int32)))
    return order, levels


def _common(symbols: np.ndarray, levels: list[tuple[int, np.ndarray]], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at `one` and `other` share."""
    size, shared = len(symbols), np.zeros(len(one), dtype=np.int64)
    for length, ranks in [*reversed(levels), *[(1, symbols)] * (_PACKED - 1)]:
        a, b = one + shared, other + shared
        inside = np.maximum(a, b) < size
        a, b = np.minimum(a, size - 1), np.minimum(b, size - 1)
        shared += length * (inside & (ranks[a] == ranks[b]))
    return shared


def longest_matches(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest string from there that also starts elsewhere.

    Symbols are positive integers below 512.
    """
    size = len(symbols)
    if size < 2:
        return np.zeros(size, dtype=np.int64)
    order, levels = sort_suffixes(symbols)
    before = np.where(order > 0, symbols[order - 1].astype(np.int64), -1)
    change = np.flatnonzero(before[1:] != before[:-1])  # a run ends in this row, another begins in the next
    best = np.zeros(size, dtype=np.int64)
    for sampled, neighbour in ((order[change + 1], order[change]), (order[change], order[change + 1])):
        reach = np.zeros(size, dtype=np.int64)
        reach[sampled] = sampled + _common(symbols, levels, sampled, neighbour)
        np.maximum(best, np.maximum.accumulate(reach) - np.arange(size), out=best)
    return best


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of `length` bytes begin that also start elsewhere in the texts."""
    if not texts:
        return []
    symbols = np.concatenate([np.r_[np.frombuffer(t, dtype=np.uint8).astype(np.int16) + 2, np.int16(1)] for t in texts])
    found = longest_matches(symbols) >= length
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [np.flatnonzero(found[end - len(t) - 1 : end - length]) if len(t) >= length else np.zeros(0, np.int64) for t, end in zip(texts, ends.tolist())]

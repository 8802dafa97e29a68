"""Fast word hashing shared by the text operators.

A word is a run of letters and digits, compared in lower case.  Hashes are
computed for a whole batch of texts at once: each word is a polynomial over
its code points, taken as a difference of running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BATCH_CHARS = 1 << 18


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.frombuffer(b"".join(b"\1" if chr(c).isalnum() else b"\0" for c in range(0x110000)), np.bool_)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _new_power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)


@lru_cache(maxsize=1)
def _usual_power_tables() -> tuple[np.ndarray, np.ndarray]:
    return _new_power_tables(2 * BATCH_CHARS)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of at least ``size`` powers; those for longer texts are not kept."""
    return _usual_power_tables() if size <= 2 * BATCH_CHARS else _new_power_tables(size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def hash_words(texts: list[str], longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one
    more entry than texts).  With ``longest``, only so many leading characters
    of each word count."""
    lowered = [t.lower() for t in texts]
    chars = codes("\n".join([*lowered, ""]))
    inside = np.zeros(len(chars) + 2, np.bool_)
    inside[1:-1] = word_characters()[chars]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if longest:
        ends = np.minimum(ends, starts + longest)
    power, inverse = _power_tables(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * power[:len(chars)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    return hashes, np.searchsorted(starts, text_starts)


def by_size(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` characters; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))

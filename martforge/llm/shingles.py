"""Word shingles of a text as sorted 64-bit hashes, computed with whole-array steps.

Words are what stands between ASCII blanks, with A-Z lower-cased.  A text of
fewer words than a shingle has its whole word sequence as its only shingle; a
text without words has none.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Bytes of a text that are hashed at once; each takes some fifty bytes of memory meanwhile.
BLOCK = 1 << 20
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _powers_up_to(n: int):
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, x))), dtype=np.uint64)
                        for x in (_BASE, _INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order.  Long texts are hashed in blocks, cut at blanks."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if len(raw) <= BLOCK:
        return _hashes(raw)
    blanks = np.flatnonzero(_BLANK[raw])
    cuts = np.searchsorted(blanks, np.arange(BLOCK, len(raw), BLOCK))
    return np.concatenate([_hashes(block) for block in np.split(raw, np.unique(blanks[cuts[cuts < len(blanks)]]))])


def _hashes(raw: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[raw]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _powers_up_to(len(raw) + 1)
    # Differences of one running sum give every word's polynomial; the inverse
    # power moves it back to the word's own start.
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * power[:len(raw)], dtype=np.uint64)))
    return mix((total[end] - total[start]) * inverse[start])


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted hashes."""
    words = word_hashes(text)
    k = min(size, len(words))
    if not k:
        return words
    out = np.full(len(words) - k + 1, np.uint64(k))
    for j in range(k):
        out = out * _STEP + words[j:len(words) - k + 1 + j]
    return np.unique(mix(out))

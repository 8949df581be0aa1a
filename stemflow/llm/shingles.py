"""Word shingles of a text as sets of 64-bit hashes, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240611)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POSITION_WEIGHTS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the base, modulo 2**64."""
    powers = np.full(max(count, 1), _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_SHORT_POWERS = _powers(256)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order.

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    Null and blank texts have no words.
    """
    return hashed((text or "").encode("utf-8", "surrogatepass").lower().split())


def hashed(words: list[bytes]) -> np.ndarray:
    """One hash per non-empty word."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(words), dtype=np.uint8)
    within = np.arange(len(letters)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    return mixed(np.add.reduceat(_BYTE_VALUES[letters] * powers[within], starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _POSITION_WEIGHTS[k % 64]
        if k % 64 == 63:
            total = mixed(total)
    return np.unique(mixed(total))

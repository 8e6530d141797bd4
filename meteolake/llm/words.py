"""Words of a text as bytes, and 64-bit hashes of them that agree on every machine.

Words are runs of characters other than space and \\t to \\r, which is what
``bytes.split`` takes apart.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _FACTORS[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash per word: a polynomial over random byte values."""
    if not words:
        return np.empty(0, np.uint64)
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends + 1 - starts
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    inside = np.arange(len(text)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(_BYTES[text] * powers[inside], starts))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; with fewer words (but some), one for them all."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total += hashes[k : k + n] * _FACTORS[k + 1]
    return mixed(total)

"""Fast word and shingle hashing of raw text, shared by the text operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashing works on the UTF-8 bytes
of a text with a fixed number of numpy passes, so its cost per byte does not
depend on how many words the text holds.
"""

from __future__ import annotations

import numpy as np

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX_1
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo 2 ** 64."""
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# A random value for each byte, and powers of an odd base and of its inverse:
# the hash of a word is the sum of value * base ** position over its bytes.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if size > len(_UP):
        count = 1 << (size - 1).bit_length()
        if count > 1 << 20:  # longer texts get tables of their own, freed afterwards
            return _powers(_BASE, size), _powers(_INVERSE, size)
        _UP, _DOWN = _powers(_BASE, count), _powers(_INVERSE, count)
    return _UP, _DOWN


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: bytes, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """64-bit hashes of the words of a text, in order."""
    starts, ends = spans if spans is not None else word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(data) + 1)
    raw = np.frombuffer(data, dtype=np.uint8)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_STEP) + words[k : len(words) - size + 1 + k])
    return total


def shingle_hashes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of all runs of ``size`` words, and the word at
    which each first starts.  A shorter text counts as one shingle, a text
    without words has none."""
    if not len(words):
        return words, np.zeros(0, dtype=np.int64)
    return np.unique(run_hashes(words, min(size, len(words))), return_index=True)


def shingle_places(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``size`` words its shingle's number, and how often each
    shingle occurs."""
    _, codes, counts = np.unique(run_hashes(words, size), return_inverse=True, return_counts=True)
    return codes, counts

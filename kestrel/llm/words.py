"""Words and rolling hashes of UTF-8 text, computed with numpy inside tasks.

Hashes here only bring candidates together; whoever uses them compares the
words themselves afterwards.
"""

from __future__ import annotations

import numpy as np

#: Bytes between words: space, tab, line feed, vertical tab, form feed and
#: carriage return - the same set that ``bytes.split()`` splits on.
BLANKS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODE = _RANDOM.integers(1, 2**63, size=4096, dtype=np.uint64) | np.uint64(1)
_STEP_CODE = _RANDOM.integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)


def binary_values(column) -> list[bytes]:
    """The values of an Arrow text column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast("binary").to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is usable."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``, in order."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[codes]
    if not inside.any():
        return np.empty(0, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    terms = _BYTE_CODE[codes[inside]] * _PLACE_CODE[place & 4095]
    return mix(np.add.reduceat(terms, starts))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        total += words[step:step + count] * _STEP_CODE[step]
    return mix(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span, best = 1, values
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = width - span
    return np.minimum(best[:-rest], best[rest:]) if rest else best

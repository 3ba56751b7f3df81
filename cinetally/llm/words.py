"""Words of a text and 64-bit hashes of word sequences, computed with numpy.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). All
functions work on one whole text at a time and run inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse; kept for later calls."""
    if not _powers or len(_powers[0]) < n:
        size = max(2 * n, 1 << 14)
        _powers[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, BASE_INVERSE)]
    return _powers[0][:n], _powers[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, equal for equal contents.

    Polynomial hashes from one running sum: the power at a span's start is
    divided out again, so the position of a span does not matter.
    """
    forward, inverse = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive words; empty if there are fewer words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return span_hashes(words, starts, starts + length) if len(starts) and length else np.zeros(0, np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text with A-Z lower-cased, as sorted hashes.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words, or NULL, has none.
    """
    words = word_hashes((text or "").encode().lower())
    return distinct(window_hashes(words, min(size, len(words))))

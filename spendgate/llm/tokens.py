"""Words of a text as numbers: spans, hashes, and hashes of word windows."""

from __future__ import annotations

import re

import numpy as np

_PART, _GAP = 1 << 20, re.compile(rb"[\x20\x09-\x0D]")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the entropy of polynomial hashes over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space; long texts are read in parts, which bounds memory."""
    parts, start = [], 0
    while start < len(text) or not parts:
        gap = _GAP.search(text, start + _PART)
        end = gap.start() if gap else len(text)
        parts.append(_part_hashes(text[start:end]))
        start = end
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _part_hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, dtype=np.uint8)
    gap = np.concatenate([[True], _SPACE[raw], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    longest = int((ends - starts).max())
    powers = np.cumprod(np.full(longest, _BASE, dtype=np.uint64))
    # Place of each byte in its word; the gap after a word counts on and is worth nothing.
    begun = np.zeros(len(raw), dtype=np.int64)
    begun[starts] = starts
    place = np.arange(len(raw)) - np.maximum.accumulate(begun)
    worth = (raw.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest - 1)]
    worth[gap[1:-1]] = 0
    return mixed(np.add.reduceat(worth, starts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive words.

    Hashes of windows of 1, 2, 4, ... words are joined to the wanted width:
    a window followed by ``n`` words hashes to hash * base**n + their hash.
    """
    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    joined, covered, part, size = np.zeros(count, dtype=np.uint64), 0, words, 1
    while size <= width:
        shift = np.uint64(pow(_BASE, size, _WRAP + 1))
        if width & size:
            joined = joined * shift + part[covered:covered + count]
            covered += size
        part = part[:-size] * shift + part[size:]
        size *= 2
    return mixed(joined)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])

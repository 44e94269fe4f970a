"""Vectorised words: 64-bit hashes of every word and word window of an Arrow batch of texts.

Words are runs of characters other than ASCII white space. A batch is hashed byte by byte in NumPy,
so no Python object is made per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward = np.cumprod(np.full(size, _BASE, np.uint64))
    return forward, np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def word_hashes(texts: list[bytes], fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has the words bounds[i] to bounds[i + 1]."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    byte_values = _byte_values(fold_case)
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        size = CHUNK_BYTES
        while at + size < len(data) and not (cut := np.flatnonzero(_SPACE[data[at + size // 2 : at + size]])).size:
            size *= 2
        end = len(data) if at + size >= len(data) else at + size // 2 + int(cut[-1])
        chunk = data[at:end]
        edges = np.flatnonzero(np.diff(_SPACE[chunk], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        forward, backward = _powers(size)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(byte_values[chunk] * forward[: len(chunk)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * backward[first]))
        starts.append(first + at)
        at = end
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `width` consecutive words of one text, and the word each starts at."""
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - width + 1, 0)
    starts = np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    total = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        total += hashes[offset : offset + len(total)] * np.uint64(pow(_BASE, offset, 1 << 64))
    return mix(total[starts] if len(total) else np.empty(0, np.uint64)), starts

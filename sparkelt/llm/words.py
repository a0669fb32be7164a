"""Whole batches of texts as arrays of word hashes.

Words are runs of bytes other than ASCII white space in the UTF-8 text, after lower-casing A-Z.
A batch is hashed by a few numpy passes over one byte buffer, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = mix(np.arange(1001, 1001 + 4096, dtype=np.uint64)) | np.uint64(1)


@dataclass
class WordBatch:
    """Word hashes of many texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(texts: list[str | None], limit: int = 1 << 20) -> Iterable[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters (a longer text forms its own)."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: list[str | None], opening: int | None = None, cut: int | None = None) -> WordBatch:
    """The 64-bit hash of every word of every text; null counts as empty. With ``opening`` only
    that many first bytes of a word count; with ``cut`` words are cut into parts of that many bytes."""
    parts = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    sizes = np.fromiter((len(part) + 1 for part in parts), dtype=np.int64, count=len(parts))
    buffer = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    inside = ~_SPACE[buffer]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return WordBatch(np.zeros(0, dtype=np.uint64), bounds)
    place = np.arange(len(buffer), dtype=np.int64)
    place -= np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(buffer)]])))
    if cut is not None:
        place %= cut
        starts = np.flatnonzero(inside & (place == 0))
        bounds = np.searchsorted(starts, ends)
    counted = inside if opening is None else inside & (place < opening)
    values = _BYTES[buffer] * _PLACES[place & 4095]
    values += (place >> 12).astype(np.uint64) * _ODD
    values *= counted
    return WordBatch(mix(np.add.reduceat(values, starts)), bounds)


def shingles(words: WordBatch, size: int = 5) -> WordBatch:
    """Hashes of every run of ``size`` words within a text. A shorter, non-empty text has one
    shingle of all its words."""
    counts = words.counts
    total = len(words.hashes)
    if not total:
        return WordBatch(words.hashes, words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(size - 1, dtype=np.uint64)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(total) - words.bounds[:-1][text_of]
    left = counts[text_of] - at
    values = np.zeros(total, dtype=np.uint64)
    for step in range(size):
        values = values * _ODD + padded[step : step + total] * (left > step)
    keep = (left >= size) | (at == 0)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return WordBatch(mix(values[keep]), np.concatenate([[0], np.cumsum(lengths)]))

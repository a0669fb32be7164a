"""Runs of words that repeat with a period, found by block convolution.

A run of period q, four or more periods long, holds an aligned block of L words for the power of two
with L <= q < 2L, and the same block again q words later. So at each scale L every block is compared
with the L windows that start L to 2L-1 words after it. The sum of squared differences of all these
windows comes from one convolution, computed exactly by a number theoretic transform: it is zero where
the window repeats the block. Each such distance is then extended word by word to the whole run.

Blocks with a word that does not come again within 2L words cannot repeat and are left out, as are those
within a run that is known already. So plain text costs little more than this test.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.words import slices

#: Shortest run: so many periods, and so many words.
PERIODS, WORDS = 4, 6
#: 3 * 2**30 + 1 has roots of unity for transforms of up to 2**30 words, and its products fit 64 bits.
_PRIME, _ROOT = np.uint64(3 * 2**30 + 1), 5
_TRANSFORM_WORDS = 1 << 20
_RESULT = ("n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
           "runs_sha256 string, collapsed_sha256 string")


@lru_cache(maxsize=64)
def _powers(root: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a root, by doubling."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), int(_PRIME))) % _PRIME])
    return powers[:count]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number theoretic transform of each row (a power of two long), by the Stockham scheme."""
    count, size = rows.shape
    root = pow(_ROOT, (int(_PRIME) - 1) // size, int(_PRIME))
    if inverse:
        root = pow(root, -1, int(_PRIME))
    half, stride = size // 2, 1
    while half:
        pairs = rows.reshape(count, 2, half, stride)
        first, second = pairs[:, 0], pairs[:, 1]
        turn = _powers(pow(root, stride, int(_PRIME)), half)[None, :, None]
        rows = np.stack([(first + second) % _PRIME, (first + _PRIME - second) % _PRIME * turn % _PRIME], axis=2).reshape(count, size)
        half, stride = half // 2, stride * 2
    return rows * np.uint64(pow(size, -1, int(_PRIME))) % _PRIME if inverse else rows


def repeats(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of ``size`` words comes again ``size`` to ``2 * size - 1`` words later: the starts
    of the blocks and the distances. ``words`` are numbers below 2**31, with enough others at the end."""
    starts, distances = [], []
    step = max(_TRANSFORM_WORDS // (2 * size), 1)
    for at in range(0, len(blocks), step):
        some = blocks[at:at + step]
        block = np.zeros((len(some), 2 * size), dtype=np.uint64)
        block[:, :size] = words[some[:, None] + np.arange(size)]
        window = words[some[:, None] + np.arange(size, 3 * size)].astype(np.uint64)
        own = (block * block % _PRIME).sum(axis=1) % _PRIME
        sums = np.cumsum(window * window % _PRIME, axis=1)
        theirs = (sums[:, size - 1:-1] - np.concatenate([np.zeros((len(some), 1), dtype=np.uint64), sums[:, :size - 1]], axis=1)) % _PRIME
        turned = np.roll(block[:, ::-1], 1, axis=1)  # so that the product sums at equal places
        products = _transform(_transform(turned) * _transform(window) % _PRIME, inverse=True)[:, :size]
        differences = (own[:, None] + theirs + 2 * (_PRIME - products)) % _PRIME
        which, distance = np.nonzero(differences == 0)
        starts.append(some[which])
        distances.append(distance + size)
    return np.concatenate(starts), np.concatenate(distances)


def _same(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, forwards (1) or backwards (-1), equal those ``distance`` later."""
    count, look = 0, 32
    while True:
        if step > 0:
            one = words[at + count:at + count + look]
            two = words[at + count + distance:at + count + distance + look]
            one = one[:len(two)]
        else:
            low = max(at - count - look + 1, 0)
            one, two = words[low:at - count + 1][::-1], words[low + distance:at - count + 1 + distance][::-1]
        differ = np.flatnonzero(one != two)
        if len(differ):
            return count + int(differ[0])
        count += len(one)
        if len(one) < look:
            return count
        look *= 4


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers from 0 up, as (start, length, period) in this order."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n + 1, dtype=np.int64)
    following = words[order[1:]] == words[order[:-1]]
    again[order[:-1][following]] = (order[1:] - order[:-1])[following]
    found: list[tuple[int, int, int]] = []
    inside = np.arange(n)  # the end of the known run that starts first and holds a word, else the word itself
    size = 1
    while PERIODS * size <= n:
        blocks = np.arange(0, n - size + 1, size)
        near = np.maximum.reduceat(again[:len(blocks) * size], blocks) < 2 * size
        blocks = blocks[near & (inside[blocks] < blocks + 3 * size)]
        if len(blocks):
            padded = np.concatenate([words, np.full(3 * size, words.max() + 1, dtype=words.dtype)])
            seen: dict[int, int] = {}
            new = []
            for start, distance in zip(*(part.tolist() for part in repeats(padded, blocks, size))):
                until = start + distance + size
                if until <= seen.get(distance, 0) or until <= inside[start]:
                    continue
                ahead = _same(words, start, distance, 1)
                if ahead < size:
                    continue
                first = start - _same(words, start - 1, distance, -1) if start else 0
                end = start + ahead + distance
                seen[distance] = end
                if end - first >= max(PERIODS * distance, WORDS) and _least_period(words[first:end], distance):
                    new.append((first, end - first, distance))
            for first, length, _ in new:
                np.maximum(inside[first:first + length], first + length, out=inside[first:first + length])
            found += new
        size *= 2
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def _least_period(run: np.ndarray, period: int) -> bool:
    """Whether no smaller period divides this one (with four periods, no other could be smaller)."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            smaller = period // factor
            if (run[smaller:] == run[:-smaller]).all():
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _report(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    best = (None,) * 4
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
        if best[0] is None or length * best[2] > best[1] * period:
            best = (start, length, period, 1000 * length // period)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    left = words if not runs else [word for word, kept in zip(words, keep.tolist()) if kept]
    return (len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(left)).hexdigest())


def _reports(texts: list[str | None]) -> list[tuple]:
    """The texts are searched as one sequence, with a number of its own between every two."""
    each = [(text or "").encode("utf-8", "replace").split() for text in texts]
    numbers: dict[bytes, int] = {}
    for words in each:
        numbers.update(dict.fromkeys(words, 0))
    numbers = dict(zip(numbers, range(len(numbers))))
    parts, ends, at = [], [], 0
    for place, words in enumerate(each):
        parts += [np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)), [len(numbers) + place]]
        at += len(words) + 1
        ends.append(at)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in each]
    for start, length, period in find_runs(np.concatenate(parts)):
        place = int(np.searchsorted(ends, start, side="right"))
        runs[place].append((start - (ends[place - 1] if place else 0), length, period))
    return [_report(words, found) for words, found in zip(each, runs)]


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _RESULT.split(", ")]
    for texts in batches:
        values, found = texts.tolist(), []
        for start, end in slices(values, 1 << 20):
            found += _reports(values[start:end])
        yield pd.DataFrame(found, columns=names).astype({name: "Int64" for name in names[:5]})


def periodic_runs(text: Column) -> Column:
    """A struct about the runs in a text's words (up to ASCII white space, case counts).

    A run is a longest stretch of words with a smallest period, of at least ``PERIODS`` periods and
    ``WORDS`` words. ``n_runs`` counts them; ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of length / period) are those of the run with most periods (ties: the first, then the
    shortest period), null without runs. ``runs_sha256`` is the digest of all runs' ``start,length,period``
    lines, and ``collapsed_sha256`` that of the text without each run's words after its first period.

    Null and empty texts have no words. Texts of any length are searched whole.
    """
    return F.pandas_udf(_scan, _RESULT)(text)

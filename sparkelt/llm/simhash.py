"""Near duplicates by SimHash fingerprints that differ in a few bits, found through Golay codes.

A fingerprint is cut into three segments. A segment with up to two errors still has a codeword of
the binary Golay code in common with the original: every 23-bit word has one or six codewords within
distance 4, and two words that differ in up to two bits share one of them. Up to four errors are dealt
out to the segments (pigeonhole) in one of two ways:

* A segment is free of errors. Then another one has at most two, so the free segment and a codeword
  of the other make a common key.
* Every segment has an error. Then two of them have one each, so one half of each is free of errors,
  and these two halves make a common key.

Fingerprints with a common key are compared in full. Only components are wanted, so a crowded key is
compared in blocks that share one block of leaders; members that this leaves apart from the key's main
component then meet all other blocks. No pair is lost, and no task holds a whole crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored
from sparkelt.llm.components import components

ERRORS = 4
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 17
#: Place and width of each segment's two halves.
_HALVES = (((0, 11), (11, 11)), ((22, 11), (33, 10)), ((43, 11), (54, 10)))
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, size: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included: a bit is set if it is set in more
    than half of their XXH64 hashes. Words end at ASCII white space and A-Z are lower-cased. A text with
    fewer than ``size`` words has one shingle; one without words has the fingerprint zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    count = max(len(words) - size + 1, 1)
    last = ends[min(size, len(words)) - 1:] - 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        until = min(at + _SHINGLES_AT_ONCE, count)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], _SEED)
                           for i, j in zip(starts[at:until].tolist(), last[at:until].tolist())], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def _fingerprints(size: int):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(text, size) for text in texts], dtype=np.uint64).view(np.int64))
    return run


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each of the 2048 remainders by the generator, the errors of up to four bits that leave it:
    one, written six times, or six."""
    remainders = []
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= _GENERATOR << high - 11
        remainders.append(value)
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            remainder = 0
            for bit in bits:
                remainder ^= remainders[bit]
            found[remainder].append(sum(1 << bit for bit in bits))
    return np.array([errors if len(errors) == 6 else errors * 6 for errors in found], dtype=np.uint64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit indices of the codewords within distance 4 of each 23-bit word, six columns; a word with
    only one such codeword has it in all six."""
    remainder = words.copy()
    for high in range(22, 10, -1):
        remainder ^= (remainder >> np.uint64(high) & np.uint64(1)) * np.uint64(_GENERATOR << high - 11)
    return (words[:, None] ^ _errors()[remainder.astype(np.int64)]) >> np.uint64(11)


def keys(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, one row each (repeats among them): two fingerprints with at most
    ``ERRORS`` different bits have one in common."""
    def bits(place: int, width: int) -> np.ndarray:
        return prints >> np.uint64(place) & np.uint64((1 << width) - 1)

    halves = [[bits(*half) for half in segment] for segment in _HALVES]
    whole = [bits(first[0], first[1] + second[1]) for first, second in _HALVES]
    near = [near_codewords(segment) for segment in whole]
    kinds = []
    for free in range(3):
        for other in range(3):
            if other != free:
                kinds.append(whole[free][:, None] << np.uint64(12) | near[other])
    for one, two in combinations(range(3), 2):
        kinds += [(a << np.uint64(12) | b)[:, None] for a in halves[one] for b in halves[two]]
    return np.concatenate([kind | np.uint64(at << 40) for at, kind in enumerate(kinds)], axis=1)


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for prints in batches:
        found = np.sort(keys(prints.to_numpy().view(np.uint64)), axis=1)
        new = np.ones(found.shape, dtype=bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        yield pd.Series(np.split(found[new].view(np.int64), np.cumsum(new.sum(axis=1))[:-1]))


def _stars(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The components within each group of fingerprints, each as links from its members to its least one."""
    for batch in groups:
        found = []
        for group in batch:
            prints = np.unique(np.asarray(group, dtype=np.int64))
            bits = prints.view(np.uint64)
            near = np.bitwise_count(bits[:, None] ^ bits[None]) <= ERRORS
            least = np.arange(len(prints))
            while True:
                lower = np.where(near, least[None], len(prints)).min(axis=1)
                lower = lower[lower]
                if (lower == least).all():
                    break
                least = lower
            found.append([{"a": int(prints[i]), "b": int(prints[least[i]])} for i in np.flatnonzero(least != np.arange(len(least)))])
        yield pd.Series(found)


def _links(groups: DataFrame) -> DataFrame:
    stars = F.pandas_udf(_stars, "array<struct<a: bigint, b: bigint>>")(F.col("members"))
    return groups.select(F.explode(stars).alias("link")).select("link.*").distinct()


def _block(size: int) -> Column:
    return F.pmod(F.xxhash64("print", "key"), F.ceil(F.col("n") / size))


def link_fingerprints(prints: DataFrame, block: int = 512) -> DataFrame:
    """``print`` and ``root`` for each of the distinct long ``print`` that links of at most ``ERRORS``
    different bits connect to others; ``root`` is the same throughout a component."""
    made = F.pandas_udf(_keys, "array<bigint>")(F.col("print"))
    keyed = stored(prints.select("print", F.explode(made).alias("key")), "simhash")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"), "simhash")

    last = F.ceil(F.col("n") / block) - 1
    blocks = F.when(_block(block) == 0, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array(_block(block)))
    dealt = shared.select("key", "print", F.explode(blocks).alias("block"))
    links = stored(_links(dealt.groupBy("key", "block").agg(F.collect_list("print").alias("members"))), "simhash")
    classes = stored(components(links), "simhash")

    crowds = shared.where(F.col("n") > block)
    placed = (crowds.join(classes, crowds["print"] == classes["id"], "left")
              .select("key", "n", "print", F.coalesce("root", "print").alias("root")))
    main = (placed.groupBy("key", "root").agg(F.count("*").alias("m")).groupBy("key")
            .agg(F.max(F.struct("m", "root")).alias("main"), F.sum("m").alias("all")).where("main.m < all").drop("all"))
    split = stored(placed.join(main, "key"), "simhash")
    half = block // 2
    outside = (split.where("root != main.root").withColumn("n", F.col("n") - F.col("main.m"))
               .groupBy("key", _block(half).alias("block")).agg(F.collect_list("print").alias("some")).drop("block"))
    anyone = split.groupBy("key", _block(half).alias("block")).agg(F.collect_list("print").alias("others")).drop("block")
    more = stored(_links(outside.join(anyone, "key").select(F.concat("some", "others").alias("members"))), "simhash")
    if not more.isEmpty():
        classes = stored(components(links.unionByName(more)), "simhash")
    return classes.withColumnRenamed("id", "print")


def simhash_components(docs: DataFrame, size: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links of at most ``ERRORS`` different bits reach.

    Null and empty texts have the fingerprint zero and are linked like others; a repeated row gives a
    repeated row. A null id counts only where its component has no other. Texts of any length are read
    whole, some shingles at a time. Other columns are not read.
    """
    made = F.pandas_udf(_fingerprints(size), "bigint")(F.col(text))
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), made.alias("print")), "simhash")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    placed = prints.join(link_fingerprints(prints), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    known = stored(placed.join(least, "root").select("print", "component_id"), "simhash")
    return rows.join(known, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

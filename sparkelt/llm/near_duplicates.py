"""Near duplicates: a similarity join on word shingles by chosen paths.

Two texts are near duplicates if their sets of five-word shingles have a Jaccard similarity of 0.8
or more. Sets are split recursively: at each node of a run every set goes to the child named by one
sampled shingle (the least under the node's own hash function), which two sets share with the
probability of their similarity. A bucket with few sets is compared in full; a larger one is split
again. Runs are repeated until the target recall is reached.

Buckets that stay large hold texts that are nearly all alike. They are compared in blocks that
share one leader, and texts that this leaves apart are then compared with the whole bucket, block
by block. So no task gets an unbounded group and no link is given up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored, text_key
from sparkelt.llm.components import components
from sparkelt.llm.link_counts import link_counts
from sparkelt.llm.words import hash_words, mix, shingles, slices

_SAMPLES = 128
_LEVELS = 4
_FACTORS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two sets of this similarity have shared a last-level bucket with
    probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** _LEVELS))


def _least_hashes(texts: list[str | None], size: int) -> np.ndarray:
    """The least shingle under each hash function, one row for each text."""
    sets = shingles(hash_words(texts), size)
    least = np.zeros((len(texts), _SAMPLES), dtype=np.uint32)
    filled = np.flatnonzero(sets.counts)
    if len(filled):
        starts = sets.bounds[:-1][filled]
        for at, factor in enumerate(_FACTORS):
            values = ((sets.hashes * factor) >> np.uint64(32)).astype(np.uint32)
            least[filled, at] = np.minimum.reduceat(values, starts)
    return least


def _signatures(runs: int, size: int):
    """For each text: a 128-bit sketch and, for each run, its path at levels 2 to the last."""
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values, sketches, paths = texts.tolist(), [], []
            for start, end in slices(values):
                least = _least_hashes(values[start:end], size)
                sketches += [row.tobytes() for row in np.packbits((least * np.uint32(0x9E3779B1) >> 31).astype(bool), axis=1)]
                rows = np.arange(len(least))
                levels = np.empty((len(least), runs, _LEVELS - 1), dtype=np.int64)
                for run in range(runs):
                    node = np.full(len(least), run + 1, dtype=np.uint64)
                    for level in range(_LEVELS):
                        choice = mix(node) % np.uint64(_SAMPLES)
                        node = mix(mix(node) + least[rows, choice.astype(np.int64)])
                        if level:
                            levels[:, run, level - 1] = node.view(np.int64)
                paths += levels.reshape(len(least), -1).tolist()
            yield pd.DataFrame({"sketch": sketches, "paths": paths})
    return signatures


def _alike(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Members of a bucket whose sketches are close, as sorted lists of ids (two or more)."""
    for batch in groups:
        found = []
        for members in batch:
            ids = np.array([m["id"] for m in members], dtype=np.int64)
            bits = np.frombuffer(b"".join(m["sketch"] for m in members), dtype=np.uint64).reshape(len(ids), -1)
            apart = np.bitwise_count(bits[:, None] ^ bits[None]).sum(axis=2)
            near = apart <= _SAMPLES * 0.235  # similarity 0.53: five standard errors below 0.8
            group = np.arange(len(ids))
            while True:
                lower = np.where(near, group[None], len(ids)).min(axis=1)
                if (lower == group).all():
                    break
                group = lower
            found.append([sorted(set(ids[group == first].tolist())) for first in np.unique(group)
                          if (group == first).sum() > 1])
        yield pd.Series(found)


def _sets(size: int):
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values, found = texts.tolist(), []
            for start, end in slices(values):
                each = shingles(hash_words(values[start:end]), size)
                found += [np.unique(each.hashes[i:j]).tobytes() for i, j in zip(each.bounds[:-1], each.bounds[1:])]
            yield pd.Series(found)
    return sets


def _linked(similarity: float):
    """Links between members of a group, as a forest: members with one ``root`` are connected already
    and are not compared."""
    def linked(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in groups:
            found = []
            for members in batch:
                members = sorted({m["id"]: m for m in members}.values(), key=lambda m: m["id"])
                ids = [m["id"] for m in members]
                sets = [np.frombuffer(m["shingles"], dtype=np.uint64) for m in members]
                group, links = [m["root"] for m in members], []
                for i in range(len(ids)):
                    for j in range(i + 1, len(ids)):
                        small, large = sorted((len(sets[i]), len(sets[j])))
                        if group[i] == group[j] or small < similarity * large:
                            continue
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if both and both >= similarity * (small + large - both) - 1e-9:
                            links.append({"a": ids[i], "b": ids[j]})
                            old, new = group[j], group[i]
                            group = [new if g == old else g for g in group]
                found.append(links)
            yield pd.Series(found)
    return linked


def _crowds(rows: DataFrame, path: str) -> DataFrame:
    """Rows that share the path with others, with the number of them."""
    sizes = rows.groupBy(path).agg(F.count("*").alias("n")).where("n > 1")
    return rows.drop("n").join(sizes, path)


def _blocks(rows: DataFrame, size: int) -> Column:
    """A block number within the row's path, for blocks of about ``size`` members."""
    return F.pmod(F.xxhash64("id", "path"), F.ceil(F.col("n") / size))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.99,
                    bucket: int = 32, text: str = "text", doc_id: str = "doc_id", count_links: bool = True) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` (the largest id among the texts
    that are connected by links), ``class_size`` (rows), ``links`` (the number of different texts
    that this one is a near duplicate of), ``kept`` (one row of each class) and ``text_key``.
    Without ``count_links``, which compares all texts of a class, ``links`` is left out.

    Copies of a text share its class and links. Null and empty texts have no shingles and equal
    only each other; a text with fewer than ``size`` words has one shingle of all its words.
    """
    runs = runs_for(recall, similarity)
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("text_key", text_key(F.col("text")))
    made = F.pandas_udf(_signatures(runs, size), "sketch binary, paths array<bigint>")(F.col("text"))
    texts = stored(plain.select("text_key", made.alias("made")).select("text_key", "made.*").dropDuplicates(["text_key"])
                   .withColumn("id", F.monotonically_increasing_id()), "near_duplicates")

    step = _LEVELS - 1
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    rows = texts.where(F.col("text_key") != text_key(F.lit(""))).select("id", "sketch", "paths", run.alias("run")).select(
        "id", "sketch", *[F.element_at("paths", F.col("run") * step + level + 1).alias(f"path{level}") for level in range(step)])
    rest, buckets = stored(_crowds(rows, "path0"), "near_duplicates"), []
    for level in range(step):
        if level:
            rest = _crowds(rest, f"path{level}")
        buckets.append(rest.where(F.col("n") <= bucket).select(F.col(f"path{level}").alias("path"), F.lit(0).cast("long").alias("block"), "id", "sketch"))
        rest = rest.where(F.col("n") > bucket)
    large = stored(rest.select(F.col(f"path{step - 1}").alias("path"), "n", "id", "sketch"), "near_duplicates")
    leaders = large.groupBy("path").agg(F.max("n").alias("n"), F.min(F.struct("id", "sketch")).alias("first"))
    buckets.append(large.select("path", _blocks(large, bucket).alias("block"), "id", "sketch"))
    buckets.append(leaders.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / bucket) - 1)).alias("block"), "first.*"))
    members = buckets[0]
    for more in buckets[1:]:
        members = members.unionByName(more)
    together = members.groupBy("path", "block").agg(F.collect_set(F.struct("id", "sketch")).alias("members")).where(F.size("members") > 1)
    alike = F.pandas_udf(_alike, "array<array<bigint>>")(F.col("members"))
    groups = stored(together.select(F.explode(alike).alias("ids")).distinct(), "near_duplicates")

    wanted = groups.select(F.explode("ids").alias("id")).distinct().join(texts.select("id", "text_key"), "id")
    found = plain.select("text_key", "text").join(wanted, "text_key").select("id", "text")
    shingled = F.pandas_udf(_sets(size), "binary")(F.col("text"))
    sets = stored(found.select("id", shingled.alias("shingles")).dropDuplicates(["id"]), "near_duplicates")

    def links_in(groups: DataFrame) -> DataFrame:
        whole = (groups.select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id")).join(sets, "id")
                 .groupBy("group").agg(F.collect_list(F.struct("id", F.col("id").alias("root"), "shingles")).alias("members")))
        return compared(whole)

    def compared(whole: DataFrame) -> DataFrame:
        links = F.pandas_udf(_linked(similarity), "array<struct<a: bigint, b: bigint>>")(F.col("members"))
        return whole.select(F.explode(links).alias("link")).select("link.*").distinct()

    links = stored(links_in(groups), "near_duplicates")
    classes = stored(components(links), "near_duplicates")
    more = stored(compared(_apart(large, classes, sets, bucket)), "near_duplicates")
    if not more.isEmpty():
        links = stored(links.unionByName(more).distinct(), "near_duplicates")
        classes = stored(components(links), "near_duplicates")

    known = texts.select("id", "text_key").join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))
    counted = []
    if count_links:
        known = known.join(link_counts(classes, sets, similarity), "id", "left").fillna(0, ["links"])
        counted = ["links"]
    known = known.select("text_key", "root", *counted)
    all_rows = stored(plain.select("doc_id", "text_key", F.monotonically_increasing_id().alias("row")).join(known, "text_key"),
                      "near_duplicates")
    sizes = all_rows.groupBy("root").agg(F.count("*").alias("class_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    return all_rows.join(sizes, "root").select(
        "doc_id", F.col("keep.doc_id").alias("class_id"), "class_size", *counted,
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_key")


def _apart(large: DataFrame, classes: DataFrame, sets: DataFrame, bucket: int) -> DataFrame:
    """``members`` to compare so that the texts outside a large bucket's main class meet the whole
    bucket: one block of such texts with one block of any, for every two blocks."""
    half = bucket // 2
    placed = large.join(classes, "id", "left").select("path", "id", F.coalesce("root", "id").alias("root"))
    main = (placed.groupBy("path", "root").agg(F.count("*").alias("m")).groupBy("path")
            .agg(F.max(F.struct("m", "root")).alias("main"), F.sum("m").alias("n")).where("main.m < n"))
    open_paths = placed.join(main, "path").join(sets, "id")
    few = open_paths.where("root != main.root").withColumn("n", F.col("n") - F.col("main.m"))
    members = F.collect_list(F.struct("id", "root", "shingles"))
    outside = few.groupBy("path", _blocks(few, half).alias("block")).agg(members.alias("some")).drop("block")
    inside = open_paths.groupBy("path", _blocks(open_paths, half).alias("block")).agg(members.alias("others")).drop("block")
    return outside.join(inside, "path").select(F.concat("some", "others").alias("members"))

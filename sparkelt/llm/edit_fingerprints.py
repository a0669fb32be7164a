"""Document fingerprints that follow the edit distance: order min-hash.

A text is a row of short parts; every run of two parts is a k-mer, and repeated k-mers are numbered
by occurrence. Each of several hash functions picks the two k-mers with the least values, keeps them
in text order and hashes the pair. Two texts agree in a component if they share those k-mers, as
often and in the same order, so moved or repeated passages lower the likeness too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.common import stored
from sparkelt.llm.words import hash_words, mix, slices

COMPONENTS = 32
_FACTORS = mix(np.arange(501, 501 + COMPONENTS, dtype=np.uint64)) | np.uint64(1)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _kmers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-numbered k-mers of all texts, and where each text's begin and end."""
    parts = hash_words(texts, cut=4)
    counts = parts.counts
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    after = np.append(parts.hashes[1:], np.uint64(0)) if len(parts.hashes) else parts.hashes
    after[parts.bounds[1:][counts > 0] - 1] = 0
    kmers = mix(parts.hashes * np.uint64(3) + after)
    by_text = kmers ^ mix(owner + np.uint64(17))
    order = np.argsort(by_text, kind="stable")
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = by_text[order[1:]] != by_text[order[:-1]]
    runs = np.flatnonzero(fresh)
    number = np.empty(len(order), dtype=np.uint64)
    number[order] = np.arange(len(order)) - np.repeat(runs, np.diff(np.append(runs, len(order))))
    return mix(kmers + number * np.uint64(0x9E3779B97F4A7C15)), parts.bounds


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of ``COMPONENTS`` 16-bit values for each text; texts without words have zeros."""
    found = np.zeros((len(texts), COMPONENTS), dtype=np.uint16)
    for first, last in slices(texts, 2 << 20):
        kmers, bounds = _kmers(texts[first:last])
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        starts, place = bounds[:-1][filled], np.arange(len(kmers), dtype=np.uint64)
        for at, factor in enumerate(_FACTORS):
            values = ((kmers * factor) & _HIGH) | place
            one = np.minimum.reduceat(values, starts)
            one_at = (one & ~_HIGH).astype(np.int64)
            values[one_at] = _NONE
            two = np.minimum.reduceat(values, starts)
            two_at = np.where(two == _NONE, one_at, (two & ~_HIGH).astype(np.int64))
            early, late = np.minimum(one_at, two_at), np.maximum(one_at, two_at)
            pair = mix(kmers[early] * np.uint64(5) + kmers[late])
            found[first + filled, at] = (pair >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return found


def as_text(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For ``pandas_udf(fingerprint, "string")``: a text's fingerprint; null counts as empty."""
    for texts in batches:
        yield pd.Series([as_text(row) for row in signatures(texts.tolist())], dtype=object)


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    third = len(text) // 3
    return text[:len(text) - third] + other[:third]


_REPORT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


_TEXTS = ("edited_sha256", "fingerprint", "edited_fingerprint")


def _compare(ids: list, texts: list[str], others: list[str]) -> pd.DataFrame:
    """The report of each text with the one that follows it."""
    new = [edited(text, other) for text, other in zip(texts, others)]
    distinct = {text: at for at, text in enumerate(dict.fromkeys([*texts, *others]))}
    known, changed = signatures(list(distinct)), signatures(new)
    own, following = (known[[distinct[text] for text in some]] for some in (texts, others))
    report = pd.DataFrame({
        "doc_id": pd.array(ids, dtype="Int64"), "n_chars": [len(text) for text in texts],
        "edited_sha256": [hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in new],
        "fingerprint": [as_text(row) for row in own], "edited_fingerprint": [as_text(row) for row in changed],
        "near_edited": (own == changed).mean(axis=1), "near_next": (own == following).mean(axis=1)})
    return report.astype(dict.fromkeys(_TEXTS, object))


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports for all rows of a sorted partition but the last, whose neighbour is elsewhere: that
    one is passed on with its text, and so is the partition's first text."""
    part, start, held = TaskContext.get().partitionId(), None, None
    for batch in batches:
        ids, texts = batch["doc_id"].astype("Int64").tolist(), [text or "" for text in batch["text"]]
        if start is None and texts:
            start = texts[0]
        if held:
            ids, texts = [held[0], *ids], [held[1], *texts]
        if texts:
            held = ids[-1], texts[-1]
        for first, last in slices(texts[:-1]):
            yield _compare(ids[first:last], texts[first:last], texts[first + 1:last + 1]).assign(part=None, start=None, text=None)
    if held:
        empty = _compare([], [], []).reindex([0])
        yield empty.assign(doc_id=pd.array([held[0]], dtype="Int64"), part=part,
                           start=pd.Series([start], dtype=object), text=pd.Series([held[1]], dtype=object))


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _compare(batch["doc_id"].astype("Int64").tolist(), batch["text"].tolist(), batch["next"].tolist())


def edit_report(docs: DataFrame) -> DataFrame:
    """For every document: its fingerprint, that of its text with the last third replaced by the
    start of the next document (by descending ``doc_id``; the first follows the last), and how alike
    its fingerprint is to that one and to the next document's.

    Null texts count as empty, null ids come last, and rows with equal ids are ordered by text. The
    table is sorted over all partitions; only one row of each partition meets its neighbour outside.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange(F.desc_nulls_last("doc_id"))
               .sortWithinPartitions(F.desc_nulls_last("doc_id"), F.desc_nulls_last("text")))
    rows = stored(ordered.mapInPandas(_neighbours, f"{_REPORT}, part int, start string, text string"), "edit_fingerprints")
    ends = rows.where("part is not null").select("doc_id", "text", "part", "start")
    first = ends.orderBy("part").limit(1).select(F.col("start").alias("first"))
    order = Window.orderBy("part")  # one row for each partition
    paired = (ends.withColumn("next", F.lead("start").over(order)).join(F.broadcast(first), how="left")
              .select("doc_id", "text", F.coalesce("next", "first").alias("next")))
    return rows.where("part is null").drop("part", "start", "text").unionByName(paired.mapInPandas(_pairs, _REPORT))

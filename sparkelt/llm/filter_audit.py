"""How document filters interact: what every filter removes in every order they could run in.

Each document fails some of the filters, its mask. What happens to it at each step of each order
follows from the mask alone, so a mask stands for one very wide integer whose 64-bit fields count all
these outcomes at once (five filters in 120 orders have 600 steps). The integers of a part's documents
are added up and then taken apart again. A field counts documents, so it never runs over into the next.

Documents are counted by part and mask first: only these few counts are moved and multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored, text_key

FIELD_BYTES = 8
_RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
           "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A under 100 words, B under 80 % different words, C over 10 % capital letters
    A-Z, D with one of ``#$%&*|``. Words end at ASCII white space and keep their case."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.length(F.array_join(F.regexp_extract_all(text, F.lit("([A-Z]+)")), "")) > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def packed_outcomes(filters: str) -> tuple[list[str], list[int], list[int]]:
    """All orders of the filters, and for every mask (bit i: fails filter i) two packed integers with a
    field for each step of each order: 1 if the step removes the document; 1 if it would have, but an
    earlier step did."""
    orders = ["".join(order) for order in permutations(filters)]
    removed, redundant = [], []
    for mask in range(1 << len(filters)):
        fails = {name for at, name in enumerate(filters) if mask >> at & 1}
        first = again = 0
        for at, (order, step) in enumerate((order, step) for order in orders for step in range(len(filters))):
            if order[step] in fails:
                if fails.isdisjoint(order[:step]):
                    first |= 1 << 8 * FIELD_BYTES * at
                else:
                    again |= 1 << 8 * FIELD_BYTES * at
        removed.append(first)
        redundant.append(again)
    return orders, removed, redundant


def _audit(filters: str):
    """Sums the packed integers of each part (one row each, with its counts by mask) and unpacks them."""
    orders, removed, redundant = packed_outcomes(filters)
    steps, shape = len(filters), (len(orders), len(filters))
    letters = np.array([[filters.index(name) for name in order] for order in orders])

    def unpack(total: int) -> np.ndarray:
        size = FIELD_BYTES * len(orders) * steps
        return np.frombuffer(total.to_bytes(size, "little"), dtype="<i8").reshape(shape)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                here, again, good, toxic, documents = 0, 0, 0, 0, 0
                alone = np.zeros(steps, dtype=np.int64)
                for row in counts:
                    mask, n = row["mask"], int(row["n"])
                    here += n * removed[mask]
                    again += n * redundant[mask]
                    good += int(row["good"]) * removed[mask]
                    toxic += int(row["toxic"]) * removed[mask]
                    documents += n
                    if mask.bit_count() == 1:
                        alone[mask.bit_length() - 1] += n
                lost = unpack(here)
                by_filter = np.zeros(steps, dtype=np.int64)
                np.add.at(by_filter, letters.ravel(), lost.ravel())
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(orders, steps), "step": np.tile(np.arange(1, steps + 1), len(orders)),
                    "kept": (documents - lost.cumsum(axis=1)).ravel(), "removed": lost.ravel(), "redundant": unpack(again).ravel(),
                    "unique_fails": alone[letters].ravel(), "good_lost": unpack(good).ravel(), "toxic_lost": unpack(toxic).ravel(),
                    "shapley": by_filter[letters].ravel()})
    return run


def audit_filters(docs: DataFrame, failures: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of the part's documents.

    ``failures`` maps one-letter filter names to when a row fails; a null condition does not fail.
    ``part`` groups the rows (null: empty text); ``good`` and ``toxic`` mark the rows whose loss is
    counted apart. ``kept`` are left after the step, ``removed`` by it, ``redundant`` would have been;
    ``unique_fails`` fail this filter alone; ``shapley`` is what the filter removes in all orders
    together. Repeated rows count each; without rows the result is empty.
    """
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << at) for at, fails in enumerate(failures.values())), F.lit(0))
    counted = (docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), good.alias("good"), toxic.alias("toxic"))
               .groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))
    return parts.mapInPandas(_audit("".join(failures)), _RESULT)


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``text_filters`` and of E, a text that a smaller ``doc_id`` has as well, for each
    ``lang`` of ``docs``; ``labels`` tells the good (``quality``) and toxic documents.

    Null texts count as empty. A document with several labels counts as good or toxic if one says so.
    Texts are read once and only their digests are compared; a null ``doc_id`` never has a smaller one
    before it and no label.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text_key(F.col("text")).alias("digest"),
                              *[fails.alias(f"fails_{name}") for name, fails in text_filters(text).items()]), "filter_audit")
    copies = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("digest", "first"), "filter_audit")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = rows.join(copies, "digest", "left").join(marks, "doc_id", "left")
    failures = {name: F.col(f"fails_{name}") for name in "ABCD"} | {"E": F.col("doc_id") > F.col("first")}
    return audit_filters(known, failures, F.col("lang"), F.col("good"), F.col("toxic"))

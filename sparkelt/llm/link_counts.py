"""How many near duplicates each text of a class has.

Every link of a text lies within its class, so all pairs of a class are compared, but never listed:
a task takes two blocks of texts, multiplies their tables of shingles and keeps one number for each
text. Texts with equal shingles are compared once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored

_BLOCK = 4 << 20
_LEAST = 2 << 10
_COLUMNS = 2048


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right``; memory does not depend on
    the number of values."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = uses > 1
    number = np.cumsum(often) - 1
    keep = often[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, int(often.sum()), _COLUMNS):
        start, end = np.searchsorted(column, [first, first + _COLUMNS])
        table = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        table[owner[start:end], column[start:end] - first] = 1
        both += (table[:len(left)] @ table[len(left):].T).astype(np.int64)
    return both


def _partners(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def partners(members: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(each, dtype=np.uint64) for each in members["shingles"]]
        ids, copies = members["id"].to_numpy(), members["copies"].to_numpy()
        sizes = np.array([len(each) for each in sets])
        one = np.flatnonzero(members["block"] == members["low"])
        two = np.flatnonzero(members["block"] == members["high"])
        both = shared_shingles([sets[at] for at in one], [sets[at] for at in two])
        linked = both >= similarity * (sizes[one][:, None] + sizes[two][None] - both) - 1e-9
        linked &= ids[one][:, None] != ids[two][None]
        found = [pd.DataFrame({"id": ids[one], "partners": linked @ copies[two]})]
        if members["low"].iat[0] != members["high"].iat[0]:
            found.append(pd.DataFrame({"id": ids[two], "partners": copies[one] @ linked}))
        return pd.concat(found)
    return partners


def link_counts(classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``links`` for every text of ``classes`` (``id``, ``root``): the number of other texts of
    its class whose sets (``sets``: ``id``, ``shingles``; packed 64-bit values, none empty) have this
    Jaccard similarity or more.

    A class is cut into blocks of some 4 MB, and each two of them are one task's group; so the work
    for a class grows with the square of its different texts, but no group does.
    """
    placed = stored(classes.join(sets, "id").select("id", "root", F.md5("shingles").alias("kind"),
                                                    F.length("shingles").alias("size")), "link_counts")
    kinds = placed.groupBy("root", "kind").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.max("size").alias("size"))
    blocks = (kinds.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.greatest("size", F.lit(_LEAST))).alias("size"))
              .where("n > 1").select("root", F.ceil(F.col("size") / _BLOCK).alias("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (kinds.select("root", "id", "copies").join(blocks, "root")
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", other)
               .select("root", "id", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    compared = (members.join(sets, "id").groupBy("root", "low", "high")
                .applyInPandas(_partners(similarity), "id bigint, partners bigint"))
    partners = compared.groupBy("id").agg(F.sum("partners").alias("partners"))
    links = kinds.join(partners, "id", "left").select(
        "root", "kind", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return placed.join(links, ["root", "kind"]).select("id", "links")

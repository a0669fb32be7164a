"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its component) for every node of ``links`` (``a``,
    ``b``; long ids, any direction, repeats and self links allowed).

    Every node in turn connects its larger neighbours, then its smaller ones, to the smallest
    node it sees, until only stars are left. Rounds grow with the logarithm of the component size,
    a node's neighbours are only ever reduced to their minimum, and each round is stored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        loops = edges.where("a = b")
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(down.unionByName(least.select("a", F.col("low").alias("b"))).unionByName(loops).distinct(),
                       "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("id"), "root")
    return stars.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()) \
        .groupBy("id").agg(F.min("root").alias("root"))

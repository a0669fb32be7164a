"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own content says so, so equal passages give equal chunks wherever they
stand. A chunk gets a 64-bit identifier, which is checked against the chunk's SHA-256 over the
whole corpus; a text becomes the ordered list of its identifiers, its recipe. Only recipes are
grouped and joined: texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import ascii_lower, keep_texts, stored, text_key

#: A chunk ends at the first letter pair "vowel, space, ..." after 512 characters, or after 8192.
CHUNK = r"(?s).{512,8192}?[aeiou] [a-m]|.{1,8192}"


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id`` (the largest id among the equal
    texts), ``group_size``, ``kept``, ``text_sha256`` (of the text with A-Z lower-cased) and
    ``text_key`` (of the text as it is).

    Null texts count as empty and equal each other. Of repeated rows with the largest id one is
    kept; a null id loses against any other. Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("raw"))
    lowered = plain.select("doc_id", text_key(F.col("raw")).alias("text_key"), ascii_lower(F.col("raw")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    recipes = stored(lowered.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
        .alias("chunks")), "exact_duplicates")

    each = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.id", "chunk.digest")
    clashes = each.groupBy("id").agg((F.min("digest") != F.max("digest")).alias("clash")).where("clash")
    verified = clashes.isEmpty()
    recipe = F.col("chunks.id") if verified else F.col("chunks.digest")
    lists = recipes.withColumn("recipe", recipe).drop("chunks")

    groups = (lists.groupBy("recipe").agg(F.count("*").alias("size"), F.max(F.struct("doc_id", "row")).alias("keep"))
              .where("size > 1"))
    return lists.join(groups, "recipe", "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("keep.row"))).alias("kept"), "text_sha256", "text_key")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each text (the one with the largest id), all columns as they were."""
    return keep_texts(docs, duplicate_groups(docs, text, doc_id).where("kept"), text, doc_id)

"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.workspace import new_workspace

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHER_UPPER = r"[^\x00-\x7F&&[\p{IsUppercase}\p{Lt}]]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts without other capitals take the much faster ``lower``."""
    return F.when(text.rlike(_OTHER_UPPER), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared folder and read it back: later steps do not compute it again,
    and lost executors lose nothing of it."""
    path = f"{new_workspace(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_texts(docs: DataFrame, chosen: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose (id, text) is among ``chosen`` (``doc_id``, ``text_key``), one row
    for each such pair, with the columns of ``docs``."""
    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, text_key(F.col(text)))
    wanted = chosen.select(F.col("doc_id").alias("_wanted_id"), F.col("text_key").alias("_wanted_key"))
    match = (keyed[key] == wanted["_wanted_key"]) & keyed[doc_id].eqNullSafe(wanted["_wanted_id"])
    return keyed.join(wanted, match, "left_semi").dropDuplicates([key, doc_id]).select(*docs.columns)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))

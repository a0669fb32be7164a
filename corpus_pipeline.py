"""Preparing a text corpus for training: clean, deduplicate, pseudonymise and pack documents.

Each stage takes ``(spark, docs, folder)`` and returns the documents that stay, with their columns;
the last returns the packed sequences. ``folder`` holds the input tables; the toxicity stage learns
from its ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import keep_texts
from sparkelt.llm.exact_duplicates import drop_duplicates
from sparkelt.llm.jobs import END_ID, PSEUDONYM_KEY, TOKENIZER, toxicity_model
from sparkelt.llm.near_duplicates import near_duplicates
from sparkelt.llm.packing import pack
from sparkelt.llm.pseudonyms import pseudonymise
from sparkelt.llm.toxicity import toxicity_score
from sparkelt.tables import read_table
from sparkelt.workspace import new_workspace


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.5."""
    return docs.where(toxicity_score(F.col("text"), toxicity_model(spark, folder)) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near duplicates."""
    return keep_texts(docs, near_duplicates(docs, count_links=False).where("kept"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonymise(docs, PSEUDONYM_KEY)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents, one row each."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read by the next."""
    docs, base = read_table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

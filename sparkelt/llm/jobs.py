"""Jobs over the text tables: each applies one operator to a whole table and reports by document."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm import edit_fingerprints, exact_duplicates, language_model, licences, near_duplicates
from sparkelt.llm import filter_audit, packing, pieces, pseudonyms, simhash, toxicity
from sparkelt.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
#: Equal values get equal pseudonyms under one key. Without a key of your own, every session makes another.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, with its links to other texts."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return rows.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equals stays."""
    return exact_duplicates.duplicate_groups(read_table(spark, folder, "documents")).drop("text_key")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents outside fold 0 of 5, which is held out."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, folder))
    return (docs.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and how many values were replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY, found="replaced")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those outside fold 2 of 7."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    model = language_model.train_model(docs.where(~held_out))
    return language_model.score_texts(docs.withColumn("held_out", held_out), model)


def edit_fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are."""
    return edit_fingerprints.edit_report(read_table(spark, folder, "documents"))


def licence_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of every document that states a licence."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the component that near fingerprints connect it to."""
    return simhash.simhash_components(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order, good and toxic documents apart."""
    return filter_audit.audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

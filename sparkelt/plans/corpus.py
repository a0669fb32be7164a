"""Exports of tables with free text, whose fields hold line breaks, quotes and backslashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import Field, spec
from ..sources.sinks import read_csv_export, unload_csv
from ..tables import read_table
from ..workspace import new_workspace, table_path

DOCUMENTS = spec("documents", Field("doc_id", "bigint"), Field("text"), Field("lang"), Field("source"), Field("n_chars", "bigint"))


def unload_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as CSV files and read them back into the same rows. A rerun into the same
    folder replaces its files."""
    folder = table_path(new_workspace(spark, "documents_unload_csv"), "documents_csv")
    unload_csv(read_table(spark, data_dir, "documents").select(*DOCUMENTS.names), folder, overwrite=True)
    return read_csv_export(spark, folder, DOCUMENTS)


# ---- reference SQL ------------------------------------------------------------------------------

UNLOAD_DOCUMENTS_SQL = f"SELECT {', '.join(DOCUMENTS.names)} FROM documents"

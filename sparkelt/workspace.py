"""Where jobs write the tables they produce.

Every job writes into a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so written tables survive executor loss and can cut lineage.
A session without that setting gets one only when it runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set a local one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="sparkelt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: ``<shared>/sparkelt/<job>/<uuid>``."""
    base = shared_dir(spark)
    path = f"{base}/sparkelt/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """A frame written to the shared folder and read back: it is computed once, and the planner
    knows its size."""
    path = f"{new_workspace(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(workspace: str, name: str) -> str:
    return f"{workspace}/{name}"

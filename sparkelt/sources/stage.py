"""File stages: listing files, choosing them, and reading their lines with line numbers.

A stage is described by two frames. ``files`` has ``file_path, file_name, file_size,
modified_at`` (one row per file) and ``lines`` has ``file_path, line_number, line`` (one row per
physical line, numbered from 1, header included). ``list_files`` and ``read_lines`` build both from
any Hadoop path; a catalogued stage may also keep them as tables.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_wall_clock
from ..workspace import stored

FILE_COLUMNS = ["file_path", "file_name", "file_size", "modified_at"]


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per file under ``path`` (recursive), without reading file contents. Names that begin with a
    point or underscore are taken for hidden files."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    listed = found.select(F.col("path").alias("file_path"), F.col("length").alias("file_size"),
                          F.col("modificationTime").alias("_modified"))
    df = listed.unionByName(_empty_files(found, listed)).select(
        "file_path", F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"), "file_size",
        utc_wall_clock(F.col("_modified")).alias("modified_at"))
    if pattern is not None:
        df = df.where(F.col("file_path").rlike(f"^(?:{pattern})$"))
    return df


def _empty_files(found: DataFrame, listed: DataFrame) -> DataFrame:
    """The files that a scan knows but skips, as they have no bytes to read."""
    spark = found.sparkSession
    names = spark.createDataFrame([(name,) for name in found.inputFiles()], "file_path string")
    names = names.select(F.regexp_replace(plain_path(F.col("file_path")), "^file:///", "file:/").alias("file_path"))
    rows = []
    for row in names.join(listed, "file_path", "left_anti").collect():
        file = spark._jvm.org.apache.hadoop.fs.Path(row["file_path"])
        status = file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file)
        rows.append((row["file_path"], status.getLen(), status.getModificationTime()))
    empty = spark.createDataFrame(rows, "file_path string, file_size bigint, modified bigint")
    return empty.select("file_path", "file_size", F.timestamp_millis("modified").alias("_modified"))


def select_files(files: DataFrame, folder: str, pattern: str | None = None,
                 names: Sequence[str] | None = None) -> DataFrame:
    """Files under ``folder`` (subfolders included) whose path after the folder matches ``pattern``
    as a whole, case sensitive, or whose file name is in ``names``."""
    rest = F.substring(F.col("file_path"), len(folder) + 1, 1 << 30)
    chosen = files.where(F.col("file_path").startswith(folder))
    if pattern is not None:
        chosen = chosen.where(rest.rlike(f"^(?:{pattern})$"))
    if names is not None:
        chosen = chosen.where(F.col("file_name").isin(list(names)) | rest.isin(list(names)))
    return chosen


def csv_files(files: DataFrame, folder: str) -> DataFrame:
    """The ``.csv`` files of a stage folder."""
    return select_files(files, folder, r".*[.]csv")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the chosen files only."""
    return lines.join(files.select("file_path"), "file_path", "left_semi")


def scan_only(lines: DataFrame, files: DataFrame) -> DataFrame:
    """As ``lines_of``, with the paths as a filter on the scan itself, so Parquet skips row groups
    and partitions of other files. For short file lists, such as a sample: the paths pass through
    the driver."""
    return lines.where(F.col("file_path").isin([row[0] for row in files.select("file_path").distinct().collect()]))


def file_digests(lines: DataFrame) -> DataFrame:
    """``file_path, line_count, digest``: equal digests mean equal lines under equal line numbers.

    A file's digest is the sum of its numbered lines' SHA-256 values, as four 64-bit parts. Sums don't
    depend on order, so each task adds up the lines that it has and no file is gathered or sorted. A line
    that was delivered twice counts once."""
    marked = F.sha2(F.concat(F.col("line_number").cast("string"), F.lit(":"), "line"), 256)
    each = lines.select("file_path", "line_number", marked.alias("_sha")).distinct()
    parts = [F.sum(F.conv(F.substring("_sha", 16 * at + 1, 16), 16, 10).cast("decimal(20,0)")).alias(f"_sum{at}") for at in range(4)]
    sums = each.groupBy("file_path").agg(F.count("*").alias("line_count"), *parts)
    return sums.select("file_path", "line_count", F.concat_ws(".", *[F.col(f"_sum{at}").cast("string") for at in range(4)]).alias("digest"))


def repeated_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files with the content of an earlier one: ``file_path, modified_at, original_path, line_count``. The
    original was modified first (ties: the lowest path). Files without lines repeat nothing."""
    known = stored(files.select("file_path", "modified_at").join(file_digests(lines), "file_path"), "file_digests")
    first = known.groupBy("digest", "line_count").agg(F.min(F.struct("modified_at", "file_path")).alias("_first"), F.count("*").alias("_n"))
    return (known.join(first.where("_n > 1"), ["digest", "line_count"]).where(F.col("file_path") != F.col("_first.file_path"))
            .select("file_path", "modified_at", F.col("_first.file_path").alias("original_path"), "line_count"))


def plain_path(path: Column) -> Column:
    """A path from file metadata as it is listed: metadata writes spaces and the like as ``%20``."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def relative_to(root: str, path: Column) -> Column:
    """The part of a full file URI after the folder ``root``."""
    return F.regexp_extract(path, re.escape(urlparse(root).path.rstrip("/")) + "/(.*)$", 1)


def folder_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """The files in a folder and its subfolders whose path below it matches ``pattern`` as a whole, with
    ``file_path`` relative to it (see ``list_files``)."""
    files = list_files(spark, root)
    return files.withColumn("file_path", relative_to(root, F.col("file_path"))).where(F.col("file_path").rlike(f"^(?:{pattern})$"))


def folder_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Numbered lines of files given by their paths below ``root``, with these paths."""
    full = [f"{root.rstrip('/')}/" + re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]  # names, not patterns
    return read_lines(spark, full).withColumn("file_path", relative_to(root, F.col("file_path")))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files as ``file_path, line_number, line``, numbered from 1 within each file.

    Numbers come from per-split counts and their prefix sums, so no file is gathered into one task:
    each split's rows keep their read order, and a split's first row is offset by the rows of the
    file's earlier splits.
    """
    raw = (spark.read.text(paths if isinstance(paths, str) else list(paths))
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("file_path", "_split").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    splits = stored(splits.select("file_path", "_split", "_first", "_offset"), "line_offsets")
    return (raw.join(splits, ["file_path", "_split"])
            .select(plain_path(F.col("file_path")).alias("file_path"),
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_number"),
                    "line"))

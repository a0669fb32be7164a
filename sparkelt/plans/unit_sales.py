"""The daily unit-sales Parquet export: queried in place, loaded with file metadata, summarised,
laid out for pruning, sampled and shared out by state.

Rows are one per item-store series and day; ``date`` is epoch seconds of the UTC day. The export
may hold nulls, returns (negative units), rows written twice and rows out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import epoch_date, epoch_month, epoch_year, utc_now
from ..operators.layout import write_clustered, write_partitioned
from ..operators.sampling import group_share, sample_rows
from ..operators.summary import SummarySpec, summarize
from ..partitioning import distinct_rows
from ..sources.parquet import scan_parquet, with_file_metadata
from ..workspace import new_workspace, table_path

EXPORT = "unit_sales_daily.parquet"


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, f"{data_dir.rstrip('/')}/{EXPORT}")


def _typed(df: DataFrame) -> list:
    return [F.col("__index_level_0__").alias("index_level"), F.col("cat_id").alias("category"),
            epoch_date(F.col("date")).alias("sale_date"), "dept_id", "id", "item_id", "state_id", "store_id", "value"]


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, renamed fields straight from the staged Parquet; ``d`` is not read."""
    return export(spark, data_dir).select(*_typed(export(spark, data_dir)))


def parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a typed table with file name, row position in the file and one load time."""
    df = with_file_metadata(export(spark, data_dir))
    typed = df.select("file_row_number", *_typed(df), "file_name", utc_now().alias("load_date"))
    path = table_path(new_workspace(spark, "unit_sales_parquet_load"), "unit_sales")
    typed.write.parquet(path)
    return spark.read.parquet(path)


def store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and series per store and day over distinct rows. Duplicates are removed by a
    shuffle on the whole row (even however hot a store or day is) into as many tasks as the rows
    need; the totals then aggregate partially before a second, small shuffle by store and day."""
    distinct = distinct_rows(export(spark, data_dir))
    return (distinct.withColumn("sale_date", epoch_date(F.col("date")))
            .groupBy("store_id", "sale_date").agg(F.sum("value").alias("units"), F.count("*").alias("series")))


YEAR_SUMMARY = SummarySpec(
    keys={"store_id": lambda: F.col("store_id"), "year": lambda: epoch_year(F.col("date"))},
    measures={"min_id": lambda: F.min("id"), "max_id": lambda: F.max("id"),
              "units": lambda: F.sum("value"), "row_count": lambda: F.count("*")})


def store_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-store, per-year summary: least and greatest series, units and rows."""
    path = table_path(new_workspace(spark, "unit_sales_store_year_summary"), "store_year_summary")
    summarize(export(spark, data_dir), YEAR_SUMMARY).write.parquet(path)
    return spark.read.parquet(path)


def cluster_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the export range-clustered by store; a one-store filter skips most files."""
    path = table_path(new_workspace(spark, "unit_sales_cluster_by_store"), "unit_sales_by_store")
    write_clustered(export(spark, data_dir), path, ["store_id"], spread_by=["date", "id"])
    return spark.read.parquet(path)


def cluster_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the export with a stored month, one directory per month; month filters prune."""
    path = table_path(new_workspace(spark, "unit_sales_cluster_by_month"), "unit_sales_by_month")
    write_partitioned(export(spark, data_dir), path, "month", epoch_month(F.col("date")), cluster=["store_id", "date", "id"])
    return spark.read.parquet(path)


def row_sample(spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = 27) -> DataFrame:
    """Repeatable row sample: identical rows share the keep decision."""
    return sample_rows(export(spark, data_dir), percent, seed)


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's percentage of all rows."""
    return group_share(export(spark, data_dir), ["state_id"])


def sampled_state_share(spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = 27) -> DataFrame:
    """State shares estimated from the 1 percent sample."""
    return group_share(row_sample(spark, data_dir, percent, seed), ["state_id"], count_name="sample_rows")


# ---- reference SQL ------------------------------------------------------------------------------

_DAY = "(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER))"

PARQUET_SCAN_SQL = (f"SELECT __index_level_0__ AS index_level, cat_id AS category, {_DAY} AS sale_date, dept_id, id, "
                    "item_id, state_id, store_id, value FROM unit_sales_daily")
STORE_DAY_TOTALS_SQL = (f"SELECT store_id, {_DAY} AS sale_date, sum(value) AS units, count(*) AS series "
                        "FROM (SELECT DISTINCT * FROM unit_sales_daily) GROUP BY 1, 2")
STORE_YEAR_SUMMARY_SQL = (f"SELECT store_id, CAST(year({_DAY}) AS INTEGER) AS year, min(id) AS min_id, max(id) AS max_id, "
                          "sum(value) AS units, count(*) AS row_count FROM unit_sales_daily GROUP BY 1, 2")
CLUSTER_BY_STORE_SQL = "SELECT * FROM unit_sales_daily"
CLUSTER_BY_MONTH_SQL = f"SELECT *, CAST(month({_DAY}) AS INTEGER) AS month FROM unit_sales_daily"
STATE_SHARE_SQL = ("SELECT state_id, count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct "
                   "FROM unit_sales_daily GROUP BY state_id")

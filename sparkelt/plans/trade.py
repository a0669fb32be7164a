"""A small set of customers, orders and order lines that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import linked_sample
from ..tables import read_table


def linked_tables_sample(spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = 27) -> DataFrame:
    """A repeatable sample of customers with all their orders and order lines, stored as three tables;
    returns each chosen customer's number of orders and lines."""
    customer, orders, lineitem = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem"))
    chosen, their_orders, their_lines = linked_sample(
        customer, "c_custkey", percent, seed, [(orders, "o_custkey", "o_orderkey"), (lineitem, "l_orderkey", "l_linenumber")])
    lines = their_lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("lines"))
    of_orders = their_orders.groupBy("o_custkey", "o_orderkey").agg(F.count("*").alias("orders")).join(lines, "o_orderkey", "left")
    counts = of_orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
    return chosen.select("c_custkey").distinct().join(counts, "c_custkey", "left").fillna(0, ["orders", "lines"])

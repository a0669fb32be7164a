"""Streams over files and logs the tests write themselves: each file once, late files too,
restarts from checkpoints and replayed batches add nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F
from sparkelt.streaming.chain import copy_new_rows

HEADER = "id,first_name,last_name,email,location,department"


def land(root, rel, lines, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.writelines(line + "\n" for line in lines)
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def test_chained_hops_copy_only_new_rows(spark, scratch):
    src, mid, out = f"{scratch}/src", f"{scratch}/mid", f"{scratch}/out"
    spark.createDataFrame([(1,), (2,)], "id long").write.parquet(f"{src}/_batch=0")

    def hop():
        copy_new_rows(spark, src, mid, f"{scratch}/c1", columns=["id"]).awaitTermination()
        copy_new_rows(spark, mid, out, f"{scratch}/c2", {"insert_status": "'COPIED'"}).awaitTermination()

    hop()
    spark.createDataFrame([(3,)], "id long").write.parquet(f"{src}/_batch=1")
    hop()
    hop()
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "COPIED"), (2, "COPIED"), (3, "COPIED")]


def _log(spark, rows):
    return spark.createDataFrame(
        [(r, v, dt.datetime(2024, 1, v), f"s{v}", a, u, str(r), p, "1.0", "1", "1") for r, v, a, u, p in rows],
        "_row_id long, _version long, _commit_ts timestamp_ntz, _statement_id string, _action string, "
        "_is_update boolean, id string, product string, price string, amount string, store_id string")


def products(images):
    return images.select("_row_id", "_order", F.col("_new").isNotNull().alias("_live"), F.col("_new.product").alias("product"))

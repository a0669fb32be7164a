import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("sparkelt-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="sparkelt-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    odd = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    return odd if os.path.isdir(odd) else os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sparkelt-test-", dir="/tmp")


def stage_frames(spark, files):
    """A stage from ``{path: [lines]}``: the files and lines frames the loads read."""
    import datetime as dt
    file_rows, line_rows = [], []
    for i, (path, lines) in enumerate(files.items()):
        size = sum(len(x.encode()) + 1 for x in lines)
        file_rows.append((path, path.rsplit("/", 1)[-1], size, dt.datetime(2024, 1, 1 + i)))
        line_rows += [(path, n + 1, text) for n, text in enumerate(lines)]
    fdf = spark.createDataFrame(file_rows, "file_path string, file_name string, file_size bigint, modified_at timestamp_ntz")
    ldf = spark.createDataFrame(line_rows, "file_path string, line_number bigint, line string")
    return fdf, ldf

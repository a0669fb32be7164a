"""Insert-by-position coercion and defaults, and reading back a load's quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from sparkelt.operators.load import rejects_of
from sparkelt.schema import Field, conform, spec

CUSTOMERS = spec("customers", Field("customer_id", "bigint"), Field("first_name", "string", 40, "'Jane'"),
                 Field("create_date", "date", default="current_date()"), Field("spent", "decimal(38,0)"))


def test_conform_casts_by_position_and_fills_defaults(spark):
    df = spark.createDataFrame([("1.99", "2024-03-02 10:15:00"), ("-2.5", "bad"), ("x", None)], "a string, b string")
    out = conform(df, CUSTOMERS, ["customer_id", "create_date"]).collect()
    assert [r["customer_id"] for r in out] == [2, -3, None]
    assert out[0]["create_date"] == dt.date(2024, 3, 2) and out[1]["create_date"] is None
    assert {r["first_name"] for r in out} == {"Jane"} and all(r["spent"] is None for r in out)


def test_conform_rejects_a_wrong_number_of_values(spark):
    df = spark.createDataFrame([(1,)], "a long")
    try:
        conform(df, CUSTOMERS, ["customer_id", "first_name"])
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_rejects_of_latest_or_given_load(spark):
    q = spark.createDataFrame([("f", 2, None, "FIELD_COUNT", "x", 1), ("g", 3, "amount", "BAD_VALUE", "y", 2)],
                              "file_path string, row_number long, column_name string, error_code string, "
                              "rejected_record string, load_id long")
    assert [r["file_path"] for r in rejects_of(q).collect()] == ["g"]
    assert [r["file_path"] for r in rejects_of(q, 1).collect()] == ["f"]
    assert rejects_of(q.where(F.lit(False))).count() == 0

"""One typed contact table fed from three sources of different types: customers, employees and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.load import load
from ..schema import Field, conform, spec
from ..tables import read_table
from ..workspace import new_workspace, table_path
from . import employees, people, sqltext
from .common import stage

CONTACTS = spec("contacts", Field("source"), Field("contact_id"), Field("first_name"), Field("last_name"), Field("email"),
                Field("gender"), Field("job"), Field("created_on", "date"))


def insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three inserts into one stored table. Each names the columns it fills, in its own order; values take
    the type of their target column and columns left out are null."""
    st = stage(spark, data_dir)
    arrived = st.files.select("file_path", "modified_at")
    staff = load(st.lines, employees.employee_files(st.files), employees.EMPLOYEES, employees.EMPLOYEES_CSV).rows
    names = ["source", "contact_id", "first_name", "last_name"]
    sources = [
        (read_table(spark, data_dir, "people_pii").select(
            F.lit("customer"), "id", "first_name", "last_name", "email", "gender", "job", "create_date"), CONTACTS.names),
        (staff.join(arrived, "file_path").select(
            F.lit("employee"), "id", "first_name", "last_name", "email", "modified_at"), [*names, "email", "created_on"]),
        (people.flat_people(spark, data_dir).join(arrived, "file_path").select(
            F.lit("person"), "id", "first_name", "last_name", "gender", "job_title", "modified_at"), [*names, "gender", "job", "created_on"])]
    path = table_path(new_workspace(spark, "contacts_insert"), CONTACTS.name)
    for rows, columns in sources:
        conform(rows, CONTACTS, columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---- reference SQL ------------------------------------------------------------------------------

_STAFF = [(f.name, f.type, f.max_length, f.nullable) for f in employees.EMPLOYEES.fields]
INSERT_SQL = (
    f"WITH files AS ({sqltext.staged_files_sql(employees.EMPLOYEES_FOLDER)}),\n"
    + sqltext.checked_sql("files", _STAFF, employees.EMPLOYEES_CSV.null_if)
    + f"\nSELECT 'customer' AS source, CAST(id AS VARCHAR) AS contact_id, first_name, last_name, email, gender, job, create_date AS created_on "
      "FROM people_pii UNION ALL SELECT 'employee', CAST(c.id AS VARCHAR), c.first_name, c.last_name, c.email, NULL, NULL, "
      "CAST(f.modified_at AS DATE) FROM checked c JOIN files f USING (file_path) WHERE c.error_code IS NULL "
      "UNION ALL SELECT 'person', CAST(CAST(p.id AS BIGINT) AS VARCHAR), p.first_name, p.last_name, NULL, p.gender, p.job_title, "
      f"CAST(s.modified_at AS DATE) FROM ({people.JSON_FLATTEN_SQL}) p JOIN stage_files s USING (file_path)")

"""Publishing: tables read back, reruns replace, typed columns, merged current returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwise.operators import datasets
from cellwise.plans import publish
from cellwise.sources.sinks import ParquetSink, VersionedTables


def test_publish_reads_back_and_replaces(spark, small_dir, scratch_dir):
    sink = ParquetSink(f"{scratch_dir}/pub")
    first = {r["dataset_id"]: r for r in publish.publish_datasets(spark, small_dir, sink).collect()}
    second = {r["dataset_id"]: r for r in publish.publish_datasets(spark, small_dir, sink).collect()}
    assert first == second
    staff = sink.read(spark, "stage", "staff_return")
    assert staff.columns == ["upload_id", "sheet_name", "row_id", "staff_ref", "name", "age", "role", "start_date", "weekly_hours"]
    pivot = publish.pivot_dataset(spark, small_dir, "Staff")
    assert staff.count() == pivot.count() == first["Staff"]["row_count"]
    assert first["Training"]["row_count"] == 0


@pytest.mark.parametrize(
    "ctype,text,want",
    [("bigint", " 42 ", 42), ("bigint", "4.0", None), ("integer", "٣٤", None), ("integer", "99999999999", None),
     ("numeric(5,1)", "37.25", "37.3"), ("numeric(5,1)", "-37.25", "-37.3"), ("numeric(5,1)", "12345", None),
     ("numeric(5,1)", "1e3", None), ("date", "2024-01-02 00:00:00", "2024-01-02"), ("date", "2024-02-30", None),
     ("boolean", "TRUE", True), ("varchar(4)", " long text ", " long text "), ("integer", "", None)],
)
def test_typed_values(spark, ctype, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(datasets.typed_value(F.col("v"), ctype).cast(datasets.spark_type(ctype))).collect()[0][0]
    got = str(got) if got is not None and ctype.startswith(("numeric", "date")) else got
    assert got == want


def test_upsert_is_idempotent(spark, small_dir, scratch_dir):
    store = VersionedTables(spark, f"{scratch_dir}/merged")
    a = publish.upsert_published_returns(spark, small_dir, store)
    b = publish.upsert_published_returns(spark, small_dir, store)
    assert sorted(a.collect()) == sorted(b.collect())
    per_return = a.groupBy("submitter_id", "period").agg(F.countDistinct("upload_id").alias("n"))
    assert per_return.where("submitter_id IS NOT NULL AND n > 1").count() == 0


DATA_MAP = "dataset_id string, sheet_name string, field_id string, row_offset int, column_offset int, column_name string, column_type string"
TYPES = {"StaffRef": "bigint", "Name": "varchar(120)", "Age": "integer", "Role": "varchar(40)", "StartDate": "date", "WeeklyHours": "numeric(5,1)"}


@pytest.fixture()
def typed_returns(spark, scratch_dir):
    """Three made-up returns of two submitters; the second replaces the first."""
    from datetime import datetime

    from test_audit import STAFF, landed, staff

    good, odd = ["7", " Ann ", "41", "Cook", "2024-02-29 00:00:00", "37.25"], ["x7", None, "4.5", "Nurse", "2024-02-30", " 8 "]
    cells = staff(1, [good, good]) + staff(2, [good, odd]) + staff(3, [["9", "Bo", "30", "Cook", None, "10"], ["10", "Cy", "31", "Pilot", None, "20"]])
    uploads = [(1, 5, "2025-Q1", datetime(2025, 4, 1)), (2, 5, "2025-Q1", datetime(2025, 4, 2)), (3, 6, "2025-Q1", datetime(2025, 4, 1))]
    return landed(
        spark, f"{scratch_dir}/l", cells,
        data_map=([("Staff", "Staff", f, 2, i, f.lower(), TYPES[f]) for i, f in enumerate(STAFF)], DATA_MAP),
        publish_targets=([("Staff", "people", "stage")], "dataset_id string, table_name string, schema_name string"),
        uploads=(uploads, "upload_id long, submitter_id long, period string, submitted_at timestamp"),
        picklist_values=([("Roles", 1, "Cook"), ("Roles", 2, "Nurse"), ("Roles", 3, None)], "list_name string, position int, value string"),
    )


def test_publish_typed(spark, typed_returns, scratch_dir):
    from datetime import date
    from decimal import Decimal

    got = publish.publish_typed(spark, typed_returns, ParquetSink(f"{scratch_dir}/pub"))
    assert got.dtypes[3:] == [("staffref", "bigint"), ("name", "string"), ("age", "int"), ("role", "string"), ("startdate", "date"), ("weeklyhours", "decimal(5,1)")]
    assert sorted(tuple(r) for r in got.where("upload_id = 2").collect()) == [
        (2, "Staff", 5, 7, " Ann ", 41, "Cook", date(2024, 2, 29), Decimal("37.3")), (2, "Staff", 6, None, None, None, "Nurse", None, Decimal("8.0")),
    ]


def test_upserted_hours(spark, typed_returns, scratch_dir):
    """Only the current return of each submitter counts."""
    merged = publish.upsert_published_returns(spark, typed_returns, VersionedTables(spark, f"{scratch_dir}/merged"))
    assert sorted((r.upload_id, r.row_id, r.weeklyhours) for r in merged.collect()) == [(2, 5, "37.25"), (2, 6, " 8 "), (3, 5, "10"), (3, 6, "20")]

"""Edge cases of the cell readings: labels, numbers, date formats, serials, scientific text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwise.functions import cells as fn
from cellwise.operators import cells as ops


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "value,label",
    [
        ("42", "Number"), ("007", "Number"), ("½", "Number"), ("３４", "Number"), ("五", "Number"),
        ("2020-01-05 00:00:00", "Date"), ("2020-1-5 1:2:3", "Date"), ("2020-01-05\t00:00:00", "Date"),
        ("-1", "Text"), ("1.5", "Text"), (None, "Text"), ("True", "Text"), ("2020-01-05", "Text"),
        ("2020-02-30 00:00:00", "Text"), ("2020-01-05T00:00:00", "Text"), ("0000-01-01 00:00:00", "Text"),
        ("2020-01-05 24:00:00", "Text"), ("2019-02-29 00:00:00", "Text"), ("42\n", "Text"), ("", "Text"),
        ("٣٤ ", "Text"),
    ],
)
def test_cell_type(spark, value, label):
    assert _one(spark, fn.cell_type, [value]) == [label]


def test_marker_rows_are_unknown(spark):
    df = spark.createDataFrame([(None, "unreadable sheet")], "v string, e string")
    assert df.select(fn.cell_type(F.col("v"), F.col("e"))).collect()[0][0] == "unknown"


@pytest.mark.parametrize(
    "value,number",
    [("-2", -2.0), (".5", 0.5), ("1e3", 1000.0), ("+7.", 7.0), ("1,000", None), ("1_000", None),
     ("0x1p3", None), ("1d", None), (" 45", None), ("NaN", None), ("٣٤", None), (None, None)],
)
def test_value_number(spark, value, number):
    assert _one(spark, fn.value_number, [value]) == [number]


def test_booleans_read_as_numbers(spark):
    df = spark.createDataFrame([("True", "bool"), ("False", "bool"), ("True", "str")], "v string, t string")
    got = [r[0] for r in df.select(fn.value_number(F.col("v"), F.col("t"))).collect()]
    assert got == [1.0, 0.0, None]


@pytest.mark.parametrize(
    "fmt,loose,strict",
    [("yyyy-mm-dd", True, True), ("dd/mm/yyyy hh:mm", True, True), ("[Red]0.00", True, False),
     ("General", False, False), ("0.0", False, False), ('0.0" days"', True, False), ("\\d0", True, False)],
)
def test_date_format_flags(spark, fmt, loose, strict):
    assert _one(spark, fn.date_format_loose, [fmt]) == [loose]
    assert _one(spark, fn.date_format_strict, [fmt]) == [strict]


@pytest.mark.parametrize(
    "serial,d1904,iso",
    [(45000.5, False, "2023-03-15T12:00:00"), (59.0, False, "1900-02-28T00:00:00"), (61.0, False, "1900-03-01T00:00:00"),
     (1.0, True, "1904-01-02T00:00:00"), (0.25, True, "1899-12-30T06:00:00"), (1e300, False, None), (0.25, False, "1899-12-30T06:00:00"), (-1.0, False, None),
     (2958466.0, False, None)],
)
def test_serial_dates(spark, serial, d1904, iso):
    df = spark.createDataFrame([(serial, d1904)], "s double, b boolean")
    got = df.select(ops.serial_to_iso(F.col("s"), F.col("b"))).collect()
    assert got[0][0] == iso


@pytest.mark.parametrize(
    "value,text",
    [("1e-05", "1.00000000e-05"), ("0.0001", "0.0001"), ("1.2345678912e+16", "1.23456789e+16"), ("37.5", "37.5"),
     ("0.0", "0.0")],
)
def test_scientific(spark, value, text):
    df = spark.createDataFrame([(1, "S", 1, 1, value, "float")], "upload_id long, sheet_name string, row_id long, column_id int, value string, native_type string")
    assert ops.format_scientific(df).collect()[0]["value"] == text


def test_run_id():
    from datetime import datetime

    assert fn.run_id(datetime(2026, 3, 1, 12, 34, 56, 789012)) == "R20260301123456789012"

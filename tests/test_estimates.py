"""Approximate and sampled answers stay within their stated error; publishing splits rows cleanly."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cellwise.plans import cells, publish, validate, workbooks
from cellwise.sources.sinks import ParquetSink


def test_approx_distinct_within_bounds(spark, small_dir):
    exact = {(r["dataset_id"], r["field_id"]): r["distinct_values"] for r in validate.field_profile(spark, small_dir).collect()}
    approx = {(r["dataset_id"], r["field_id"]): r["approx_distinct"] for r in validate.approx_distinct_values(spark, small_dir).collect()}
    for k, est in approx.items():
        n = exact[k]
        assert est == n if n < 10 else abs(est - n) <= 0.05 * n


def test_length_quantiles_within_rank_error(spark, small_dir):
    got = {r["sheet_name"]: r for r in cells.approx_value_length_quantiles(spark, small_dir).collect()}
    lengths = {}
    for r in spark.read.parquet(f"{small_dir}/sheet_cells.parquet").select(
        "upload_id", "sheet_name", "row_id", "column_id", "value"
    ).distinct().where("value IS NOT NULL").select("sheet_name", F.length("value").alias("n")).collect():
        lengths.setdefault(r["sheet_name"], []).append(r["n"])
    for sheet, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert got[sheet]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[sheet][col]
            lo, hi = ls.index(v), n - 1 - ls[::-1].index(v)  # ranks holding the value
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_size_and_subset(spark, small_dir):
    failed = validate.validate_workbooks(spark, small_dir).where("result = 0")
    n = failed.count()
    sample = validate.sample_failed_checks(spark, small_dir, seed=7)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    cols = ["upload_id", "dataset_id", "field_id", "row_id", "value", "check_performed"]
    assert sample.exceptAll(failed.select(*cols)).count() == 0


def test_validated_publish_splits_rows(spark, small_dir, scratch_dir):
    sink = ParquetSink(f"{scratch_dir}/pub")
    clean = publish.validated_publish(spark, small_dir, sink)
    quarantined = sink.read(spark, "stage", "staff_return_quarantine")
    staff = publish.pivot_dataset(spark, small_dir, "Staff")
    assert clean.count() + quarantined.count() == staff.count()
    failing = validate.validate_workbooks(spark, small_dir).where("dataset_id = 'Staff' AND result = 0")
    assert clean.join(failing, ["upload_id", "row_id"], "left_semi").count() == 0
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0


def test_union_cells_counts(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/sheet_cells.parquet").count()
    got = workbooks.union_cells(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/workbook_files.parquet").where(F.col("path").endswith(".xlsx"))
    uploads = spark.read.parquet(f"{small_dir}/uploads.parquet").select(F.col("storage_path").alias("path"))
    from cellwise.sources import workbooks as wb

    decoded = wb.decode(files.join(uploads, "path", "left_semi"), "dense").count()
    assert got.count() == landed + decoded


def test_estimating_distinct_values_extracts_the_cells_once(spark, small_dir):
    found = validate.approx_distinct_values(spark, small_dir)
    assert found.count() and not [f for f in found.inputFiles() if "sheet_cells" in f]

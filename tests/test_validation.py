"""Validation end to end: a hand-checked return, laws, and DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixtures
from cellwise.operators import regions, reports
from cellwise.plans import validate, validate_sql
from oracle import assert_same, duck


def _report(df):
    return {
        (r["dataset_id"], r["field_id"], r["check_performed"]): (r["failed"], r["passed"])
        for r in reports.validation_report(df).collect()
    }


def test_hand_checked_sheet(spark):
    cells = fixtures.hand_cells(spark)
    assert cells.count() == 52
    assert cells.where(F.col("value").isNotNull()).count() == 21
    rs = fixtures.rule_set(spark)
    assert validate.field_cells(cells, rs.field_specs).count() == 18
    results = validate.validate_cells(cells, rs)
    assert results.count() == 32
    assert _report(results) == fixtures.HAND_REPORT


def test_repeated_loads_count_once(spark):
    cells = fixtures.hand_cells(spark)
    twice = cells.unionByName(cells)
    rs = fixtures.rule_set(spark)
    assert _report(validate.validate_cells(twice, rs)) == fixtures.HAND_REPORT


def test_uploads_are_independent(spark):
    rs = fixtures.rule_set(spark)
    one = fixtures.hand_cells(spark, 1)
    # A second upload with the same sheet moved down by five rows.
    moved = fixtures.dense_rows({(r + 5, c): v for (r, c), v in fixtures.HAND_SHEET.items()}, upload_id=2, rows=18)
    two = spark.createDataFrame(moved, fixtures.CELL_SCHEMA)
    both = validate.validate_cells(one.unionByName(two), rs)
    per_upload = both.groupBy("upload_id").count().collect()
    assert {r["upload_id"]: r["count"] for r in per_upload} == {1: 32, 2: 32}
    a = both.where("upload_id = 1").select("row_id", "rule_id", "rule_type", "result")
    b = both.where("upload_id = 2").select((F.col("row_id") - 5).alias("row_id"), "rule_id", "rule_type", "result")
    assert sorted(a.collect()) == sorted(b.collect())


def test_open_ended_switch(spark):
    cells = fixtures.hand_cells(spark)
    specs = spark.createDataFrame(fixtures.FIELD_SPECS, fixtures.FIELD_SPEC_SCHEMA)
    closed = validate.field_cells(cells, specs, open_ended=False)
    assert closed.where("dataset_id = 'Teams'").count() == 0
    assert closed.where("dataset_id = 'Ages'").count() == 12


def test_repeated_and_missing_anchor(spark):
    grid = dict(fixtures.HAND_SHEET)
    grid[(1, 1)] = ("Age table", "str")  # a second start anchor above the real one
    cells = spark.createDataFrame(fixtures.dense_rows(grid), fixtures.CELL_SCHEMA)
    specs = spark.createDataFrame(fixtures.FIELD_SPECS, fixtures.FIELD_SPEC_SCHEMA)
    starts = regions.find_start_anchors(cells, specs).where("dataset_id = 'Ages'").collect()
    assert sorted((r["anchor_row"], r["anchor_column"], r["match_count"]) for r in starts) == [(1, 1, 2), (3, 2, 2)]
    missing = spark.createDataFrame(fixtures.FIELD_SPECS[:1], fixtures.FIELD_SPEC_SCHEMA).withColumn(
        "start_text", F.lit("Nowhere")
    )
    assert validate.field_cells(cells, missing).count() == 0


def test_end_above_start_gives_nothing(spark):
    grid = dict(fixtures.HAND_SHEET)
    grid[(2, 2)] = ("Team table", "str")  # an end anchor above the start
    del grid[(9, 2)]
    cells = spark.createDataFrame(fixtures.dense_rows(grid), fixtures.CELL_SCHEMA)
    specs = spark.createDataFrame(fixtures.FIELD_SPECS[:3], fixtures.FIELD_SPEC_SCHEMA)
    assert validate.field_cells(cells, specs).count() == 0


def test_failed_plus_passed_equals_checks(spark, small_dir):
    res = validate.validate_workbooks(spark, small_dir)
    total = res.count()
    rep = reports.validation_report(res).agg(F.sum("failed"), F.sum("passed")).collect()[0]
    assert rep[0] + rep[1] == total


def test_report_sums_over_a_split(spark, small_dir):
    res = validate.validate_workbooks(spark, small_dir)
    whole = _report(res)
    parts = {}
    for cond in ("upload_id % 2 = 0", "upload_id % 2 = 1"):
        for k, (f, p) in _report(res.where(cond)).items():
            a, b = parts.get(k, (0, 0))
            parts[k] = (a + f, b + p)
    assert parts == whole


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_validate_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duck(base)
    assert_same(validate.compute_results(spark, base), con, validate_sql.VALIDATE_WORKBOOKS_SQL)
    res = validate.validate_workbooks(spark, base)
    assert_same(res, con, validate_sql.VALIDATE_WORKBOOKS_SQL)
    assert_same(reports.number_results(res), con, validate_sql.NUMBER_RESULTS_SQL)
    assert_same(reports.validation_report(res), con, validate_sql.VALIDATION_REPORT_SQL)


def test_numbering_ignores_partitioning(spark, small_dir):
    res = validate.validate_workbooks(spark, small_dir)
    a = reports.number_results(res, block_rows=7)
    b = reports.number_results(res.repartition(3), block_rows=1000)
    assert sorted(a.collect()) == sorted(b.collect())


def _config_sheet(name, table, upload_id=1):
    """Cells of a configuration sheet whose first row holds the column names."""
    out = {}
    for r, row in enumerate(table, start=1):
        for c, v in enumerate(row, start=1):
            if v is not None:
                out[(r, c)] = (str(v), "str")
    rows = len(table)
    cols = max(len(row) for row in table)
    return fixtures.dense_rows(out, upload_id=upload_id, sheet=name, rows=rows, cols=cols)


def test_results_are_written_once(spark, small_dir):
    first = validate.validate_workbooks(spark, small_dir)
    second = validate.validate_workbooks(spark, small_dir)
    assert first.inputFiles() == second.inputFiles()
    assert sorted(first.collect()) == sorted(validate.compute_results(spark, small_dir).collect())

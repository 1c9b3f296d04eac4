"""Jobs over the cell table shuffle each cell no more than needed, however large the tables they join."""

from __future__ import annotations

import json

import fixtures
import pytest

from cellwise.operators import cells as cell_ops
from cellwise.operators import regions, reports, sizing
from cellwise.plans.cells import sheets_to_json
from cellwise.plans.incremental import incremental_validate
from cellwise.plans.validate import planned_checks_job
from cellwise.sources.tables import dedupe_cells


def broadcast_below(spark, size: str):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    yield
    spark.conf.set(name, before)


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    yield from broadcast_below(spark, "-1")


@pytest.fixture()
def small_broadcasts(spark):
    """Only tables known to be small are broadcast."""
    yield from broadcast_below(spark, "100k")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_extraction_shuffles_cells_once_and_sorts_none(spark, large_tables, capsys):
    cells = spark.createDataFrame(fixtures.dense_rows({(2, 1): ("x", "str"), (3, 1): ("y", "str")}, rows=3, cols=1) * 2, fixtures.CELL_SCHEMA)
    places = spark.createDataFrame(
        [(1, "Annual", "D", "F", 1, 1, None, 2, 1)],
        "upload_id long, sheet_name string, dataset_id string, field_id string, anchor_row long, anchor_column int,"
        " end_row long, start_row long, field_column int",
    )
    found = regions.extract_field_cells(cells, places)
    text = plan(found, capsys)
    assert text.count("Exchange hashpartitioning") == 2 and "Sort" not in text
    assert sorted((r["row_id"], r["value"]) for r in found.collect()) == [(2, "x"), (3, "y")]


def test_repeated_places_are_removed_where_their_cells_are(spark, large_tables, capsys):
    cells = spark.createDataFrame(fixtures.dense_rows({(2, 1): ("x", "str")}, rows=2, cols=1), fixtures.CELL_SCHEMA)
    places = spark.createDataFrame(
        [(1, "Annual", "D", "F", 1, 1, None, 2, 1)] * 3,
        "upload_id long, sheet_name string, dataset_id string, field_id string, anchor_row long, anchor_column int,"
        " end_row long, start_row long, field_column int",
    )
    found = regions.extract_field_cells(cells, places, deduplicate=False)
    joined, *dealt_out = plan(found, capsys).split("Exchange")
    assert len(dealt_out) == 2 and "Aggregate" in dealt_out[0] and "Aggregate" not in joined + dealt_out[1]
    assert [r["value"] for r in found.collect()] == ["x"]


def test_merged_cells_are_filled_without_joining_the_cell_table(spark, large_tables, capsys):
    cells = spark.createDataFrame(fixtures.dense_rows({(1, 1): ("x", "str")}, rows=2, cols=2) * 2, fixtures.CELL_SCHEMA)
    ranges = spark.createDataFrame(
        [(1, "Annual", 1, 1, 1, 3)], "upload_id long, sheet_name string, min_row long, min_col int, max_row long, max_col int"
    )
    filled = cell_ops.fill_merged_cells(cells, ranges)
    assert plan(filled, capsys).count("Join") == 1  # of positions with their top-left cells
    got = sorted((r["row_id"], r["column_id"], r["value"]) for r in filled.collect())
    assert got == [(1, 1, "x"), (1, 2, "x"), (1, 3, "x"), (2, 1, None), (2, 2, None)]


def test_numbering_shuffles_results_once(spark, large_tables, capsys):
    columns = "upload_id long, sheet_name string, dataset_id string, field_id string, anchor_row long, anchor_column int, end_row long"
    rows = [(u, "S", "D", "F", 1, 1, None, r, 1, "R", "Type", 1) for u in (1, 2) for r in (9, 2, 5)]
    results = spark.createDataFrame(rows, f"{columns}, row_id long, column_id int, rule_id string, rule_type string, result int")
    numbered = reports.number_results(results, block_rows=4)
    # One for the results; two for the counts of their blocks and one to join these.
    assert plan(numbered, capsys).count("Exchange hashpartitioning") == 4
    got = sorted((r["upload_id"], r["row_id"], r["result_id"]) for r in numbered.collect())
    assert got == [(u, r, i) for u in (1, 2) for i, r in enumerate((2, 5, 9))]


def test_copies_are_looked_for_after_the_shuffle(spark, capsys):
    cells = spark.createDataFrame(fixtures.dense_rows({(1, 1): ("x", "str")}, rows=2, cols=2) * 2, fixtures.CELL_SCHEMA)
    found = dedupe_cells(cells)
    below = plan(found, capsys).split("Exchange")
    assert len(below) == 2 and "Aggregate" not in below[1]
    assert found.count() == 4


def test_more_cells_are_dealt_out_to_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "TASK_ROWS", 2)
    cells = spark.createDataFrame(fixtures.dense_rows({(1, 1): ("x", "str")}, rows=10, cols=2) * 2, fixtures.CELL_SCHEMA)
    assert ", 20), REPARTITION_BY_NUM" in plan(dedupe_cells(cells), capsys)
    places = spark.createDataFrame(
        [(1, "Annual", "D", "F", 1, 1, None, 2, 1)],
        "upload_id long, sheet_name string, dataset_id string, field_id string, anchor_row long, anchor_column int,"
        " end_row long, start_row long, field_column int",
    )
    found = regions.extract_field_cells(cells, places)
    assert plan(found, capsys).count(", 20), REPARTITION_BY_NUM") == 2
    assert found.count() == 9


def test_sheets_are_exported_with_one_shuffle(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "TASK_ROWS", 2)
    cells = spark.createDataFrame(fixtures.dense_rows({(2, 1): ("x", "str")}, rows=10, cols=2) * 2, fixtures.CELL_SCHEMA)
    cells.write.parquet(f"{tmp_path}/sheet_cells.parquet")
    found = sheets_to_json(spark, str(tmp_path))
    text = plan(found, capsys)
    assert text.count("Exchange") == text.count(", 20), REPARTITION_BY_NUM") == 1
    (sheet,) = found.collect()
    assert [r["0"] for r in json.loads(sheet["json"])] == [None, "x"] + [None] * 8


def test_planned_checks_get_their_rules_without_a_shuffle(spark, small_dir, small_broadcasts, capsys):
    text = plan(planned_checks_job(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_results_of_a_first_run_are_read_as_written(spark, small_dir, tmp_path, large_tables, capsys):
    found = incremental_validate(spark, small_dir, str(tmp_path))
    text = plan(found, capsys)
    assert "Join" not in text and "Exchange" not in text
    assert found.count() > 0

"""Audit jobs on small made-up returns, with results worked out by hand."""

from __future__ import annotations

import os

import pytest
from fixtures import FIELD_SPEC_SCHEMA, LOADED, PALETTE, PALETTE_SCHEMA, PICKLIST_SCHEMA, RULE_SCHEMA

from cellwise.plans import audit

CELLS = (
    "upload_id bigint, sheet_name string, row_id bigint, column_id int, value string, native_type string, "
    "number_format string, cell_formula string, error string, loaded_at timestamp"
)
STAFF = ("StaffRef", "Name", "Age", "Role", "StartDate", "WeeklyHours")
SPECS = [("Staff", "Staff", f, "Staff list", "Vacancies", 2, i, i + 1) for i, f in enumerate(STAFF)]


def cell(upload, sheet, row, column, value, kind="str", formula=None):
    return (upload, sheet, row, column, value, kind if value is not None else None, "General", formula, None, LOADED)


def table(upload, sheet, rows):
    return [cell(upload, sheet, r + 1, c + 1, v) for r, row in enumerate(rows) for c, v in enumerate(row)]


def staff(upload, records, start="Staff list"):
    rows = [[None] * 7, [None] * 7, [None, start, *[None] * 5], [None, *STAFF]] + [[None, *r] for r in records]
    return table(upload, "Staff", rows)


def landed(spark, folder, cells, **tables):
    spark.createDataFrame(cells, CELLS).write.parquet(f"{folder}/sheet_cells.parquet")
    spark.createDataFrame(SPECS, FIELD_SPEC_SCHEMA).write.parquet(f"{folder}/field_specs.parquet")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def people(*numbers):
    return [[str(n), f"Person {n}", "40", "Cook", None, "37"] for n in numbers]


def test_copied_returns(spark, scratch_dir):
    cells = (
        staff(1, people(1, 2, 3, 4)) + staff(2, people(4, 3, 2, 1, 1)) + staff(3, people(3, 4, 5, 6))
        + staff(4, people(1, 2, 3, 4, 5, 6, 7, 8)) + staff(5, people(90)) + staff(6, [])
    )
    got = {(r.upload_id, r.other_upload_id): (r.shared, r.similarity) for r in audit.copied_returns(spark, landed(spark, f"{scratch_dir}/l", cells)).collect()}
    assert got == {(1, 2): (4, 1.0), (1, 4): (4, 0.5), (2, 4): (4, 0.5), (3, 4): (4, 0.5)}


def test_copied_returns_match_all_pairs(spark, small_dir):
    from itertools import combinations

    from cellwise.plans.publish import pivot_dataset

    held = {}
    for r in pivot_dataset(spark, small_dir, "Staff").collect():
        held.setdefault(r.upload_id, set()).add(tuple(r[c] for c in STAFF))
    want = {}
    for a, b in combinations(sorted(held), 2):
        both = len(held[a] & held[b])
        if both >= 0.5 * len(held[a] | held[b]):
            want[a, b] = (both, both / len(held[a] | held[b]))
    assert {(r.upload_id, r.other_upload_id): (r.shared, r.similarity) for r in audit.copied_returns(spark, small_dir).collect()} == want


def test_suggest_start_cells(spark, scratch_dir):
    cells = staff(1, people(1)) + staff(2, people(1), "Staff List") + staff(3, people(1), "Staff listing") + staff(4, people(1), "People")
    cells += [cell(3, "Staff", 9, 1, "staff list"), cell(3, "Staff", 9, 2, "Staff list ")] + table(5, "Other", [["Staff lists"]])
    got = {r.upload_id: (r.found_text, r.row_id, r.column_id, r.distance) for r in audit.suggest_start_cells(spark, landed(spark, f"{scratch_dir}/l", cells)).collect()}
    assert got == {2: ("Staff List", 3, 2, 1), 3: ("staff list", 9, 1, 1), 4: (None, None, None, None)}


def test_recheck_sum_formulas(spark, scratch_dir):
    numbers = [cell(1, "S", r, c, str(r * c), "int") for r in (1, 2, 3) for c in (1, 2)] + [cell(1, "S", 4, 1, "9"), cell(1, "S", 1, 27, "0.5", "float")]
    sums = [
        cell(1, "S", 9, 1, "6", "int", "=SUM(A1:A4)"), cell(1, "S", 9, 2, "17", "int", "= sum( $B$3:A1 )"),
        cell(1, "S", 9, 3, None, None, "=SUM(AA1:AA9)"), cell(1, "S", 9, 4, "0", "int", "=SUM(E5:F6)"),
        cell(1, "S", 9, 5, "6", "int", "=SUM(A1:A4)+0"), cell(1, "S", 9, 6, "6", "int", "=SUM(A1)"),
    ]
    folder = landed(spark, f"{scratch_dir}/l", numbers + sums + sums)
    got = {r.column_id: (r.stored, r.computed, r.agrees) for r in audit.recheck_sum_formulas(spark, folder).collect()}
    assert got == {1: (6.0, 6.0, True), 2: (17.0, 18.0, False), 3: (None, 0.5, False), 4: (0.0, 0.0, True)}


def test_match_unknown_submitters(spark, scratch_dir):
    cover = lambda u, name: table(u, "Cover", [["Quarterly return", None], ["Organisation", name]])
    cells = cover(1, " North  CARE ") + cover(2, "Twin") + cover(3, "Nobody") + cover(5, "North Care")
    uploads = [(i, s, "2025-Q1") for i, s in ((1, None), (2, 77), (3, None), (4, None), (5, 10))]
    submitters = [(10, "north care"), (11, "Twin "), (12, "TWIN"), (13, "  ")]
    folder = landed(
        spark, f"{scratch_dir}/l", cells, uploads=(uploads, "upload_id long, submitter_id long, period string"),
        submitters=(submitters, "submitter_id long, org_name string"),
    )
    got = {r.upload_id: (r.candidates, r.submitter_id) for r in audit.match_unknown_submitters(spark, folder).collect()}
    assert got == {1: ([10], 10), 2: ([11, 12], None), 3: ([], None), 4: ([], None)}


DATASET = [
    ["DataSetID", "SheetName", "FieldID", "ReferenceTextStart", "ReferenceTextEnd", "RowFromReferenceText", "ColumnFromReferenceText", "FieldPosition"],
    ["Staff", "Staff", "StaffRef", "Staff list", None, "2", "0", "1"], ["Staff", "Staff", "Age", "Staff list", None, "2", "2", "2"],
]


@pytest.fixture()
def old_template(spark, scratch_dir):
    """One workbook with its own configuration: age is checked by a stricter rule than the shared one."""
    cells = staff(1, people(1, 2)) + table(1, "DataSet", DATASET)
    cells += table(1, "Rules", [["RuleID", "DataSetID", "FieldID", "Type", "Range"], ["R1", "Staff", "Age", "Number", "Young"], ["R2", "Staff", "Shoe", "N", "Odd"]])
    cells += table(1, "Palette", [["KeyWord", "CheckPerformed", "PythonFormula", "SqlFormula"], ["Number", "Number", None, "cell_type = 'Number'"], ["Young", "Young", None, "value_number < 30"], ["Old", "Old", "x()", None]])
    cells += table(1, "PickList", [["Roles"], ["Cook"]]) + table(1, "MetaData", [["DataSetID", "TableName", "Schema"], ["Staff", "../people", "own"], ["Gone", "gone", "own"]])
    cells += table(1, "DataMap", [
        ["DataSetID", "SheetName", "FieldID", "RowFromReferenceText", "ColumnFromReferenceText", "ColumnName"],
        ["Staff", "Staff", "StaffRef", "2", "0", "ref"], ["Staff", "Staff", "Age", "2", "2", None], ["Staff", "Staff", "Name", "two", "1", "name"],
        ["Staff", "Staff", "Role", "2", "3", "AGE"], ["Staff", "Staff", "Hours", "2", "5", "row_id"],
    ])
    rules = [("R1", "Staff", "Age", "Number", None, None, None, None)]
    return landed(
        spark, f"{scratch_dir}/l", cells + staff(2, people(3)), rule_matrix=(rules, RULE_SCHEMA), palette=(PALETTE, PALETTE_SCHEMA),
        picklist_values=([("Roles", 1, "Cook")], PICKLIST_SCHEMA),
    )


def test_check_embedded_config(spark, old_template):
    assert sorted(tuple(r) for r in audit.check_embedded_config(spark, old_template).collect()) == [
        (1, "foreign_formula", "Old"), (1, "undeclared_dataset", "Gone"), (1, "undeclared_field", "R2"),
        (1, "unknown_keyword", "Odd"), (1, "unknown_keyword", "Type"),
    ]


def test_running_totals_down_a_long_column(spark, scratch_dir):
    n = 100_000
    rows = spark.range(1, n + 1).selectExpr("id AS row_id", "id % 7 AS x", "concat('=SUM($A$1:A', id, ')') AS cell_formula")
    cell_of = lambda column, value, formula: rows.selectExpr(
        "1L AS upload_id", "'S' AS sheet_name", "row_id", f"{column} AS column_id", f"{value} AS value", "'int' AS native_type",
        "'General' AS number_format", f"{formula} AS cell_formula", "CAST(NULL AS string) AS error", "timestamp '2024-01-01 00:00:00' AS loaded_at",
    )
    cells = cell_of(1, "CAST(x AS string)", "CAST(NULL AS string)").unionByName(cell_of(2, "'21'", "cell_formula"))
    cells.write.parquet(f"{scratch_dir}/long/sheet_cells.parquet")
    got = audit.recheck_sum_formulas(spark, f"{scratch_dir}/long").selectExpr("row_id", "computed", "agrees").collect()
    whole = lambda r: r // 7 * 21 + sum(range(r % 7 + 1))
    assert len(got) == n and all(r.computed == whole(r.row_id) and r.agrees == (whole(r.row_id) == 21) for r in got)


def test_range_sums_match_plain_sums(spark):
    import random

    rng = random.Random(1)
    numbers = [(1, "S", r, c, float(rng.randint(-9, 9))) for r in range(0, 700) for c in (1, 2) if rng.random() < 0.8]
    ranges = [(1, "S", i, 5, *sorted((rng.randint(0, 800), rng.randint(0, 800))), rng.choice((1, 2, 3))) for i in range(300)]
    ranges += [(1, "S", 900, 5, 0, 10**17, 1), (1, "S", 901, 5, 10**16, 10**17, 1), (1, "S", 902, 5, 16, 16, 1), (2, "S", 1, 5, 1, 9, 1)]
    got = audit.range_sums(
        spark.createDataFrame(ranges, "upload_id long, sheet_name string, row_id long, column_id int, r1 long, r2 long, c int"),
        spark.createDataFrame(numbers, "upload_id long, sheet_name string, r long, c int, x double"),
    )
    found = {(r.upload_id, r.row_id): r["sum"] for r in got.collect()}
    for upload, _, row, _, r1, r2, c in ranges:
        assert found.get((upload, row), 0.0) == sum(x for u, _, r, k, x in numbers if u == upload and k == c and r1 <= r <= r2)


def test_repeated_config_headers(spark, scratch_dir):
    cells = table(1, "DataSet", [["FieldID", "DataSetID", "fieldid"], ["a", "b", "a"], ["a", "b", "a"]]) + table(2, "DataSet", [["FieldID", None, None]])
    cells += table(1, "Staff", [["x", "x"]]) + table(2, "Rules", [["RuleID", "RULEID", "Null"]])
    folder = landed(spark, f"{scratch_dir}/l", cells + cells)
    got = {(r.upload_id, r.sheet_name, r.header, tuple(r["columns"])) for r in audit.repeated_config_headers(spark, folder).collect()}
    assert got == {(1, "DataSet", "fieldid", (1, 3)), (2, "Rules", "ruleid", (1, 2))}

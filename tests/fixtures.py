"""Small inputs built by the tests: a hand-checkable return and its configuration.

The workbook below is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

CELL_SCHEMA = (
    "upload_id bigint, sheet_name string, row_id bigint, column_id int, value string, native_type string, "
    "number_format string, cell_formula string, error string, loaded_at timestamp"
)

LOADED = datetime(2026, 1, 1, 9, 0, 0)

# (row, column) -> (value, native_type) of a 13 x 4 sheet named Annual.
HAND_SHEET = {
    (1, 1): ("Annual return", "str"),
    (3, 2): ("Age table", "str"),
    (4, 2): ("Name", "str"), (4, 3): ("Age", "str"), (4, 4): ("Joined", "str"),
    (5, 2): ("Ann", "str"), (5, 3): ("34", "int"), (5, 4): ("2020-01-05 00:00:00", "datetime"),
    (6, 2): ("Bo", "str"), (6, 3): ("-2", "int"), (6, 4): ("soon", "str"),
    (7, 3): ("7.5", "float"), (7, 4): ("2021-06-30 12:00:00", "datetime"),
    (9, 2): ("Team table", "str"),
    (10, 2): ("Name", "str"), (10, 3): ("Team", "str"),
    (11, 2): ("Ann", "str"), (11, 3): ("Red", "str"),
    (12, 2): ("Bo", "str"), (12, 3): ("red", "str"),
    (13, 2): ("42", "int"),
}


def dense_rows(grid, upload_id=1, sheet="Annual", rows=13, cols=4, loaded=LOADED):
    out = []
    for r in range(1, rows + 1):
        for c in range(1, cols + 1):
            v, t = grid.get((r, c), (None, None))
            out.append((upload_id, sheet, r, c, v, t, None if v is None else "General", None, None, loaded))
    return out


def hand_cells(spark, upload_id=1):
    return spark.createDataFrame(dense_rows(HAND_SHEET, upload_id), CELL_SCHEMA)


FIELD_SPECS = [
    ("Ages", "Annual", "Name", "Age table", "Team table", 2, 0, 1),
    ("Ages", "Annual", "Age", "Age table", "Team table", 2, 1, 2),
    ("Ages", "Annual", "Joined", "Age table", "Team table", 2, 2, 3),
    ("Teams", "Annual", "Name", "Team table", None, 2, 0, 1),
    ("Teams", "Annual", "Team", "Team table", None, 2, 1, 2),
]
FIELD_SPEC_SCHEMA = (
    "dataset_id string, sheet_name string, field_id string, start_text string, end_text string, "
    "row_offset int, column_offset int, field_position int"
)

RULES = [
    ("A1", "Ages", "Name", "Text", "N", None, None, None),
    ("A2", "Ages", "Age", "Number", "N", None, None, None),
    ("A3", "Ages", "Joined", "Date", "Y", None, None, None),
    ("T1", "Teams", "Name", "Text", "N", None, None, None),
    ("T2", "Teams", "Team", "Review", "Y", "Colours", None, None),
]
RULE_SCHEMA = (
    "rule_id string, dataset_id string, field_id string, type_rule string, null_rule string, "
    "lookup_rule string, range_rule string, review_rule string"
)

PALETTE = [
    ("Text", "Text", None, "cell_type = 'Text'"),
    ("Number", "Number", None, "cell_type = 'Number'"),
    ("Date", "Date", None, "cell_type = 'Date'"),
    ("Null", "Null", None, "value IS NOT NULL"),
    ("PickList", "PickList", None, "array_contains(allowed, value)"),
    ("Review", "Review", None, None),
]
PALETTE_SCHEMA = "keyword string, check_performed string, python_formula string, formula string"

PICKLISTS = [
    ("Colours", 1, "Red"), ("Colours", 2, "Green"), ("Colours", 3, "Blue"),
    ("Sizes", 1, "S"), ("Sizes", 2, "L"), ("Sizes", 3, None),
]
PICKLIST_SCHEMA = "list_name string, position int, value string"

# The pass/fail report of the Annual sheet, worked out by hand.
HAND_REPORT = {
    ("Ages", "Age", "Null"): (1, 3),
    ("Ages", "Age", "Number"): (3, 1),
    ("Ages", "Joined", "Date"): (2, 2),
    ("Ages", "Name", "Null"): (2, 2),
    ("Ages", "Name", "Text"): (0, 4),
    ("Teams", "Name", "Null"): (0, 3),
    ("Teams", "Name", "Text"): (1, 2),
    ("Teams", "Team", "PickList"): (2, 1),
    ("Teams", "Team", "Review"): (0, 3),
}


def rule_set(spark):
    from cellwise.operators import rules
    from cellwise.plans.validate import RuleSet, resolved_rules
    from pyspark.sql import functions as F

    specs = spark.createDataFrame(FIELD_SPECS, FIELD_SPEC_SCHEMA)
    palette = rules.palette_predicates(spark.createDataFrame(PALETTE, PALETTE_SCHEMA))
    bound = resolved_rules(
        spark.createDataFrame(RULES, RULE_SCHEMA), spark.createDataFrame(PICKLISTS, PICKLIST_SCHEMA), specs
    )
    checks = bound.join(F.broadcast(palette), "keyword")
    preds = [r["predicate"] for r in palette.select("predicate").distinct().collect() if r["predicate"]]
    return RuleSet(specs, checks, preds)

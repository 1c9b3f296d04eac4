"""Planning and evaluating checks.

A planned check is one extracted cell paired with one rule of its field.
Every check is evaluated in a single pass: the palette predicates become one
``CASE`` over the predicate text, compiled into the same generated code as
the rest of the stage. Nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.cells import cell_type, value_number
from cellwise.operators.sizing import written

CHECK_KEY = (
    "upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row", "row_id", "rule_id", "rule_type",
)


def with_cell_readings(cells: DataFrame) -> DataFrame:
    """Add ``cell_type`` and ``value_number`` read from each cell's text."""
    native = F.col("native_type") if "native_type" in cells.columns else None
    err = F.col("error") if "error" in cells.columns else None
    return cells.withColumn("cell_type", cell_type(F.col("value"), err)).withColumn(
        "value_number", value_number(F.col("value"), native)
    )


def plan_checks(field_cells: DataFrame, rules: DataFrame, keys: Iterable[str] = ("dataset_id", "field_id")) -> DataFrame:
    """One row per extracted cell and rule of its dataset and field."""
    r = written(rules)
    return field_cells.join(r, list(keys))


def check_result(predicates: Iterable[str] | Mapping[str, str]) -> Column:
    """1 when the row's predicate holds, 0 when false or null, 1 without predicate.

    ``predicates`` lists every predicate text that can occur, or maps it to the
    predicate evaluated in its place; each is compiled once and selected by
    comparing the row's ``predicate`` text.
    """
    branches = F.when(F.col("predicate").isNull(), F.lit(1))
    evaluated = predicates if isinstance(predicates, Mapping) else {p: p for p in predicates}
    for text, p in sorted(evaluated.items()):
        branches = branches.when(F.col("predicate") == text, F.when(F.expr(f"({p})"), F.lit(1)).otherwise(F.lit(0)))
    return branches.otherwise(F.raise_error(F.concat(F.lit("unplanned predicate: "), F.col("predicate")))).cast("int")


def evaluate_checks(planned: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Add ``result`` to planned checks that carry their ``predicate``."""
    return planned.withColumn("result", check_result(predicates))


def check_type(planned: DataFrame) -> DataFrame:
    """Type checks only: the cell's label equals the keyword."""
    return planned.where(F.col("keyword").isin("Text", "Number", "Date")).withColumn(
        "result", (F.col("cell_type") == F.col("keyword")).cast("int")
    )


def check_picklist(planned: DataFrame) -> DataFrame:
    """List checks only: the exact value is one of the allowed values."""
    return planned.where(F.col("keyword") == "PickList").withColumn(
        "result", F.coalesce(F.array_contains("allowed", F.col("value")), F.lit(False)).cast("int")
    )


def check_not_null(planned: DataFrame) -> DataFrame:
    """Required-value checks only: the cell holds a value."""
    return planned.where(F.col("keyword") == "Null").withColumn(
        "result", F.col("value").isNotNull().cast("int")
    )

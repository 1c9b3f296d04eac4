"""Resolving the rule matrix into checks.

Rules arrive as a matrix: one row per rule, one keyword column per rule
type. They are unpivoted, flag keywords are resolved, list rules get their
allowed values and every rule gets its palette entry. All of these tables
are configuration-sized.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import bounded_rows

# Keyword columns of the shared rule matrix and the rule type each one names.
RULE_TYPE_COLUMNS = {
    "type_rule": "Type",
    "null_rule": "Null",
    "lookup_rule": "Lookup",
    "range_rule": "Range",
    "review_rule": "Review",
}

# Palette keywords whose check is built in when the palette gives no SQL.
BUILTIN_KEYWORDS = ("Text", "Number", "Date", "Null", "PickList")

# The built-in checks, as SQL predicates over the planned-check columns.
BUILTIN_PREDICATES = {
    "Text": "cell_type = 'Text'",
    "Number": "cell_type = 'Number'",
    "Date": "cell_type = 'Date'",
    "Null": "value IS NOT NULL",
    "PickList": "array_contains(allowed, value)",
}

PALETTE_MAX_ROWS = 10_000


class PaletteError(ValueError):
    """A palette keyword whose check cannot be evaluated without foreign code."""


def unpivot_rules(rule_matrix: DataFrame, type_columns: Mapping[str, str] = RULE_TYPE_COLUMNS) -> DataFrame:
    """One row per rule and rule type that holds a keyword; keywords unchanged."""
    present = [c for c in type_columns if c in rule_matrix.columns]
    if not present:
        raise ValueError("rule matrix has no rule-type columns")
    entries = F.array(
        *[
            F.struct(F.lit(type_columns[c]).alias("rule_type"), F.col(c).cast("string").alias("keyword"))
            for c in present
        ]
    )
    return (
        rule_matrix.select("rule_id", "dataset_id", "field_id", F.inline(entries))
        .where(F.col("keyword").isNotNull())
    )


def resolve_flag_keywords(rules: DataFrame) -> DataFrame:
    """The flag keyword ``N`` selects the check named by its rule type."""
    return rules.withColumn(
        "keyword", F.when(F.col("keyword") == "N", F.col("rule_type")).otherwise(F.col("keyword"))
    )


def shared_picklists(picklist_values: DataFrame) -> DataFrame:
    """Lists as ``(list_name, allowed)``: non-null values ordered by position."""
    ordered = F.array_sort(
        F.collect_list(F.when(F.col("value").isNotNull(), F.struct("position", "value")))
    )
    return picklist_values.groupBy("list_name").agg(ordered.alias("_entries")).select(
        "list_name", F.transform("_entries", lambda e: e["value"]).alias("allowed")
    )


def attach_picklists(rules: DataFrame, picklists: DataFrame) -> DataFrame:
    """Add the allowed values of the list whose name equals the keyword."""
    lists = picklists.select("list_name", "allowed")
    return rules.join(lists, rules.keyword == lists.list_name, "left").drop("list_name")


def bind_rules(rules: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Rules of declared fields; list rules take the keyword PickList."""
    declared = field_specs.select("dataset_id", "field_id").distinct()
    return rules.join(declared, ["dataset_id", "field_id"], "left_semi").withColumn(
        "keyword", F.when(F.col("allowed").isNotNull(), F.lit("PickList")).otherwise(F.col("keyword"))
    ).select("rule_id", "dataset_id", "field_id", "rule_type", "keyword", "allowed")


def attach_palette(rules: DataFrame, palette: DataFrame, how: str = "inner") -> DataFrame:
    """Add check text and formulas; an inner join drops unknown keywords."""
    p = palette.select("keyword", "check_performed", "python_formula", "formula")
    return rules.join(p, "keyword", how).select(
        "rule_id", "dataset_id", "field_id", "rule_type", "keyword", "allowed",
        "check_performed", "python_formula", "formula",
    )


def distinct_keywords(resolved_rules: DataFrame, palette: DataFrame) -> DataFrame:
    """Keywords in use, with how many rules use each and whether the palette knows it."""
    known = palette.select(F.col("keyword").alias("_k")).distinct()
    counts = resolved_rules.groupBy("keyword").agg(F.count(F.lit(1)).alias("rules"))
    return counts.join(known, counts.keyword == known._k, "left").select(
        "keyword", "rules", F.col("_k").isNotNull().alias("in_palette")
    )


def resolution(keyword, python_formula, formula):
    """How a palette keyword is evaluated: sql, passes, builtin or error."""
    return (
        F.when(formula.isNotNull(), F.lit("sql"))
        .when(python_formula.isNull(), F.lit("passes"))
        .when(keyword.isin(*BUILTIN_KEYWORDS), F.lit("builtin"))
        .otherwise(F.lit("error"))
    )


def palette_resolution(palette: DataFrame) -> DataFrame:
    """Decide for every palette keyword how its check is evaluated."""
    return palette.select(
        "keyword",
        resolution(F.col("keyword"), F.col("python_formula"), F.col("formula")).alias("resolution"),
    )


def palette_predicates(palette: DataFrame) -> DataFrame:
    """Palette with ``predicate``: the SQL each keyword's check evaluates.

    A SQL formula is used as it is; a built-in keyword with only a Python
    formula gets the built-in predicate; a keyword with neither passes (null
    predicate). Any other keyword with only a Python formula is a
    configuration error: its Python text is never run.
    """
    rows = bounded_rows(palette.select("keyword", "python_formula", "formula"), PALETTE_MAX_ROWS, "palette")
    bad = sorted(
        {r["keyword"] for r in rows if r["formula"] is None and r["python_formula"] is not None
         and r["keyword"] not in BUILTIN_KEYWORDS}
    )
    if bad:
        raise PaletteError("palette keywords need a SQL formula: " + ", ".join(bad))
    builtin = F.create_map(*[x for k, v in BUILTIN_PREDICATES.items() for x in (F.lit(k), F.lit(v))])
    predicate = F.when(F.col("formula").isNotNull(), F.col("formula")).when(
        F.col("python_formula").isNotNull(), builtin[F.col("keyword")]
    )
    return palette.withColumn("predicate", predicate)


def picklists_from_cells(cells: DataFrame) -> DataFrame:
    """Lists of a PickList sheet: row 1 names each column's list, the rest are values.

    Per upload and column: ``keyword`` and ``allowed``, the non-blank values
    below row 1 in row order, repeats kept.
    """
    pl = cells.where(F.col("sheet_name") == "PickList")
    names = pl.where((F.col("row_id") == 1) & F.col("value").isNotNull()).select(
        "upload_id", "column_id", F.col("value").alias("keyword")
    )
    values = pl.where((F.col("row_id") > 1) & F.col("value").isNotNull()).groupBy("upload_id", "column_id").agg(
        F.array_sort(F.collect_list(F.struct("row_id", "value"))).alias("_v")
    )
    return names.join(values, ["upload_id", "column_id"], "left").select(
        "upload_id",
        "column_id",
        "keyword",
        F.coalesce(
            F.transform("_v", lambda e: e["value"]), F.array().cast("array<string>")
        ).alias("allowed"),
    )


def first_per_group(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

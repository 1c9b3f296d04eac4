"""Validation of landed workbooks against declarative rules.

The plan, end to end:

1. anchors: the raw cells joined to the anchor texts (pushed into the scan),
   then a distinct over the few matching cells;
2. field map: anchor pairings joined to the field specs (configuration);
3. extraction: the raw cells joined to the written field map on
   (upload, sheet, column) with the row range as a residual condition, then
   copies of repeated loads removed on the narrow extracted rows;
4. checks: a join to the resolved rules and one ``CASE`` over the
   palette predicates.

The cell table is scanned twice (anchors, extraction) but shuffled only
after it has been cut down to anchor cells and field cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import checks, regions, reports, rules, suggestions
from cellwise.operators.sizing import bounded_rows, written
from cellwise.sources.tables import raw_cells, read_table

RESULT_COLUMNS = (
    "upload_id", "sheet_name", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row",
    "row_id", "column_id", "value", "cell_type", "rule_id", "rule_type", "keyword", "check_performed", "result",
)

CELL_COLUMNS = ("upload_id", "sheet_name", "row_id", "column_id", "value", "native_type", "error")


@dataclass
class RuleSet:
    """Declared fields and their resolved checks.

    ``checks`` has one row per rule with its keyword, allowed list, check
    text and ``predicate``; ``predicates`` lists every predicate text.
    ``keys`` are the join keys between extracted cells and checks: the
    dataset and field, plus the upload when configuration is per workbook.
    """

    field_specs: DataFrame
    checks: DataFrame
    predicates: list[str]
    keys: tuple[str, ...] = ("dataset_id", "field_id")


def resolved_rules(rule_matrix: DataFrame, picklist_values: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Rule matrix → unpivoted, flags resolved, lists attached, bound to fields."""
    r = rules.resolve_flag_keywords(rules.unpivot_rules(rule_matrix))
    r = rules.attach_picklists(r, rules.shared_picklists(picklist_values))
    return rules.bind_rules(r, field_specs)


def shared_rule_set(spark: SparkSession, base: str) -> RuleSet:
    """The shared configuration tables of a landing folder, resolved."""
    field_specs = read_table(spark, base, "field_specs")
    palette = rules.palette_predicates(read_table(spark, base, "palette"))
    bound = resolved_rules(read_table(spark, base, "rule_matrix"), read_table(spark, base, "picklist_values"), field_specs)
    attached = bound.join(palette.select("keyword", "check_performed", "python_formula", "formula", "predicate"), "keyword")
    preds = [r["predicate"] for r in bounded_rows(palette.select("predicate").distinct(), 10_000, "palette") if r["predicate"]]
    return RuleSet(field_specs, attached, preds)


def field_cells(cells: DataFrame, field_specs: DataFrame, open_ended: bool = True, deduplicate: bool = True) -> DataFrame:
    """Extracted cells of every anchored field, copies removed unless the caller does not mind them."""
    starts, ends = regions.find_anchors(cells, field_specs)
    pairs = regions.pair_anchors(starts, ends)
    fmap = anchored_field_map(field_specs, pairs)
    return regions.extract_field_cells(declared_sheets(cells, field_specs), fmap, open_ended=open_ended, deduplicate=deduplicate)


def declared_sheets(cells: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Cells of the sheets that hold declared fields; the filter reaches the Parquet scan.

    Shared specs are configuration, so their sheet names are collected with a
    row bound; per-upload specs are left to the join.
    """
    if "upload_id" in field_specs.columns:
        return cells
    rows = bounded_rows(field_specs.select("sheet_name").distinct(), regions.CONFIG_MAX_ROWS, "field specs")
    return cells.where(F.col("sheet_name").isin([r["sheet_name"] for r in rows]))


def anchored_field_map(field_specs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Field placements for anchored datasets only (no null rows).

    Per-upload specs also join on the upload; they are written first, so Spark
    knows their size.
    """
    keys = ["upload_id", "dataset_id"] if "upload_id" in field_specs.columns else ["dataset_id"]
    fields = field_specs.select(
        *keys, "sheet_name", "field_id", "field_position", "row_offset", "column_offset"
    ).distinct()
    if len(keys) > 1:
        fields = written(fields)
    p = pairs.select("upload_id", "dataset_id", "anchor_row", "anchor_column", "end_row")
    return p.join(fields, keys).select(
        "upload_id", "dataset_id", "sheet_name", "field_id", "field_position",
        "anchor_row", "anchor_column",
        (F.col("anchor_row") + F.col("row_offset")).alias("start_row"),
        (F.col("anchor_column") + F.col("column_offset")).alias("field_column"),
        "end_row",
    )


def planned_checks(cells: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Every extracted cell paired with each check of its field, readings added."""
    fc = checks.with_cell_readings(field_cells(cells, rule_set.field_specs))
    return checks.plan_checks(fc, rule_set.checks, rule_set.keys)


def validate_cells(cells: DataFrame, rule_set: RuleSet) -> DataFrame:
    """One pass/fail result per extracted cell and check."""
    planned = planned_checks(cells, rule_set)
    return checks.evaluate_checks(planned, rule_set.predicates).select(*RESULT_COLUMNS)


def compute_results(spark: SparkSession, base: str) -> DataFrame:
    """The per-cell results of every landed workbook, as a plan (nothing written)."""
    cells = raw_cells(spark, base, CELL_COLUMNS)
    return validate_cells(cells, shared_rule_set(spark, base))


# Tables the per-cell results depend on; their files fingerprint a result table.
RESULT_INPUTS = ("sheet_cells", "field_specs", "rule_matrix", "palette", "picklist_values")

# Changes whenever the way results are computed changes, so older tables are not reused.
RESULT_LAYOUT = "results-1"


def validate_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Validate every landed workbook against the shared rules; write and return the results.

    The per-cell result table and the pass/fail report are written under the
    job folder, keyed by a fingerprint of the input files, and the result
    table is returned as written. A later call over unchanged inputs reads
    the written table instead of validating again; reports derive from it.
    """
    from cellwise.session import job_folder
    from cellwise.sources.sinks import VersionedTables
    from cellwise.sources.tables import files_fingerprint

    key = files_fingerprint(spark, base, RESULT_INPUTS, RESULT_LAYOUT)
    store = VersionedTables(spark, f"{job_folder(spark, base)}/validation")
    results = store.current(f"results/{key}")
    if results is None:
        results = store.commit_once(f"results/{key}", compute_results(spark, base))
    # A run stopped between the two writes leaves the report to the next one.
    if store.current(f"report/{key}") is None:
        store.commit_once(f"report/{key}", reports.validation_report(results))
    return results


def _results(spark: SparkSession, base: str) -> DataFrame:
    return validate_workbooks(spark, base)


def _with_rules(spark: SparkSession, base: str, results: DataFrame) -> DataFrame:
    """Results with their rule's formula and allowed list.

    The few rules are written first, so Spark knows their size. Its estimate for the joins they
    come from can be large, and the results would then be shuffled by rule, to a task for each.
    """
    rules_table = written(shared_rule_set(spark, base).checks.select("rule_id", "rule_type", "formula", "allowed"))
    return results.join(rules_table, ["rule_id", "rule_type"])


def planned_checks_job(spark: SparkSession, base: str) -> DataFrame:
    """Every check to run, with its formula and allowed list, before evaluation."""
    return _with_rules(spark, base, _results(spark, base)).select(
        "upload_id", "sheet_name", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row",
        "row_id", "column_id", "value", "rule_id", "rule_type", "keyword", "formula", "allowed",
    )


def evaluate_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return _results(spark, base).select(
        "upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row",
        "row_id", "rule_id", "rule_type", "keyword", "result",
    )


_CHECK_HEAD = ["upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row", "row_id", "rule_id"]


def check_type_job(spark: SparkSession, base: str) -> DataFrame:
    return checks.check_type(_results(spark, base)).select(*_CHECK_HEAD, "keyword", "cell_type", "result")


def check_picklist_job(spark: SparkSession, base: str) -> DataFrame:
    lists = _with_rules(spark, base, _results(spark, base).where(F.col("keyword") == "PickList"))
    return checks.check_picklist(lists).select(*_CHECK_HEAD, "value", "result")


def suggest_allowed_values(spark: SparkSession, base: str) -> DataFrame:
    """The allowed value that was probably meant, for each entry that fails its list check."""
    failed = check_picklist_job(spark, base).where("result = 0 and value is not null")
    lists = shared_rule_set(spark, base).checks.where("keyword = 'PickList'").groupBy("rule_id").agg(F.min("allowed").alias("allowed"))
    return suggestions.suggest_values(failed, lists, "rule_id").select(*_CHECK_HEAD, "value", "suggestion", "distance")


def check_not_null_job(spark: SparkSession, base: str) -> DataFrame:
    return checks.check_not_null(_results(spark, base)).select(*_CHECK_HEAD, "value", "result")


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.validation_report(_results(spark, base))


def summarize_results(spark: SparkSession, base: str) -> DataFrame:
    return reports.summarize_results(_results(spark, base))


def result_detail(spark: SparkSession, base: str) -> DataFrame:
    return reports.result_detail(_results(spark, base))


def number_results(spark: SparkSession, base: str) -> DataFrame:
    return reports.number_results(_results(spark, base))


def distinct_formulas(spark: SparkSession, base: str) -> DataFrame:
    """Keywords applied to at least one extracted cell, with their palette formula."""
    palette = read_table(spark, base, "palette").select("keyword", "formula")
    used = _results(spark, base).select("keyword").distinct()
    return used.join(palette, "keyword", "left").select("keyword", "formula")


def invalid_value_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    failed = _results(spark, base).where(F.col("result") == 0)
    return reports.top_k_values(failed, ["dataset_id", "field_id", "check_performed"], "value", k).select(
        "dataset_id", "field_id", "check_performed", F.col("rank").cast("int"), "value", "failures"
    )


def failure_rate_by_submitter(spark: SparkSession, base: str) -> DataFrame:
    """Checks and failures per submitting organisation, pre-aggregated per upload."""
    per_upload = _results(spark, base).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("result") == 0).alias("failed")
    )
    uploads = read_table(spark, base, "uploads").select("upload_id", "submitter_id")
    subs = read_table(spark, base, "submitters").select("submitter_id", F.trim("org_name").alias("org_name"))
    per_sub = per_upload.join(uploads, "upload_id", "left").groupBy("submitter_id").agg(
        F.sum("checks").alias("checks"), F.sum("failed").alias("failed")
    )
    return per_sub.join(subs, "submitter_id", "left").select(
        "submitter_id", "org_name", "checks", "failed",
        (F.col("failed") / F.col("checks")).alias("failure_rate"),
    )


def _profile_cells(spark: SparkSession, base: str) -> DataFrame:
    cells = raw_cells(spark, base, CELL_COLUMNS)
    fc = field_cells(cells, read_table(spark, base, "field_specs"), deduplicate=False)
    return fc.select("upload_id", "dataset_id", "field_id", "row_id", "column_id", "value")


def field_profile(spark: SparkSession, base: str) -> DataFrame:
    from cellwise.functions.cells import cell_type

    fc = _profile_cells(spark, base).distinct().withColumn("cell_type", cell_type(F.col("value")))
    return fc.groupBy("dataset_id", "field_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("value").isNull()).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("cell_type") == "Text").alias("text_cells"),
        F.count_if(F.col("cell_type") == "Number").alias("number_cells"),
        F.count_if(F.col("cell_type") == "Date").alias("date_cells"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


# Up to so many distinct values are counted exactly.
EXACT_DISTINCT = 10


def approx_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of each field, within a few in a hundred, and exactly where there are few."""
    # Read twice, so the cells are extracted once and kept.
    fc = written(_profile_cells(spark, base).where(F.col("value").isNotNull()).select("dataset_id", "field_id", "value"))
    sketched = F.approx_count_distinct("value", 0.01).alias("approx_distinct")
    counted = written(fc.groupBy("dataset_id", "field_id").agg(sketched))
    # The sketch is far off only for many values, so a field that it takes for small is counted exactly.
    small = counted.where(F.col("approx_distinct") <= 2 * EXACT_DISTINCT).select("dataset_id", "field_id")
    exact = fc.join(F.broadcast(small), ["dataset_id", "field_id"]).groupBy("dataset_id", "field_id").agg(F.count_distinct("value").alias("exact"))
    return counted.join(exact, ["dataset_id", "field_id"], "left").select(
        "dataset_id", "field_id", F.coalesce("exact", "approx_distinct").alias("approx_distinct")
    )


def sample_failed_checks(spark: SparkSession, base: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    failed = _results(spark, base).where(F.col("result") == 0)
    return failed.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "upload_id", "dataset_id", "field_id", "row_id", "value", "check_performed"
    )

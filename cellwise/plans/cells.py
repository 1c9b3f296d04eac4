"""Jobs over the landed cell table of a landing folder.

Each job takes a session and the folder holding the landed tables, reads
only the columns it needs, removes copies of repeated loads where a count or
a per-cell output depends on them, and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.cells import run_id
from cellwise.operators import cells as ops
from cellwise.operators import rules
from cellwise.session import job_folder
from cellwise.sources.tables import CELL_KEY, dedupe_cells, landed_cells, raw_cells, read_table

# The run time the stamp_run job uses unless another is given.
DEFAULT_RUN_TIME = datetime(2026, 3, 1, 12, 34, 56, 789012, tzinfo=timezone.utc)


def classify_cells(spark: SparkSession, base: str) -> DataFrame:
    c = landed_cells(spark, base, ["value", "error"])
    return ops.classify_cells(c).select(*CELL_KEY, "value", "cell_type")


def coerce_numbers(spark: SparkSession, base: str) -> DataFrame:
    c = landed_cells(spark, base, ["value", "native_type"])
    return ops.coerce_numbers(c).select(*CELL_KEY, "value", "value_number")


def flag_date_formats(spark: SparkSession, base: str) -> DataFrame:
    c = landed_cells(spark, base, ["number_format"])
    return ops.flag_date_formats(c).select(*CELL_KEY, "number_format", "loose", "strict")


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    c = landed_cells(spark, base, ["value", "native_type", "number_format"])
    return ops.normalize_dates(c, read_table(spark, base, "uploads"))


def format_scientific(spark: SparkSession, base: str) -> DataFrame:
    c = landed_cells(spark, base, ["value", "native_type"])
    return ops.format_scientific(c).select(*CELL_KEY, "value")


def mark_failed_sheets(spark: SparkSession, base: str) -> DataFrame:
    return ops.mark_failed_sheets(raw_cells(spark, base, [*CELL_KEY, "error"]))


def fill_merged_cells(spark: SparkSession, base: str) -> DataFrame:
    c = raw_cells(spark, base, [*CELL_KEY, "value", "native_type", "number_format"])
    return ops.fill_merged_cells(c, read_table(spark, base, "merged_ranges"))


def drop_blank_cells(spark: SparkSession, base: str) -> DataFrame:
    c = ops.drop_blank_cells(raw_cells(spark, base, [*CELL_KEY, "value", "native_type"]))
    return c.distinct()


def data_cells(spark: SparkSession, base: str) -> DataFrame:
    return ops.data_cells(raw_cells(spark, base, [*CELL_KEY, "value"])).distinct()


def select_cells(spark: SparkSession, base: str, sheet: str = "Staff", row: int = 4) -> DataFrame:
    c = ops.select_cells(raw_cells(spark, base, ["upload_id", "sheet_name", "row_id", "column_id", "value"]), sheet, row)
    return c.select("upload_id", "column_id", "value").distinct()


def preview_cells(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    c = raw_cells(spark, base, [*CELL_KEY, "value"])
    return ops.preview(c, list(CELL_KEY), n)


def stamp_run(spark: SparkSession, base: str, at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    c = raw_cells(spark, base, list(CELL_KEY)).distinct()
    return ops.stamp_run(c, run_id(at.astimezone(timezone.utc)))


def sheet_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return ops.sheet_dimensions(landed_cells(spark, base, ["value", "error"]))


def error_cell_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.error_cell_summary(landed_cells(spark, base, ["value", "native_type", "cell_formula"]))


def late_landed_sheets(spark: SparkSession, base: str) -> DataFrame:
    return ops.late_landed_sheets(raw_cells(spark, base, ["upload_id", "sheet_name", "loaded_at"]))


def dedupe_landed_cells(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the landed cells without repeated loads as a new table version; return it."""
    from cellwise.sources.sinks import VersionedTables

    store = VersionedTables(spark, root or f"{job_folder(spark, base)}/tables")
    return store.commit("landed_cells", dedupe_cells(raw_cells(spark, base)))


def approx_value_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.value_length_quantiles(landed_cells(spark, base, ["value"]))


def table_to_cells(spark: SparkSession, base: str) -> DataFrame:
    subs = read_table(spark, base, "submitters").select(
        "submitter_id", "org_name", "sector", "region_code", "contact_email", "registered_at"
    )
    return ops.table_to_cells(subs, "submitter_id")


DATASET_SHEET_HEADERS = (
    "DataSetID", "SheetName", "FieldID", "ReferenceTextStart", "ReferenceTextEnd",
    "RowFromReferenceText", "ColumnFromReferenceText", "FieldPosition",
)


def cells_to_table(spark: SparkSession, base: str) -> DataFrame:
    c = ops.select_cells(raw_cells(spark, base, [*CELL_KEY, "value"]), "DataSet").distinct()
    return ops.cells_to_table(c, "DataSet", DATASET_SHEET_HEADERS)


def build_picklists(spark: SparkSession, base: str) -> DataFrame:
    c = ops.select_cells(raw_cells(spark, base, [*CELL_KEY, "value"]), "PickList").distinct()
    return rules.picklists_from_cells(c)


def sheets_to_json(spark: SparkSession, base: str) -> DataFrame:
    # A sheet ends up as one value, so its cells go to one task from the start and are shuffled once.
    return ops.sheet_json(landed_cells(spark, base, ["value", "native_type", "error"], by=["upload_id", "sheet_name"]))


def detect_table_regions(spark: SparkSession, base: str) -> DataFrame:
    """Connected blocks of non-blank cells in every landed data sheet."""
    c = ops.data_cells(raw_cells(spark, base, [*CELL_KEY, "value", "error"]))
    c = c.where(F.col("value").isNotNull() & F.col("error").isNull()).select(*CELL_KEY).distinct()
    return ops.detect_table_regions(c)

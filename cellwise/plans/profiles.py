"""Jobs that learn what the returns hold: keys, references between fields, written formats, drift and history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.cells import value_number
from cellwise.operators import datasets, profiling
from cellwise.operators.register import current_landed_uploads
from cellwise.operators.sizing import written
from cellwise.plans.publish import STAFF_COMPARED, default_sink, pivot_dataset, published_tables
from cellwise.plans.validate import CELL_COLUMNS, field_cells
from cellwise.sources.tables import raw_cells, read_table

COMMON_SHARE = 0.05
CELL_OF_FIELD = ("upload_id", "dataset_id", "field_id", "row_id", "column_id")


def _field_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every declared field, copies of repeated loads included."""
    return field_cells(raw_cells(spark, base, CELL_COLUMNS), read_table(spark, base, "field_specs"), deduplicate=False)


def candidate_keys(spark: SparkSession, base: str) -> DataFrame:
    """The smallest sets of columns that identify a row of each published table, over all its rows."""
    targets, tables = published_tables(spark, base)
    rows = [(t.dataset_id, list(key)) for t in targets for key in profiling.candidate_keys(tables[t.dataset_id], ["upload_id", *t.columns])]
    return spark.createDataFrame(rows, "dataset_id string, key_columns array<string>")


def contained_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields whose values all occur in another field or in a shared list."""
    fields = _field_cells(spark, base).select(F.lit("field").alias("kind"), "dataset_id", F.col("field_id").alias("name"), "value")
    lists = read_table(spark, base, "picklist_values").select(
        F.lit("list").alias("kind"), F.lit(None).cast("string").alias("dataset_id"), F.col("list_name").alias("name"), "value"
    )
    found = profiling.contained_sets(fields.unionByName(lists), ["kind", "dataset_id", "name"])
    return found.where("contained.kind = 'field'").select(
        "contained.dataset_id", F.col("contained.name").alias("field_id"), F.col("container.kind").alias("container_kind"),
        F.col("container.dataset_id").alias("container_dataset"), F.col("container.name").alias("container"), "distinct_values",
    )


def value_formats(spark: SparkSession, base: str, share: float = COMMON_SHARE, sink=None) -> DataFrame:
    """The written formats of each declared field, common and rare.

    The cells that have no common format are written to the table ``audit.unusual_values``, with upload, position and value.
    """
    sink = sink or default_sink(spark, base)
    cells = written(_field_cells(spark, base).where("value is not null").select(*CELL_OF_FIELD, "sheet_name", "value").distinct())
    formats = profiling.value_formats(cells, ["dataset_id", "field_id"], share)
    rare = formats.where("not common").select("dataset_id", "field_id", "format")
    unusual = cells.withColumn("format", profiling.text_format(F.col("value"))).join(rare, ["dataset_id", "field_id", "format"], "left_semi")
    sink.write(unusual, "audit", "unusual_values")
    return formats


def staff_record_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each published staff record, with the time from which and until which it held."""
    landed = raw_cells(spark, base, ["upload_id"]).distinct()
    uploads = read_table(spark, base, "uploads").join(landed, "upload_id", "left_semi")
    records = datasets.first_record_per_key(pivot_dataset(spark, base, "Staff"), "StaffRef")
    history = datasets.record_history(records, uploads, "StaffRef", STAFF_COMPARED)
    return history.select(
        "submitter_id", "period", F.col("StaffRef").alias("staff_ref"), "valid_from", "valid_to", F.col("Name").alias("name"), F.col("Age").alias("age"),
        F.col("Role").alias("role"), F.col("StartDate").alias("start_date"), F.col("WeeklyHours").alias("weekly_hours"),
    )


def staff_records_at(spark: SparkSession, base: str, moment: datetime) -> DataFrame:
    """The published staff records as they stood at ``moment``."""
    return datasets.state_at(staff_record_history(spark, base), moment)


def number_drift(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles of each number field per reporting period, and how far its distribution moved since the period before."""
    landed = raw_cells(spark, base, ["upload_id"]).distinct()
    current = current_landed_uploads(read_table(spark, base, "uploads"), landed).select("upload_id", "period")
    cells = _field_cells(spark, base).where(F.col("native_type").isin("int", "float"))
    numbers = cells.select(*CELL_OF_FIELD, value_number(F.col("value")).alias("x")).where("x is not null").distinct()
    return profiling.drift(numbers.join(current, "upload_id"), ["dataset_id", "field_id"], "period", "x")

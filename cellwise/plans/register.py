"""Jobs over the upload register, cover sheets and embedded picklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import register, rules
from cellwise.plans.validate import CELL_COLUMNS, field_cells
from cellwise.sources.tables import CELL_KEY, raw_cells, read_table

COMPLETENESS_DATASETS = ["Staff", "Vacancies", "Incidents"]


def current_return_per_period(spark: SparkSession, base: str) -> DataFrame:
    return register.current_return_per_period(read_table(spark, base, "uploads"))


def check_upload_register(spark: SparkSession, base: str) -> DataFrame:
    return register.check_upload_register(read_table(spark, base, "uploads"), read_table(spark, base, "submitters"))


def read_cover_sheets(spark: SparkSession, base: str) -> DataFrame:
    cover = raw_cells(spark, base, [*CELL_KEY, "value", "error"]).where(F.col("sheet_name") == "Cover").distinct()
    return register.read_cover_sheets(cover, read_table(spark, base, "uploads"))


def submission_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Whether each current return holds staff, vacancy and incident records."""
    current = register.current_return_per_period(read_table(spark, base, "uploads"))
    cells = raw_cells(spark, base, CELL_COLUMNS)
    # Rows are counted once each, so copies of repeated loads need not be removed before.
    found = field_cells(cells, read_table(spark, base, "field_specs"), deduplicate=False)
    counts = register.rows_with_values(found, COMPLETENESS_DATASETS)
    j = current.join(counts, current.current_upload_id == counts.upload_id, "left")
    return j.select(
        "submitter_id", "period", "current_upload_id",
        *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(f"{n}_rows")
          for d, n in zip(COMPLETENESS_DATASETS, ["staff", "vacancy", "incident"])],
    )


def picklist_drift(spark: SparkSession, base: str) -> DataFrame:
    pl = raw_cells(spark, base, [*CELL_KEY, "value"]).where(F.col("sheet_name") == "PickList").distinct()
    embedded = rules.picklists_from_cells(pl)
    shared = read_table(spark, base, "picklist_values").where(F.col("value").isNotNull())
    return register.picklist_drift(pl.select("upload_id").distinct(), embedded, shared)


def return_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed upload: the outcome a submitter is sent back.

    Checks run and failed (with the failure rate), datasets whose anchors
    are missing, repeated or out of order, and sheets that could not be
    read. Every part is first reduced to one row per upload, so the final
    joins are between small per-upload tables.
    """
    from cellwise.operators import cells as cell_ops
    from cellwise.plans import locate
    from cellwise.plans.validate import validate_workbooks

    checks = validate_workbooks(spark, base).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("result") == 0).alias("failed")
    )
    problems = locate.anchor_problems(spark, base).groupBy("upload_id").agg(
        F.count_if(F.col("problem") != "ok").alias("anchor_problems")
    )
    unreadable = (
        cell_ops.mark_failed_sheets(raw_cells(spark, base, [*CELL_KEY, "error"]))
        .groupBy("upload_id")
        .agg(F.count_distinct("sheet_name").alias("unreadable_sheets"))
    )
    landed = raw_cells(spark, base, ["upload_id"]).distinct()
    uploads = read_table(spark, base, "uploads").select("upload_id", "submitter_id", "period")
    j = (
        landed.join(uploads, "upload_id", "left")
        .join(checks, "upload_id", "left")
        .join(problems, "upload_id", "left")
        .join(unreadable, "upload_id", "left")
    )
    return j.select(
        "upload_id", "submitter_id", "period",
        F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        (F.col("failed") / F.col("checks")).alias("failure_rate"),
        F.coalesce("anchor_problems", F.lit(0)).cast("bigint").alias("anchor_problems"),
        F.coalesce("unreadable_sheets", F.lit(0)).cast("bigint").alias("unreadable_sheets"),
    )

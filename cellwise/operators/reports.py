"""Reports over per-cell check results.

Counts are two-phase aggregations (partial on the map side, final after a
small shuffle). Ordered numbering and top-k avoid windows over whole uploads
or whole groups: work is split into bounded blocks and only small per-block
counts are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_DETAIL_COLUMNS = (
    "upload_id", "sheet_name", "dataset_id", "field_id", "row_id", "column_id",
    "value", "cell_type", "check_performed", "result",
)

# Rows of one numbering block: a block is a run of rows of one upload, sheet,
# dataset and field, so one tall sheet is numbered by many tasks.
NUMBER_BLOCK_ROWS = 4096

# Number of hash slices each top-k group is cut into before the final ranking.
TOP_K_SLICES = 64


def result_detail(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_DETAIL_COLUMNS)


def _pass_fail(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.where(F.col("check_performed").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("result") == 0).alias("failed"),
            F.count_if(F.col("result") == 1).alias("passed"),
        )
    )


def validation_report(results: DataFrame) -> DataFrame:
    """Failed and passed checks per dataset, field and check."""
    return _pass_fail(results, ["dataset_id", "field_id", "check_performed"]).drop("checks")


def summarize_results(results: DataFrame) -> DataFrame:
    """Checks run, failed and passed per upload, dataset, field and check."""
    return _pass_fail(results, ["upload_id", "dataset_id", "field_id", "check_performed"]).select(
        "upload_id", "dataset_id", "field_id", "check_performed", "checks", "failed", "passed"
    )


def number_results(results: DataFrame, block_rows: int = NUMBER_BLOCK_ROWS) -> DataFrame:
    """A 0-based sequence number per upload, in a fixed total order.

    Order: sheet, dataset, field, row, column, rule, rule type, anchor row,
    anchor column, end row (nulls last). Rows are cut into blocks of
    ``block_rows`` sheet rows per (upload, sheet, dataset, field). The blocks
    are counted first; a block starts at the number of rows in the blocks
    before it. The results are then shuffled once, by block, to get their
    block's start and their place in it. No task ever holds a whole upload.
    ``results`` is read twice and should be a written table.
    """
    block_cols = ["upload_id", "sheet_name", "dataset_id", "field_id", "_block"]
    df = results.select(
        "upload_id", "sheet_name", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row",
        "row_id", "column_id", "rule_id", "rule_type", "result",
    ).withColumn("_block", F.floor(F.col("row_id") / F.lit(block_rows)))
    within = Window.partitionBy(*block_cols).orderBy(
        "row_id", "column_id", "rule_id", "rule_type", "anchor_row", "anchor_column",
        F.col("end_row").asc_nulls_last(),
    )
    before = Window.partitionBy("upload_id").orderBy(
        "sheet_name", "dataset_id", "field_id", "_block"
    ).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*block_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return df.join(offsets.hint("shuffle_hash"), block_cols).select(
        "upload_id",
        (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias("result_id"),
        "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row",
        "row_id", "rule_id", "rule_type", "result",
    )


def top_k_values(df: DataFrame, group: list[str], value: str, k: int, slices: int = TOP_K_SLICES) -> DataFrame:
    """The ``k`` most frequent values per group, ranked 1..k.

    Ties go to the smaller value by code point, null last. Values are
    counted with a two-phase aggregation, then ranked within hash slices of
    each group, and only the ``k`` best of every slice take part in the final
    ranking: no task ever ranks all distinct values of a large group.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("failures"))
    order = [F.col("failures").desc(), F.col(value).asc_nulls_last()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(value), F.lit(slices)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    short = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return short.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k).select(
        *group, "rank", value, "failures"
    )

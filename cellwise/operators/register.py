"""The upload register: versions of returns, register checks and cover sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import written

def _latest():
    return F.struct("submitted_at", "upload_id")


def current_return_per_period(uploads: DataFrame) -> DataFrame:
    """Per submitter and period: the current upload, version count, first and last times."""
    return (
        uploads.where(F.col("submitter_id").isNotNull())
        .groupBy("submitter_id", "period")
        .agg(
            F.max_by("upload_id", _latest()).alias("current_upload_id"),
            F.count(F.lit(1)).alias("versions"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )


def current_landed_uploads(uploads: DataFrame, landed: DataFrame) -> DataFrame:
    """The current landed upload of each submitter and period, with both.

    An upload without a submitter stands alone and is always current.
    """
    u = uploads.join(landed.select("upload_id").distinct(), "upload_id", "left_semi")
    grouped = (
        u.where(F.col("submitter_id").isNotNull())
        .groupBy("submitter_id", "period")
        .agg(F.max_by("upload_id", _latest()).alias("upload_id"))
    )
    alone = u.where(F.col("submitter_id").isNull()).select("submitter_id", "period", "upload_id")
    return grouped.select("submitter_id", "period", "upload_id").unionByName(alone)


def previous_landed(uploads: DataFrame, landed: DataFrame) -> DataFrame:
    """Each landed upload with a submitter and the landed upload just before it.

    Versions of one return are ordered by submission time, then upload id.
    A return's versions are few, so the window groups stay small.
    """
    u = uploads.where(F.col("submitter_id").isNotNull()).join(
        landed.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    w = Window.partitionBy("submitter_id", "period").orderBy("submitted_at", "upload_id")
    return (
        u.withColumn("previous_upload_id", F.lag("upload_id").over(w))
        .where(F.col("previous_upload_id").isNotNull())
        .select("upload_id", "previous_upload_id")
    )


PERIOD_PATTERN = r"^[0-9]{4}-Q[1-4]\z"


def check_upload_register(uploads: DataFrame, submitters: DataFrame) -> DataFrame:
    """Uploads with a missing or unknown submitter or a malformed period."""
    known = written(submitters.select(F.col("submitter_id").alias("_known")).distinct())
    j = uploads.join(known, uploads.submitter_id == known._known, "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("submitter_id").isNull(), F.lit("no_submitter")),
            F.when(F.col("submitter_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_submitter")),
            F.when(~F.coalesce(F.col("period").rlike(PERIOD_PATTERN), F.lit(False)), F.lit("bad_period")),
        )
    )
    return (
        j.select("upload_id", F.array_sort(problems).alias("problems"))
        .where(F.size("problems") > 0)
    )


COVER_LABELS = {
    "Organisation": "organisation",
    "Period": "period",
    "Submitted by": "submitted_by",
    "Prepared on": "prepared_on",
    "Template": "template",
}


def read_cover_sheets(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    """Label and value pairs of Cover sheets, one row per upload, with a period check.

    Cells must be de-duplicated. Each sheet row is reduced to its label and
    value, then rows are folded per upload; a Cover sheet has a handful of rows.
    """
    cover = cells.where((F.col("sheet_name") == "Cover") & (F.col("error").isNull()))
    pairs = cover.groupBy("upload_id", "row_id").agg(
        F.max(F.when(F.col("column_id") == 1, F.col("value"))).alias("label"),
        F.max(F.when(F.col("column_id") == 2, F.col("value"))).alias("v"),
    )
    present = cells.where(F.col("sheet_name") == "Cover").select("upload_id").distinct()
    folded = pairs.groupBy("upload_id").agg(
        *[F.max(F.when(F.col("label") == label, F.col("v"))).alias(name) for label, name in COVER_LABELS.items()]
    )
    out = present.join(folded, "upload_id", "left")
    reg = uploads.select("upload_id", F.col("period").alias("_registered"))
    matches = F.coalesce(F.upper(F.trim(F.col("period"))) == F.col("_registered"), F.lit(False))
    return out.join(reg, "upload_id", "left").select(
        "upload_id", *COVER_LABELS.values(), matches.alias("period_matches")
    )


def rows_with_values(field_cells: DataFrame, dataset_ids: list[str]) -> DataFrame:
    """Per upload and dataset, the number of sheet rows holding a non-blank field cell."""
    return (
        field_cells.where(F.col("dataset_id").isin(*dataset_ids) & F.col("value").isNotNull())
        .select("upload_id", "dataset_id", "row_id")
        .distinct()
        .groupBy("upload_id")
        .pivot("dataset_id", dataset_ids)
        .agg(F.count(F.lit(1)))
    )


def picklist_drift(uploads: DataFrame, embedded: DataFrame, shared: DataFrame) -> DataFrame:
    """Values found in only one of an upload's embedded lists and the shared lists.

    ``uploads`` are those with a PickList sheet, whether or not it holds a list;
    ``embedded`` is (upload_id, keyword, allowed); ``shared`` is (list_name,
    value) of the shared lists' non-null values. Lists are compared as wholes,
    so only differing values become rows.
    """
    own = embedded.select("upload_id", F.col("keyword").alias("list_name"), F.explode("allowed").alias("value")).select(
        "upload_id", F.struct("list_name", "value").alias("item")
    )
    lists = uploads.join(own.groupBy("upload_id").agg(F.collect_set("item").alias("own")), "upload_id", "left")
    common = shared.select(F.struct("list_name", "value").alias("item")).agg(F.collect_set("item").alias("common"))
    none = F.array().cast(common.schema["common"].dataType)
    both = lists.select("upload_id", F.coalesce("own", none).alias("own"), common.scalar().alias("common"))

    def only(a: str, b: str, side: str) -> DataFrame:
        return both.select("upload_id", F.inline(F.array_except(a, b))).withColumn("side", F.lit(side))

    return only("own", "common", "embedded_only").unionByName(only("common", "own", "shared_only"))

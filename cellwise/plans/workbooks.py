"""Jobs over raw workbook files waiting to be landed, and staff CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import reports
from cellwise.operators.sizing import written
from cellwise.plans.publish import published_tables
from cellwise.plans.validate import RESULT_COLUMNS, shared_rule_set, validate_cells
from cellwise.session import job_folder
from cellwise.sources import workbooks as wb
from cellwise.sources.sinks import VersionedTables
from cellwise.sources.tables import raw_cells, read_table

DENSE_COLUMNS = ("path", "sheet_name", "row_id", "column_id", "value", "native_type", "cell_type", "error")


def _files(spark: SparkSession, base: str) -> DataFrame:
    return wb.workbook_files(read_table(spark, base, "workbook_files"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(f.getPath().getName().startswith("part-") for f in fs.listStatus(p))


def ingest_files(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Append the dense cells of files not yet in ``table``; return the table's rows for ``files``.

    Files already landed are skipped, so a rerun after a stop adds only the
    files the stopped run did not commit. A file is decoded by one task, so its
    rows are committed together even when a run is stopped while it commits.
    """
    todo = files
    if _exists(spark, table):
        done = spark.read.parquet(table).select("path").distinct()
        todo = files.join(done, "path", "left_anti")
    wb.dense_cells(todo).select(*DENSE_COLUMNS).write.mode("append").parquet(table)
    return spark.read.parquet(table).join(files.select("path"), "path", "left_semi")


def ingest_workbook_files(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    table = table or f"{job_folder(spark, base)}/tables/ingested_cells"
    return ingest_files(spark, _files(spark, base), table)


def process_workbook_files(spark: SparkSession, base: str) -> DataFrame:
    """Decode every workbook file, check it, report on it and publish its datasets; return the results per cell.

    Files take the place of uploads: all tables have ``path`` instead of
    ``upload_id``. They are written under their own folder, so those of landed
    uploads stay as they are. Files that cannot be read are written to
    ``unreadable`` with the reason.
    """
    store = VersionedTables(spark, f"{job_folder(spark, base)}/tables/processed_files")
    decoded = written(wb.decode(_files(spark, base), "dense"))
    store.commit("unreadable", decoded.where(F.col("error").isNotNull()).select("path", "error"))
    cells = decoded.where(F.col("error").isNull()).withColumnRenamed("path", "upload_id")
    results = store.commit(
        "results",
        validate_cells(cells, shared_rule_set(spark, base)).select(*RESULT_COLUMNS).withColumnRenamed("upload_id", "path"),
    )
    store.commit("report", reports.validation_report(results))
    targets, tables = published_tables(spark, base, cells=cells)
    for t in targets:
        store.commit(f"{t.schema_name}/{t.table_name}", tables[t.dataset_id].withColumnRenamed("upload_id", "path"))
    return results


def read_typed_cells(spark: SparkSession, base: str) -> DataFrame:
    return wb.typed_cells(_files(spark, base))


def list_sheets(spark: SparkSession, base: str) -> DataFrame:
    return wb.sheet_list(_files(spark, base))


def union_cells(spark: SparkSession, base: str) -> DataFrame:
    """Landed cells, repeats kept, plus decoded cells of files that belong to an upload."""
    landed = raw_cells(spark, base, ["upload_id", "sheet_name", "row_id", "column_id", "value", "native_type", "error"])
    uploads = read_table(spark, base, "uploads").select("upload_id", F.col("storage_path").alias("path"))
    decoded = wb.decode(_files(spark, base), "dense").join(uploads, "path").select(*landed.columns)
    return landed.unionByName(decoded)


def quarantine_unreadable(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Unreadable landed sheets and unreadable workbook files, written as one table."""
    sheets = (
        raw_cells(spark, base, ["upload_id", "sheet_name", "error"])
        .where(F.col("error").isNotNull())
        .select(
            F.lit("sheet").alias("kind"), "upload_id", "sheet_name",
            F.lit(None).cast("string").alias("path"), F.col("error").alias("reason"),
        )
        .distinct()
    )
    uploads = read_table(spark, base, "uploads").select("upload_id", F.col("storage_path").alias("path"))
    bad = wb.readability(_files(spark, base)).where(~F.col("readable"))
    files = bad.join(uploads, "path", "left").select(
        F.lit("file").alias("kind"), "upload_id", F.lit(None).cast("string").alias("sheet_name"), "path", "reason"
    )
    from cellwise.sources.sinks import VersionedTables

    store = VersionedTables(spark, root or f"{job_folder(spark, base)}/tables")
    return store.commit("quarantine", sheets.unionByName(files))


def reconcile_uploads_files(spark: SparkSession, base: str) -> DataFrame:
    """State of every upload (landed, waiting, unreadable, missing) and orphan files."""
    uploads = read_table(spark, base, "uploads").select("upload_id", F.col("storage_path").alias("path"))
    landed = raw_cells(spark, base, ["upload_id"]).distinct().withColumn("_landed", F.lit(True))
    probe = wb.readability(_files(spark, base)).select("path", "readable")
    j = uploads.join(landed, "upload_id", "left").join(probe, "path", "left")
    state = (
        F.when(F.col("_landed"), "landed")
        .when(F.col("readable"), "waiting")
        .when(~F.col("readable"), "unreadable")
        .otherwise("missing")
    )
    per_upload = j.select("upload_id", "path", state.alias("state"))
    orphans = probe.join(uploads, "path", "left_anti").select(
        F.lit(None).cast("bigint").alias("upload_id"), "path", F.lit("orphan").alias("state")
    )
    return per_upload.unionByName(orphans)


STAFF_CSV_COLUMNS = ("staff_ref", "name", "age", "role", "start_date", "weekly_hours")


def staff_csv_lines(files: DataFrame) -> DataFrame:
    """Lines of headerless CSV files parsed into the six staff fields, as text.

    ``fields`` counts the comma-separated fields outside double quotes; a
    line of another width is malformed, an empty one too. A line that is not
    UTF-8 text has no fields, whatever the other lines of its file are.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n\z", "")
    lines = files.where(F.length("content") > 0).select("path", F.posexplode(F.split(text, r"\r?\n", -1)).alias("line_no", "line"))
    width = F.when(F.contains("line", F.lit("\ufffd")), 0).otherwise(
        F.size(F.split(F.regexp_replace("line", r'"[^"]*"', ""), ",", -1))
    )
    schema = ", ".join(f"{c} string" for c in STAFF_CSV_COLUMNS)
    return lines.withColumn("fields", width).withColumn("_p", F.from_csv("line", schema))


def load_csv_staging(spark: SparkSession, base: str, table: str | None = None, rejects: str | None = None) -> DataFrame:
    """Append staff CSV exports to a typed staging table; set malformed lines aside.

    Returns the lines loaded by this run. Input files are only read.
    """
    root = f"{job_folder(spark, base)}/tables"
    table = table or f"{root}/staff_staging"
    rejects = rejects or f"{root}/staff_staging_rejects"
    files = read_table(spark, base, "workbook_files").where(F.col("path").endswith(".csv"))
    parsed = written(staff_csv_lines(files))
    good = parsed.where(F.col("fields") == len(STAFF_CSV_COLUMNS))

    def blank_to_null(c: str):
        v = F.col(f"_p.{c}")
        return F.when(F.length(v) > 0, v)

    typed = good.select(
        "path",
        F.when(blank_to_null("staff_ref").rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.trim(blank_to_null("staff_ref")).try_cast("bigint")).alias("staff_ref"),
        blank_to_null("name").alias("name"),
        F.when(blank_to_null("age").rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.trim(blank_to_null("age")).try_cast("int")).alias("age"),
        blank_to_null("role").alias("role"),
        F.try_to_date(blank_to_null("start_date"), "yyyy-MM-dd").alias("start_date"),
        F.when(
            blank_to_null("weekly_hours").rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"),
            F.trim(blank_to_null("weekly_hours")).try_cast("double"),
        ).alias("weekly_hours"),
    )
    typed.write.mode("append").parquet(table)
    parsed.where(F.col("fields") != len(STAFF_CSV_COLUMNS)).select("path", "line_no", "line").write.mode(
        "append"
    ).parquet(rejects)
    return typed

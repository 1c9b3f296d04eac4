"""Structured Streaming jobs: landing cells, live validation counts, upload counts, file ingest.

Each job reads its source as a stream of Parquet files, keeps its progress
and state in a checkpoint folder and writes to an exactly-once sink. Run
with ``availableNow`` they process everything present and stop, so the same
code serves continuous and scheduled operation; a restart resumes from the
checkpoint without losing or repeating input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwise.functions.cells import cell_type
from cellwise.operators import reports
from cellwise.operators.sizing import tasks_for, written
from cellwise.plans.validate import CELL_COLUMNS, RuleSet, shared_rule_set, validate_cells
from cellwise.session import job_folder
from cellwise.sources import workbooks as wb
from cellwise.sources.sinks import VersionedTables, committed_attempts, new_attempt
from cellwise.sources.tables import dedupe_cells, table_path

# Cell-store partitions: cells of one upload always fall in the same bucket,
# so recomputing an upload reads only its bucket.
UPLOAD_BUCKETS = 256

LANDED_COLUMNS = ("upload_id", "sheet_name", "row_id", "column_id", "value", "native_type", "loaded_at")


def file_source(spark: SparkSession, max_files: int | None = None):
    """A stream reader, optionally taking at most ``max_files`` new files per batch."""
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def single_file_pattern(path: str) -> str:
    """A glob that matches exactly the file ``path``; file streams list folders or patterns."""
    return path[:-1] + "[" + path[-1] + "]"


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream of its Parquet files."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    return file_source(spark, max_files).schema(schema).parquet(path if is_dir else single_file_pattern(path))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_cells(cells: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep a de-duplicated cell table from a stream of landed cells.

    The table itself tells which cells have landed, whenever that was, so no
    state grows beside it. A batch appends the distinct rows that the table
    lacks; a batch that was stopped and is repeated adds only what is missing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = dedupe_cells(batch.select(*LANDED_COLUMNS))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            uploads = written(batch.select("upload_id").distinct())
            landed = spark.read.schema(new.schema).parquet(target).join(uploads, "upload_id", "left_semi")
            new = new.subtract(landed.select(*LANDED_COLUMNS))
        new.write.mode("append").parquet(target)

    return (
        cells.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def uploads_per_day(uploads: DataFrame, target: str, checkpoint: str, time_zone: str) -> StreamingQuery:
    """Distinct uploads per UTC day and channel; late rows reopen their day.

    Counts are windowed by day with no watermark, so a late row updates its
    own day instead of being dropped. The full result, small (days times
    channels), is written as a new version of the target after each batch.
    """
    per_day = (
        uploads.dropDuplicates(["upload_id"])
        .groupBy(F.window("submitted_at", "1 day").alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("uploads"))
        .select(F.to_date(F.to_utc_timestamp(F.col("w.start"), time_zone)).alias("day"), "channel", "uploads")
    )

    def replace(df: DataFrame, batch_id: int) -> None:
        VersionedTables(df.sparkSession, target).commit("counts", df)

    return (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def validation_counts(cells: DataFrame, rule_set: RuleSet, state: str, checkpoint: str) -> StreamingQuery:
    """Pass/fail counts kept current while cells arrive.

    Each batch appends its cells to a cell store bucketed by upload, then
    recomputes every upload the batch touched from all of that upload's
    cells so far, and records those uploads' contributions under the batch
    id. The report sums, per upload, the contribution of the latest batch
    that touched it. A replayed batch writes the same contributions as a new
    attempt; readers take one committed attempt per batch.
    """
    store, contrib = f"{state}/cells", f"{state}/contributions"

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*CELL_COLUMNS).withColumn(
            "bucket", F.pmod(F.xxhash64("upload_id"), F.lit(UPLOAD_BUCKETS)).cast("int")
        )
        touched = written(b.select("upload_id", "bucket").distinct())
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        # Writing sorts a task's cells by bucket, so a task gets few buckets, and a part of them where they are large.
        tasks = tasks_for(b)
        part = F.pmod(F.hash("upload_id"), F.lit(-(-tasks // UPLOAD_BUCKETS)))
        b.repartition(tasks, "bucket", part).write.mode("append").partitionBy("bucket").parquet(store)
        spark = batch.sparkSession
        scope = (
            spark.read.parquet(store)
            .where(F.col("bucket").isin(buckets))
            .join(touched, "upload_id", "left_semi")
            .select(*CELL_COLUMNS)
        )
        counts = reports.summarize_results(validate_cells(scope, rule_set))
        markers = touched.select(
            "upload_id",
            *[F.lit(None).cast("string").alias(c) for c in ("dataset_id", "field_id", "check_performed")],
            *[F.lit(0).cast("bigint").alias(c) for c in ("checks", "failed", "passed")],
        )
        counts.unionByName(markers).write.mode("errorifexists").parquet(f"{contrib}/batch={batch_id}/{new_attempt()}")

    return (
        cells.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """The pass/fail report from the latest contribution of every upload."""
    paths = committed_attempts(spark, f"{state}/contributions")
    c = spark.read.option("basePath", f"{state}/contributions").parquet(*paths)
    latest = c.groupBy("upload_id").agg(F.max("batch").alias("batch"))
    return (
        c.join(latest, ["upload_id", "batch"])
        .where(F.col("check_performed").isNotNull())
        .groupBy("dataset_id", "field_id", "check_performed")
        .agg(F.sum("failed").alias("failed"), F.sum("passed").alias("passed"))
    )


def overdue_sheets(cells: DataFrame, sheets: Sequence[str], state: str, checkpoint: str, allowed: str = "INTERVAL 24 HOURS") -> StreamingQuery:
    """Watch when each upload's expected sheets land, and report those that are due and missing.

    Spark keeps one row per upload in its state: the earliest and latest load and each sheet's first.
    Uploads that a batch changed are written under ``seen``. The latest load of any upload is the clock. What has become overdue is
    written under ``reports`` once: a replayed batch writes a new attempt, and readers take one attempt per batch.
    """
    landed = F.map_from_arrays(
        F.array(*map(F.lit, sheets)), F.array(*[F.min(F.when(F.col("sheet_name") == s, F.col("loaded_at"))) for s in sheets])
    )
    per_upload = cells.groupBy("upload_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), landed.alias("landed")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.parquet(f"{state}/seen/batch={batch_id}/{new_attempt()}")
        due = current_overdue(spark, state, allowed)
        earlier = [p for p in committed_attempts(spark, f"{state}/reports") if int(re.search(r"batch=(\d+)", p)[1]) < batch_id]
        if earlier:
            known = spark.read.parquet(*earlier).select("upload_id", "sheet_name")
            due = due.join(known, ["upload_id", "sheet_name"], "left_anti")
        due.write.parquet(f"{state}/reports/batch={batch_id}/{new_attempt()}")

    return (
        per_upload.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_overdue(spark: SparkSession, state: str, allowed: str = "INTERVAL 24 HOURS") -> DataFrame:
    """Expected sheets that are due and had not landed in time, late ones with the time they landed."""
    seen = spark.read.option("basePath", f"{state}/seen").parquet(*committed_attempts(spark, f"{state}/seen"))
    latest = seen.groupBy("upload_id").agg(F.max_by(F.struct("first_loaded_at", "landed"), "batch").alias("now")).select("upload_id", "now.*")
    clock = seen.agg(F.max("last_loaded_at").alias("clock"))  # one row
    each = latest.withColumn("due_at", F.col("first_loaded_at") + F.expr(allowed)).select(
        "upload_id", F.explode("landed").alias("sheet_name", "landed_at"), "first_loaded_at", "due_at"
    )
    late = F.col("landed_at").isNull() | (F.col("landed_at") > F.col("due_at"))
    return each.where(late).where(F.col("due_at") < clock.scalar()).select("upload_id", "sheet_name", "first_loaded_at", "due_at", "landed_at")


def overdue_reports(spark: SparkSession, state: str) -> DataFrame:
    """Every report made so far, as it was made."""
    return spark.read.parquet(*committed_attempts(spark, f"{state}/reports"))


def ingest_files_stream(files: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Decode each arriving workbook file into dense cells, once per file.

    The stream's checkpoint records which files were processed; the file
    sink commits each batch once, so a restart neither skips nor repeats a
    file. Unreadable files land as one marker row.
    """
    d = wb.decode(wb.workbook_files(files), "dense")
    out = d.select(
        "path", "sheet_name", "row_id", "column_id", "value", "native_type",
        cell_type(F.col("value"), F.col("error")).alias("cell_type"), "error",
    )
    return (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _state(spark: SparkSession, base: str, name: str) -> str:
    return f"{job_folder(spark, base)}/streams/{name}"


def stream_land_cells(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    d = _state(spark, base, "landed_cell_table")
    run_to_end(land_cells(table_stream(spark, base, "sheet_cells", max_files), f"{d}/table", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/table")


def stream_uploads_per_day(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    d = _state(spark, base, "uploads_per_day")
    tz = spark.conf.get("spark.sql.session.timeZone")
    run_to_end(uploads_per_day(table_stream(spark, base, "uploads", max_files), f"{d}/table", f"{d}/checkpoint", tz))
    return VersionedTables(spark, f"{d}/table").current("counts")


def stream_validation_counts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    d = _state(spark, base, "validation_counts")
    cells = table_stream(spark, base, "sheet_cells", max_files)
    run_to_end(validation_counts(cells, shared_rule_set(spark, base), f"{d}/state", f"{d}/checkpoint"))
    return current_counts(spark, f"{d}/state")


def stream_ingest_workbook_files(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    d = _state(spark, base, "ingested_files")
    run_to_end(ingest_files_stream(table_stream(spark, base, "workbook_files", max_files), f"{d}/table", f"{d}/checkpoint"))
    return spark.read.parquet(f"{d}/table").select(
        "path", "sheet_name", "row_id", "column_id", "value", "native_type", "cell_type"
    )


EXPECTED_SHEETS = ("Staff", "Incidents")


def overdue_uploads(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Uploads whose staff or incident sheet had not landed a day after their first cell."""
    d = _state(spark, base, "overdue_uploads")
    cells = table_stream(spark, base, "sheet_cells", max_files).select("upload_id", "sheet_name", "loaded_at")
    run_to_end(overdue_sheets(cells, EXPECTED_SHEETS, f"{d}/state", f"{d}/checkpoint"))
    return current_overdue(spark, f"{d}/state")

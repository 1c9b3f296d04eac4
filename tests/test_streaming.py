"""Streaming and incremental jobs reach the batch answer whatever the batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cellwise.operators import reports
from cellwise.plans import incremental, validate
from cellwise.streaming import jobs as streams


def _split(spark, df, folder, parts, *cols):
    """Write ``df`` as ``parts`` Parquet files, rows spread by a hash of ``cols``."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*cols), F.lit(parts)))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{p:02d}")
    return [f"{folder}/p{p:02d}" for p in range(parts)]


def _move_into(src_dirs, dest):
    """Expose part folders' files in the watched folder one part at a time (copies)."""
    import shutil

    os.makedirs(dest, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(d, f), os.path.join(dest, f"{os.path.basename(d)}-{f}"))


def test_land_cells_with_restart(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    parts = _split(spark, cells, f"{scratch_dir}/parts", 6, "upload_id", "sheet_name")
    watched = f"{scratch_dir}/watched"
    _move_into(parts[:3], watched)
    src = spark.readStream.schema(cells.schema).option("maxFilesPerTrigger", 1).parquet(watched)
    streams.run_to_end(streams.land_cells(src, f"{scratch_dir}/out", f"{scratch_dir}/cp"))
    _move_into(parts[3:], watched)
    src = spark.readStream.schema(cells.schema).option("maxFilesPerTrigger", 2).parquet(watched)
    streams.run_to_end(streams.land_cells(src, f"{scratch_dir}/out", f"{scratch_dir}/cp"))
    got = spark.read.parquet(f"{scratch_dir}/out")
    want = cells.select(*streams.LANDED_COLUMNS).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_landing_repeats_a_stopped_batch_without_state(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    watched = f"{scratch_dir}/watched"
    _move_into(_split(spark, cells, f"{scratch_dir}/parts", 2, "upload_id", "row_id"), watched)
    # A batch was stopped after it had written a part of its rows.
    cells.select(*streams.LANDED_COLUMNS).distinct().where("row_id % 3 = 0").write.parquet(f"{scratch_dir}/out")
    src = spark.readStream.schema(cells.schema).parquet(watched)
    query = streams.land_cells(src, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    streams.run_to_end(query)
    assert not query.lastProgress["stateOperators"]
    got = spark.read.parquet(f"{scratch_dir}/out")
    want = cells.select(*streams.LANDED_COLUMNS).distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_validation_counts_stream(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    # Split by sheet as well as upload, so an upload's sheets arrive in different batches.
    parts = _split(spark, cells, f"{scratch_dir}/parts", 5, "upload_id", "sheet_name")
    watched = f"{scratch_dir}/watched"
    _move_into(parts, watched)
    src = spark.readStream.schema(cells.schema).option("maxFilesPerTrigger", 1).parquet(watched)
    rs = validate.shared_rule_set(spark, small_dir)
    streams.run_to_end(streams.validation_counts(src, rs, f"{scratch_dir}/state", f"{scratch_dir}/cp"))
    got = streams.current_counts(spark, f"{scratch_dir}/state")
    want = reports.validation_report(validate.validate_workbooks(spark, small_dir))
    assert sorted(got.collect()) == sorted(want.collect())


def test_uploads_per_day_stream(spark, small_dir, scratch_dir):
    uploads = spark.read.parquet(f"{small_dir}/uploads.parquet")
    parts = _split(spark, uploads, f"{scratch_dir}/parts", 4, "upload_id")
    watched = f"{scratch_dir}/watched"
    _move_into(parts, watched)
    src = spark.readStream.schema(uploads.schema).option("maxFilesPerTrigger", 1).parquet(watched)
    tz = spark.conf.get("spark.sql.session.timeZone")
    streams.run_to_end(streams.uploads_per_day(src, f"{scratch_dir}/out", f"{scratch_dir}/cp", tz))
    from cellwise.sources.sinks import VersionedTables

    got = sorted(tuple(r) for r in VersionedTables(spark, f"{scratch_dir}/out").current("counts").collect())
    want = sorted(
        tuple(r)
        for r in uploads.groupBy(F.to_date(F.to_utc_timestamp("submitted_at", tz)).alias("day"), "channel")
        .agg(F.countDistinct("upload_id"))
        .collect()
    )
    assert got == want


def test_incremental_runs_match_batch(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet").select(*validate.CELL_COLUMNS, "loaded_at")
    times = sorted(r[0] for r in cells.select("loaded_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    v = incremental.IncrementalValidator(spark, f"{scratch_dir}/inc")
    rs = validate.shared_rule_set(spark, small_dir)
    for cut in cuts:
        v.run(cells.where(F.col("loaded_at") <= F.lit(cut)), rs)
    # A run that wrote results but stopped before committing is redone by the next run.
    stray = validate.validate_cells(cells.limit(100), rs).select(*incremental.OUTPUT_COLUMNS)
    stray.write.parquet(f"{scratch_dir}/inc/results/run=2/attempt=stopped")
    got = v.run(cells, rs)
    want = validate.validate_workbooks(spark, small_dir).select(*incremental.OUTPUT_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert v.run(cells, rs).count() == want.count()  # nothing new: unchanged


def test_overdue_sheets_are_reported_once(spark, scratch_dir):
    """Made-up loads in three steps: reports come when a sheet is due, and a restart repeats none."""
    from datetime import datetime, timedelta

    t = lambda hours: datetime(2025, 3, 1) + timedelta(hours=hours)
    steps = [
        [(1, "Staff", t(0)), (1, "Incidents", t(5)), (2, "Staff", t(1)), (3, "Cover", t(2)), (4, "Staff", t(20))],
        [(5, "Staff", t(26)), (2, "Staff", t(1)), (3, "Incidents", t(25))],
        [(2, "Incidents", t(30)), (6, "Staff", t(44.5)), (3, "Incidents", t(24)), (3, "Cover", t(1.5))],
    ]
    schema = "upload_id long, sheet_name string, loaded_at timestamp"
    state, reported = f"{scratch_dir}/state", []
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/parts/p{i}")
        _move_into([f"{scratch_dir}/parts/p{i}"], f"{scratch_dir}/watched")
        source = spark.readStream.schema(schema).parquet(f"{scratch_dir}/watched")
        streams.run_to_end(streams.overdue_sheets(source, ("Staff", "Incidents"), state, f"{scratch_dir}/cp"))
        reported.append(sorted((r.upload_id, r.sheet_name) for r in streams.overdue_reports(spark, state).collect()))
    assert reported == [[], [(2, "Incidents")], [(2, "Incidents"), (3, "Staff"), (4, "Incidents")]]
    got = {(r.upload_id, r.sheet_name): (r.due_at, r.landed_at) for r in streams.current_overdue(spark, state).collect()}
    assert got == {(2, "Incidents"): (t(25), t(30)), (3, "Staff"): (t(25.5), None), (4, "Incidents"): (t(44), None)}


def test_overdue_uploads(spark, small_dir):
    """The stream ends where one pass over all landed cells does."""
    from datetime import timedelta

    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet").select("upload_id", "sheet_name", "loaded_at").distinct().collect()
    first, landed = {}, {}
    for r in cells:
        first[r.upload_id] = min(first.get(r.upload_id, r.loaded_at), r.loaded_at)
        landed[r.upload_id, r.sheet_name] = min(landed.get((r.upload_id, r.sheet_name), r.loaded_at), r.loaded_at)
    want, clock = set(), max(r.loaded_at for r in cells)
    for upload, start in first.items():
        due = start + timedelta(hours=24)
        want |= {(upload, s, start, due, at) for s in ("Staff", "Incidents") if ((at := landed.get((upload, s))) is None or at > due) and due < clock}
    assert {tuple(r) for r in streams.overdue_uploads(spark, small_dir).collect()} == want and want
    assert {tuple(r) for r in streams.overdue_uploads(spark, small_dir).collect()} == want


def test_a_bucket_of_the_cell_store_is_written_by_one_task(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    watched = f"{scratch_dir}/watched"
    cells.repartition(4).write.parquet(watched)
    src = spark.readStream.schema(cells.schema).parquet(watched)
    rs = validate.shared_rule_set(spark, small_dir)
    streams.run_to_end(streams.validation_counts(src, rs, f"{scratch_dir}/state", f"{scratch_dir}/cp"))
    store = spark.read.parquet(f"{scratch_dir}/state/cells")
    assert len(store.inputFiles()) == store.select("bucket").distinct().count()
    assert store.count() == cells.count()

"""Cells that land while a session runs are seen by every job, as if all had been there from the start."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import timedelta

import pytest
from fixtures import CELL_SCHEMA, HAND_SHEET, LOADED, dense_rows, rule_set
from pyspark.sql import functions as F

from cellwise.plans import cells, incremental, locate, publish, register, validate

JOBS = [
    locate.extract_field_cells, validate.validation_report, validate.field_profile, validate.approx_distinct_values,
    publish.pivot_dataset, publish.publish_datasets, publish.resubmission_diff, publish.upsert_published_returns,
    cells.fill_merged_cells, cells.detect_table_regions, register.submission_completeness, locate.header_conformance,
    incremental.incremental_validate, register.picklist_drift,
]


def _land(spark, small_dir: str, folder: str, part: int | None) -> None:
    """Copy the tables to ``folder``, and append one half of the cells, in a partition folder of its own."""
    if not os.path.exists(folder):
        os.makedirs(folder)
        for name in os.listdir(small_dir):
            if name != "sheet_cells.parquet" and os.path.isfile(f"{small_dir}/{name}"):
                shutil.copy(f"{small_dir}/{name}", f"{folder}/{name}")
    landed = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    half = F.pmod(F.xxhash64("upload_id", "sheet_name"), F.lit(2))
    if part is not None:
        # The second half is loaded later than the first.
        landed = landed.where(half == part).withColumn("loaded_at", F.col("loaded_at") + F.expr(f"INTERVAL {3000 * part} DAYS"))
    landed.write.parquet(f"{folder}/sheet_cells.parquet/batch={part or 0}")


def test_jobs_see_cells_that_land_later(spark, small_dir, scratch_dir):
    steps, whole = f"{scratch_dir}/steps", f"{scratch_dir}/whole"
    _land(spark, small_dir, steps, 0)
    before = {f.__name__: f(spark, steps).count() for f in JOBS}
    _land(spark, small_dir, steps, 1)
    _land(spark, small_dir, whole, None)
    for f in JOBS:
        got, want = f(spark, steps), f(spark, whole)
        rows = [Counter(map(str, df.select(got.columns).collect())) for df in (got, want)]
        assert rows[0] == rows[1] and rows[0], f.__name__
    assert before["extract_field_cells"] < locate.extract_field_cells(spark, whole).count()


def test_report_is_written_by_the_next_run(spark, small_dir, scratch_dir, monkeypatch):
    from cellwise.sources.sinks import VersionedTables

    folder = f"{scratch_dir}/landing"
    _land(spark, small_dir, folder, None)
    commit = VersionedTables.commit_once

    def stopped(self, name, df):
        if name.startswith("report/"):
            raise KeyboardInterrupt
        return commit(self, name, df)

    monkeypatch.setattr(VersionedTables, "commit_once", stopped)
    with pytest.raises(KeyboardInterrupt):
        validate.validate_workbooks(spark, folder)
    written = []
    monkeypatch.setattr(VersionedTables, "commit_once", lambda self, name, df: written.append(name) or commit(self, name, df))
    validate.validate_workbooks(spark, folder)
    assert [n.split("/")[0] for n in written] == ["report"]


def test_late_cell_can_empty_a_result(spark, scratch_dir):
    first = spark.createDataFrame(dense_rows({k: v for k, v in HAND_SHEET.items() if k != (9, 2)}), CELL_SCHEMA)
    # The end text lands later, above the start: the dataset then has no rows. A made-up correction.
    late = spark.createDataFrame(
        [(1, "Annual", 2, 1, "Team table", "str", "General", None, None, LOADED + timedelta(days=2))], CELL_SCHEMA
    )
    v = incremental.IncrementalValidator(spark, f"{scratch_dir}/inc")
    rules = rule_set(spark)
    assert v.run(first, rules).where("dataset_id = 'Ages'").count() > 0
    assert v.run(first.unionByName(late), rules).where("dataset_id = 'Ages'").count() == 0

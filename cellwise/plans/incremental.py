"""Incremental validation: keep the per-cell result table current as cells land.

Each run takes the cells loaded after the last committed run, recomputes
every upload that received cells from all of that upload's cells, and
writes those uploads' results under a fresh attempt folder of the run. The
run is committed by writing a small commit record (run number, attempt and
load-time watermark) after the results; readers see only committed
attempts, and for each upload only the latest committed run that
recomputed it, even if that run found nothing: every attempt also lists the
uploads it recomputed. A run stopped before its commit is redone in full, under
the same run number and a new attempt, by the next run; nothing is deleted.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.plans.validate import CELL_COLUMNS, RuleSet, shared_rule_set, validate_cells
from cellwise.operators.sizing import written
from cellwise.sources.sinks import new_attempt

OUTPUT_COLUMNS = (
    "upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row", "row_id",
    "rule_id", "rule_type", "value", "check_performed", "result",
)


class IncrementalValidator:
    """Results under ``<state>/results/run=<n>/attempt=<id>``, commit records under ``<state>/commits``."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.state)
        self.fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[dict]:
        d = self._Path(f"{self.state}/commits")
        if not self.fs.exists(d):
            return []
        out = []
        for st in self.fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json"):
                stream = self.fs.open(st.getPath())
                try:
                    data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
                finally:
                    stream.close()
                out.append(json.loads(data.decode("utf-8")))
        return sorted(out, key=lambda c: c["run"])

    def _commit(self, run: int, attempt: str, watermark_micros: int) -> None:
        body = json.dumps({"run": run, "attempt": attempt, "watermark_micros": watermark_micros}).encode("utf-8")
        tmp = self._Path(f"{self.state}/commits/_run-{run}-{attempt}.json.tmp")
        final = self._Path(f"{self.state}/commits/run-{run:010d}.json")
        out = self.fs.create(tmp, True)
        out.write(bytearray(body))
        out.close()
        if not self.fs.rename(tmp, final):
            raise IOError(f"could not commit run {run}")

    def run(self, cells: DataFrame, rule_set: RuleSet) -> DataFrame:
        """Validate the uploads that received cells since the last commit, then commit."""
        done = self.commits()
        run_no = done[-1]["run"] + 1 if done else 0
        micros = F.unix_micros("loaded_at")
        new = cells.where(micros > F.lit(done[-1]["watermark_micros"])) if done else cells
        top = new.agg(F.max(micros).alias("m")).collect()[0]["m"]
        if top is None:
            return self.current()
        seen = cells.where(micros <= F.lit(top))
        touched = written(new.where(micros <= F.lit(top)).select("upload_id").distinct())
        # The first run takes every upload, so there is nothing to look up.
        scope = seen.join(touched, "upload_id", "left_semi") if done else seen
        results = validate_cells(scope.select(*CELL_COLUMNS), rule_set).select(*OUTPUT_COLUMNS)
        attempt = new_attempt()
        touched.write.mode("errorifexists").parquet(f"{self.state}/uploads/run={run_no}/{attempt}")
        results.write.mode("errorifexists").parquet(f"{self.state}/results/run={run_no}/{attempt}")
        self._commit(run_no, attempt, int(top))
        return self.current()

    def current(self) -> DataFrame:
        """Committed results: for each upload, those of the latest run that recomputed it."""
        done = self.commits()
        if not done:
            raise LookupError("no committed run yet")

        def committed(kind: str) -> DataFrame:
            paths = [f"{self.state}/{kind}/run={c['run']}/{c['attempt']}" for c in done]
            return self.spark.read.option("basePath", f"{self.state}/{kind}").parquet(*paths)

        r = committed("results")
        if len(done) > 1:
            # Uploads that were recomputed later are mostly few, those that were not are all the others.
            uploads = committed("uploads").select("upload_id", "run")
            latest = uploads.groupBy("upload_id").agg(F.max("run").alias("latest"))
            replaced = written(uploads.join(latest, "upload_id").where("run < latest").select("upload_id", "run"))
            r = r.join(replaced, ["upload_id", "run"], "left_anti")
        return r.select(*OUTPUT_COLUMNS)


def incremental_validate(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Bring the result table of a landing folder up to date and return it."""
    from cellwise.session import job_folder
    from cellwise.sources.tables import raw_cells

    state = state or f"{job_folder(spark, base)}/incremental"
    cells = raw_cells(spark, base, [*CELL_COLUMNS, "loaded_at"])
    return IncrementalValidator(spark, state).run(cells, shared_rule_set(spark, base))

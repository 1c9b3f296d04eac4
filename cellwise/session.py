"""Session helpers: a local session for tests and tools, and the shared state folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def local_session(
    app: str = "cellwise", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for a session that has
    no cluster setting of its own, as in tests.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, incremental state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local run without that
    setting falls back to a folder under the session's warehouse; on a cluster
    every executor would write to a disk of its own there.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, base: str) -> str:
    """This library's folder, under the shared state folder, for one landing folder.

    Written tables, stream checkpoints and incremental state of jobs over
    ``base`` live here, apart from other applications and other landing folders.
    """
    import hashlib

    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/cellwise/{tag}"

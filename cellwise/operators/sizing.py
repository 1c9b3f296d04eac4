"""Join sides and intermediate tables of a known size.

A DataFrame that is read more than once, or that should be joined by its real
size, is written to the shared state folder under a fresh name and read back.
Spark then knows how large it is and picks the join itself: a broadcast for a
small side, a shuffle join with skew splitting for a large one. Nothing stays
cached in the session, so files that land later are never hidden by old data,
and an executor that is lost takes nothing with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cellwise.session import state_root

# Rows that one task keeps in memory at most, about 200 MB of cells.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """Tasks to deal the rows of ``df`` out to: as many as there are cores, more for a large table.

    Cells shrink so much in a shuffle that its size in bytes says little about
    the memory they take, so the rows are counted.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared state folder, and read back."""
    spark = df.sparkSession
    path = f"{state_root(spark)}/cellwise/written/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table to the driver, refusing if it is too large."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not configuration-sized")
    return rows

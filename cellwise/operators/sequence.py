"""Gap-free numbering in a total order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import written

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``row_number`` (1-based) in ascending ``order``, which must be unique.

    Rows are range-partitioned on the order and sorted inside each partition;
    ``monotonically_increasing_id`` then holds the partition index and the
    position within it. Offsets come from a small table of per-partition
    counts, so no task ever sees more than its own partition. The numbered
    partitions are written once: offsets and positions then come from the same
    range boundaries, which Spark samples anew for every run of a plan.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = written(ranged.withColumn("_part", F.shiftright(mid, _LOCAL_BITS)).withColumn(
        "_pos", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(offsets, "_part").withColumn(
        "row_number", F.col("_offset") + F.col("_pos") + 1
    ).drop("_part", "_pos", "_offset")

"""Join sides written to the shared folder, and global numbering on top of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwise.operators.sequence import global_row_number
from cellwise.operators.sizing import bounded_rows, written


def test_written_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, "a", [1.5]), (2, None, None)], "id long, name string, xs array<double>")
    back = written(df)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    assert written(df.where("id > 5")).collect() == []


def test_configuration_bound(spark):
    assert len(bounded_rows(spark.range(5), 5, "t")) == 5
    with pytest.raises(ValueError):
        bounded_rows(spark.range(6), 5, "t")


def test_row_numbers_are_unique_and_gap_free(spark):
    n = 1_500_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"))
    got = global_row_number(df, ["k"], partitions=9).agg(
        F.count_distinct("row_number"), F.min("row_number"), F.max("row_number"),
        F.sum((F.col("row_number") != F.col("k") + 1).cast("int")),
    ).first()
    assert tuple(got) == (n, 1, n, 0)

"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "sheet_cells", "uploads", "submitters", "merged_ranges", "workbook_files", "field_specs", "data_map",
    "rule_matrix", "palette", "picklist_values", "publish_targets",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, show: int = 5) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )

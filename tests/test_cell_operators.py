"""Cell-table operators checked against brute force on small made-up sheets and the test tables."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

import fixtures
from cellwise.operators import cells as ops
from cellwise.operators import datasets
from cellwise.plans import cells as jobs
from oracle import assert_same, duck


def test_preview_skips_copies(spark):
    cells = fixtures.hand_cells(spark)
    twice = cells.unionByName(cells).select("upload_id", "sheet_name", "row_id", "column_id", "value")
    got = ops.preview(twice, ["upload_id", "sheet_name", "row_id", "column_id"], 5).collect()
    assert [(r["row_id"], r["column_id"]) for r in got] == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]


def test_preview_matches_sql(spark, small_dir):
    sql = """SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value FROM sheet_cells
             ORDER BY upload_id, sheet_name, row_id, column_id LIMIT 5"""
    assert_same(jobs.preview_cells(spark, small_dir), duck(small_dir), sql)


def test_fill_merged_cells_brute_force(spark):
    grid = {(1, 1): ("x", "str"), (2, 2): ("y", "str"), (3, 3): ("z", "str")}
    cells = spark.createDataFrame(fixtures.dense_rows(grid, rows=3, cols=3), fixtures.CELL_SCHEMA)
    ranges = spark.createDataFrame(
        [(1, "Annual", 1, 1, 2, 2), (1, "Annual", 2, 2, 4, 3), (1, "Annual", 1, 1, 2, 2)],
        "upload_id long, sheet_name string, min_row long, min_col int, max_row long, max_col int",
    )
    got = {(r["row_id"], r["column_id"]): r["value"] for r in ops.fill_merged_cells(cells, ranges).collect()}
    want = {(r, c): grid.get((r, c), (None,))[0] for r in range(1, 4) for c in range(1, 4)}
    for r, c in [(1, 1), (1, 2), (2, 1), (2, 2)]:
        want[(r, c)] = "x"
    # The second range's own top-left cell (2, 2) lies in the first range, which
    # owns it; the rest of the second range copies that landed cell's value.
    for r, c in [(2, 3), (3, 2), (3, 3), (4, 2), (4, 3)]:
        want[(r, c)] = "y"
    assert got == want


def test_table_to_cells_round_trip(spark, small_dir):
    cells = jobs.table_to_cells(spark, small_dir)
    subs = spark.read.parquet(f"{small_dir}/submitters.parquet")
    names = ["submitter_id", "org_name", "sector", "region_code", "contact_email", "registered_at"]
    header = spark.createDataFrame([(1, i + 1, n) for i, n in enumerate(names)], "row_id long, column_id int, value string")
    sheet = header.unionByName(cells).select(
        F.lit(1).cast("long").alias("upload_id"), F.lit("T").alias("sheet_name"), "row_id", "column_id", "value"
    )
    back = ops.cells_to_table(sheet, "T", names)
    got = sorted((int(r["submitter_id"]), r["org_name"], r["sector"]) for r in back.collect())
    want = sorted((r["submitter_id"], r["org_name"], r["sector"]) for r in subs.collect())
    assert got == want
    assert cells.select("row_id").distinct().count() == subs.count()
    assert cells.agg(F.min("row_id")).collect()[0][0] == 2


def test_cells_to_table_binds_by_column(spark):
    rows = [(1, "D", 1, 1, "a"), (1, "D", 1, 2, None), (1, "D", 1, 3, "b"), (1, "D", 2, 1, "x"), (1, "D", 2, 3, "y"),
            (1, "D", 3, 1, None), (1, "D", 3, 3, None)]
    cells = spark.createDataFrame(rows, "upload_id long, sheet_name string, row_id long, column_id int, value string")
    got = ops.cells_to_table(cells, "D", ["a", "b"]).collect()
    assert [(r["row_id"], r["a"], r["b"]) for r in got] == [(2, "x", "y")]


def test_sheets_to_json_parses(spark):
    cells = spark.createDataFrame(
        [(1, "S", 1, 1, "1", "int", None), (1, "S", 1, 2, "é", "str", None), (1, "S", 1, 3, None, None, None),
         (1, "S", 2, 1, "2020-01-05 00:00:00", "datetime", None), (1, "S", 2, 2, "True", "bool", None),
         (1, "S", 2, 3, "0.12345678901234", "float", None)],
        "upload_id long, sheet_name string, row_id long, column_id int, value string, native_type string, error string",
    )
    doc = json.loads(ops.sheet_json(cells).collect()[0]["json"])
    assert doc == [{"0": 1, "1": "é", "2": None}, {"0": "2020-01-05T00:00:00.000", "1": True, "2": 0.123456789}]


def test_regions_brute_force(spark):
    grid = {}
    # Made-up layout: an L-shaped block, a lone cell and a diagonal pair (not adjacent).
    for r, c in [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (5, 5), (7, 1), (8, 2)]:
        grid[(r, c)] = ("v", "str")
    cells = spark.createDataFrame(fixtures.dense_rows(grid, rows=8, cols=5), fixtures.CELL_SCHEMA)
    nb = cells.where("value is not null").select("upload_id", "sheet_name", "row_id", "column_id")
    got = sorted(tuple(r)[2:] for r in ops.detect_table_regions(nb).collect())
    assert got == [(1, 1, 1, 1, 3, 3, 6), (5, 5, 5, 5, 5, 5, 1), (7, 1, 7, 1, 7, 1, 1), (8, 2, 8, 2, 8, 2, 1)]


SIMPLE_SQL = {
    "sheet_dimensions": """SELECT upload_id, sheet_name, max(row_id), max(column_id), count(*), count(value),
        bool_or(error IS NOT NULL) FROM (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, error
        FROM sheet_cells) GROUP BY ALL""",
    "mark_failed_sheets": """SELECT DISTINCT upload_id, sheet_name, row_id, column_id, 'unknown', error
        FROM sheet_cells WHERE error IS NOT NULL""",
    "late_landed_sheets": """WITH s AS (SELECT upload_id, sheet_name, min(loaded_at) AS sl FROM sheet_cells GROUP BY ALL),
        u AS (SELECT upload_id, min(sl) AS fl FROM s GROUP BY ALL)
        SELECT s.upload_id, sheet_name, fl, sl, (epoch_us(sl) - epoch_us(fl)) / 3600000000.0 AS lag
        FROM s JOIN u USING (upload_id) WHERE (epoch_us(sl) - epoch_us(fl)) / 3600000000.0 > 24""",
}


def test_simple_jobs_match_sql(spark, small_dir):
    con = duck(small_dir)
    for name, sql in SIMPLE_SQL.items():
        assert_same(getattr(jobs, name)(spark, small_dir), con, sql)


def test_regions_across_bands(spark):
    # Made-up layout crossing band boundaries of 3 rows: a tall column, a block
    # that touches it only at a band edge, and a U shape closed in the last band.
    coords = [(r, 1) for r in range(1, 11)] + [(3, 2), (4, 3), (3, 3)]
    coords += [(r, 5) for r in range(1, 8)] + [(r, 7) for r in range(1, 8)] + [(7, 6)]
    grid = {rc: ("v", "str") for rc in coords}
    cells = spark.createDataFrame(fixtures.dense_rows(grid, rows=10, cols=7), fixtures.CELL_SCHEMA)
    nb = cells.where("value is not null").select("upload_id", "sheet_name", "row_id", "column_id")
    for band in (3, 1, 100):
        got = sorted(tuple(r)[2:] for r in ops.detect_table_regions(nb, band_rows=band).collect())
        assert got == [(1, 1, 1, 1, 10, 3, 13), (1, 5, 1, 5, 7, 7, 15)], band


def test_regions_match_union_find(spark, small_dir):
    rows = duck(small_dir).execute(
        """SELECT DISTINCT upload_id, sheet_name, row_id, column_id FROM sheet_cells
           WHERE value IS NOT NULL AND error IS NULL AND sheet_name NOT IN
           ('DataSet', 'DataMap', 'Rules', 'Palette', 'PickList', 'MetaData', 'TemplateValidationMap')"""
    ).fetchall()
    cells = set(rows)
    parent = {c: c for c in cells}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s, r, k in cells:
        for nb in ((u, s, r + 1, k), (u, s, r, k + 1)):
            if nb in cells:
                a, b = find((u, s, r, k)), find(nb)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    want = set()
    for cs in groups.values():
        first = min(cs, key=lambda c: (c[2], c[3]))
        want.add((first[0], first[1], first[2], first[3], min(c[2] for c in cs), min(c[3] for c in cs),
                  max(c[2] for c in cs), max(c[3] for c in cs), len(cs)))
    got = {tuple(r) for r in jobs.detect_table_regions(spark, small_dir).collect()}
    assert got == want


def test_sheets_to_json_lines(spark):
    cells = spark.createDataFrame(
        [(1, "S", 1, 1, "1", "int", None), (1, "S", 2, 1, "x", "str", None), (1, "S", 0, 0, None, None, "bad")],
        "upload_id long, sheet_name string, row_id long, column_id int, value string, native_type string, error string",
    )
    got = sorted((r["row_id"], json.loads(r["json"])) for r in ops.sheet_json(cells, lines=True).collect())
    assert got == [(1, {"0": 1}), (2, {"0": "x"})]


def test_sheets_to_json_matches_python(spark, small_dir):
    rows = duck(small_dir).execute(
        """SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type FROM sheet_cells
           WHERE error IS NULL"""
    ).fetchall()
    want: dict = {}
    for u, s, r, c, v, t in rows:
        if v is None:
            item = None
        elif t == "int":
            item = int(v)
        elif t == "float":
            item = round(float(v), 10)
        elif t == "bool":
            item = v == "True"
        elif t == "datetime":
            d = datetime.fromisoformat(v)
            item = d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}"
        else:
            item = v
        want.setdefault((u, s), {}).setdefault(r, {})[str(c - 1)] = item
    expected = {k: [rowmap[r] for r in sorted(rowmap)] for k, rowmap in want.items()}
    got = {(r["upload_id"], r["sheet_name"]): json.loads(r["json"]) for r in jobs.sheets_to_json(spark, small_dir).collect()}
    assert got == expected


def test_times_do_not_follow_the_session_zone(spark):
    """02:30 on 2021-03-14 does not exist in New York; texts keep it all the same."""
    schema = "upload_id long, sheet_name string, row_id long, column_id int, value string, native_type string, number_format string, error string"
    df = spark.createDataFrame(
        [(1, "S", 1, 1, "44269.104166667", "float", "yyyy-mm-dd", None), (1, "S", 1, 2, "2021-03-14 02:30:00", "datetime", None, None),
         (1, "S", 1, 3, "1e300", "float", "yyyy-mm-dd", None), (1, "S", 1, 4, "a\u0085b ", "str", None, None)], schema,
    )
    systems = spark.createDataFrame([(1, False)], "upload_id long, date1904 boolean")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = {r.column_id: r.value for r in ops.normalize_dates(df, systems).collect()}
        text = ops.sheet_json(df).collect()[0].json
        typed = datasets.type_columns(df.where("column_id = 2").select("value"), {"value": "timestamp"}).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dates == {1: "2021-03-14T02:30:00", 2: "2021-03-14T02:30:00", 3: "1e300", 4: "a\u0085b "}
    row = json.loads(text)[0]
    assert row["1"] == "2021-03-14T02:30:00.000" and row["3"] == "a\u0085b "
    assert str(typed[0].value) == "2021-03-14 02:30:00"

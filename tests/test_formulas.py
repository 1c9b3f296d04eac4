"""References, depth and circles of formulas against a plain search over single cells. The workbooks are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellwise.operators.formulas import formula_dependencies, references

SCHEMA = "upload_id bigint, sheet_name string, row_id bigint, column_id int, cell_formula string"


def test_references(spark):
    texts = {
        "=G5+$h$6": [("S", 5, 5, 7, 7), ("S", 6, 6, 8, 8)],
        "=SUM(H47:G5)+Staff!a1": [("S", 5, 47, 7, 8), ("Staff", 1, 1, 1, 1)],
        "='Old staff'!$B$2:C3&'It''s'!D4": [("Old staff", 2, 3, 2, 3), ("It's", 4, 4, 4, 4)],
        '="A1"&A2&"say ""B3"" C4"': [("S", 2, 2, 1, 1)],
        "=LOG10(AB12)+ATAN2(1,2)+Q1_total+total.Q2+ABCD5+T1[Sum]": [("S", 12, 12, 28, 28)],
        "=A:A+5:5+A0+[Book]Staff!G5+'[Book]x'!G6+Staff!Total": [("[Book]x", 6, 6, 7, 7)],
        "='A1 notes'!Total+Año!B2": [("Año", 2, 2, 2, 2)],
        "=9-9": [],
    }
    df = spark.createDataFrame([(t,) for t in texts], "f string")
    got = {r.f: [tuple(x) for x in r.refs] for r in df.withColumn("refs", references(F.col("f"), F.lit("S"))).collect()}
    assert got == texts


def plain(cells):
    """By cell: formula cells that it refers to, depth, circular. Follows every single reference."""
    edges = {k: {c for c in cells for s, r1, r2, c1, c2 in refs if c[0] == k[0] and c[1] == s and r1 <= c[2] <= r2 and c1 <= c[3] <= c2} for k, (_, refs) in cells.items()}
    reach = {k: set(v) for k, v in edges.items()}
    while any(new - reach[k] for k in reach if (new := set().union(*(reach[x] for x in reach[k])))):
        reach = {k: v.union(*(reach[x] for x in v)) for k, v in reach.items()}
    circular = {k for k in reach if k in reach[k]}

    def depth(k):
        return None if k in circular or reach[k] & circular else 1 + max(map(depth, edges[k]), default=0)

    return {(*k, len(edges[k]), depth(k), k in circular) for k in cells}


def test_dependencies_of_random_workbooks(spark):
    rng = random.Random(8)
    cells = {}
    for upload in range(60):
        for _ in range(rng.randrange(2, 16)):
            key = (upload, rng.choice(["S", "T u"]), rng.randrange(1, 7), rng.randrange(1, 5))
            refs, text = [], "=0"
            for _ in range(rng.choice([0, 1, 1, 2])):
                sheet, r, c = rng.choice(["S", "T u"]), rng.randrange(1, 7), rng.randrange(1, 5)
                r2, c2 = r + rng.choice([0, 0, 1, 3]), c + rng.choice([0, 0, 1])
                refs.append((sheet, r, r2, c, c2))
                text += f"+SUM('{sheet}'!{'ABCDEF'[c - 1]}{r}:{'ABCDEF'[c2 - 1]}{r2})"
            cells[key] = text, refs
    rows = [(*k, t) for k, (t, _) in cells.items()] + [(1, "S", 90, 1, None)]
    got = [tuple(r) for r in formula_dependencies(spark.createDataFrame(rows * 2, SCHEMA).repartition(3)).collect()]
    assert len(got) == len(cells) and set(got) == plain(cells)
    assert {True, False} == {r[6] for r in got} and max(r[5] or 0 for r in got) > 3


def test_long_chains_and_running_totals(spark):
    n = 20_000
    rows = [(1, "S", i, 1, f"=A{i - 1}+1" if i > 1 else "=1") for i in range(1, n + 1)]
    rows += [(1, "S", i, 2, f"=SUM(A$1:A{i})") for i in range(1, n + 1)]
    got = {(r.row_id, r.column_id): (r.precedents, r.depth) for r in formula_dependencies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[n, 1] == (1, n) and got[n, 2] == (n, n + 1) and got[1, 2] == (1, 2) and len(got) == 2 * n


def test_workbooks_are_followed_in_many_tasks(spark):
    rows = [(u, "S", r, 1, f"=A{r + 1}") for u in range(200) for r in (1, 2)]
    found = formula_dependencies(spark.createDataFrame(rows, SCHEMA)).withColumn("task", F.spark_partition_id())
    tasks = found.groupBy("upload_id").agg(F.count_distinct("task").alias("n"), F.min("task").alias("task")).collect()
    assert {t.n for t in tasks} == {1} and len({t.task for t in tasks}) >= spark.sparkContext.defaultParallelism

"""References between formulas of a workbook, and how deep they go."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.operators.sizing import tasks_for

NAME = r"\p{L}\p{N}_.\\?"
CELL = r"\$?[A-Za-z]{1,3}\$?[1-9][0-9]{0,17}"
# A reference with the sheet before it, or else a text or quoted name, in which nothing is a reference.
TOKEN = (
    rf"""(?<![{NAME}$!'\]:#@])(?:'(?:[^']++|'')++'!|[\p{{L}}_][{NAME}]*+!)?{CELL}(?::{CELL})?+(?![{NAME}$!(:\[])"""
    r"""|"[^"]*+"|'[^']*+'"""
)
# Stands for a missing row number: below every row that a reference can name.
NO_ROW = (1 << 63) - 1
# Tasks for each core, so that none is left with the longest workbooks.
TASKS_PER_CORE = 4
CORNERS = r"^\$?([A-Z]+)\$?([0-9]+)(?::\$?([A-Z]+)\$?([0-9]+))?$"


def column_number(letters: Column) -> Column:
    """Position of a column named A to Z, AA and so on."""
    return F.aggregate(F.regexp_extract_all(letters, F.lit("[A-Z]"), F.lit(0)), F.lit(0).cast("bigint"), lambda n, c: n * 26 + F.ascii(c) - 64)


def references(formula: Column, sheet: Column) -> Column:
    """The rectangles that a formula on ``sheet`` refers to: ``array<struct<sheet, r1, r2, c1, c2>>``.

    They are cells such as G5 and ranges such as G5:H47, on the sheet named before ``!`` if there is one.
    Whole columns, named ranges and other workbooks give none.
    """
    found = F.filter(F.regexp_extract_all(formula, F.lit(TOKEN), F.lit(0)), lambda t: t.rlike(rf"{CELL}$"))

    def rectangle(token: Column) -> Column:
        place = F.regexp_extract(token, r"(?s)^(?:.*!)?([^!]*)$", 1)
        part = lambda n: F.regexp_extract(F.upper(place), CORNERS, n)
        named = F.regexp_extract(token, r"(?s)^(.*)![^!]*$", 1)
        name = F.when(named.startswith("'"), F.replace(F.substring(named, F.lit(2), F.length(named) - 2), F.lit("''"), F.lit("'"))).otherwise(named)
        row, last_row = part(2).cast("bigint"), F.coalesce(F.nullif(part(4), F.lit("")), part(2)).cast("bigint")
        column, last_column = column_number(part(1)), column_number(F.coalesce(F.nullif(part(3), F.lit("")), part(1)))
        return F.struct(
            F.coalesce(F.nullif(name, F.lit("")), sheet).alias("sheet"),
            F.least(row, last_row).alias("r1"), F.greatest(row, last_row).alias("r2"),
            F.least(column, last_column).alias("c1"), F.greatest(column, last_column).alias("c2"),
        )

    return F.transform(found, rectangle)


def depths(count: int, intervals: Callable[[int], list[tuple[int, int]]]) -> tuple[list[float], list[bool]]:
    """Depth of each of ``count`` cells, infinite behind a circle, and whether the cell lies on one.

    ``intervals(i)`` gives the positions that cell i refers to, as half-open intervals. The cells are the
    leaves of a binary tree, and an interval refers to the few tree nodes that cover it, so a
    column of running totals takes n log n references instead of n * n. Strongly connected
    parts are found in one search (Tarjan 1972), those that others refer to first.
    """
    size = 1 << max(count - 1, 0).bit_length()

    def below(node: int) -> Iterable[int]:
        if node < size:
            yield from (2 * node, 2 * node + 1)
        elif node < size + count:
            for a, b in intervals(node - size):
                a, b = a + size, b + size
                while a < b:
                    if a & 1:
                        yield a
                        a += 1
                    if b & 1:
                        b -= 1
                        yield b
                    a, b = a // 2, b // 2

    depth, circular = [0.0] * (2 * size), [False] * (2 * size)
    seen, low = [0] * (2 * size), [0] * (2 * size)  # order of the first visit; 0 is unseen
    closed, path, visits = [False] * (2 * size), [], 0
    for root in range(size, size + count):
        if seen[root]:
            continue
        visits += 1
        seen[root] = low[root] = visits
        path.append(root)
        work = [(root, iter(below(root)))]
        while work:
            node, rest = work[-1]
            for child in rest:
                if not seen[child]:
                    visits += 1
                    seen[child] = low[child] = visits
                    path.append(child)
                    work.append((child, iter(below(child))))
                    break
                if closed[child]:
                    depth[node] = max(depth[node], depth[child])
                else:
                    low[node] = min(low[node], seen[child])
                    circular[node] |= child == node
            else:
                work.pop()
                if low[node] == seen[node]:
                    part: list[int] = []
                    while not part or part[-1] != node:
                        part.append(path.pop())
                    on_circle = len(part) > 1 or circular[node]
                    for x in part:
                        closed[x], circular[x] = True, on_circle
                        depth[x] = float("inf") if on_circle else depth[x] + (size <= x < size + count)
                if work:
                    above = work[-1][0]
                    if closed[node]:
                        depth[above] = max(depth[above], depth[node])
                    else:
                        low[above] = min(low[above], low[node])
    return depth[size : size + count], circular[size : size + count]


def _joined(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions without overlaps."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(intervals):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        elif a < b:
            out.append((a, b))
    return out


def workbook_dependencies(cells: pa.Table) -> pa.Table:
    """The formulas of one workbook with their precedents, depth and circles."""
    cells = cells.sort_by([(c, "ascending") for c in ("sheet_name", "column_id", "row_id")])
    rows = pc.fill_null(cells["row_id"], NO_ROW).to_pylist()
    places = list(zip(cells["sheet_name"].to_pylist(), cells["column_id"].to_pylist()))
    columns: dict[str, list[tuple[int, int, int]]] = {}  # by sheet: column, and its first and last position
    first = 0
    for (sheet, column), same in groupby(places):
        last = first + sum(1 for _ in same)
        if sheet is not None and column is not None:
            columns.setdefault(sheet, []).append((column, first, last))
        first = last
    found = []
    for refs in cells["refs"].to_pylist():
        hit = []
        for r in refs:
            on_sheet = columns.get(r["sheet"], [])
            for _, a, b in on_sheet[bisect_left(on_sheet, (r["c1"],)) : bisect_left(on_sheet, (r["c2"] + 1,))]:
                hit.append((bisect_left(rows, r["r1"], a, b), bisect_right(rows, r["r2"], a, b)))
        found.append(_joined(hit))
    depth, circular = depths(len(cells), found.__getitem__)
    return pa.table({
        **{c: cells[c] for c in ("upload_id", "sheet_name", "row_id", "column_id")},
        "precedents": pa.array([sum(b - a for a, b in x) for x in found], pa.int64()),
        "depth": pa.array([None if d == float("inf") else int(d) for d in depth], pa.int32()),
        "circular": pa.array(circular, pa.bool_()),
    })


def formula_dependencies(cells: DataFrame) -> DataFrame:
    """Every formula cell with the number of formula cells it refers to, its depth and whether it is circular.

    Only formulas leave the cells. Those of one workbook, a single file, are followed in one task. They are
    dealt out to a set number of tasks: formulas are short, but following them takes long, so
    Spark would judge them by their size and give them all to a few tasks.
    """
    formulas = cells.where(F.col("cell_formula").isNotNull()).select("upload_id", "sheet_name", "row_id", "column_id", "cell_formula")
    formulas = formulas.repartition(TASKS_PER_CORE * tasks_for(formulas), "upload_id").distinct()
    placed = formulas.withColumn("refs", references(F.col("cell_formula"), F.col("sheet_name"))).drop("cell_formula")
    return placed.groupBy("upload_id").applyInArrow(
        workbook_dependencies,
        "upload_id bigint, sheet_name string, row_id bigint, column_id int, precedents bigint, depth int, circular boolean",
    )

"""Finding the columns of declared fields by their headers, also when a template was changed."""

from __future__ import annotations

from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.regions import squash
from cellwise.operators.sizing import written

# What a field without a header cell costs, in tenths.
UNMATCHED_TENTHS = 8


def header_rows(cells: DataFrame, field_specs: DataFrame) -> DataFrame:
    """``(upload_id, dataset_id, sheet_name, header_row)``: the row where most fields have an equal cell, if half of them do.

    Texts compare without white space and case; the first of equally good rows counts.
    """
    fields = field_specs.select("dataset_id", "sheet_name", "field_id").distinct().withColumn("name", squash(F.col("field_id")))
    counts = fields.groupBy("dataset_id", "sheet_name").agg(F.count_distinct("field_id").alias("fields"))
    named = cells.where(F.col("value").isNotNull()).select("upload_id", "sheet_name", "row_id", squash(F.col("value")).alias("name"))
    hits = named.join(fields, ["sheet_name", "name"]).distinct().groupBy("upload_id", "dataset_id", "sheet_name", "row_id").agg(F.count("*").alias("n"))
    best = hits.groupBy("upload_id", "dataset_id", "sheet_name").agg(F.max(F.struct("n", (-F.col("row_id")).alias("up"))).alias("best"))
    return best.join(counts, ["dataset_id", "sheet_name"]).where("2 * best.n >= fields").select(
        "upload_id", "dataset_id", "sheet_name", (-F.col("best.up")).alias("header_row")
    )


def assignment(costs: list[list[int]]) -> list[int]:
    """The column of each row so that the sum of costs is least (Hungarian method); there are at least as many columns as rows."""
    rows, columns = len(costs), len(costs[0]) if costs else 0
    u, v, owner = [0] * (rows + 1), [0] * (columns + 1), [0] * (columns + 1)
    for i in range(1, rows + 1):
        owner[0], j0 = i, 0
        least: list[int | None] = [None] * (columns + 1)
        before, used = [0] * (columns + 1), [False] * (columns + 1)
        while owner[j0]:
            used[j0] = True
            row, delta, j1 = owner[j0], None, 0
            for j in range(1, columns + 1):
                if not used[j]:
                    cost = costs[row - 1][j - 1] - u[row] - v[j]
                    if least[j] is None or cost < least[j]:
                        least[j], before[j] = cost, j0
                    if delta is None or least[j] < delta:
                        delta, j1 = least[j], j
            for j in range(columns + 1):
                if used[j]:
                    u[owner[j]] += delta
                    v[j] -= delta
                elif j:
                    least[j] -= delta
            j0 = j1
        while j0:
            owner[j0] = owner[before[j0]]
            j0 = before[j0]
    found = [0] * rows
    for j in range(1, columns + 1):
        if owner[j]:
            found[owner[j] - 1] = j - 1
    return found


def chosen_columns(fields: int, pairs: list[tuple[int, int, int, int]]) -> list[int | None]:
    """The column of each field, None without one, at the least total cost.

    ``pairs`` are ``(field, column, distance, length)`` and cost distance / length. Of equal totals the one counts in
    which the first field has the smallest column, then the second, and so on, no column being the largest.
    """
    columns = sorted({c for _, c, _, _ in pairs})
    place = {c: k for k, c in enumerate(columns)}
    # Whole numbers keep equal totals equal; the columns are digits behind them.
    unit, base = lcm(10, *(length for *_, length in pairs)), len(columns) + 1
    digit = [base ** (fields - 1 - f) for f in range(fields)]
    scale = base**fields
    none = [UNMATCHED_TENTHS * unit // 10 * scale + len(columns) * digit[f] for f in range(fields)]
    never = (fields + 1) * unit * scale
    costs = [[never] * len(columns) + [none[f]] * fields for f in range(fields)]
    for f, c, distance, length in pairs:
        costs[f][place[c]] = distance * unit // length * scale + place[c] * digit[f]
    return [columns[j] if j < len(columns) else None for j in assignment(costs)]


def _assigned(layouts: pd.DataFrame) -> pd.Series:
    return pd.Series([
        [None if c is None else int(c) for c in chosen_columns(n, [(p["field"], p["column_id"], p["distance"], p["length"]) for p in pairs])]
        for n, pairs in zip(layouts["fields"], layouts["pairs"])
    ], dtype=object)


def match_fields(cells: DataFrame, field_specs: DataFrame) -> DataFrame:
    """One row per upload, dataset and declared field of a landed sheet, with the header cell that most likely belongs to it.

    ``header_row``, ``header_column``, ``header`` and ``cost`` are null where no header row is found.
    Most uploads share a few header rows, so each distinct one is matched once.
    """
    order = Window.partitionBy("dataset_id", "sheet_name").orderBy("field_position", "field_id")
    fields = (
        field_specs.groupBy("dataset_id", "sheet_name", "field_id").agg(F.min("field_position").alias("field_position"))
        .withColumn("field", F.row_number().over(order) - 1).withColumn("name", squash(F.col("field_id"))).drop("field_position")
    )
    landed = cells.select("upload_id", "sheet_name").distinct()
    rows = written(header_rows(cells, field_specs))
    header = cells.where(F.col("value").isNotNull()).withColumnRenamed("row_id", "header_row").join(rows, ["upload_id", "sheet_name", "header_row"])
    headers = written(
        header.groupBy("upload_id", "dataset_id", "sheet_name", "header_row")
        .agg(F.array_sort(F.collect_set(F.struct("column_id", "value"))).alias("cells"))
        .withColumn("layout", F.xxhash64("dataset_id", "sheet_name", "cells"))
    )
    layouts = headers.select("layout", "dataset_id", "sheet_name", "cells").distinct()
    each = layouts.select("*", F.explode("cells").alias("cell")).withColumn("text", squash(F.col("cell.value")))
    longer = F.greatest(F.length("text"), F.length("name"))
    # A text that is too long or too short costs more than no header.
    close = 10 * F.abs(F.length("text") - F.length("name")) <= UNMATCHED_TENTHS * longer
    pairs = (
        each.join(fields, ["dataset_id", "sheet_name"]).where(close & (longer > 0))
        .withColumn("distance", F.levenshtein("text", "name")).withColumn("length", longer)
        .where(10 * F.col("distance") <= UNMATCHED_TENTHS * F.col("length"))
        .groupBy("dataset_id", "sheet_name", "cells").agg(F.collect_list(F.struct("field", "cell.column_id", "distance", "length")).alias("pairs"))
    )
    counts = fields.groupBy("dataset_id", "sheet_name").agg(F.count("*").cast("int").alias("fields"))
    solve = F.pandas_udf(_assigned, "array<int>")
    solved = written(pairs.join(counts, ["dataset_id", "sheet_name"]).withColumn("columns", solve(F.struct("fields", "pairs"))).drop("fields"))
    chosen = headers.join(solved, ["dataset_id", "sheet_name", "cells"])
    at = F.get("columns", "field")
    cell = F.get(F.filter("cells", lambda c: c["column_id"] == at), F.lit(0))
    pair = F.get(F.filter("pairs", lambda p: (p["field"] == F.col("field")) & (p["column_id"] == at)), F.lit(0))
    found = chosen.join(fields, ["dataset_id", "sheet_name"]).select(
        "upload_id", "dataset_id", "field_id", "header_row", at.alias("header_column"), cell["value"].alias("header"),
        F.coalesce(pair["distance"] / pair["length"], F.lit(UNMATCHED_TENTHS / 10)).alias("cost"),
    )
    return landed.join(fields, "sheet_name").select("upload_id", "dataset_id", "field_id").join(found, ["upload_id", "dataset_id", "field_id"], "left")


def cells_below_headers(cells: DataFrame, matched: DataFrame, ends: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Non-blank cells of matched header columns, down to the first row with the dataset's end text.

    ``ends`` has ``upload_id, dataset_id, end_row`` of every cell that holds the end text.
    """
    sheets = field_specs.select("dataset_id", "sheet_name", "field_id").distinct()
    below = matched.where("header_column is not null").join(sheets, ["dataset_id", "field_id"])
    stops = (
        below.select("upload_id", "dataset_id", "header_row").distinct().join(ends, ["upload_id", "dataset_id"])
        .where("end_row > header_row").groupBy("upload_id", "dataset_id").agg(F.min("end_row").alias("end_row"))
    )
    columns = written(
        below.join(stops, ["upload_id", "dataset_id"], "left")
        .select("upload_id", "sheet_name", F.col("header_column").alias("column_id"), "dataset_id", "field_id", "header_row", "end_row")
    )
    inside = (F.col("row_id") > F.col("header_row")) & (F.col("end_row").isNull() | (F.col("row_id") < F.col("end_row")))
    return cells.where(F.col("value").isNotNull()).join(columns, ["upload_id", "sheet_name", "column_id"]).where(inside).select(
        "upload_id", "dataset_id", "field_id", "row_id", "column_id", "value"
    ).distinct()

"""Operators over the cell table: selections, readings, merges and sheet statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions import cells as fn
from cellwise.operators.sizing import bounded_rows, written
from cellwise.sources.tables import CELL_KEY

# Day counts of the two workbook date systems, as seconds from 1970-01-01.
EPOCH_1900 = -2209161600  # 1899-12-30, the base of serials from 60 on
EPOCH_1900_EARLY = -2209075200  # 1899-12-31, the base of serials 1 to 59
EPOCH_1904 = -2082844800  # 1904-01-01
END_OF_YEAR_9999 = 253402300800  # 10000-01-01
# Above any serial of a four-digit year.
MAX_SERIAL = 3_000_000

# Rows of a merged range expanded by one task.
MERGE_BAND_ROWS = 10_000


def select_cells(cells: DataFrame, sheet: str, row: int | None = None, column: int | None = None) -> DataFrame:
    """One sheet, optionally one row or one column of it."""
    out = cells.where(F.col("sheet_name") == sheet)
    if row is not None:
        out = out.where(F.col("row_id") == row)
    if column is not None:
        out = out.where(F.col("column_id") == column)
    return out


def data_cells(cells: DataFrame, config_sheets: Sequence[str] = fn.CONFIG_SHEETS) -> DataFrame:
    """Cells of data sheets: the configuration sheets removed."""
    return cells.where(~F.col("sheet_name").isin(*config_sheets))


def drop_blank_cells(cells: DataFrame) -> DataFrame:
    """The sparse cell table: cells holding a value, even empty text or zero."""
    return cells.where(F.col("value").isNotNull())


def classify_cells(cells: DataFrame) -> DataFrame:
    err = F.col("error") if "error" in cells.columns else None
    return cells.withColumn("cell_type", fn.cell_type(F.col("value"), err))


def coerce_numbers(cells: DataFrame) -> DataFrame:
    native = F.col("native_type") if "native_type" in cells.columns else None
    return cells.withColumn("value_number", fn.value_number(F.col("value"), native))


def flag_date_formats(cells: DataFrame) -> DataFrame:
    """Loose and strict date-format flags of cells that have a number format."""
    nf = F.col("number_format")
    return cells.where(nf.isNotNull()).withColumn("loose", fn.date_format_loose(nf)).withColumn(
        "strict", fn.date_format_strict(nf)
    )


def serial_to_iso(serial: Column, date1904: Column) -> Column:
    """ISO date-time text of a serial day count, or null when out of range.

    1904 system: days from 1904-01-01. 1900 system: days from 1899-12-30,
    except serials from 1 to below 60, which count from 1899-12-31. In both,
    serials in [0, 1) are times of day on 1899-12-30. Rounded to the nearest second.
    """
    base = (
        F.when(serial < 1, F.lit(EPOCH_1900))
        .when(date1904, F.lit(EPOCH_1904))
        .when(serial < 60, F.lit(EPOCH_1900_EARLY))
        .otherwise(F.lit(EPOCH_1900))
    )
    # Huge numbers are told apart before they are turned into seconds.
    seconds = base + F.when((serial >= 0) & (serial < MAX_SERIAL), F.round(serial * 86400)).cast("bigint")
    return F.when(seconds < END_OF_YEAR_9999, fn.clock_text(seconds, "T"))


def normalize_dates(cells: DataFrame, date1904: DataFrame) -> DataFrame:
    """Date-formatted serials and native date-times become ISO text of type datetime.

    ``date1904`` maps upload_id to its workbook date system.
    """
    systems = written(date1904.select("upload_id", "date1904"))
    c = cells.where(F.col("value").isNotNull()).join(systems, "upload_id", "left")
    nt = F.col("native_type")
    is_serial = nt.isin("int", "float") & F.coalesce(fn.date_format_strict(F.col("number_format")), F.lit(False))
    serial = fn.value_number(F.col("value"))
    iso = serial_to_iso(serial, F.coalesce(F.col("date1904"), F.lit(False)))
    converted = F.when(is_serial, iso)
    value = (
        F.when(nt == "datetime", F.regexp_replace(F.col("value"), r"^(\S+)\s+", "$1T"))
        .when(converted.isNotNull(), converted)
        .otherwise(F.col("value"))
    )
    native = F.when(converted.isNotNull(), F.lit("datetime")).otherwise(nt)
    return c.select(*CELL_KEY, value.alias("value"), native.alias("native_type"))


def format_scientific(cells: DataFrame) -> DataFrame:
    """Float cells whose shortest text uses an exponent, rewritten as %.8e text."""
    x = fn.value_number(F.col("value"))
    c = cells.where((F.col("native_type") == "float") & x.isNotNull())
    return c.withColumn(
        "value", F.when(fn.needs_exponent(x), fn.scientific_text(x)).otherwise(F.col("value"))
    )


def mark_failed_sheets(cells: DataFrame) -> DataFrame:
    """One row per sheet that could not be read, with the reader's reason."""
    return (
        cells.where(F.col("error").isNotNull())
        .select("upload_id", "sheet_name", "row_id", "column_id", F.lit("unknown").alias("cell_type"), "error")
        .distinct()
    )


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """Every position of every merged range, with the range's top-left corner.

    Where ranges overlap, the range with the smallest top row, then left
    column, owns the position.
    """
    bands = ranges.distinct().select(
        "upload_id", "sheet_name", "min_row", "min_col", "max_row", "max_col",
        F.explode(F.sequence("min_row", "max_row", F.lit(MERGE_BAND_ROWS).cast("bigint"))).alias("_from"),
    )
    # A merge down a whole column is cut into bands, which are spread over tasks before they are expanded.
    pos = bands.repartition("upload_id", "sheet_name", "_from").select(
        "upload_id", "sheet_name", "min_row", "min_col",
        F.explode(F.sequence("_from", F.least("max_row", F.col("_from") + (MERGE_BAND_ROWS - 1)))).alias("row_id"),
        F.sequence(F.col("min_col"), F.col("max_col")).alias("_cols"),
    ).select("upload_id", "sheet_name", "min_row", "min_col", "row_id", F.explode("_cols").alias("column_id"))
    owner = pos.groupBy("upload_id", "sheet_name", "row_id", "column_id").agg(
        F.min(F.struct("min_row", "min_col")).alias("_o")
    )
    return owner.select(
        "upload_id", "sheet_name", "row_id", "column_id",
        F.col("_o.min_row").alias("top_row"), F.col("_o.min_col").alias("left_col"),
    )


def fill_merged_cells(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every position of a merged range takes the value and format of its top-left cell.

    ``cells`` may hold repeated loads. Positions of a range with no landed
    cell are added. Cells and merge positions are laid over one another by
    position, which also removes the copies, and written: the cells are
    shuffled once, and only the few positions inside ranges are joined with
    their top-left cells.
    """
    own, corner = F.struct("value", "native_type", "number_format"), F.struct("top_row", "left_col")
    laid = written(
        cells.select(*CELL_KEY, own.alias("own"))
        .unionByName(expand_ranges(ranges).select(*CELL_KEY, corner.alias("corner")), allowMissingColumns=True)
        .repartition("upload_id", "sheet_name", "column_id")
        .groupBy(*CELL_KEY)
        .agg(F.max("own").alias("own"), F.max("corner").alias("corner"))
    )
    inside = laid.where(F.col("corner").isNotNull())
    top_left = inside.select(
        "upload_id", "sheet_name", F.col("row_id").alias("top_row"), F.col("column_id").alias("left_col"), "own"
    )
    filled = inside.select(*CELL_KEY, "corner.*").join(top_left, ["upload_id", "sheet_name", "top_row", "left_col"], "left")
    outside = laid.where(F.col("corner").isNull())
    return outside.select(*CELL_KEY, "own.*").unionByName(filled.select(*CELL_KEY, "own.*"))


def _key_at_most(cols: Sequence[str], bound: Sequence) -> Column:
    """Lexicographic ``tuple(cols) <= bound``."""
    cond = F.lit(True)
    for i in reversed(range(len(cols))):
        c, v = F.col(cols[i]), F.lit(bound[i])
        cond = (c < v) | ((c == v) & cond)
    return cond


def preview(cells: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows in ``order`` (a key with no nulls).

    Repeated loads may hold copies, so the cut-off key is found from an
    ordered top-k of the raw rows (a bounded per-partition sort, never a
    shuffle of the table), widened until it holds ``n`` distinct keys. Only
    rows up to that key are then de-duplicated.
    """
    k = n
    while True:
        rows = cells.select(*order).orderBy(*order).limit(k).collect()
        keys = sorted({tuple(r) for r in rows})
        if len(keys) >= n or len(rows) < k:
            break
        k *= 4
    if not keys:
        return cells.limit(0)
    bound = keys[min(n, len(keys)) - 1]
    return cells.where(_key_at_most(order, bound)).distinct().orderBy(*order).limit(n)


def stamp_run(cells: DataFrame, run: str) -> DataFrame:
    return cells.withColumn("run_id", F.lit(run))


def sheet_dimensions(cells: DataFrame) -> DataFrame:
    """Used rectangle and fill of every sheet; cells must be de-duplicated."""
    return cells.groupBy("upload_id", "sheet_name").agg(
        F.max("row_id").alias("max_row"),
        F.max("column_id").alias("max_column"),
        F.count(F.lit(1)).alias("cells"),
        F.count("value").alias("filled"),
        F.max(F.col("error").isNotNull()).alias("failed"),
    )


def error_cell_summary(cells: DataFrame) -> DataFrame:
    """Error cells, missing-value tokens and formula cells per upload."""
    return cells.groupBy("upload_id").agg(
        F.count_if(F.col("native_type") == "error").alias("error_cells"),
        F.count_if(F.col("value").isin(*fn.MISSING_TOKENS)).alias("token_cells"),
        F.count_if(F.col("cell_formula").isNotNull()).alias("formula_cells"),
    )


def late_landed_sheets(cells: DataFrame, hours: float = 24.0) -> DataFrame:
    """Sheets whose first cell landed more than ``hours`` after their upload's first cell."""
    per_sheet = cells.groupBy("upload_id", "sheet_name").agg(F.min("loaded_at").alias("sheet_loaded_at"))
    per_upload = per_sheet.groupBy("upload_id").agg(F.min("sheet_loaded_at").alias("first_loaded_at"))
    lag = (F.unix_micros("sheet_loaded_at") - F.unix_micros("first_loaded_at")) / F.lit(3_600_000_000.0)
    return (
        per_sheet.join(per_upload, "upload_id")
        .withColumn("lag_hours", lag)
        .where(F.col("lag_hours") > hours)
        .select("upload_id", "sheet_name", "first_loaded_at", "sheet_loaded_at", "lag_hours")
    )


def value_length_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentile value length per sheet name."""
    q = F.percentile_approx(F.length("value"), [0.5, 0.9, 0.99], accuracy)
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("sheet_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "sheet_name", "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def repeated_headers(cells: DataFrame) -> DataFrame:
    """Names in row 1 that several columns of a sheet share, ignoring case, with those columns; the name is in lower case."""
    return (
        cells.where((F.col("row_id") == 1) & F.col("value").isNotNull())
        .groupBy("upload_id", "sheet_name", F.lower("value").alias("header"))
        .agg(F.array_sort(F.collect_list("column_id")).alias("columns"))
        .where(F.size("columns") > 1)
    )


def cells_to_table(cells: DataFrame, sheet: str, names: Sequence[str]) -> DataFrame:
    """Rebuild a sheet whose row 1 holds column names, binding names by column.

    One row per upload and row below 1 with a value in some headed column;
    ``names`` are the columns returned (null when absent). An upload whose
    headers repeat a name, ignoring case, is left out; ``repeated_headers``
    names them.
    """
    s = cells.where(F.col("sheet_name") == sheet)
    headers = s.where((F.col("row_id") == 1) & F.col("value").isNotNull()).select(
        "upload_id", "column_id", F.col("value").alias("header")
    )
    ok = headers.join(repeated_headers(s).select("upload_id").distinct(), "upload_id", "left_anti")
    body = s.where(F.col("row_id") > 1).join(ok, ["upload_id", "column_id"])
    aggs = [F.max(F.when(F.col("header") == h, F.col("value"))).alias(h) for h in names]
    return (
        body.groupBy("upload_id", "row_id")
        .agg(*aggs, F.max(F.col("value").isNotNull()).alias("_any"))
        .where(F.col("_any"))
        .drop("_any")
    )


def text_of(col: Column, dtype: str) -> Column:
    """Cell text of a typed value: digits for integers, UTC text for timestamps."""
    if dtype == "timestamp":
        return fn.utc_text(col)
    return col.cast("string")


def table_to_cells(df: DataFrame, order: str) -> DataFrame:
    """Flatten a table into cells; rows numbered from 2 by ``order``, columns from 1."""
    from cellwise.operators.sequence import global_row_number

    types = dict(df.dtypes)
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("column_id"), text_of(F.col(c), types[c]).alias("value"))
            for i, c in enumerate(df.columns)
        ]
    )
    numbered = global_row_number(df.select(F.col(order).alias("_order"), entries.alias("_cells")), ["_order"])
    return numbered.select((F.col("row_number") + 1).cast("bigint").alias("row_id"), F.inline("_cells")).select(
        "row_id", F.col("column_id").cast("int"), "value"
    )


def sheet_json(cells: DataFrame, lines: bool = False) -> DataFrame:
    """One JSON array per sheet: one object per row keyed by 0-based column number.

    Numbers stay numbers (floats rounded to 10 decimals), booleans become
    true/false, date-times ISO text with milliseconds, blanks null. Objects
    are built per row in parallel; only the final array of a sheet is
    assembled in one task. With ``lines`` the per-row objects are returned
    instead (``upload_id, sheet_name, row_id, json``), the form to use for
    sheets too large to hold as one value.
    """
    nt, v = F.col("native_type"), F.col("value")
    num = fn.value_number(v)
    in_array = F.to_json(F.array(v))
    quoted = F.substring(in_array, F.lit(2), F.length(in_array) - 2)
    is_time = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z") & v.try_cast("timestamp_ntz").isNotNull()
    iso = F.when(is_time, F.concat(v.substr(1, 10), F.lit("T"), v.substr(12, 8), F.lit("."), F.rpad(v.substr(21, 3), 3, "0")))
    json_value = (
        F.when(v.isNull(), F.lit("null"))
        .when((nt == "int") & num.isNotNull(), v)
        .when((nt == "float") & num.isNotNull(), F.round(num, 10).cast("string"))
        .when(nt == "bool", F.when(v == "True", "true").otherwise("false"))
        .when((nt == "datetime") & iso.isNotNull(), F.concat(F.lit('"'), iso, F.lit('"')))
        .otherwise(quoted)
    )
    entry = F.concat(F.lit('"'), (F.col("column_id") - 1).cast("string"), F.lit('":'), json_value)
    rows = cells.where(F.col("error").isNull()).groupBy("upload_id", "sheet_name", "row_id").agg(
        F.concat(F.lit("{"), F.array_join(F.collect_list(entry), ","), F.lit("}")).alias("obj")
    )
    if lines:
        return rows.select("upload_id", "sheet_name", "row_id", F.col("obj").alias("json"))
    return rows.groupBy("upload_id", "sheet_name").agg(
        F.array_sort(F.collect_list(F.struct("row_id", "obj"))).alias("_rows")
    ).select(
        "upload_id", "sheet_name",
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["obj"]), ","), F.lit("]")).alias("json"),
    )


def config_values(df: DataFrame, col: str, max_rows: int, what: str) -> list:
    return [r[col] for r in bounded_rows(df.select(col).distinct(), max_rows, what)]


# Region nodes pack a row segment's first cell as row * 2^20 + column, so the
# smallest node of a region is its first cell in row, then column, order.
NODE_SHIFT = 1 << 20


def row_segments(cells: DataFrame) -> DataFrame:
    """Runs of horizontally adjacent non-blank cells, one row per run.

    Gaps-and-islands over each sheet row: a window per row, so no task
    holds more than one row of one sheet.
    """
    scope = ["upload_id", "sheet_name", "row_id"]
    w = Window.partitionBy(*scope).orderBy("column_id")
    runs = cells.withColumn("_run", F.col("column_id") - F.row_number().over(w))
    return runs.groupBy(*scope, "_run").agg(
        F.min("column_id").alias("c1"), F.max("column_id").alias("c2"), F.count(F.lit(1)).alias("n")
    ).select(*scope, "c1", "c2", "n", (F.col("row_id") * NODE_SHIFT + F.col("c1")).alias("node"))


# Sheet rows per band: components are first found inside each band, so only
# links across band boundaries go through the distributed rounds.
REGION_BAND_ROWS = 4096


def detect_table_regions(cells: DataFrame, band_rows: int = REGION_BAND_ROWS) -> DataFrame:
    """Connected blocks of non-blank cells (edge adjacency) in every sheet.

    ``cells`` are de-duplicated non-blank cells. Cells are first cut into
    row segments. Inside each band of ``band_rows`` sheet rows a small
    union-find links overlapping segments of consecutive rows; partitions
    are sorted by band and streamed, so a task holds one band at a time. The band-local components are then joined across band
    boundaries with large-star/small-star connected components, so the
    distributed rounds see only one node per band-local component.
    """
    from pyspark import cloudpickle

    from cellwise.operators import unionfind
    from cellwise.operators.components import connected_components

    cloudpickle.register_pickle_by_value(unionfind)
    scope = ["upload_id", "sheet_name"]
    segs_rooted = written(
        row_segments(cells)
        .withColumn("band", F.floor(F.col("row_id") / F.lit(band_rows)))
        .select(*unionfind.COLUMNS)
        .repartition(*scope, "band")
        .sortWithinPartitions(*scope, "band", "row_id", "c1")
        .mapInPandas(
            unionfind.band_roots,
            "upload_id long, sheet_name string, row_id long, c1 int, c2 int, n long, root long",
        )
    )
    last = segs_rooted.where(F.col("row_id") % band_rows == band_rows - 1).select(
        *scope, "row_id", F.col("c1").alias("a1"), F.col("c2").alias("a2"), F.col("root").alias("u")
    )
    first = segs_rooted.where(F.col("row_id") % band_rows == 0).select(
        *scope, (F.col("row_id") - 1).alias("row_id"), F.col("c1").alias("b1"), F.col("c2").alias("b2"),
        F.col("root").alias("v"),
    )
    edges = last.join(first, [*scope, "row_id"]).where(
        (F.col("a1") <= F.col("b2")) & (F.col("b1") <= F.col("a2"))
    ).select(*scope, "u", "v")
    comp = connected_components(edges, scope).withColumnRenamed("node", "root")
    labelled = segs_rooted.join(comp, [*scope, "root"], "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("root"))
    )
    return labelled.groupBy(*scope, "component").agg(
        F.min("row_id").alias("min_row"),
        F.min("c1").cast("int").alias("min_column"),
        F.max("row_id").alias("max_row"),
        F.max("c2").cast("int").alias("max_column"),
        F.sum("n").alias("cells"),
    ).select(
        *scope,
        (F.col("component") / NODE_SHIFT).cast("bigint").alias("first_row"),
        (F.col("component") % NODE_SHIFT).cast("int").alias("first_column"),
        "min_row", "min_column", "max_row", "max_column", "cells",
    )

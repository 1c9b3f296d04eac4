"""Locating datasets inside free-form sheets.

A dataset starts at the cell holding its start text and, optionally, ends at
the row of the cell holding its end text. Each field is a column at a fixed
offset from the start anchor. The anchor search joins the cells to the
(fixed-size) anchor texts, with the texts also pushed into the Parquet scan as
an ``IN`` filter, so only matching cells leave the scan. Extraction is an
equi-join on (upload, sheet, column) with the row interval as a residual
condition. A task holds the fields of its own sheet columns and
passes their cells through, so neither side is sorted or kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import bounded_rows, tasks_for, written

CONFIG_MAX_ROWS = 100_000

FIELD_CELL_KEY = ("upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row", "row_id")


def anchor_specs(field_specs: DataFrame) -> DataFrame:
    """Distinct anchor definitions; null and empty end texts stay distinct."""
    return field_specs.select("dataset_id", "sheet_name", "start_text", "end_text").distinct()


def _anchor_hits(cells: DataFrame, specs: DataFrame, text_col: str) -> DataFrame:
    """Cells whose sheet and exact text match a spec; one row per distinct cell.

    Shared specs (no ``upload_id``) are configuration: their texts are pushed
    into the scan. Per-upload specs, read from each workbook, grow with the
    uploads: they join on the upload as well.
    """
    per_upload = "upload_id" in specs.columns
    c = cells
    if per_upload:
        s = written(specs).alias("s")
        cond = F.col("c.upload_id") == F.col("s.upload_id")
    else:
        rows = bounded_rows(specs, CONFIG_MAX_ROWS, "anchor specification")
        texts = sorted({r[text_col] for r in rows})
        sheets = sorted({r["sheet_name"] for r in rows})
        c = c.where(F.col("value").isin(texts) & F.col("sheet_name").isin(sheets))
        s = specs.alias("s")
        cond = F.lit(True)
    c = c.alias("c")
    hits = c.join(
        s,
        cond & (F.col("c.sheet_name") == F.col("s.sheet_name")) & (F.col("c.value") == F.col(f"s.{text_col}")),
    )
    kind = [F.col("s.kind").alias("kind")] if "kind" in specs.columns else []
    return hits.select(
        F.col("c.upload_id").alias("upload_id"),
        F.col("s.dataset_id").alias("dataset_id"),
        F.col("c.sheet_name").alias("sheet_name"),
        F.col("c.row_id").alias("row"),
        F.col("c.column_id").alias("column"),
        *kind,
    ).distinct()


def _scope(field_specs: DataFrame) -> list[str]:
    """``upload_id`` when the specs are per upload, else nothing."""
    return ["upload_id"] if "upload_id" in field_specs.columns else []


def find_start_anchors(cells: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Every cell holding a dataset's start text, with the number of matches."""
    specs = (
        field_specs.where(F.col("start_text").isNotNull() & (F.col("start_text") != ""))
        .select(*_scope(field_specs), "dataset_id", "sheet_name", "start_text")
        .distinct()
    )
    hits = _anchor_hits(cells, specs, "start_text")
    per_dataset = Window.partitionBy("upload_id", "dataset_id")
    return hits.select(
        "upload_id",
        "dataset_id",
        "sheet_name",
        F.col("row").alias("anchor_row"),
        F.col("column").alias("anchor_column"),
        F.count(F.lit(1)).over(per_dataset).alias("match_count"),
    )


def find_end_anchors(cells: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Every cell holding a dataset's end text; blank end texts match nothing."""
    specs = (
        field_specs.where(F.col("end_text").isNotNull() & (F.col("end_text") != ""))
        .select(*_scope(field_specs), "dataset_id", "sheet_name", "end_text")
        .distinct()
    )
    hits = _anchor_hits(cells, specs, "end_text")
    return hits.select(
        "upload_id",
        "dataset_id",
        "sheet_name",
        F.col("row").alias("end_row"),
        F.col("column").alias("end_column"),
    )


def find_anchors(cells: DataFrame, field_specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Start and end anchors from one pass over the cells.

    Start and end texts are matched in the same scan and join; the matches
    are de-duplicated once, kept, and split by kind.
    """
    scope = _scope(field_specs)
    start = field_specs.where(F.col("start_text").isNotNull() & (F.col("start_text") != "")).select(
        *scope, "dataset_id", "sheet_name", F.col("start_text").alias("text"), F.lit("start").alias("kind")
    )
    end = field_specs.where(F.col("end_text").isNotNull() & (F.col("end_text") != "")).select(
        *scope, "dataset_id", "sheet_name", F.col("end_text").alias("text"), F.lit("end").alias("kind")
    )
    # The matches are few; keeping them once stops the kind filter from being
    # pushed below the de-duplication into two separate scans.
    hits = written(_anchor_hits(cells, start.unionByName(end).distinct(), "text"))
    per_dataset = Window.partitionBy("upload_id", "dataset_id")
    starts = hits.where(F.col("kind") == "start").select(
        "upload_id", "dataset_id", "sheet_name",
        F.col("row").alias("anchor_row"), F.col("column").alias("anchor_column"),
        F.count(F.lit(1)).over(per_dataset).alias("match_count"),
    )
    ends = hits.where(F.col("kind") == "end").select(
        "upload_id", "dataset_id", "sheet_name", F.col("row").alias("end_row"), F.col("column").alias("end_column")
    )
    return starts, ends


def pair_anchors(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Each start anchor with every end anchor of its upload and dataset.

    A start without an end keeps one row with a null end row (open-ended).
    """
    e = ends.select("upload_id", "dataset_id", "end_row")
    return starts.join(e, ["upload_id", "dataset_id"], "left").select(
        "upload_id", "dataset_id", "sheet_name", "anchor_row", "anchor_column", "end_row"
    )


def landed_uploads(cells: DataFrame) -> DataFrame:
    """Uploads that have at least one landed cell."""
    return cells.select("upload_id").distinct()


def per_upload(uploads: DataFrame, values: list[str], name: str) -> DataFrame:
    """Each upload with each value of a fixed, configuration-sized list."""
    arr = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return uploads.select("upload_id", F.explode(arr).alias(name))


def _place(uploads: DataFrame, fields: DataFrame, pairs: DataFrame, carry: list[str]) -> DataFrame:
    rows = bounded_rows(fields, CONFIG_MAX_ROWS, "field configuration")
    datasets = sorted({r["dataset_id"] for r in rows})
    grid = per_upload(uploads, datasets, "dataset_id")
    p = pairs.select("upload_id", "dataset_id", "anchor_row", "anchor_column", "end_row")
    placed = grid.join(p, ["upload_id", "dataset_id"], "left")
    joined = placed.join(fields, "dataset_id")
    return joined.select(
        "upload_id",
        "dataset_id",
        "sheet_name",
        "field_id",
        *carry,
        "anchor_row",
        "anchor_column",
        (F.col("anchor_row") + F.col("row_offset")).alias("start_row"),
        (F.col("anchor_column") + F.col("column_offset")).alias("field_column"),
        "end_row",
    )


def build_field_map(uploads: DataFrame, field_specs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every declared field of every upload, placed by each of its anchor pairings.

    A field whose dataset has no anchor in an upload keeps one row of nulls.
    """
    fields = field_specs.select(
        "dataset_id", "sheet_name", "field_id", "field_position", "row_offset", "column_offset"
    ).distinct()
    return _place(uploads, fields, pairs, ["field_position"])


def build_publish_map(uploads: DataFrame, data_map: DataFrame, pairs: DataFrame) -> DataFrame:
    """Like build_field_map, driven by the data map's offsets and column names."""
    fields = data_map.select(
        "dataset_id", "sheet_name", "field_id", "column_name", "column_type", "row_offset", "column_offset"
    )
    return _place(uploads, fields, pairs, ["column_name", "column_type"])


def extract_field_cells(
    cells: DataFrame,
    field_map: DataFrame,
    open_ended: bool = True,
    deduplicate: bool = True,
    extra: tuple[str, ...] = ("native_type",),
) -> DataFrame:
    """Cells of each placed field: its column, from start_row up to end_row (exclusive).

    With no end row the range runs to the bottom of the sheet, unless
    ``open_ended`` is false. Blank cells inside the range are kept. Marker rows
    of unreadable sheets never match. With ``deduplicate`` the cells may
    contain repeated loads, whose copies are removed.

    The cells are dealt out by sheet column, once for both steps: a task joins
    its columns with their fields and removes the copies, so the cells are
    neither sorted nor shuffled again, however many fields there are. The
    number of tasks follows the number of cells. Repeated places are removed
    there too: places shrink so much in a shuffle that few tasks would get them all.
    """
    m = field_map.where(F.col("anchor_row").isNotNull())
    if not open_ended:
        m = m.where(F.col("end_row").isNotNull())
    m = m.select(
        "upload_id", "sheet_name", "dataset_id", "field_id",
        "anchor_row", "anchor_column", "end_row", "start_row", "field_column",
    )
    c = cells
    if "error" in c.columns:
        c = c.where(F.col("error").isNull())
    tasks = tasks_for(c)
    c = c.repartition(tasks, "upload_id", "sheet_name", "column_id").alias("c")
    m = m.repartition(tasks, "upload_id", "sheet_name", "field_column").distinct().hint("shuffle_hash").alias("m")
    cond = (
        (F.col("c.upload_id") == F.col("m.upload_id"))
        & (F.col("c.sheet_name") == F.col("m.sheet_name"))
        & (F.col("c.column_id") == F.col("m.field_column"))
        & (F.col("c.row_id") >= F.col("m.start_row"))
        & (F.col("m.end_row").isNull() | (F.col("c.row_id") < F.col("m.end_row")))
    )
    out = c.join(m, cond).select(
        F.col("c.upload_id").alias("upload_id"),
        F.col("c.sheet_name").alias("sheet_name"),
        F.col("m.dataset_id").alias("dataset_id"),
        F.col("m.field_id").alias("field_id"),
        F.col("m.anchor_row").alias("anchor_row"),
        F.col("m.anchor_column").alias("anchor_column"),
        F.col("m.end_row").alias("end_row"),
        F.col("c.row_id").alias("row_id"),
        F.col("c.column_id").alias("column_id"),
        F.col("c.value").alias("value"),
        *[F.col(f"c.{x}").alias(x) for x in extra],
    )
    if deduplicate:
        # Copies are identical rows, so a distinct removes them with a hash
        # aggregate and no sort.
        out = out.distinct()
    return out


def anchor_problems(sheets: DataFrame, field_specs: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Per upload and dataset: missing, repeated or misplaced anchors."""
    ds = field_specs.select("dataset_id", "sheet_name").distinct()
    bounded_rows(ds, CONFIG_MAX_ROWS, "dataset list")
    base = sheets.select("upload_id", "sheet_name").distinct().join(ds, "sheet_name")
    s = starts.groupBy("upload_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("start_matches"), F.min("anchor_row").alias("first_start")
    )
    e = ends.groupBy("upload_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("end_matches"), F.min("end_row").alias("first_end")
    )
    j = base.join(s, ["upload_id", "dataset_id"], "left").join(e, ["upload_id", "dataset_id"], "left")
    sm = F.coalesce(F.col("start_matches"), F.lit(0))
    em = F.coalesce(F.col("end_matches"), F.lit(0))
    problem = (
        F.when(sm == 0, "missing_start")
        .when(sm > 1, "repeated_start")
        .when(em > 1, "repeated_end")
        .when((em == 1) & (F.col("first_end") <= F.col("first_start")), "end_not_below_start")
        .otherwise("ok")
    )
    return j.select(
        "upload_id",
        "dataset_id",
        sm.cast("bigint").alias("start_matches"),
        em.cast("bigint").alias("end_matches"),
        problem.alias("problem"),
    )


def squash(c):
    """Lower-case text with all white space removed."""
    return F.lower(F.regexp_replace(c, r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+", ""))


def header_conformance(cells: DataFrame, field_map: DataFrame, starts: DataFrame) -> DataFrame:
    """The header cell above each field's first data row against the field name."""
    single = starts.where(F.col("match_count") == 1).select("upload_id", "dataset_id").distinct()
    fm = field_map.where(F.col("anchor_row").isNotNull()).join(single, ["upload_id", "dataset_id"], "left_semi")
    want = fm.select(
        "upload_id", "sheet_name", (F.col("start_row") - 1).alias("row_id"), F.col("field_column").alias("column_id")
    ).distinct()
    want = written(want)
    # The bounds reach the scan. They leave out little where some sheet has a header far down.
    first, last = want.agg(F.min("row_id"), F.max("row_id")).first()
    headers = cells.where(F.col("row_id").between(first, last)).join(want.hint("shuffle_hash"), ["upload_id", "sheet_name", "row_id", "column_id"]).select(
        "upload_id", "sheet_name", "row_id", "column_id", F.col("value").alias("header")
    ).dropDuplicates(["upload_id", "sheet_name", "row_id", "column_id"])
    j = fm.join(
        headers,
        (fm.upload_id == headers.upload_id)
        & (fm.sheet_name == headers.sheet_name)
        & (fm.start_row - 1 == headers.row_id)
        & (fm.field_column == headers.column_id),
        "left",
    )
    status = (
        F.when(F.col("header").isNull(), "missing")
        .when(F.col("header") == F.col("field_id"), "exact")
        .when(squash(F.col("header")) == squash(F.col("field_id")), "loose")
        .otherwise("mismatch")
    )
    return j.select(fm.upload_id, fm.dataset_id, fm.field_id, F.col("header"), status.alias("status"))


def undeclared_columns(cells: DataFrame, field_map: DataFrame) -> DataFrame:
    """Columns that are filled in beside a dataset's fields: ``(dataset_id, header, uploads, cells)``.

    ``field_map`` places the fields of datasets with a single start anchor. A column's header is the cell above the dataset's first row.
    """
    areas = written(
        field_map.groupBy("upload_id", "dataset_id", "sheet_name")
        .agg(F.min("start_row").alias("first_row"), F.max("end_row").alias("end_row"), F.collect_set("field_column").alias("declared"))
    )
    inside = (F.col("row_id") >= F.col("first_row") - 1) & (F.col("end_row").isNull() | (F.col("row_id") < F.col("end_row")))
    beside = (
        cells.where(F.col("value").isNotNull()).join(areas, ["upload_id", "sheet_name"])
        .where(inside & ~F.array_contains("declared", F.col("column_id")))
        .select("upload_id", "dataset_id", "column_id", "row_id", "value", (F.col("row_id") < F.col("first_row")).alias("is_header")).distinct()
    )
    header = F.max(F.when(F.col("is_header"), F.col("value"))).alias("header")
    columns = beside.groupBy("upload_id", "dataset_id", "column_id").agg(header, F.count_if(~F.col("is_header")).alias("cells"))
    return columns.where("cells > 0").groupBy("dataset_id", "header").agg(F.count_distinct("upload_id").alias("uploads"), F.sum("cells").alias("cells"))

"""Publishing extracted datasets as wide tables.

Datasets are located with the anchors of the field specs and the offsets of
the data map, extracted once for all targets, pivoted per target and
written through a sink. Invalid values are published too, unless the
validated path is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import datasets, regions
from cellwise.operators.sizing import bounded_rows, written
from cellwise.plans.validate import CELL_COLUMNS, validate_workbooks
from cellwise.session import job_folder
from cellwise.sources.sinks import ParquetSink, VersionedTables
from cellwise.sources.tables import raw_cells, read_table

CONFIG_MAX_ROWS = 100_000


@dataclass
class Target:
    dataset_id: str
    schema_name: str
    table_name: str
    fields: list[str]
    columns: list[str]
    types: list[str]


def targets_of(publish_targets: DataFrame, data_map: DataFrame) -> list[Target]:
    """Publish targets with their fields in column-offset order (configuration)."""
    maps = bounded_rows(data_map, CONFIG_MAX_ROWS, "data map")
    out = []
    for t in sorted(bounded_rows(publish_targets, CONFIG_MAX_ROWS, "publish targets"), key=lambda r: r["dataset_id"]):
        rows = sorted((m for m in maps if m["dataset_id"] == t["dataset_id"]), key=lambda m: (m["column_offset"], m["field_id"]))
        out.append(
            Target(
                t["dataset_id"], t["schema_name"], t["table_name"],
                [m["field_id"] for m in rows], [m["column_name"] for m in rows], [m["column_type"] for m in rows],
            )
        )
    return out


def publish_field_cells(cells: DataFrame, field_specs: DataFrame, data_map: DataFrame, open_ended: bool = True) -> DataFrame:
    """Extracted cells of every data map field, located by the field specs' anchors.

    Copies from repeated loads stay: the tables made from them take one value per row and column.
    """
    starts, ends = regions.find_anchors(cells, field_specs)
    pairs = regions.pair_anchors(starts, ends)
    fields = data_map.select("dataset_id", "sheet_name", "field_id", "row_offset", "column_offset")
    bounded_rows(fields, CONFIG_MAX_ROWS, "data map")
    fmap = pairs.select("upload_id", "dataset_id", "anchor_row", "anchor_column", "end_row").join(
        fields, "dataset_id"
    ).select(
        "upload_id", "dataset_id", "sheet_name", "field_id", "anchor_row", "anchor_column",
        (F.col("anchor_row") + F.col("row_offset")).alias("start_row"),
        (F.col("anchor_column") + F.col("column_offset")).alias("field_column"),
        "end_row",
    )
    from cellwise.plans.validate import declared_sheets

    return regions.extract_field_cells(declared_sheets(cells, data_map), fmap, open_ended=open_ended, deduplicate=False)


def wide_tables(field_cells: DataFrame, targets: list[Target]) -> dict[str, DataFrame]:
    return {
        t.dataset_id: datasets.pivot_dataset(field_cells, t.dataset_id, t.fields, t.columns)
        for t in targets
    }


def default_sink(spark: SparkSession, base: str) -> ParquetSink:
    return ParquetSink(f"{job_folder(spark, base)}/tables/published")


def _load(spark: SparkSession, base: str):
    cells = raw_cells(spark, base, CELL_COLUMNS)
    field_specs = read_table(spark, base, "field_specs")
    data_map = read_table(spark, base, "data_map")
    targets = targets_of(read_table(spark, base, "publish_targets"), data_map)
    return cells, field_specs, data_map, targets


def published_tables(
    spark: SparkSession, base: str, typed: bool = False, cells: DataFrame | None = None, dataset_id: str | None = None
) -> tuple[list[Target], dict[str, DataFrame]]:
    """Every target's wide table, from the landed cells or from ``cells``; only one dataset's if ``dataset_id`` is given."""
    landed, field_specs, data_map, targets = _load(spark, base)
    cells = landed if cells is None else cells
    if dataset_id:
        wanted = F.col("dataset_id") == dataset_id
        field_specs, data_map = field_specs.where(wanted), data_map.where(wanted)
        targets = [t for t in targets if t.dataset_id == dataset_id]
    fc = written(publish_field_cells(cells, field_specs, data_map))
    tables = wide_tables(fc, targets)
    if typed:
        tables = {t.dataset_id: datasets.type_columns(tables[t.dataset_id], dict(zip(t.columns, t.types))) for t in targets}
    return targets, tables


def publish_datasets(spark: SparkSession, base: str, sink=None, typed: bool = False) -> DataFrame:
    """Write every target table, replacing its previous content; return a manifest."""
    sink = sink or default_sink(spark, base)
    targets, tables = published_tables(spark, base, typed)
    manifest = []
    for t in targets:
        sink.write(tables[t.dataset_id], t.schema_name, t.table_name)
        published = sink.read(spark, t.schema_name, t.table_name)
        manifest.append((t.dataset_id, t.schema_name, t.table_name, published.count(), published.columns))
    return spark.createDataFrame(
        manifest,
        "dataset_id string, schema_name string, table_name string, row_count bigint, column_names array<string>",
    )


def publish_typed(spark: SparkSession, base: str, sink=None, dataset_id: str = "Staff") -> DataFrame:
    """Publish every target with declared names and types; return the typed table of ``dataset_id``."""
    sink = sink or default_sink(spark, base)
    targets, tables = published_tables(spark, base, typed=True)
    for t in targets:
        sink.write(tables[t.dataset_id], t.schema_name, t.table_name)
    t = next(t for t in targets if t.dataset_id == dataset_id)
    return sink.read(spark, t.schema_name, t.table_name)


def pivot_dataset(spark: SparkSession, base: str, dataset_id: str = "Staff") -> DataFrame:
    """The dataset as a wide table, one column per declared field in field order."""
    from cellwise.plans.validate import field_cells

    specs = read_table(spark, base, "field_specs").where(F.col("dataset_id") == dataset_id)
    rows = bounded_rows(specs, CONFIG_MAX_ROWS, "field specs")
    fields = [r["field_id"] for r in sorted(rows, key=lambda r: (r["field_position"], r["field_id"]))]
    fc = field_cells(raw_cells(spark, base, CELL_COLUMNS), specs, deduplicate=False)
    return datasets.pivot_dataset(fc, dataset_id, list(dict.fromkeys(fields)))


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    return datasets.duplicate_records(pivot_dataset(spark, base, "Staff"))


STAFF_COMPARED = ("Name", "Age", "Role", "StartDate", "WeeklyHours")


def resubmission_diff(spark: SparkSession, base: str) -> DataFrame:
    """Staff records added, removed or changed against the previous landed upload."""
    from cellwise.operators.register import previous_landed

    staff = pivot_dataset(spark, base, "Staff")
    landed = raw_cells(spark, base, ["upload_id"]).distinct()
    pairs = previous_landed(read_table(spark, base, "uploads"), landed)
    records = datasets.first_record_per_key(staff, "StaffRef")
    return datasets.record_changes(records, pairs, "StaffRef", STAFF_COMPARED)


def infer_column_types(spark: SparkSession, base: str) -> DataFrame:
    """The column type each data map field should get, from the native types of its cells."""
    cells, field_specs, data_map, _ = _load(spark, base)
    fc = publish_field_cells(cells, field_specs, data_map).where(F.col("value").isNotNull())
    found = fc.groupBy("dataset_id", "field_id").agg(F.array_sort(F.collect_set("native_type")).alias("native_types"))
    m = data_map.select("dataset_id", "field_id").distinct().join(found, ["dataset_id", "field_id"], "left")
    nts = F.coalesce(F.col("native_types"), F.array().cast("array<string>"))

    def only(*ts):
        return (F.size(nts) > 0) & (F.size(F.array_except(nts, F.array(*[F.lit(t) for t in ts]))) == 0)

    inferred = (
        F.when(only("int"), "bigint")
        .when(only("int", "float"), "double")
        .when(only("datetime"), "timestamp")
        .when(only("bool"), "boolean")
        .otherwise("string")
    )
    return m.select("dataset_id", "field_id", nts.alias("native_types"), inferred.alias("inferred_type"))


def _staff_target(targets: list[Target]) -> Target:
    return next(t for t in targets if t.dataset_id == "Staff")


def validated_publish(spark: SparkSession, base: str, sink=None) -> DataFrame:
    """Publish Staff rows whose every check passed; quarantine the others with their failed checks."""
    sink = sink or default_sink(spark, base)
    targets, tables = published_tables(spark, base, dataset_id="Staff")
    t = _staff_target(targets)
    staff = tables["Staff"]
    failed = (
        validate_workbooks(spark, base)
        .where((F.col("dataset_id") == "Staff") & (F.col("result") == 0))
        .groupBy("upload_id", "row_id")
        .agg(F.array_sort(F.collect_set("check_performed")).alias("failed_checks"))
    )
    clean = staff.join(failed, ["upload_id", "row_id"], "left_anti")
    quarantined = staff.join(failed, ["upload_id", "row_id"])
    sink.write(clean, t.schema_name, t.table_name)
    sink.write(quarantined, t.schema_name, f"{t.table_name}_quarantine")
    return sink.read(spark, t.schema_name, t.table_name).select("upload_id", "row_id", *t.columns)


def upsert_published_returns(spark: SparkSession, base: str, store: VersionedTables | None = None) -> DataFrame:
    """Merge landed returns so each submitter and period keeps only its latest upload's rows.

    The merged table is versioned: the new version holds the landed rows of
    current uploads and keeps existing rows of current uploads whose cells are
    no longer landed here. An upload that is landed is replaced as a whole, so
    cells that arrive later, or rows that vanish, are never mixed with what an
    earlier merge saw. Rows of an upload depend only on that upload, so merging
    again, or in another order, gives the same table.
    """
    from cellwise.operators.register import current_landed_uploads

    store = store or VersionedTables(spark, f"{job_folder(spark, base)}/tables/merged")
    targets, tables = published_tables(spark, base, dataset_id="Staff")
    t = _staff_target(targets)
    landed = raw_cells(spark, base, ["upload_id"]).distinct()
    current = current_landed_uploads(read_table(spark, base, "uploads"), landed)
    incoming = tables["Staff"].join(current, "upload_id").select(
        "submitter_id", "period", "upload_id", "row_id", *t.columns
    )
    name = f"{t.schema_name}.{t.table_name}"
    existing = store.current(name)
    if existing is None:
        merged = incoming
    else:
        known = read_table(spark, base, "uploads")
        archived = existing.join(landed, "upload_id", "left_anti").select("upload_id").distinct()
        still_current = current_landed_uploads(known, landed.unionByName(archived)).select("upload_id")
        merged = incoming.unionByName(existing.join(archived, "upload_id", "left_semi")).join(
            still_current, "upload_id", "left_semi"
        )
    return store.commit(name, merged.select(*incoming.columns))


def staff_hours_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Staff count and contracted weekly hours per period and listed role, current returns only."""
    data_map = read_table(spark, base, "data_map")
    types = {r["column_name"]: r["column_type"] for r in bounded_rows(
        data_map.where(F.col("dataset_id") == "Staff"), CONFIG_MAX_ROWS, "data map")}
    merged = datasets.type_columns(upsert_published_returns(spark, base), types)
    roles = read_table(spark, base, "picklist_values").where(
        (F.col("list_name") == "Roles") & F.col("value").isNotNull()
    ).select(F.col("value").alias("role")).distinct()
    bounded_rows(roles, CONFIG_MAX_ROWS, "roles list")
    counted = merged.join(roles, "role", "left_semi").where(F.col("weekly_hours").isNotNull())
    return counted.groupBy("period", "role").agg(
        F.count(F.lit(1)).alias("staff"), F.sum("weekly_hours").alias("total_hours")
    )


def publish_to_database(spark: SparkSession, base: str, url: str, properties: dict | None = None) -> DataFrame:
    """Write every target into a relational database through JDBC, replacing each table.

    Tables are recreated with the data map's declared column types, and rows
    are written typed. ``properties`` carries the driver class, user and
    password. Returns the manifest of ``publish_datasets``.
    """
    from cellwise.sources.sinks import JdbcSink

    _, _, data_map, targets = _load(spark, base)
    column_types = {
        t.table_name: ", ".join(f"{c} {ty}" for c, ty in zip(t.columns, t.types)) for t in targets
    }
    sink = JdbcSink(url, dict(properties or {}), column_types=column_types)
    return publish_datasets(spark, base, sink, typed=True)

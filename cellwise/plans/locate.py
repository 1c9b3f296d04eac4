"""Jobs that locate datasets in every landed workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.operators import headers, regions
from cellwise.sources.tables import CELL_KEY, raw_cells, read_table

ANCHOR_COLUMNS = (*CELL_KEY, "value")


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return raw_cells(spark, base, ANCHOR_COLUMNS)


def find_start_anchors(spark: SparkSession, base: str) -> DataFrame:
    return regions.find_start_anchors(_cells(spark, base), read_table(spark, base, "field_specs"))


def find_end_anchors(spark: SparkSession, base: str) -> DataFrame:
    return regions.find_end_anchors(_cells(spark, base), read_table(spark, base, "field_specs"))


def pair_anchors(spark: SparkSession, base: str) -> DataFrame:
    return regions.pair_anchors(*_anchors(spark, base))


def _anchors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Start and end anchors from one scan of the cells."""
    return regions.find_anchors(_cells(spark, base), read_table(spark, base, "field_specs"))


def build_field_map(spark: SparkSession, base: str) -> DataFrame:
    uploads = regions.landed_uploads(raw_cells(spark, base, ["upload_id"]))
    return regions.build_field_map(uploads, read_table(spark, base, "field_specs"), pair_anchors(spark, base))


def build_publish_map(spark: SparkSession, base: str) -> DataFrame:
    uploads = regions.landed_uploads(raw_cells(spark, base, ["upload_id"]))
    return regions.build_publish_map(uploads, read_table(spark, base, "data_map"), pair_anchors(spark, base))


def extract_field_cells(spark: SparkSession, base: str) -> DataFrame:
    from cellwise.plans.validate import CELL_COLUMNS, field_cells

    cells = raw_cells(spark, base, CELL_COLUMNS)
    return field_cells(cells, read_table(spark, base, "field_specs"))


def anchor_problems(spark: SparkSession, base: str) -> DataFrame:
    specs = read_table(spark, base, "field_specs")
    sheets = raw_cells(spark, base, ["upload_id", "sheet_name"]).distinct()
    return regions.anchor_problems(sheets, specs, *_anchors(spark, base))


def header_conformance(spark: SparkSession, base: str) -> DataFrame:
    from cellwise.plans.validate import anchored_field_map

    starts, ends = _anchors(spark, base)
    fmap = anchored_field_map(read_table(spark, base, "field_specs"), regions.pair_anchors(starts, ends))
    return regions.header_conformance(_cells(spark, base), fmap, starts)


def match_shifted_fields(spark: SparkSession, base: str) -> DataFrame:
    """The header cell that most likely belongs to each declared field, also in templates with moved or renamed columns."""
    return headers.match_fields(_cells(spark, base), read_table(spark, base, "field_specs"))


def recover_lost_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Records of datasets whose start text is missing, found by their column headers."""
    specs = read_table(spark, base, "field_specs")
    lost = anchor_problems(spark, base).where("problem = 'missing_start'").select("upload_id", "dataset_id")
    matched = match_shifted_fields(spark, base).join(lost, ["upload_id", "dataset_id"], "left_semi")
    return headers.cells_below_headers(_cells(spark, base), matched, find_end_anchors(spark, base), specs)


def undeclared_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns that submitters fill in beside a dataset's fields but that no field declares."""
    from cellwise.plans.validate import anchored_field_map

    specs = read_table(spark, base, "field_specs")
    starts, ends = _anchors(spark, base)
    placed = anchored_field_map(specs, regions.pair_anchors(starts.where("match_count = 1"), ends))
    return regions.undeclared_columns(_cells(spark, base), placed)

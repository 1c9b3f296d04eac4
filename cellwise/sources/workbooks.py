"""Raw workbook files as DataFrames: decoding, listing and probing on executors.

Files arrive as rows shaped like Spark's ``binaryFile`` source (path,
modification_time, length, content), so a landing folder can be read with
``spark.read.format("binaryFile")`` or from a table of stored files. Each
file is decoded on its own, by the task that reads it, so no file's bytes are shuffled.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.cells import cell_type
from cellwise.sources import xlsx

# The decoder is shipped with each task by value, so executors need only
# Spark's own Python environment, not this package.
cloudpickle.register_pickle_by_value(xlsx)

_SCHEMAS = {
    "dense": "path string, sheet_name string, row_id bigint, column_id int, value string, native_type string, error string",
    "typed": "path string, sheet_name string, row_id bigint, column_id int, value string, native_type string",
    "sheets": "path string, sheet_index int, sheet_name string",
    "probe": "path string, readable boolean, reason string",
}


def read_landing_folder(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder tree, as the binaryFile source lists them."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def workbook_files(files: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    return files.where(F.col("path").endswith(suffix))


def decode(files: DataFrame, mode: str) -> DataFrame:
    """Decode every file on its own; see ``cellwise.sources.xlsx`` for the modes."""

    def run(batches):
        return xlsx.decode_batches(batches, mode)

    return files.select("path", "content").mapInArrow(run, _SCHEMAS[mode])


def dense_cells(files: DataFrame) -> DataFrame:
    """Dense landed cells of every workbook, with ``cell_type``; marker rows for bad files."""
    d = decode(files, "dense")
    return d.select(
        "path", "sheet_name", "row_id", "column_id", "value", "native_type",
        cell_type(F.col("value"), F.col("error")).alias("cell_type"), "error",
    )


def typed_cells(files: DataFrame) -> DataFrame:
    return decode(files, "typed")


def sheet_list(files: DataFrame) -> DataFrame:
    return decode(files, "sheets")


def readability(files: DataFrame) -> DataFrame:
    return decode(files, "probe")


def read_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Dense cells of every workbook under ``path``; unreadable files give one marker row."""
    return dense_cells(read_landing_folder(spark, path, glob))


def read_typed_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Typed non-blank cells of every readable workbook under ``path``."""
    return typed_cells(read_landing_folder(spark, path, glob))


def list_sheets(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sheets of every readable workbook under ``path``, in workbook order."""
    return sheet_list(read_landing_folder(spark, path, glob))

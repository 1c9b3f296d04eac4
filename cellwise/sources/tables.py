"""Reading the landed tables.

Tables are Parquet, one per name, under a folder given by the caller. Reads
select only the columns a job needs so that Parquet column pruning applies,
and filters on them are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwise.operators.sizing import tasks_for

# A landed cell is identified by its upload, sheet and position. Rows that
# agree on these columns are copies from a repeated load.
CELL_KEY = ("upload_id", "sheet_name", "row_id", "column_id")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_cells(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The landed cells as stored, repeats included, narrowed to ``columns``."""
    df = read_table(spark, base, "sheet_cells")
    if columns:
        df = df.select(*columns)
    return df


def dedupe_cells(cells: DataFrame, *by: str) -> DataFrame:
    """One row per cell position: repeated loads landed identical rows.

    Copies agree on every column, so a distinct over the selected columns
    removes them with a hash aggregate. The cells are dealt out first, by
    sheet column unless ``by`` names other columns: no task gathers what it reads in memory only
    to pass it on, and like values that stay together take less room. The
    number of tasks follows the number of cells.
    """
    return cells.repartition(tasks_for(cells), *(by or ("upload_id", "sheet_name", "column_id"))).distinct()


def landed_cells(
    spark: SparkSession, base: str, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Landed cells, each position once, with only the requested columns; dealt out by sheet column or by ``by``."""
    cols = list(columns) if columns else None
    if cols:
        cols = list(dict.fromkeys(list(CELL_KEY) + cols))
    return dedupe_cells(raw_cells(spark, base, cols), *by)


def files_fingerprint(spark: SparkSession, base: str, names: Sequence[str], salt: str = "") -> str:
    """A short digest of the sizes and modification times of the named tables' files."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [salt]
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        fs = p.getFileSystem(conf)
        files = fs.listFiles(p, True)  # partition folders included
        found = []
        while files.hasNext():
            e = files.next()
            found.append(f"{e.getPath().toString()}|{e.getLen()}|{e.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]

"""Where published tables go: Parquet folders, catalog tables or a JDBC database.

Every sink replaces a table as a whole. On plain storage a replacement is a
new version folder (``VersionedTables``) that becomes visible only once
Spark's write has committed, so a stopped write leaves the previous version
in force and no earlier files are ever deleted. Catalog and JDBC tables are
replaced by their own overwrite.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class ParquetSink:
    """Tables as versioned Parquet folders ``<root>/<schema>/<table>/version=<n>``.

    Writing a table adds a new version; readers see the newest committed one.
    Replacing a table therefore never deletes the files of earlier runs.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _store(self, spark: SparkSession) -> "VersionedTables":
        return VersionedTables(spark, self.root)

    def write(self, df: DataFrame, schema: str, table: str) -> None:
        self._store(df.sparkSession).commit(f"{schema}/{table}", df)

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        current = self._store(spark).current(f"{schema}/{table}")
        if current is None:
            raise LookupError(f"{schema}.{table} has not been published")
        return current


class CatalogSink:
    """Tables of the session catalog, ``schema.table``."""

    def write(self, df: DataFrame, schema: str, table: str) -> None:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        df.write.mode("overwrite").saveAsTable(f"`{schema}`.`{table}`")

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return spark.table(f"`{schema}`.`{table}`")


@dataclass
class JdbcSink:
    """Tables of a relational database reached through a JDBC URL.

    ``column_types`` maps a table name to a ``createTableColumnTypes`` string
    so that a replaced table is recreated with declared column types.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    partitions: int = 8
    column_types: dict = field(default_factory=dict)

    def write(self, df: DataFrame, schema: str, table: str) -> None:
        w = (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("url", self.url)
            .option("dbtable", f"{schema}.{table}")
            .option("batchsize", self.batch_size)
            .option("numPartitions", self.partitions)
        )
        if table in self.column_types:
            w = w.option("createTableColumnTypes", self.column_types[table])
        for k, v in self.properties.items():
            w = w.option(k, v)
        w.save()

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        r = spark.read.format("jdbc").option("url", self.url).option("dbtable", f"{schema}.{table}")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r.load()


class VersionedTables:
    """Tables under ``<root>/<name>/version=<n>``; the highest committed version is current.

    A version is committed when Spark's write has finished (its ``_SUCCESS``
    marker exists). A new version always gets a number above every existing
    folder, committed or not, so no write ever replaces or deletes files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _listed(self, name: str) -> list[tuple[int, bool]]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("version="):
                out.append((int(n.split("=", 1)[1]), fs.exists(st.getPath().suffix("/_SUCCESS"))))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, ascending."""
        return [v for v, done in self._listed(name) if done]

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def current(self, name: str) -> DataFrame | None:
        v = self.versions(name)
        if not v:
            return None
        return self.spark.read.parquet(self.path(name, v[-1]))

    def commit_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the first version unless one is committed; return the current version.

        When two jobs race, the one whose write fails reads the other's.
        """
        try:
            return self.commit(name, df)
        except Exception:
            current = self.current(name)
            if current is None:
                raise
            return current

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return it as read back."""
        listed = self._listed(name)
        nxt = (listed[-1][0] + 1) if listed else 0
        path = self.path(name, nxt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def new_attempt() -> str:
    """A fresh folder name for one attempt at writing a result."""
    import uuid

    return f"attempt={uuid.uuid4().hex}"


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """For each ``<key>=<v>`` sub-folder of ``folder``, one committed attempt folder.

    Attempts of the same key hold the same rows (a redone write), so any
    committed one serves; the first by name is taken.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for part in fs.listStatus(root):
        if not part.isDirectory() or "=" not in part.getPath().getName():
            continue
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(part.getPath())
            if a.getPath().getName().startswith("attempt=") and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if done:
            out.append(done[0])
    return sorted(out)

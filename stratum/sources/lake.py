"""The layered lake: one catalog database per layer, tables as snapshots.

A ``Lake`` names tables ``<layer>_<namespace>.<table>`` and keeps each layer's
files under ``<root>/<namespace>/<layer>``.  Tables are written as replaced
snapshots, so a rerun never accumulates rows.

Each snapshot is a new version in a folder of its own.  Spark marks a folder as
complete when all files of the write are in place, and readers take the newest
complete version.  So a write that is broken off at any point leaves the
old table whole, and a reading that has begun keeps its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from stratum.session import work_root

RAW, CLEAN, GOLD = "raw", "clean", "gold"

_VERSION = "version-"


@dataclass(frozen=True)
class Lake:
    """Where and how the pipeline stores its layers."""

    root: str
    namespace: str = "literacy"
    fmt: str = "parquet"

    @classmethod
    def from_session(cls, spark: SparkSession, namespace: str = "literacy",
                     fmt: str = "parquet") -> "Lake":
        """A lake below the session's shared work folder."""
        return cls(root=f"{work_root(spark)}/lake", namespace=namespace, fmt=fmt)

    @classmethod
    def for_run(cls, spark: SparkSession, prefix: str = "literacy") -> "Lake":
        """A lake with a namespace of its own, isolated from other runs."""
        return cls.from_session(spark, namespace=f"{prefix}_{uuid.uuid4().hex[:10]}")

    def database(self, layer: str) -> str:
        return f"{layer}_{self.namespace}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def location(self, layer: str, name: str | None = None) -> str:
        base = f"{self.root}/{self.namespace}/{layer}"
        return f"{base}/{name}" if name else base

    def ensure_layer(self, spark: SparkSession, layer: str) -> str:
        """Create the layer's database if it is missing; return its name."""
        db = self.database(layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location(layer)}'")
        return db

    def attach(self, spark: SparkSession, layer: str, name: str) -> None:
        """Register a table that an earlier process stored, if the catalog lacks it.

        A session's catalog may forget its tables when the process ends; the
        files stay, so the table is declared again over its location.
        """
        full = self.table_name(layer, name)
        if spark.catalog.tableExists(full):
            return
        try:
            schema = spark.read.format(self.fmt).load(self.location(layer, name)).schema
        except AnalysisException:  # nothing stored yet
            return
        if not schema.fields:
            return
        self.ensure_layer(spark, layer)
        spark.catalog.createTable(full, path=self.location(layer, name), source=self.fmt)
        if self._is_partitioned(spark, full):
            spark.sql(f"MSCK REPAIR TABLE {full}")

    @staticmethod
    def _is_partitioned(spark: SparkSession, table: str) -> bool:
        return any(c.isPartition for c in spark.catalog.listColumns(table))

    def _all_versions(self, spark: SparkSession, layer: str, name: str) -> dict[int, bool]:
        """The number of every version, broken-off ones included, and whether it is complete."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.location(layer, name))
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return {}
        found = [entry.getPath() for entry in files.listStatus(folder)
                 if entry.getPath().getName().startswith(_VERSION)]
        done = [files.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) for path in found]
        return {int(path.getName()[len(_VERSION):]): ok for path, ok in zip(found, done)}

    def versions(self, spark: SparkSession, layer: str, name: str) -> list[int]:
        """The complete versions of a table, oldest first."""
        return sorted(n for n, done in self._all_versions(spark, layer, name).items() if done)

    def version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.location(layer, name)}/{_VERSION}{version:08d}"

    def write_snapshot(self, df: DataFrame, layer: str, name: str,
                       partition_by: list[str] | None = None) -> str:
        """Replace table ``name`` of ``layer`` with ``df``; return its full name.

        Earlier versions stay readable (``read(..., version=n)``) until the
        storage's own expiry rule removes them.  A table has one writer at a
        time: of two that start from the same version, one fails.
        """
        spark = df.sparkSession
        self.ensure_layer(spark, layer)
        path = self.version_path(
            layer, name, max(self._all_versions(spark, layer, name), default=0) + 1)
        df.write.format(self.fmt).mode("error").partitionBy(*partition_by or []).save(path)
        full = self.table_name(layer, name)
        self._show(spark, full, path)
        return full

    def _show(self, spark: SparkSession, full: str, path: str) -> None:
        """Let SQL find a version under the table's name."""
        if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
            spark.sql(f"DROP TABLE {full}")  # external: its files stay
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM {self.fmt}.`{path}`")

    def read(self, spark: SparkSession, layer: str, name: str,
             version: int | None = None) -> DataFrame:
        """Scan a table of the lake, by default its newest version."""
        if version is None:
            version = max(self.versions(spark, layer, name), default=None)
        if version is not None:
            return spark.read.format(self.fmt).load(self.version_path(layer, name, version))
        full = self.table_name(layer, name)  # a table that a stream appends to
        self.attach(spark, layer, name)
        spark.catalog.refreshTable(full)
        return spark.table(full)

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        if self.versions(spark, layer, name):
            return True
        self.attach(spark, layer, name)
        return spark.catalog.tableExists(self.table_name(layer, name))

    def row_count(self, spark: SparkSession, layer: str, name: str) -> int | None:
        """Rows in a table, or ``None`` when it does not exist yet."""
        if not self.exists(spark, layer, name):
            return None
        return self.read(spark, layer, name).count()


def stamp_lineage(df: DataFrame, source: str, at=None) -> DataFrame:
    """Add ``_ingested_at`` (one value per write) and ``_source_table``.

    ``at`` fixes the load time (a timestamp literal or Column); by default it
    is the query start time, identical on every row of one write.
    """
    when = F.current_timestamp() if at is None else (
        at if hasattr(at, "alias") else F.lit(at).cast("timestamp"))
    return df.withColumns({"_ingested_at": when, "_source_table": F.lit(source)})

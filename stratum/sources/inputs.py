"""Reading the pipeline's input tables.

Inputs are whole external tables.  They are read with Spark's distributed
readers, never through the driver, so a reader gets column pruning and filter
pushdown for free.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The eight batch sources copied into the raw layer, in load order.
BATCH_SOURCES = (
    "state_indicators", "city_indicators", "national_goals", "state_goals",
    "city_goals", "assessments", "state_directory", "city_directory",
)

# Every raw input: the batch sources plus the landing-folder log.
RAW_INPUTS = (
    "state_directory", "city_directory", "state_indicators", "city_indicators",
    "national_goals", "state_goals", "city_goals", "assessments", "event_files",
)


@dataclass(frozen=True)
class SourceSpec:
    """One external table: where it lives and how to read it."""

    name: str
    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read one whole external table with a distributed reader."""
    return spark.read.format(spec.fmt).options(**spec.options).load(spec.path)


def source_spec(data_dir: str, name: str, fmt: str = "parquet") -> SourceSpec:
    """The spec of input ``name`` stored as ``<data_dir>/<name>.<fmt>``."""
    return SourceSpec(name=name, path=f"{data_dir.rstrip('/')}/{name}.{fmt}", fmt=fmt)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from the folder ``data_dir``."""
    return read_source(spark, source_spec(data_dir, name))


def manifest(data_dir: str, names: tuple[str, ...] = BATCH_SOURCES) -> list[SourceSpec]:
    """Specs for the batch sources found in ``data_dir``."""
    return [source_spec(data_dir, n) for n in names]

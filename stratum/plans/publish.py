"""Publish the clean layer only when it passes its checks.

Each delivery of the batch sources is built into new versions of the clean tables that
no reader sees yet.  A release names one version of every table.  It is itself a
snapshot, so it changes in one step: readers find all tables from one load,
also after a load was broken off, and a reading that has begun can finish.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import literacy as L
from stratum.plans.jobs import quality_report, write_tables
from stratum.sources.lake import Lake

log = logging.getLogger(__name__)

CANDIDATE, CONTROL = "candidate", "control"
RELEASE = "table_name string, load_no int, version int, rows bigint"
LOADS = f"accepted boolean, reason string, {RELEASE}"


def release(spark: SparkSession, lake: Lake) -> DataFrame:
    """What readers find now: each clean table with its load, version and rows."""
    if not lake.versions(spark, CONTROL, "release"):
        return spark.createDataFrame([], RELEASE)
    return lake.read(spark, CONTROL, "release")


def published(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The published clean tables by name, all from one load; empty before the first release."""
    return {r.table_name: lake.read(spark, CANDIDATE, r.table_name, r.version)
            for r in release(spark, lake).collect()}


def load_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every load's verdict, the reason of a refusal, and the table versions it built."""
    try:
        return spark.read.schema(LOADS).json(lake.location(CONTROL, "loads"))
    except AnalysisException:  # no load yet
        return spark.createDataFrame([], LOADS)


def _reasons(spark: SparkSession, lake: Lake, sources: dict[str, DataFrame],
             students: DataFrame) -> list[str]:
    """Why a load must not be published."""
    reasons = [f"{name} is empty" for name, table in sources.items() if table.isEmpty()]
    before = published(spark, lake).get("students")
    if before is not None:
        gone = before.select("yr").distinct().join(students.select("yr").distinct(), "yr", "left_anti")
        reasons += [f"no results of {r.yr}" for r in gone.orderBy("yr").collect()]
    return reasons


def load_and_publish(spark: SparkSession, lake: Lake, sources: dict[str, DataFrame],
                     load_no: int) -> bool:
    """Build the clean tables from ``sources`` and publish them if they pass; return the verdict.

    A load is refused when a source is empty, or when a year of the published students
    has no result any more.  The quality report is stored for every load.  A load that
    was broken off is run again under its number.
    """
    rows = write_tables(spark, lake, CANDIDATE, {
        "states": L.clean_states(sources["state_indicators"], sources["state_directory"]),
        "cities": L.clean_cities(sources["city_indicators"], sources["city_directory"]),
        "goals": L.long_goals(sources["national_goals"], sources["state_goals"], sources["city_goals"]),
        "students": L.clean_students(sources["assessments"]),
    })
    built = [(name, load_no, lake.versions(spark, CANDIDATE, name)[-1], n) for name, n in rows.items()]
    report = quality_report(spark, lake, sources["city_directory"], CANDIDATE)
    lake.write_snapshot(report.withColumn("load_no", F.lit(load_no)), CONTROL, "quality_report")

    reasons = _reasons(spark, lake, sources, lake.read(spark, CANDIDATE, "students"))
    table = spark.createDataFrame(built, RELEASE).coalesce(1)
    if not reasons:
        lake.write_snapshot(table, CONTROL, "release")
    (table.select(F.lit(not reasons).alias("accepted"), F.lit("; ".join(reasons)).alias("reason"), "*")
          .write.mode("append").json(lake.location(CONTROL, "loads")))
    log.info("load %d: %s", load_no, "; ".join(reasons) or "published")
    return not reasons


def return_to(spark: SparkSession, lake: Lake, load_no: int) -> None:
    """Put an earlier accepted load before readers again."""
    earlier = load_log(spark, lake).where((F.col("load_no") == load_no) & F.col("accepted"))
    # A load that was run again has several entries; the last one holds its newest versions.
    tables = earlier.groupBy("table_name", "load_no").agg(
        F.max(F.struct("version", "rows")).alias("last")).select(
        "table_name", "load_no", "last.version", "last.rows")
    if tables.isEmpty():
        raise ValueError(f"load {load_no} was never accepted")
    lake.write_snapshot(tables.coalesce(1), CONTROL, "release")

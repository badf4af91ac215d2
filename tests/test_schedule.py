"""Snapshots are replaced as a whole, and a broken-off run is finished by the next process."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from stratum.sources.lake import CLEAN, Lake
from tests.conftest import data_dir


def test_a_broken_off_write_leaves_the_old_table(spark):
    lake = Lake.for_run(spark)
    lake.write_snapshot(spark.range(5), CLEAN, "numbers")
    began = lake.read(spark, CLEAN, "numbers")

    fails = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 80, F.col("id")).otherwise(
        F.raise_error(F.lit("broken off"))).alias("id"))
    with pytest.raises(Exception, match="broken off"):
        lake.write_snapshot(fails, CLEAN, "numbers")
    # As if the process had been killed after all files but before the end of the write.
    spark.range(3).write.parquet(lake.version_path(CLEAN, "numbers", 7))
    Path(lake.version_path(CLEAN, "numbers", 7), "_SUCCESS").unlink()
    assert lake.row_count(spark, CLEAN, "numbers") == 5
    assert spark.table(lake.table_name(CLEAN, "numbers")).count() == 5

    lake.write_snapshot(spark.range(9).withColumn("more", F.lit("x")), CLEAN, "numbers")
    assert lake.versions(spark, CLEAN, "numbers") == [1, 8]
    assert lake.read(spark, CLEAN, "numbers").columns == ["id", "more"]
    assert spark.table(lake.table_name(CLEAN, "numbers")).count() == 9
    assert began.count() == lake.read(spark, CLEAN, "numbers", version=1).count() == 5


def _land(folder: Path, name: str, **fields) -> None:
    """One event made up for this test."""
    event = {"student_id": name, "city_id": "9999999", "yr": 2025, "score": 800, "weight": 1.0,
             "event_ts": "2025-05-01T10:00:00+00:00"} | fields
    (folder / f"{name}.json").write_text(json.dumps(event))

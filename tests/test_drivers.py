"""What stands behind the indicators: gap drivers by hand-made rows, and stored tables as a start."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans import literacy as L
from stratum.sources.lake import CLEAN, Lake
from tests.conftest import data_dir


def test_region_gap_drivers_add_up_to_the_gap(spark):
    # Made up: region n has only municipal schools, s has both networks.
    rows = [("1", "a", " Municipal", 3.0, True), ("2", "a", "municipal", 1.0, False), ("3", "b", "estadual", 2.0, True),
            ("4", "b", "municipal", 2.0, False), ("5", "b", "municipal", None, True), ("6", None, None, 2.0, True)]
    students = spark.createDataFrame(rows, "student_id string, city_id string, network string, weight double, "
                                           "passed boolean").withColumn("yr", F.lit(2024))
    cities = spark.createDataFrame([("a", "n"), ("b", "s")], "city_id string, region_name string")
    found = {(r.region_name, r.network): (r.share_effect, r.rate_effect)
             for r in L.region_gap_drivers(students, cities).collect()}
    assert len(found) == 6
    assert found["n", "municipal"] == pytest.approx((0.4 * 62.5, 25.0 * 0.8))
    assert found["n", "estadual"] == pytest.approx((-0.2 * 100, 0.0))
    for region, gap in (("n", 75.0 - 70.0), ("s", 50.0 - 70.0)):
        assert sum(sum(v) for (r, _), v in found.items() if r == region) == pytest.approx(gap)


def test_jobs_start_from_the_clean_students_that_a_lake_stores(spark):
    lake = Lake.for_run(spark)
    whole = {r.yr: r.students for r in jobs.national_pass_rate(spark, data_dir("sf0.001"), lake).collect()}
    stored = jobs.silver_students_build(spark, data_dir("sf0.001"), lake)
    lake.write_snapshot(stored.where("yr < 2024"), CLEAN, "students")
    kept = {r.yr: r.students for r in jobs.national_pass_rate(spark, data_dir("sf0.001"), lake).collect()}
    assert kept == {yr: n for yr, n in whole.items() if yr < 2024} and len(whole) == 4

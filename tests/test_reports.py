"""Reports against expected rows worked out by hand; all rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.operators import events
from stratum.plans import literacy as L

STUDENT = "student_id string, city_id string, school_id string, yr int, network string, " \
          "score double, weight double, passed boolean"
GOALS = "city_id string, yr int, network string, rate double, " + ", ".join(
    f"goal_{y} double" for y in range(2024, 2031))


def _goal(city, yr, network, first, second=None):
    return (city, yr, network, None, first, second, None, None, None, None, None)


def test_networks_are_compared_with_their_own_goals(spark):
    students = spark.createDataFrame([
        ("a", "1", "s", 2024, " Municipal", 800.0, 3.0, True),
        ("b", "1", "s", 2024, "municipal", 700.0, 1.0, False),
        ("c", "1", "s", 2024, "estadual", 700.0, 1.0, False),
        ("d", "1", "s", 2025, "estadual", 800.0, None, True),
        ("e", None, "s", 2024, "estadual", 800.0, 1.0, True),
        ("f", "1", "s", 2024, None, 800.0, 1.0, True)], STUDENT)
    city = spark.createDataFrame([_goal("1", 2023, "municipal", 10.0),
                                  _goal("1", 2024, "MUNICIPAL ", 75.0)], GOALS)
    network = spark.createDataFrame([_goal("1", 2024, "municipal", 70.0),
                                     _goal("1", 2023, "estadual", 50.0, 60.0),
                                     _goal("1", 2024, "estadual", float("nan"), 60.0)], GOALS)
    found = {tuple(r) for r in L.network_goal_gap(students, city, network).collect()}
    assert found == {("1", 2024, "municipal", 75.0, 75.0, 0.0, True),
                     ("1", 2024, "estadual", 0.0, None, None, None),
                     ("1", 2025, "estadual", None, 60.0, None, None)}


def test_goal_revisions_skip_reports_without_a_value(spark):
    goals = spark.createDataFrame([
        (2023, "total", None, 2030, 80.0, "brasil", None, None),
        (2024, "total", None, 2030, float("nan"), "brasil", None, None),
        (2025, "total", None, 2030, 75.0, "brasil", None, None),
        (2025, "total", 1.0, 2030, 70.0, "brasil", None, None),
        (2025, "total", None, 2030, 60.0, "uf", "SP", None)],
        "yr int, network string, rate double, goal_year int, goal_pct double, scope string, "
        "state_code string, city_id string")
    assert [tuple(r) for r in L.goal_revisions(goals).collect()] == [
        ("brasil", None, None, "total", 2030, 2025, 2023, 80.0, 75.0, -5.0)]


def test_score_inequality_divides_all_squares(spark):
    students = spark.createDataFrame([
        ("a", "1", "s", 2024, None, 10.0, None, False), ("b", "1", "s", 2024, None, 14.0, None, False),
        ("c", "1", "t", 2024, None, 20.0, None, False), ("d", "2", "u", 2024, None, 40.0, None, False),
        ("e", "9", "u", 2024, None, 99.0, None, False), ("f", "1", None, 2024, None, 99.0, None, False)],
        STUDENT)
    directory = spark.createDataFrame([("1", "SP", None), ("2", "AC", "north"), ("2", "ZZ", "west")],
                                      "city_id string, state_code string, region_name string")
    rows = {r.level: r for r in L.score_inequality(L.school_scores(students, directory)).collect()}
    mean, city = 21.0, 44 / 3
    squares = {"region": 3 * (city - mean) ** 2 + (40 - mean) ** 2, "state": 0.0, "city": 0.0,
               "school": 2 * (12 - city) ** 2 + (20 - city) ** 2, "child": 8.0}
    total = sum((x - mean) ** 2 for x in (10, 14, 20, 40))
    for level, groups, above in (("region", 2, 1), ("state", 2, 2), ("city", 2, 2),
                                 ("school", 3, 2), ("child", 4, 3)):
        row = rows[level]
        assert row.groups == groups
        assert row.sum_squares == pytest.approx(squares[level], abs=1e-9)
        assert row.share_pct == pytest.approx(100 * squares[level] / total, abs=1e-9)
        assert (row.mean_square is None) == (groups == above)


def test_volume_alerts_count_days_without_files(spark):
    files = spark.createDataFrame(
        [("f0", "2025-01-01 23:59:59", "{}\n" * 14), ("f1", "2025-01-08 00:00:00", "x\n \n"),
         ("f2", "2025-01-10 05:00:00", "x\ny")], "file_name string, t string, body string")
    files = files.withColumn("landed_at", F.to_timestamp(F.concat("t", F.lit("+00:00"))))
    rows = events.volume_alerts(files).orderBy("landing_date").collect()
    assert [(r.landing_date.day, r.files, r.lines) for r in rows] == [
        (1, 1, 14), *((d, 0, 0) for d in range(2, 8)), (8, 1, 1), (9, 0, 0), (10, 1, 2)]
    assert [r.usual_lines for r in rows[:7]] == [None] * 7
    assert [(r.usual_lines, r.alert) for r in rows[7:]] == [
        (2.0, None), (pytest.approx(1 / 7), "low"), (pytest.approx(1 / 7), "high")]

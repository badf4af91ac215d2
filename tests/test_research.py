"""Growth and safe release of single results; all rows are made up for these tests."""

from __future__ import annotations

from collections import Counter

from stratum.plans import research
from tests.test_reports import STUDENT


def _result(child, school, yr, score, city="1"):
    return (child, city, school, yr, None, float(score), None, False)


def test_growth_compares_children_who_started_alike(spark):
    students = spark.createDataFrame([
        _result("a", "s", 2023, 700), _result("b", "s", 2023, 724), _result("c", "s", 2023, 710),
        _result("d", "s", 2023, 725), _result("e", "s", 2022, 700),
        _result("a", "s", 2024, 750.5), _result("b", "t", 2024, 750.5), _result("c", None, 2024, 750.2),
        _result("d", "t", 2024, 600), _result("e", "t", 2024, 900),
        _result(None, "s", 2023, 700), _result(None, "s", 2024, 999), _result("f", "s", None, 700),
        _result("f", "s", 2024, 1)], STUDENT)
    alike = 100 * (1 + 2 / 2) / 3
    found = {(r.school_id, r.yr): (r.children, round(r.mean_growth, 9))
             for r in research.school_growth(students).collect()}
    assert found == {("s", 2024): (1, round(alike, 9)), ("t", 2024): (3, round((alike + 50 + 50) / 3, 9))}


def test_results_are_released_where_ten_hide_them(spark):
    rows = ([_result(f"a{k}", "big", 2024, k) for k in range(10)]
            + [_result(f"b{k}", "small", 2024, k) for k in range(9)]
            + [_result("c", None, 2024, 1)]
            + [_result(f"d{k}", "far", 2024, k, "2") for k in range(9)]
            + [_result("e", "lost", 2024, 1, None)]
            + [_result(f"f{k}", "late", 2025, k) for k in range(9)])
    directory = spark.createDataFrame([("1", "SP", "south"), ("2", "AC", "north")],
                                      "city_id string, state_code string, region_name string")
    students = spark.createDataFrame(rows, STUDENT)
    levels = research.release_levels(students, directory)
    released = research.release_results(students, levels).collect()
    assert Counter((r.yr, r.level, r.place) for r in released) == {
        (2024, "school", "big"): 10, (2024, "city", "1"): 10, (2024, "nation", None): 10}
    assert sum(r.n for r in levels.where("level is null").collect()) == 9
    none = students.limit(0)
    assert research.release_results(none, research.release_levels(none, directory)).isEmpty()

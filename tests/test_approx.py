"""Approximate aggregates checked against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans import literacy as L
from tests.conftest import data_dir


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quartiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    src = jobs.Inputs(spark, path)
    approx = {(r.state_code, r.yr): r for r in jobs.approx_score_quantiles(spark, path).collect()}
    placed = L.clean_students(src.assessments).join(L.city_state(src.city_directory), "city_id", "left")
    groups = {}
    for r in placed.select("state_code", "yr", "score").collect():
        groups.setdefault((r.state_code, r.yr), []).append(r.score)
    assert set(groups) == set(approx)
    for key, scores in groups.items():
        row, n = approx[key], len(scores)
        assert row.n == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert v in scores
            below = sum(s < v for s in scores) / n
            at_or_below = sum(s <= v for s in scores) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (key, q, v)


def test_distinct_students_within_five_percent(spark):
    for folder in ("sf0.01", "sf0.1", "odd"):
        path = data_dir(folder)
        src = jobs.Inputs(spark, path)
        exact = (src.assessments.join(L.city_state(src.city_directory), "city_id", "left")
                 .groupBy("state_code", "yr").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_distinct("student_id").alias("d")))
        truth = {(r.state_code, r.yr): (r.rows, r.d) for r in exact.collect()}
        got = {(r.state_code, r.yr): (r.rows, r.approx_students)
               for r in jobs.approx_distinct_students(spark, path).collect()}
        assert set(truth) == set(got)
        for key, (rows, d) in truth.items():
            assert got[key][0] == rows
            est = got[key][1]
            if d < 100:
                assert est == d, (key, est, d)
            else:
                assert abs(est - d) <= 0.05 * d, (key, est, d)

"""The dashboard extract and the goal-miss risk model, which have no fixed
result to compare with: checked against their own building blocks and by
held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import gold, jobs
from stratum.plans import literacy as L
from tests.conftest import data_dir


def test_dashboard_one_row_per_city_year(spark):
    src = jobs.Inputs(spark, data_dir("sf0.01"))
    students = L.clean_students(src.assessments)
    dash = gold.dashboard(students, src.city_goals, src.city_directory, src.state_directory)
    rates = L.city_rates(students).where(F.col("city_id").isNotNull())
    assert dash.count() == rates.count() == dash.select("city_id", "yr").distinct().count()
    joined = dash.join(rates.select("city_id", "yr", F.col("weighted_rate").alias("w")),
                       ["city_id", "yr"])
    assert joined.where(~F.col("weighted_rate").eqNullSafe(F.col("w"))).count() == 0


def test_risk_model_beats_chance_on_held_out_cities(spark):
    src = jobs.Inputs(spark, data_dir("sf0.01"))
    scores, auc = gold.goal_miss_risk(L.clean_students(src.assessments), src.city_goals,
                                      src.city_indicators)
    assert auc > 0.6
    assert scores.where(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_binned_auc_matches_pairwise_count(spark):
    rows = [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.8, 0.0), (0.2, 1.0)]
    df = spark.createDataFrame(rows, "risk double, label double")
    pos = [r for r, y in rows if y == 1.0]
    neg = [r for r, y in rows if y == 0.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(gold.binned_auc(df) - pairs / (len(pos) * len(neg))) < 1e-12


def test_expression_scores_equal_model_probabilities(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    rows = [(float(i % 7), float(i % 3), float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    feats = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    from pyspark.ml.linalg import Vectors
    lr = LogisticRegression(featuresCol="features", labelCol="label").fit(feats)
    got = df.select("a", "b", gold.logistic_score(lr, ("a", "b")).alias("risk")).collect()
    for r in got[:10]:
        expected = lr.predictProbability(Vectors.dense([r.a, r.b]))[1]
        assert abs(expected - r.risk) < 1e-12


def test_later_results_change_no_backtested_risk(spark):
    src = jobs.Inputs(spark, data_dir("sf0.01"))
    students = L.clean_students(src.assessments)
    # Made up for this test: every child fails in 2025.
    changed = students.withColumns({c: F.when(F.col("yr") == 2025, v).otherwise(F.col(c))
                                    for c, v in (("passed", F.lit(False)), ("score", F.lit(1.0)))})
    found = []
    for rows in (students, changed):
        scored, auc = gold.risk_backtest(rows, src.city_goals, src.city_indicators, 2025)
        found.append({r.city_id: (r.risk, r.missed) for r in scored.collect()})
        assert all(0 <= risk <= 1 for risk, _ in found[-1].values())
        if rows is students:
            assert auc > 0.55
    assert found[0].keys() == found[1].keys() and len(found[0]) > 100
    assert all(abs(found[0][c][0] - found[1][c][0]) < 1e-9 for c in found[0])
    assert all(missed for _, missed in found[1].values())

"""Edge cases of the cleaning, combining and quality operators on small rows
built by each test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stratum.operators import clean, combine, metrics, quality
from stratum.plans import literacy as L

STUDENT_SCHEMA = ("student_id string, city_id string, school_id string, yr int, "
                  "network string, score string, weight double")


def students(spark, rows):
    return spark.createDataFrame(rows, STUDENT_SCHEMA)


def test_cutoff_is_inclusive(spark):
    df = students(spark, [("a", "1", "s", 2024, "m", "742.9", 1.0),
                          ("b", "1", "s", 2024, "m", "743", 1.0),
                          ("c", "1", "s", 2024, "m", "743.1", 1.0)])
    got = {r.student_id: r.passed for r in L.clean_students(df).collect()}
    assert got == {"a": False, "b": True, "c": True}


def test_score_text_rule(spark):
    texts = ["612", " 612.4 ", "1e3", "+5", ".5", "n/a", "", "743,2", "-", "NaN", "ausente", None]
    df = students(spark, [(str(i), "1", "s", 2024, "m", t, 1.0) for i, t in enumerate(texts)])
    got = {r.student_id: r.score for r in L.clean_students(df).collect()}
    assert got == {"0": 612.0, "1": 612.4, "2": 1000.0, "3": 5.0, "4": 0.5}


def test_nan_weight_becomes_null(spark):
    df = students(spark, [("a", "1", "s", 2024, "m", "700", float("nan"))])
    assert L.clean_students(df).first().weight is None


def test_null_score_filtered_before_ranking(spark):
    # weight 2 without a score cannot displace a scored row; weight outranks score
    df = students(spark, [("a", "1", "s", 2024, "m", None, 2.0),
                          ("a", "1", "s", 2024, "m", "700", 1.0),
                          ("a", "1", "s", 2024, "m", "900", None)])
    row = L.clean_students(df).first()
    assert (row.score, row.passed) == (700.0, False)


def test_equal_weights_keep_higher_score(spark):
    df = students(spark, [("a", "1", "s", 2024, "m", "700", 1.0),
                          ("a", "1", "s", 2024, "m", "800", 1.0)])
    assert L.clean_students(df).first().score == 800.0


def test_tie_breakers_ignore_order_and_partitioning(spark):
    rows = [("a", c, sch, 2024, net, "750", 1.5)
            for c in ("2", "1", None) for sch in ("9", "8") for net in ("x", "X ")]
    expected = None
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        df = students(spark, rows).repartition(seed + 1)
        got = L.clean_students(df).collect()
        assert len(got) == 1
        expected = expected or got[0]
        assert got[0] == expected
    assert (expected.city_id, expected.school_id, expected.network) == ("1", "8", "X ")


def test_null_student_ids_group_per_year(spark):
    df = students(spark, [(None, "1", "s", 2024, "m", "700", 1.0),
                          (None, "2", "s", 2024, "m", "800", 1.0),
                          (None, "2", "s", 2025, "m", "800", 1.0)])
    assert L.clean_students(df).count() == 2


def test_clean_rows_plus_discarded_equal_raw(spark):
    rows = [(str(i % 7), "1", "s", 2024 + i % 2, "m", str(600 + i) if i % 5 else "n/a", 1.0)
            for i in range(60)]
    df = students(spark, rows)
    clean_rows = L.clean_students(df).count()
    no_score = df.where(F.col("score") == "n/a").count()
    repeats = len(rows) - no_score - clean_rows
    assert clean_rows == len({(r[0], r[3]) for r in rows if r[5] != "n/a"})
    assert repeats >= 0


def test_dedup_by_key_nulls_equal(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2)], "k string, j string, v int")
    out = clean.dedup_by_key(df, ["k", "j"], [F.col("v").desc()]).collect()
    assert [r.v for r in out] == [2]


def test_dimension_wins_name_collision(spark):
    fact = spark.createDataFrame([("1", 2024, "t", "2", 50.0, 700.0, 10, "stale")],
                                 "city_id string, yr int, network string, grade string, "
                                 "rate double, mean_score double, n_students bigint, STATE_CODE string")
    dim = spark.createDataFrame([], "city_id string, name string, state_code string, "
                                    "state_name string, region_name string")
    out = L.clean_cities(fact, dim)
    assert "STATE_CODE" not in out.columns
    assert out.first().state_code is None


def test_overlapping_dedup_key_is_rejected(spark):
    fact = spark.createDataFrame([("1", "x")], "k string, v string")
    dim = spark.createDataFrame([("1", "y")], "k string, v string")
    try:
        clean.drop_overlap(fact, dim, "k", protect=["v"])
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_repeated_dimension_key_repeats_fact(spark):
    fact = spark.createDataFrame([("AA", 2024, "t", "2", 1.0, 1.0, 1)],
                                 "state_code string, yr int, network string, grade string, "
                                 "rate double, mean_score double, n_students bigint")
    dim = spark.createDataFrame([("AA", "Name", "R", 1), ("AA", "NAME ", "R", 1)],
                                "code string, name string, region string, num_code bigint")
    assert L.clean_states(fact, dim).count() == 2


def test_unpivot_keeps_null_goals(spark):
    wide = spark.createDataFrame(
        [(2024, "total", 50.0, None, 1.0, 2.0, None, 4.0, 5.0, 6.0)],
        "yr int, network string, rate double, " + ", ".join(f"goal_{y} double" for y in range(2024, 2031)))
    long = L.unpivot_goals(wide, []).collect()
    assert len(long) == 7
    assert sum(r.goal_pct is None for r in long) == 2
    assert sorted(r.goal_year for r in long) == list(range(2024, 2031))


def test_union_scopes_null_keys(spark):
    cols = ", ".join(f"goal_{y} double" for y in range(2024, 2031))
    nat = spark.createDataFrame([(2024, "total", 1.0) + (1.0,) * 7], f"yr int, network string, rate double, {cols}")
    st = spark.createDataFrame([], f"state_code string, yr int, network string, rate double, {cols}")
    city = spark.createDataFrame([("9", 2024, "municipal", 1.0) + (2.0,) * 7],
                                 f"city_id string, yr int, network string, rate double, {cols}")
    rows = L.long_goals(nat, st, city).collect()
    nat_rows = [r for r in rows if r.scope == "brasil"]
    city_rows = [r for r in rows if r.scope == "municipio"]
    assert all(r.state_code is None and r.city_id is None for r in nat_rows)
    assert all(r.state_code is None and r.city_id == "9" for r in city_rows)


def test_goal_surplus_counts_rows_not_groups(spark):
    cols = ", ".join(f"goal_{y} double" for y in range(2024, 2031))
    nat = spark.createDataFrame([(yr, "total", 1.0) + (1.0,) * 7 for yr in (2022, 2023, 2024)],
                                f"yr int, network string, rate double, {cols}")
    st = spark.createDataFrame([], f"state_code string, yr int, network string, rate double, {cols}")
    city = spark.createDataFrame([], f"city_id string, yr int, network string, rate double, {cols}")
    goals = L.long_goals(nat, st, city)
    assert goals.count() == 21
    assert quality.check_unique(goals, ["scope", "state_code", "city_id", "goal_year"]).first()[0] == 14


def test_null_foreign_key_is_an_orphan(spark):
    child = spark.createDataFrame([("a", None), ("b", "1"), ("c", "2"), ("d", "2")], "id string, city_id string")
    parent = spark.createDataFrame([("1",)], "city_id string")
    r = quality.foreign_key_orphans(child, "city_id", parent, "city_id", "x").first()
    assert (r.orphan_rows, r.orphan_keys) == (3, 1)
    assert combine.orphans(child, parent, "city_id").count() == 3


def test_unmatched_counts_listed_city_without_name(spark):
    df = spark.createDataFrame([("1", None), ("2", "B")], "city_id string, city_name string")
    assert quality.check_unmatched(df, "city_name").first()[0] == 1


def test_require_non_empty_fails_on_empty_table(spark):
    full = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    try:
        quality.require_non_empty(spark, {"full": full, "empty": empty})
    except ValueError as e:
        assert "empty" in str(e)
        return
    raise AssertionError("expected a ValueError")


def test_weighted_rate_null_without_weights(spark):
    df = spark.createDataFrame([("1", 2024, True, None), ("1", 2024, False, None),
                                ("2", 2024, True, 1.5), ("2", 2024, False, 0.5)],
                               "city_id string, yr int, passed boolean, weight double")
    got = {r.city_id: (r.rate, r.weighted_rate) for r in metrics.pass_rate(df, ["city_id", "yr"]).collect()}
    assert got["1"] == (50.0, None)
    assert math.isclose(got["2"][1], 75.0)


def test_full_pass_rates_tie_exactly(spark):
    rows = [("a", 2024, True, w) for w in (0.1, 0.2, 0.7)] + [("b", 2024, True, 1.09)]
    df = spark.createDataFrame(rows, "city_id string, yr int, passed boolean, weight double")
    rates = {r.city_id: r.weighted_rate for r in metrics.pass_rate(df, ["city_id", "yr"]).collect()}
    assert rates == {"a": 100.0, "b": 100.0}


def test_duplicate_rows_nan_and_null_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), ("x", 1.0)], "a string, b double")
    r = quality.duplicate_rows(df, "t").first()
    assert (r.rows, r.distinct_rows, r.surplus, r.repeated_groups) == (3, 2, 1, 1)


def test_null_profile_blank_and_nan_are_values(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None)], "a string, b double")
    got = {r.column_name: r.nulls for r in quality.null_profile(df, "t").collect()}
    assert got == {"a": 1, "b": 1}


def test_distinct_key_count_counts_null_keys(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", None), ("a", 1)], "k string, j int")
    assert quality.distinct_key_count(df, ["k", "j"]).first()[0] == 3


def test_latest_report_goal_wins_then_largest(spark):
    rows = [("c", 2023, 2025, 90.0), ("c", 2024, 2025, 60.0), ("c", 2024, 2025, 65.0),
            ("c", 2024, 2026, None), ("d", 2024, 2025, None)]
    df = spark.createDataFrame(rows, "city_id string, yr int, goal_year int, goal_pct double")
    got = {(r.city_id, r.goal_year): r.goal_pct for r in metrics.latest_goal(df, ["city_id"]).collect()}
    assert got == {("c", 2025): 65.0, ("c", 2026): None, ("d", 2025): None}


def test_goal_gap_null_sides(spark):
    rates = spark.createDataFrame([("c", 2025, 70.0), ("c", 2024, None), ("e", 2025, 50.0)],
                                  "city_id string, yr int, weighted_rate double")
    goals = spark.createDataFrame([("c", 2025, 70.0), ("c", 2024, 60.0)],
                                  "city_id string, goal_year int, goal_pct double")
    got = {(r.city_id, r.yr): (r.gap, r.met) for r in
           metrics.compare_to_goal(rates, goals, ["city_id"]).collect()}
    assert got == {("c", 2025): (0.0, True), ("c", 2024): (None, None), ("e", 2025): (None, None)}


def test_competition_rank_shares_ties(spark):
    df = spark.createDataFrame([("s", "a", 90.0), ("s", "b", 90.0), ("s", "c", 80.0), ("t", "d", 10.0)],
                               "state string, city string, r double")
    got = {r.city: (r.rank, r.cities) for r in metrics.competition_rank(df, ["state"], "r").collect()}
    assert got == {"a": (1, 3), "b": (1, 3), "c": (3, 3), "d": (1, 1)}


def test_linear_trend_matches_least_squares(spark):
    import numpy as np
    pts = {"a": [(2022, 40.0), (2023, 45.5), (2025, 51.0)], "b": [(2024, 10.0)],
           "c": [(2022, 70.0), (2024, 60.0)]}
    rows = [(k, x, y) for k, v in pts.items() for x, y in v] + [("c", 2025, None)]
    df = spark.createDataFrame(rows, "city_id string, yr int, weighted_rate double")
    fit = {r.city_id: r for r in metrics.linear_trend(df, ["city_id"], "yr", "weighted_rate").collect()}
    assert set(fit) == {"a", "c"}
    for k in ("a", "c"):
        slope, intercept = np.polyfit([x for x, _ in pts[k]], [y for _, y in pts[k]], 1)
        assert math.isclose(fit[k].slope, slope, rel_tol=1e-9)
        assert math.isclose(fit[k].intercept, intercept, rel_tol=1e-6)
        assert fit[k].years_used == len(pts[k])


def test_top_n_keeps_n_per_group_in_order(spark):
    rows = [("g", i, float(i % 4)) for i in range(12)] + [("h", 0, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = metrics.top_n(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    g = sorted((r["rank"], r.id) for r in got if r.g == "g")
    assert g == [(1, 3), (2, 7), (3, 11)]
    assert [(r["rank"], r.id) for r in got if r.g == "h"] == [(1, 0)]


def test_coerce_lenient_and_strict(spark):
    df = spark.createDataFrame([("12.5", "7"), ("x", "8")], "s string, n string")
    lenient = clean.coerce(df, {"s": "double", "n": "int"}).collect()
    assert [(r.s, r.n) for r in lenient] == [(12.5, 7), (None, 8)]
    strict = clean.coerce(df.limit(1), {"s": "double"}, strict=True).first()
    assert strict.s == 12.5


def test_wilson_interval_known_values(spark):
    df = spark.createDataFrame([(0.5, 100.0), (0.0, 10.0), (1.0, 1.0), (0.3, None)], "p double, n double")
    lo, hi = L.wilson_bounds(F.col("p"), F.col("n"))
    got = df.select(lo.alias("lo"), hi.alias("hi")).collect()
    assert math.isclose(got[0].lo, 40.383, abs_tol=1e-3) and math.isclose(got[0].hi, 59.617, abs_tol=1e-3)
    assert got[1].lo == 0.0 and math.isclose(got[1].hi, 27.754, abs_tol=1e-3)
    assert math.isclose(got[2].hi, 100.0) and math.isclose(got[2].lo, 20.654, abs_tol=1e-3)
    assert got[3].lo is None and got[3].hi is None


def test_reconcile_counts_rows(spark):
    before = spark.createDataFrame([(i,) for i in range(7)], "a int")
    after = before.where("a % 2 = 0")
    r = quality.reconcile(before, after).first()
    assert (r.rows_before, r.rows_after, r.discarded) == (7, 4, 3)


def test_rates_hold_for_weights_of_any_size(spark):
    rows = [("huge", 1e20, True), ("huge", 3e20, False), ("tiny", 1e-19, True), ("tiny", 1e-19, False),
            ("mixed", 1.0, True), ("mixed", 3.0, False), ("mixed", 1e-30, False), ("none", None, True),
            ("zero", 0.0, True)]
    table = spark.createDataFrame(rows, "k string, weight double, passed boolean")
    parts = metrics.rate_parts(table, ["k"])
    for found in (parts, metrics.rollup_parts(parts, ["k"])):
        rates = {r.k: r.weighted_rate for r in metrics.rates_from_parts(found, ["k"]).collect()}
        assert rates == {"huge": 25.0, "tiny": 50.0, "mixed": 25.0, "none": None, "zero": None}


def test_duplicate_rows_are_found_by_short_keys(spark, capsys):
    nan = float("nan")
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("ab", "c", nan), ("a", "bc", nan), ("ab", "c", nan)]
    found = quality.duplicate_rows(spark.createDataFrame(rows, "x string, y string, z double"), "t")
    assert [tuple(r) for r in found.collect()] == [("t", 6, 4, 2, 2)]
    found.explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out

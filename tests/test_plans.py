"""Physical-plan shape of the central jobs, and order-independence of the
keep-best rule on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.plans import jobs
from stratum.plans import literacy as L
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def physical(df) -> str:
    """The plan Spark will run, exchanges included (before adaptive changes)."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_students_plan(spark):
    src = jobs.Inputs(spark, data_dir("sf0.001"))
    plan = physical(L.clean_students(src.assessments))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1
    # the top-1 limit runs before the shuffle as well as after it
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_state_rates_pre_aggregate_before_join(spark):
    src = jobs.Inputs(spark, data_dir("sf0.001"))
    plan = physical(L.state_rates(L.clean_students(src.assessments), src.city_directory))
    join_at = plan.index("Join")
    # a partial aggregate of the students side sits below the join
    assert "HashAggregate" in plan[join_at:]
    assert "partial_sum" in plan


def test_goals_unpivot_scans_each_table_once(spark):
    src = jobs.Inputs(spark, data_dir("sf0.001"))
    plan = physical(L.long_goals(src.national_goals, src.state_goals, src.city_goals))
    assert plan.count("Expand") == 3
    assert plan.count("FileScan parquet") == 3


def test_scans_prune_columns_and_push_filters(spark):
    path = data_dir("sf0.001")
    skew = physical(jobs.city_volume_skew(spark, path))
    assert "ReadSchema: struct<city_id:string>" in skew
    src = jobs.Inputs(spark, path)
    goals = physical(L.goals_for(src.city_goals, ["city_id"], "municipal"))
    assert "PushedFilters: [IsNotNull(network), EqualTo(network,municipal)]" in goals


ROW = st.tuples(
    st.sampled_from(["a", "b", None]), st.sampled_from(["1", "2", None]),
    st.sampled_from(["s1", "s2", None]), st.sampled_from([2024, 2025]),
    st.sampled_from(["m", "M ", None]),
    st.sampled_from(["700", "743", "800", "n/a", None]),
    st.sampled_from([1.0, 2.0, None, float("nan")]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), parts=st.integers(1, 4),
       seed=st.integers(0, 1000))
def test_keep_best_ignores_order_and_partitioning(spark, rows, parts, seed):
    import random
    schema = ("student_id string, city_id string, school_id string, yr int, network string, "
              "score string, weight double")
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = L.clean_students(spark.createDataFrame(rows, schema)).collect()
    b = L.clean_students(spark.createDataFrame(shuffled, schema).repartition(parts)).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(a, key=key) == sorted(b, key=key)
    assert len({(r.student_id, r.yr) for r in a}) == len(a)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_clean_students_is_idempotent_and_accounts_for_rows(spark, rows):
    schema = ("student_id string, city_id string, school_id string, yr int, network string, "
              "score string, weight double")
    raw = spark.createDataFrame(rows, schema)
    once = L.clean_students(raw)
    again = L.clean_students(once.drop("passed").withColumn("score", once["score"].cast("string")))
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(once.collect(), key=key) == sorted(again.collect(), key=key)
    scored = [r for r in rows if r[5] in ("700", "743", "800")]
    kept = once.count()
    # input rows = kept + unscored + scored repeats that lost to another row
    assert kept == len({(r[0], r[3]) for r in scored})
    assert len(rows) == kept + (len(rows) - len(scored)) + (len(scored) - kept)


GOAL = st.one_of(st.none(), st.floats(0, 100, allow_nan=False))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([2023, 2024]), st.sampled_from(["total", "publica"]),
                               GOAL, *([GOAL] * 7)), min_size=1, max_size=10))
def test_unpivot_gives_seven_rows_per_input_row(spark, rows):
    cols = ", ".join(f"goal_{y} double" for y in range(2024, 2031))
    wide = spark.createDataFrame(rows, f"yr int, network string, rate double, {cols}")
    long = L.unpivot_goals(wide, []).collect()
    assert len(long) == 7 * len(rows)
    assert sum(r.goal_pct is None for r in long) == sum(v is None for r in rows for v in r[3:])


def test_sketches_are_built_before_the_directory_join(spark):
    src = jobs.Inputs(spark, data_dir("sf0.001"))
    for df in (L.approx_quantiles(L.clean_students(src.assessments), src.city_directory),
               L.approx_distinct_students(src.assessments, src.city_directory)):
        plan = physical(df)
        join_at = plan.index("Join")
        below = plan[join_at:]
        # the students side reaches the join as per-(city, yr) sketches
        assert "kll_sketch_agg" in below or "hll_sketch_agg" in below

"""Runnable jobs of the literacy pipeline.

Every job takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that publish a table write it into a ``Lake``
below ``spark.checkpoint.dir`` and return a scan of what was written.  By
default each call gets a namespace of its own, so a job never replaces files
it did not write; pass ``lake=Lake.from_session(spark)`` (or any ``Lake``)
to publish into a stable lake, where a rerun replaces the snapshots.  Jobs on
student results start from that lake's clean students table if it stores one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import parse_number
from stratum.operators import clean, combine, events, quality
from stratum.plans import literacy as L
from stratum.plans import research
from stratum.sources.inputs import BATCH_SOURCES, RAW_INPUTS, read_input
from stratum.sources.lake import CLEAN, GOLD, RAW, Lake, stamp_lineage

log = logging.getLogger(__name__)


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(...).assessments``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_input(self.spark, self.data_dir, name)

    def tables(self, names) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in names}


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake or Lake.for_run(spark)


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# ------------------------------------------------------------- raw layer

def ingest_manifest(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                    names=BATCH_SOURCES, at=None) -> DataFrame:
    """Copy each batch source into the raw layer as a replaced snapshot with
    lineage columns; rows are counted while they are written.  An error stops
    the loop; tables already written stay replaced."""
    lake = _lake(spark, lake)
    lake.ensure_layer(spark, RAW)
    report = []
    for name in names:
        stamped, obs = _count(stamp_lineage(read_input(spark, data_dir, name), name, at), name)
        lake.write_snapshot(stamped, RAW, name)
        rows = obs.get["rows"]
        log.info("raw %s: %d rows", name, rows)
        report.append((name, int(rows), name))
    return spark.createDataFrame(report, "table_name string, rows bigint, source_table string")


def bronze_batch_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Copy the eight batch sources into the raw layer with lineage; rows per table."""
    return ingest_manifest(spark, data_dir, lake)


def bronze_ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two complete raw loads into the same lake; a rerun replaces rows."""
    lake = Lake.for_run(spark)
    counts = []
    for _ in range(2):
        ingest_manifest(spark, data_dir, lake)
        counts.append({n: lake.row_count(spark, RAW, n) for n in BATCH_SOURCES})
    return spark.createDataFrame(
        [(n, counts[0][n], counts[1][n]) for n in BATCH_SOURCES],
        "table_name string, rows_first bigint, rows_second bigint")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.for_run(spark)
    ingest_manifest(spark, data_dir, lake)
    return quality.freshness([lake.read(spark, RAW, n) for n in BATCH_SOURCES])


# ----------------------------------------------------------- clean layer

def write_many(spark: SparkSession, lake: Lake, tables: dict[tuple[str, str], DataFrame],
               parallel: int = 4) -> dict[tuple[str, str], int]:
    """Write independent tables, keyed by (layer, name), as concurrent Spark
    jobs and return the rows written to each.  Small tables no longer wait
    for a large one; a failure is raised once the running writes finish."""
    for layer in {layer for layer, _ in tables}:
        lake.ensure_layer(spark, layer)

    def write(item):
        (layer, name), df = item
        counted, obs = _count(df, name)
        lake.write_snapshot(counted, layer, name)
        rows = obs.get["rows"]
        log.info("%s %s: %d rows", layer, name, rows)
        return (layer, name), rows

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        return dict(pool.map(write, tables.items()))


def write_tables(spark: SparkSession, lake: Lake, layer: str, tables: dict[str, DataFrame],
                 parallel: int = 4) -> dict[str, int]:
    """``write_many`` for tables of one layer."""
    done = write_many(spark, lake, {(layer, n): df for n, df in tables.items()}, parallel)
    return {name: rows for (_, name), rows in done.items()}


def build_clean_layer(spark: SparkSession, data_dir: str, lake: Lake) -> Lake:
    """Write the four clean tables: states, cities, goals and students."""
    src = Inputs(spark, data_dir)
    write_tables(spark, lake, CLEAN, {
        "states": L.clean_states(src.state_indicators, src.state_directory),
        "cities": L.clean_cities(src.city_indicators, src.city_directory),
        "goals": L.long_goals(src.national_goals, src.state_goals, src.city_goals),
        "students": L.clean_students(src.assessments),
    })
    return lake


def silver_students_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = _lake(spark, lake)
    raw, raw_obs = _count(Inputs(spark, data_dir).assessments, "raw")
    out, out_obs = _count(L.clean_students(raw), "clean")
    lake.write_snapshot(out, CLEAN, "students")
    raw_rows, clean_rows = raw_obs.get["rows"], out_obs.get["rows"]
    log.info("students: %d raw rows -> %d clean rows (%d discarded)",
             raw_rows, clean_rows, raw_rows - clean_rows)
    return lake.read(spark, CLEAN, "students")


def _write_and_read(spark, lake, layer, name, df) -> DataFrame:
    counted, obs = _count(df, name)
    lake.write_snapshot(counted, layer, name)
    log.info("%s %s: %d rows", layer, name, obs.get["rows"])
    return lake.read(spark, layer, name)


def silver_states_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean state indicators: one row per key, enriched with official name and region."""
    src = Inputs(spark, data_dir)
    return _write_and_read(spark, _lake(spark, lake), CLEAN, "states",
                           L.clean_states(src.state_indicators, src.state_directory))


def silver_cities_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean city indicators: one row per key, enriched with name, state and region."""
    src = Inputs(spark, data_dir)
    return _write_and_read(spark, _lake(spark, lake), CLEAN, "cities",
                           L.clean_cities(src.city_indicators, src.city_directory))


def silver_goals_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The long goals table: seven goal years per wide row, scope-tagged, exact repeats removed."""
    src = Inputs(spark, data_dir)
    return _write_and_read(spark, _lake(spark, lake), CLEAN, "goals",
                           L.long_goals(src.national_goals, src.state_goals, src.city_goals))


def silver_load_counts(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rows of each clean table, counted from the written tables after a build."""
    lake = build_clean_layer(spark, data_dir, _lake(spark, lake))
    return quality.row_counts({n: lake.read(spark, CLEAN, n)
                               for n in ("states", "cities", "goals", "students")})


def quality_report(spark: SparkSession, lake: Lake, city_directory: DataFrame,
                   layer: str = CLEAN) -> DataFrame:
    """The clean-layer checks over written tables: four (check, table_name,
    violations) rows, all expected to be zero.  Reports only."""
    t = {n: lake.read(spark, layer, n) for n in ("states", "cities", "goals", "students")}
    checks = [
        ("unmatched_states", "states", quality.check_unmatched(t["states"], "state_name")),
        ("unmatched_cities", "cities", quality.check_unmatched(t["cities"], "city_name")),
        ("orphan_students", "students",
         quality.check_foreign_key(t["students"], city_directory, "city_id")),
        ("goal_surplus", "goals",
         quality.check_unique(t["goals"], ["scope", "state_code", "city_id", "goal_year"])),
    ]
    return combine.union_aligned(*[
        v.select(F.lit(c).alias("check"), F.lit(tb).alias("table_name"), "violations")
        for c, tb, v in checks])


def silver_quality_report(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the clean layer, then report its four quality checks."""
    lake = build_clean_layer(spark, data_dir, _lake(spark, lake))
    return quality_report(spark, lake, Inputs(spark, data_dir).city_directory)


def students_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in, clean rows out, and rows dropped for no score or as repeats."""
    raw = Inputs(spark, data_dir).assessments
    before = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.count_if(parse_number("score").isNull()).alias("no_score_rows"))
    after = L.clean_students(raw).agg(F.count(F.lit(1)).alias("clean_rows"))
    both = before.crossJoin(after)
    return both.select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("discarded"),
        "no_score_rows",
        (F.col("raw_rows") - F.col("clean_rows") - F.col("no_score_rows")).alias("repeat_rows"))


def score_parse_quarantine(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Raw results whose score text is present but not a number, kept for follow-up."""
    raw = Inputs(spark, data_dir).assessments
    rejected = raw.where(F.col("score").isNotNull() & parse_number("score").isNull()).select(
        "student_id", "yr", "city_id", F.col("score").alias("score_text"))
    return _write_and_read(spark, _lake(spark, lake), CLEAN, "students_rejected", rejected)


# ------------------------------------------------------ analytical layer

def _students(spark, data_dir, lake: Lake | None = None) -> DataFrame:
    """The clean students table: the one that ``lake`` stores, else cleaned from the raw results."""
    if lake is not None and lake.exists(spark, CLEAN, "students"):
        return lake.read(spark, CLEAN, "students")
    return L.clean_students(Inputs(spark, data_dir).assessments)


def city_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the city literacy indicator (plain and weighted) to the analytical layer."""
    return _write_and_read(spark, _lake(spark, lake), GOLD, "city_rates",
                           L.city_rates(_students(spark, data_dir, lake)))


def network_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Literacy indicator per city, year and exact network text."""
    return L.network_rates(_students(spark, data_dir, lake))


def state_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Literacy indicator per state and year, cities placed through the directory."""
    return L.state_rates(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def region_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Literacy indicator per region and year, for the regional comparison."""
    return L.region_rates(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def national_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """National literacy indicator per year."""
    return L.national_rates(_students(spark, data_dir, lake))


def city_rate_interval(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """95% intervals of each city-year rate and a small-sample flag."""
    return L.city_rate_intervals(_students(spark, data_dir, lake))


def school_pass_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Literacy indicator per school and year."""
    return L.school_rates(_students(spark, data_dir, lake))


def student_trajectory(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Score and literacy change between a student's consecutive observed years."""
    return L.student_trajectory(_students(spark, data_dir, lake))


def school_growth(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """How far each school's children get compared with others who started from the same score."""
    return research.school_growth(_students(spark, data_dir, lake))


def anonymous_results_release(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Single results for research, each under the smallest place that hides it among ten.

    How many results had to be withheld is logged."""
    students = _students(spark, data_dir, lake)
    levels = research.release_levels(students, Inputs(spark, data_dir).city_directory)
    withheld = levels.where("level is null").agg(F.sum("n")).first()[0] or 0
    log.info("results withheld: %d", withheld)
    return research.release_results(students, levels)


def weighted_mean_score(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Plain and weight-weighted mean score per city and year."""
    return L.mean_scores(_students(spark, data_dir, lake))


def score_histogram(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Results and passes per state, year and 25-point score band."""
    return L.score_histogram(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def city_rate_evolution(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Change of each city's rates since its previous observed year."""
    return L.rate_evolution(L.city_rates(_students(spark, data_dir, lake)), "city_id")


def state_rate_evolution(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Change of each state's rates since its previous observed year."""
    rates = L.state_rates(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)
    return L.rate_evolution(rates, "state_code")


def city_rate_projection(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Straight-line weighted-rate trend per city, projected to 2030."""
    return L.rate_projection(L.city_rates(_students(spark, data_dir, lake)))


def _city_gaps(spark, data_dir, lake) -> DataFrame:
    src = Inputs(spark, data_dir)
    return L.city_goal_gap(L.city_rates(_students(spark, data_dir, lake)), src.city_goals)


def goal_vs_actual_city(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish each city-year weighted rate against its municipal goal (gap, met)."""
    return _write_and_read(spark, _lake(spark, lake), GOLD, "city_goal_gap",
                           _city_gaps(spark, data_dir, lake))


def network_goal_gap(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Each school network's weighted rate per city and year against its own goal."""
    src = Inputs(spark, data_dir)
    return L.network_goal_gap(_students(spark, data_dir, lake), src.city_goals, src.city_network_goals)


def goal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each literacy goal changed from one yearly report to the next."""
    src = Inputs(spark, data_dir)
    return L.goal_revisions(L.long_goals(src.national_goals, src.state_goals, src.city_goals))


def goal_vs_actual_state(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Each state-year weighted rate against its all-networks goal."""
    src = Inputs(spark, data_dir)
    rates = L.state_rates(_students(spark, data_dir, lake), src.city_directory)
    return L.state_goal_gap(rates, src.state_goals)


def goal_vs_actual_national(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The national weighted rate per year against the national goal."""
    src = Inputs(spark, data_dir)
    return L.national_goal_gap(L.national_rates(_students(spark, data_dir, lake)), src.national_goals)


def goal_required_pace(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Yearly weighted-rate gain each city still needs to reach its 2030 goal."""
    src = Inputs(spark, data_dir)
    return L.required_pace(L.city_rates(_students(spark, data_dir, lake)), src.city_goals)


def goal_status_counts_by_state(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Cities that met, missed or could not be judged, per state and year."""
    return L.goal_status_by_state(_city_gaps(spark, data_dir, lake),
                                  Inputs(spark, data_dir).city_directory)


def goal_shortfall_top_cities(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The ten cities furthest below their goal per state and year."""
    return L.goal_shortfall(_city_gaps(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def city_rank_within_state(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Cities ranked by weighted rate within their state and year."""
    return L.rank_within_state(L.city_rates(_students(spark, data_dir, lake)),
                               Inputs(spark, data_dir).city_directory)


def top_cities_by_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per year, the twenty best weighted rates among cities with 30+ children."""
    return L.top_cities(L.city_rates(_students(spark, data_dir, lake)))


def region_inequality(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Each region's weighted rate against the nation and the spread of its states."""
    src = Inputs(spark, data_dir)
    return L.region_inequality(_students(spark, data_dir, lake), src.city_directory, src.state_directory)


def region_gap_drivers(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """How far each region's gap to the nation comes from its mix of networks or from results within them."""
    return L.region_gap_drivers(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def score_inequality_sources(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """How much of the inequality in scores lies between places, and how much within schools."""
    students, seen = _count(_students(spark, data_dir, lake), "scored")
    schools = L.school_scores(students, Inputs(spark, data_dir).city_directory).checkpoint()
    used = schools.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log.info("score inequality: %d results left out for want of a school or a listed city",
             seen.get["rows"] - used)
    return L.score_inequality(schools)


def indicator_vs_student_rate(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Published city indicator against the rate computed from student results."""
    return L.indicator_vs_students(Inputs(spark, data_dir).city_indicators,
                                   _students(spark, data_dir, lake))


def approx_score_quantiles(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Approximate score quartiles and median per state and year."""
    return L.approx_quantiles(_students(spark, data_dir, lake), Inputs(spark, data_dir).city_directory)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct students per state and year."""
    src = Inputs(spark, data_dir)
    return L.approx_distinct_students(src.assessments, src.city_directory)


# ---------------------------------------------------------------- checks

def require_upstream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every raw input; fails naming an empty one."""
    return quality.require_non_empty(spark, Inputs(spark, data_dir).tables(RAW_INPUTS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count for every column of every raw input."""
    src = Inputs(spark, data_dir)
    return combine.union_aligned(*[quality.null_profile(getattr(src, n), n) for n in RAW_INPUTS])


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows in every raw input."""
    src = Inputs(spark, data_dir)
    return combine.union_aligned(*[quality.duplicate_rows(getattr(src, n), n) for n in RAW_INPUTS])


# (child table, child column, parent table, parent column) of every link.
FOREIGN_KEYS = (
    ("assessments", "city_id", "city_directory", "city_id"),
    ("city_indicators", "city_id", "city_directory", "city_id"),
    ("city_goals", "city_id", "city_directory", "city_id"),
    ("state_indicators", "state_code", "state_directory", "code"),
    ("state_goals", "state_code", "state_directory", "code"),
    ("city_directory", "state_code", "state_directory", "code"),
)


def foreign_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and orphan keys of every city and state reference."""
    src = Inputs(spark, data_dir)
    return combine.union_aligned(*[
        quality.foreign_key_orphans(getattr(src, c), cc, getattr(src, p), pc, f"{c}.{cc}")
        for c, cc, p, pc in FOREIGN_KEYS])


def directory_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each directory lists each key once."""
    src = Inputs(spark, data_dir)
    parts = [quality.key_uniqueness(src.state_directory, ["code"], "state_directory"),
             quality.key_uniqueness(src.city_directory, ["city_id"], "city_directory")]
    return combine.union_aligned(*parts).select(
        F.col("key_name").alias("table_name"), "rows", "distinct_keys", "repeated_keys", "surplus")


def goal_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of the long goals table on the entity key and the full key."""
    src = Inputs(spark, data_dir)
    goals = L.long_goals(src.national_goals, src.state_goals, src.city_goals)
    entity = ["scope", "state_code", "city_id", "goal_year"]
    return combine.union_aligned(quality.key_uniqueness(goals, entity, "entity"),
                                 quality.key_uniqueness(goals, [*entity, "yr", "network"], "full"))


def student_city_orphans(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean student results whose city is not in the directory."""
    src = Inputs(spark, data_dir)
    return clean_orphans(_students(spark, data_dir, lake), src.city_directory)


def clean_orphans(students: DataFrame, directory: DataFrame) -> DataFrame:
    return combine.orphans(students, directory, "city_id").select("student_id", "yr", "city_id")


def unmatched_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """States and cities of the clean indicators that carry no directory name."""
    src = Inputs(spark, data_dir)
    states = L.clean_states(src.state_indicators, src.state_directory)
    cities = L.clean_cities(src.city_indicators, src.city_directory)
    s = (states.where(F.col("state_name").isNull()).groupBy(F.col("state_code").alias("entity_id"))
         .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("state").alias("level"), "entity_id", "rows"))
    c = (cities.where(F.col("city_name").isNull()).groupBy(F.col("city_id").alias("entity_id"))
         .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("city").alias("level"), "entity_id", "rows"))
    return s.unionByName(c)


def layer_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result keys present in only one of the raw and clean layers."""
    raw = Inputs(spark, data_dir).assessments
    return quality.layer_key_diff(raw, L.clean_students(raw), ["student_id", "yr"])


def student_retake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-years with more than one raw result, before deduplication.

    Keys with two or more rows are found first (partial aggregation over two
    narrow columns); only their rows go through the distinct counts, so most
    of the table is shuffled once, narrowly.
    """
    raw = Inputs(spark, data_dir).assessments.select(
        "student_id", "yr", "city_id", parse_number("score").alias("s")).alias("r")
    multi = (raw.groupBy("student_id", "yr").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("student_id", "yr").alias("m"))
    on = (F.col("r.student_id").eqNullSafe(F.col("m.student_id"))
          & (F.col("r.yr") == F.col("m.yr")))
    repeated = raw.join(multi, on, "left_semi")
    return repeated.groupBy("student_id", "yr").agg(
        F.count(F.lit(1)).alias("rows"), F.count("s").alias("scored_rows"),
        F.count_distinct("s").alias("distinct_scores"), F.min("s").alias("min_score"),
        F.max("s").alias("max_score"), F.count_distinct("city_id").alias("cities"))


def city_volume_skew(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty cities with the most raw results and their share of all rows."""
    counts = Inputs(spark, data_dir).assessments.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("total"))
    order = [F.col("rows").desc(), F.col("city_id").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n).crossJoin(total)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "city_id", "rows", (F.col("rows") / F.col("total")).alias("share"))


def city_id_sample(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The smallest 200 distinct city ids, to seed test traffic; fails when none."""
    sample = clean.distinct_keys(Inputs(spark, data_dir).city_indicators, "city_id", n)
    if sample.isEmpty():
        raise ValueError("city_indicators holds no city_id to sample")
    return sample


# ------------------------------------------------------------ landing log

def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, lines that are not JSON objects, identical bodies."""
    return events.file_audit(Inputs(spark, data_dir).event_files)


def landing_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which far fewer or far more measurements landed than in the week before."""
    return events.volume_alerts(Inputs(spark, data_dir).event_files)


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing date: files, events, late events and the largest lag."""
    return events.arrival_lag(Inputs(spark, data_dir).event_files)


def event_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level event fields the declared schema does not name."""
    return events.extra_fields(Inputs(spark, data_dir).event_files)


# ------------------------------------------------------------- products

def gold_dashboard_extract(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish one wide dashboard row per city and year."""
    from stratum.plans import gold
    src = Inputs(spark, data_dir)
    return _write_and_read(spark, _lake(spark, lake), GOLD, "city_dashboard",
                           gold.dashboard(_students(spark, data_dir, lake), src.city_goals,
                                          src.city_directory, src.state_directory))


def goal_risk_backtest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Each city's risk of missing its 2025 goal, from what was known in 2024, beside the outcome."""
    from stratum.plans import gold
    src = Inputs(spark, data_dir)
    scores, auc = gold.risk_backtest(_students(spark, data_dir, lake), src.city_goals,
                                     src.city_indicators, 2025)
    log.info("risk of missing the 2025 goal: area under ROC %.3f", auc)
    return scores


def goal_miss_risk_model(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Train a goal-miss model on judged city-years and publish every city-year's risk."""
    from stratum.plans import gold
    src = Inputs(spark, data_dir)
    scores, auc = gold.goal_miss_risk(_students(spark, data_dir, lake), src.city_goals,
                                      src.city_indicators)
    log.info("goal-miss risk model: held-out area under ROC %.3f", auc)
    return _write_and_read(spark, _lake(spark, lake), GOLD, "city_goal_risk", scores)

"""Recipes of the child-literacy pipeline.

Each recipe is a pure DataFrame -> DataFrame composition of the library's
operators; the jobs in ``stratum.plans.jobs`` read the inputs, call these and
write the layers.  A child counts as literate when the score reaches the
cutoff of 743.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import nan_to_null, to_double
from stratum.operators import clean, combine, metrics

CUTOFF = 743
GOAL_YEARS = tuple(range(2024, 2031))
GOAL_PREFIX = "goal_"

# Scope tags of the long goals table.
SCOPE_NATIONAL, SCOPE_STATE, SCOPE_CITY = "brasil", "uf", "municipio"

RESULT_KEY = ("student_id", "yr")
STUDENT_COLUMNS = ("student_id", "city_id", "school_id", "yr", "network", "score",
                   "weight", "passed")
MERGED_COLUMNS = ("student_id", "city_id", "school_id", "yr", "network", "score",
                  "weight", "event_ts", "passed")
MERGED_SCHEMA = (("student_id", "string"), ("city_id", "string"), ("school_id", "string"),
                 ("yr", "int"), ("network", "string"), ("score", "double"),
                 ("weight", "double"), ("event_ts", "string"))


def result_order(tie_breakers=("city_id", "school_id", "network")) -> list[Column]:
    """Which result counts for a student and year: highest weight (NULL
    last), then highest score, then the smallest tie-breakers (NULL last,
    byte order).  Rows equal on all of these are identical."""
    return ([F.col("weight").desc_nulls_last(), F.col("score").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in tie_breakers])


# ---------------------------------------------------------------- students

def score_rule(df: DataFrame) -> DataFrame:
    """Scores as doubles (numeric literals only; NaN and other text become
    NULL) and NaN weights as NULL."""
    return df.withColumns({"score": to_double("score"), "weight": nan_to_null("weight")})


def best_results(scored: DataFrame, columns, tie_breakers, cutoff: float = CUTOFF) -> DataFrame:
    """Drop unscored rows, keep one result per student and year, flag it."""
    kept = clean.keep_best(clean.require_not_null(scored, ["score"]), RESULT_KEY,
                           result_order(tie_breakers))
    return clean.flag_threshold(kept, "score", cutoff, "passed").select(*columns)


def clean_students(assessments: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The clean students table: one scored, flagged result per student-year."""
    return best_results(score_rule(assessments), STUDENT_COLUMNS,
                        ("city_id", "school_id", "network"), cutoff)


MERGED_TIES = ("city_id", "school_id", "network", "event_ts")


def batch_as_results(assessments: DataFrame) -> DataFrame:
    """Batch results on the merged schema (``event_ts`` NULL)."""
    return combine.cast_to(assessments.withColumn("score", to_double("score")), MERGED_SCHEMA)


def events_as_results(events: DataFrame) -> DataFrame:
    """Streamed events on the merged schema (``school_id`` NULL), NaN score
    and weight as NULL."""
    return combine.cast_to(events, MERGED_SCHEMA).withColumns(
        {"score": nan_to_null("score"), "weight": nan_to_null("weight")})


def merge_history(assessments: DataFrame, events: DataFrame) -> DataFrame:
    """Batch results and streamed events stacked on one explicit schema:
    batch rows get ``event_ts`` NULL, events get ``school_id`` NULL."""
    return combine.union_aligned(batch_as_results(assessments), events_as_results(events))


def best_merged(results: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One flagged result per student and year over merged-schema rows."""
    return best_results(results.withColumn("weight", nan_to_null("weight")), MERGED_COLUMNS,
                        MERGED_TIES, cutoff)


def clean_merged(assessments: DataFrame, events: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One clean result per student and year across batch and streamed rows."""
    return best_merged(merge_history(assessments, events), cutoff)


# ------------------------------------------------------------- indicators

def _indicator_order(df: DataFrame, keys) -> list[Column]:
    """A total order on the non-key columns, largest first: the survivor of a
    repeated indicator key is its highest (revised) rate."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in keys]


def dedup_and_enrich(fact: DataFrame, dim: DataFrame, on: str, keys) -> DataFrame:
    """Drop fact columns the dimension supplies, keep one row per key, then
    left-join the dimension."""
    fact = clean.drop_overlap(fact, dim, on, protect=keys)
    fact = clean.dedup_by_key(fact, keys, _indicator_order(fact, keys))
    return combine.enrich(fact, dim, on)


def clean_states(indicators: DataFrame, directory: DataFrame) -> DataFrame:
    dim = clean.conform(directory, {"code": "state_code", "name": "state_name",
                                    "region": "region"})
    return dedup_and_enrich(indicators, dim, "state_code",
                            ["state_code", "yr", "network", "grade"])


def clean_cities(indicators: DataFrame, directory: DataFrame) -> DataFrame:
    dim = clean.conform(directory, {"city_id": "city_id", "name": "city_name",
                                    "state_code": "state_code", "state_name": "state_name",
                                    "region_name": "region_name"})
    return dedup_and_enrich(indicators, dim, "city_id",
                            ["city_id", "yr", "network", "grade"])


# ------------------------------------------------------------------ goals

def unpivot_goals(wide: DataFrame, keys) -> DataFrame:
    """Seven rows per wide goal row: (goal_year, goal_pct), NULL goals kept."""
    return combine.unpivot_years(wide, [*keys, "yr", "network", "rate"], GOAL_PREFIX,
                                 GOAL_YEARS, "goal_year", "goal_pct")


def long_goals(national: DataFrame, state: DataFrame, city: DataFrame) -> DataFrame:
    """The three wide goal tables as one long, scope-tagged table without
    exact duplicates."""
    parts = [clean.tag(unpivot_goals(national, []), "scope", SCOPE_NATIONAL),
             clean.tag(unpivot_goals(state, ["state_code"]), "scope", SCOPE_STATE),
             clean.tag(unpivot_goals(city, ["city_id"]), "scope", SCOPE_CITY)]
    stacked = combine.union_aligned(*parts).select(
        "yr", "network", "rate", "goal_year", "goal_pct", "scope", "state_code", "city_id")
    return clean.distinct_rows(stacked)


def goals_for(wide: DataFrame, keys, network: str) -> DataFrame:
    """One goal per entity and goal year for one network (latest report)."""
    mine = wide.where(F.col("network") == F.lit(network))
    return metrics.latest_goal(unpivot_goals(mine, keys), keys)


# ------------------------------------------------------------ rates, maps

def city_state(directory: DataFrame) -> DataFrame:
    """city_id -> smallest listed state_code."""
    return metrics.first_attribute(directory, "city_id", "state_code")


def city_region(directory: DataFrame) -> DataFrame:
    """city_id -> smallest listed region_name."""
    return metrics.first_attribute(directory, "city_id", "region_name")


def city_year_parts(students: DataFrame) -> DataFrame:
    """Rate parts per (city_id, yr): the small, pre-aggregated base of every
    coarser rate."""
    return metrics.rate_parts(students, ["city_id", "yr"])


def city_rates(students: DataFrame) -> DataFrame:
    return metrics.rates_from_parts(city_year_parts(students), ["city_id", "yr"])


def network_rates(students: DataFrame) -> DataFrame:
    return metrics.pass_rate(students, ["city_id", "yr", "network"])


def rates_by_city_attribute(students: DataFrame, mapping: DataFrame, attr: str) -> DataFrame:
    """Rates per (attr, yr), placing each city through a one-row-per-city
    mapping; NULL or unlisted cities form the NULL group."""
    parts = metrics.assign(city_year_parts(students), mapping, "city_id")
    return metrics.rates_from_parts(metrics.rollup_parts(parts, [attr, "yr"]), [attr, "yr"])


def state_rates(students: DataFrame, directory: DataFrame) -> DataFrame:
    return rates_by_city_attribute(students, city_state(directory), "state_code")


def region_rates(students: DataFrame, directory: DataFrame) -> DataFrame:
    return rates_by_city_attribute(students, city_region(directory), "region_name")


def national_rates(students: DataFrame) -> DataFrame:
    parts = metrics.rollup_parts(city_year_parts(students), ["yr"])
    return metrics.rates_from_parts(parts, ["yr"])


def wilson_bounds(p: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval of a proportion ``p`` (0-1) over ``n`` trials,
    as percentages; NULL when ``n`` is NULL or not positive."""
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    ok = n.isNotNull() & (n > 0) & p.isNotNull()
    # The bounds lie in [0, 1]; clamping only removes rounding noise at the ends.
    low = F.greatest(F.lit(0.0), F.lit(100.0) * (center - half))
    high = F.least(F.lit(100.0), F.lit(100.0) * (center + half))
    return F.when(ok, low), F.when(ok, high)


def city_rate_intervals(students: DataFrame, min_effective: float = 30.0) -> DataFrame:
    """95% Wilson intervals of each city-year rate.  The weighted rate uses
    Kish's effective sample size (sum of weights squared over the sum of
    squared weights), so a rate carried by a few heavy weights gets a wide
    interval; ``small_sample`` flags an effective size under
    ``min_effective``."""
    w = F.col("weight").cast("double")
    parts = metrics.rate_parts(students, ["city_id", "yr"],
                               extra=[F.sum(w * w).cast("double").alias("w2")])
    rates = metrics.rates_from_parts(parts, ["city_id", "yr"], keep=["w_all", "x_all", "w2"])
    n = F.col("students").cast("double")
    n_eff = F.try_divide(metrics.total_weight() * metrics.total_weight(), F.col("w2"))
    lo, hi = wilson_bounds(F.col("passed") / n, n)
    wlo, whi = wilson_bounds(F.col("weighted_rate") / F.lit(100.0), F.col("effective_n"))
    return (rates.withColumn("effective_n", n_eff)
            .select("city_id", "yr", "students", "passed", "rate", lo.alias("rate_low"),
                    hi.alias("rate_high"), "weighted_rate", "effective_n",
                    wlo.alias("weighted_low"), whi.alias("weighted_high"),
                    (F.coalesce(F.col("effective_n"), F.lit(0.0)) < min_effective)
                    .alias("small_sample")))


def school_rates(students: DataFrame) -> DataFrame:
    """Plain and weighted literacy rate per school and year (NULL school one
    group), for targeting support below the city level."""
    return metrics.pass_rate(students, ["school_id", "yr"])


def student_trajectory(students: DataFrame) -> DataFrame:
    """For each identified student's result that has an earlier one: the
    previous year, the score change and whether the child became (or stopped
    being) literate.  Missing ids are not one child, so they are left out;
    the window then partitions by a key with a handful of rows each."""
    known = students.where(F.col("student_id").isNotNull())
    w = Window.partitionBy("student_id").orderBy("yr")
    out = known.select(
        "student_id", "yr", "score", "passed",
        F.lag("yr").over(w).alias("prev_yr"), F.lag("score").over(w).alias("prev_score"),
        F.lag("passed").over(w).alias("prev_passed"))
    return out.where(F.col("prev_yr").isNotNull()).select(
        "student_id", "yr", "prev_yr", "score", "prev_score",
        (F.col("score") - F.col("prev_score")).alias("score_change"), "passed", "prev_passed",
        (~F.col("prev_passed") & F.col("passed")).alias("became_literate"),
        (F.col("prev_passed") & ~F.col("passed")).alias("fell_behind"))


def mean_scores(students: DataFrame) -> DataFrame:
    return metrics.weighted_mean(students, ["city_id", "yr"]).select(
        "city_id", "yr", "students", "mean_score", "weighted_mean_score")


def score_band(score: Column, width: int = 25) -> Column:
    """Where the band of ``width`` points begins that holds ``score``."""
    # Beyond 2^53 doubles are further apart than a band, so the score is its own start.
    return F.when(F.abs(score) < 2.0 ** 53, (F.floor(score / width) * width)
                  .cast("double")).otherwise(score)


def score_histogram(students: DataFrame, directory: DataFrame, width: int = 25) -> DataFrame:
    """Results and passes per (state_code, yr, band of ``width`` points)."""
    banded = students.withColumn("bin_start", score_band(F.col("score"), width))
    per_city = banded.groupBy("city_id", "yr", "bin_start").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("passed").alias("passed"))
    placed = metrics.assign(per_city, city_state(directory), "city_id")
    return placed.groupBy("state_code", "yr", "bin_start").agg(
        F.sum("students").alias("students"), F.sum("passed").alias("passed"))


# ---------------------------------------------------------------- trends

def rate_evolution(rates: DataFrame, entity: str) -> DataFrame:
    """Change since the previous observed year of the same entity."""
    base = rates.where(F.col(entity).isNotNull()).select(entity, "yr", "rate", "weighted_rate")
    out = metrics.previous_change(base, [entity], "yr", ["rate", "weighted_rate"],
                                  ["rate_change", "weighted_change"])
    return out.select(entity, "yr", "rate", "weighted_rate", "prev_yr", "prev_rate",
                      "prev_weighted_rate", "rate_change", "weighted_change")


def rate_projection(rates: DataFrame, target_year: int = 2030) -> DataFrame:
    """Straight-line weighted-rate trend per city, projected to a year."""
    fit = metrics.linear_trend(rates.where(F.col("city_id").isNotNull()), ["city_id"],
                               "yr", "weighted_rate")
    return fit.select("city_id", "years_used", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * F.lit(target_year))
                      .alias(f"projected_{target_year}"))


# ------------------------------------------------------------ goal gaps

def city_goal_gap(rates: DataFrame, city_goals: DataFrame, network: str = "municipal") -> DataFrame:
    """Each city-year weighted rate against its goal of that year."""
    base = rates.where(F.col("city_id").isNotNull()).select("city_id", "yr", "weighted_rate")
    return metrics.compare_to_goal(base, goals_for(city_goals, ["city_id"], network), ["city_id"])


def state_goal_gap(rates: DataFrame, state_goals: DataFrame, network: str = "total") -> DataFrame:
    base = rates.where(F.col("state_code").isNotNull()).select("state_code", "yr", "weighted_rate")
    return metrics.compare_to_goal(base, goals_for(state_goals, ["state_code"], network),
                                   ["state_code"])


def national_goal_gap(rates: DataFrame, national_goals: DataFrame,
                      network: str = "total") -> DataFrame:
    return metrics.compare_to_goal(rates.select("yr", "weighted_rate"),
                                   goals_for(national_goals, [], network), [])


def plain_network(df: DataFrame) -> DataFrame:
    """Network names without surrounding spaces and in lower case."""
    return df.withColumn("network", F.lower(F.trim("network")))


def network_goal_gap(students: DataFrame, *goals: DataFrame) -> DataFrame:
    """Each network's weighted rate per city and year against that network's own goal.

    ``goals`` are wide goal tables taken together; results without a city or a
    network are left out."""
    known = students.where(F.col("city_id").isNotNull() & F.col("network").isNotNull())
    rates = network_rates(plain_network(known)).select("city_id", "network", "yr", "weighted_rate")
    keys = ["city_id", "network"]
    long = combine.union_aligned(*[unpivot_goals(g, ["city_id"]) for g in goals])
    long = plain_network(long).withColumn("goal_pct", nan_to_null("goal_pct"))
    return metrics.compare_to_goal(rates, metrics.latest_goal(long, keys), keys).select(
        "city_id", "yr", "network", "weighted_rate", "goal_pct", "gap", "met")


def goal_revisions(goals: DataFrame) -> DataFrame:
    """How each goal of the long goals table changed since the previous report that names it."""
    entity = ["scope", "state_code", "city_id", "network", "goal_year"]
    values = (goals.groupBy(*entity, "yr").agg(F.max(nan_to_null("goal_pct")).alias("goal_pct"))
              .where(F.col("goal_pct").isNotNull()))
    return metrics.previous_change(values, entity, "yr", ["goal_pct"], ["change"]).where(
        F.col("prev_yr").isNotNull()).select(
        *entity, "yr", F.col("prev_yr").alias("previous_yr"),
        F.col("prev_goal_pct").alias("previous_goal_pct"), "goal_pct", "change")


def goal_status_by_state(gaps: DataFrame, directory: DataFrame) -> DataFrame:
    placed = metrics.assign(gaps, city_state(directory), "city_id")
    return placed.groupBy("state_code", "yr").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(F.col("met")).alias("met"),
        F.count_if(~F.col("met")).alias("missed"),
        F.count_if(F.col("met").isNull()).alias("undetermined"))


def goal_shortfall(gaps: DataFrame, directory: DataFrame, n: int = 10) -> DataFrame:
    below = metrics.assign(gaps.where(F.col("gap") < 0), city_state(directory), "city_id")
    ranked = metrics.top_n(below, ["state_code", "yr"],
                           [F.col("gap").asc(), F.col("city_id").asc()], n)
    return ranked.select("state_code", "yr", "rank", "city_id", "gap")


def required_pace(rates: DataFrame, city_goals: DataFrame, target_year: int = 2030,
                  network: str = "municipal") -> DataFrame:
    """Yearly weighted-rate gain still needed to reach the target-year goal
    from the latest measured year."""
    measured = rates.where(F.col("city_id").isNotNull() & F.col("weighted_rate").isNotNull())
    latest = measured.groupBy("city_id").agg(
        F.max(F.struct(F.col("yr").alias("y"), F.col("weighted_rate").alias("r"))).alias("l")
    ).select("city_id", F.col("l.y").alias("latest_yr"), F.col("l.r").alias("latest_rate"))
    goal_col = f"{GOAL_PREFIX}{target_year}"
    goals = (city_goals.where(F.col("network") == F.lit(network))
             .groupBy("city_id").agg(F.max(F.struct(F.col("yr").alias("y"),
                                                     F.col(goal_col).alias("g"))).alias("b"))
             .select("city_id", F.col("b.g").alias(goal_col))
             .where(F.col(goal_col).isNotNull()))
    return latest.join(goals, "city_id").select(
        "city_id", "latest_yr", "latest_rate", goal_col,
        F.try_divide(F.col(goal_col) - F.col("latest_rate"), F.lit(target_year) - F.col("latest_yr"))
        .alias("required_per_year"))


# ------------------------------------------------------------- rankings

def rank_within_state(rates: DataFrame, directory: DataFrame) -> DataFrame:
    listed = (rates.where(F.col("city_id").isNotNull() & F.col("weighted_rate").isNotNull())
                   .join(city_state(directory), "city_id"))
    ranked = metrics.competition_rank(listed, ["state_code", "yr"], "weighted_rate")
    return ranked.select("state_code", "yr", "city_id", "weighted_rate", "rank", "cities")


def top_cities(rates: DataFrame, n: int = 20, min_students: int = 30) -> DataFrame:
    eligible = rates.where(F.col("city_id").isNotNull() & F.col("weighted_rate").isNotNull()
                           & (F.col("students") >= min_students))
    ranked = metrics.top_n(eligible, ["yr"], [F.col("weighted_rate").desc(),
                                              F.col("students").desc(), F.col("city_id").asc()], n)
    return ranked.select("yr", "rank", "city_id", "weighted_rate", "students")


def region_gap_drivers(students: DataFrame, city_dir: DataFrame) -> DataFrame:
    """Why a region's weighted rate differs from the nation's, by school network.

    A region may have more children in networks that do well (``share_effect``) or
    better results within them (``rate_effect``).  Each difference counts at the mean of
    region and nation, so a region's effects add up to its gap.  Every region is
    compared in all networks that the nation has that year; one that the region lacks has
    share 0 and the nation's rate.  Only results with a weight count; ``network`` is read
    in lower case without surrounding blanks."""
    named = students.where(F.col("weight").isNotNull()).withColumn("network", F.lower(F.trim("network")))
    # One row per city, year and network; all levels below are rolled up from it.
    parts = metrics.rate_parts(named, ["city_id", "yr", "network"]).checkpoint()
    placed = metrics.assign(parts, city_region(city_dir), "city_id")

    def shares(rows: DataFrame, by: list[str], side: str) -> DataFrame:
        sums = metrics.rollup_parts(rows, [*by, "yr", "network"]).withColumn("_weight", metrics.total_weight())
        whole = rows.groupBy(*by, "yr").agg(F.sum("w_all").alias("w_all"), F.sum("x_all").alias("x_all")) \
            .select(*by, "yr", metrics.total_weight().alias("_whole"))
        return sums.join(whole, [*by, "yr"]).select(
            *by, "yr", "network", F.try_divide("_weight", "_whole").alias(f"{side}_share"),
            (F.lit(100.0) * F.try_divide(metrics.total_weight("w_passed", "x_passed"), F.col("_weight")))
            .alias(f"{side}_rate"))

    nation = shares(parts, [], "all")
    region = shares(placed.where(F.col("region_name").isNotNull()), ["region_name"], "own").withColumnsRenamed(
        {"region_name": "_region", "yr": "_yr", "network": "_network"})
    every = region.select(F.col("_region").alias("region_name"), F.col("_yr").alias("yr")).distinct().join(nation, "yr")
    both = every.join(region, (F.col("region_name") == F.col("_region")) & (F.col("yr") == F.col("_yr"))
                      & F.col("network").eqNullSafe(F.col("_network")), "left")
    missing = F.col("_region").isNull()
    share = F.when(missing, 0.0).otherwise(F.col("own_share"))
    rate = F.when(missing, F.col("all_rate")).otherwise(F.col("own_rate"))
    return both.select(
        "region_name", "yr", "network",
        ((share - F.col("all_share")) * (rate + F.col("all_rate")) / 2).alias("share_effect"),
        ((rate - F.col("all_rate")) * (share + F.col("all_share")) / 2).alias("rate_effect"))


def region_inequality(students: DataFrame, city_dir: DataFrame, state_dir: DataFrame) -> DataFrame:
    """Each region's weighted rate against the nation and the spread of its
    states' rates.  The per-(city, year) rate parts are computed once and cut
    from their lineage with a reliable checkpoint; the region, state and
    national levels are rolled up from that small table."""
    parts = city_year_parts(students).checkpoint()

    def level(mapping, attr):
        placed = metrics.assign(parts, mapping, "city_id") if mapping is not None else parts
        by = [attr, "yr"] if attr else ["yr"]
        return metrics.rates_from_parts(metrics.rollup_parts(placed, by), by)

    regions = level(city_region(city_dir), "region_name").where(F.col("region_name").isNotNull())
    nation = level(None, None).select("yr", F.col("weighted_rate").alias("national_rate"))
    state_region = metrics.first_attribute(state_dir, "code", "region", "region_name") \
        .withColumnRenamed("code", "state_code")
    states = (level(city_state(city_dir), "state_code")
              .where(F.col("state_code").isNotNull() & F.col("weighted_rate").isNotNull())
              .join(state_region, "state_code")
              .groupBy("region_name", "yr").agg(
                  F.count(F.lit(1)).alias("states"),
                  F.min("weighted_rate").alias("min_state_rate"),
                  F.max("weighted_rate").alias("max_state_rate")))
    out = (regions.select("region_name", "yr", "weighted_rate")
           .join(nation, "yr", "left")
           .join(states, ["region_name", "yr"], "left"))
    return out.select(
        "region_name", "yr", "weighted_rate", "national_rate",
        (F.col("weighted_rate") - F.col("national_rate")).alias("gap_to_national"),
        F.coalesce(F.col("states"), F.lit(0)).alias("states"),
        "min_state_rate", "max_state_rate",
        (F.col("max_state_rate") - F.col("min_state_rate")).alias("spread"))


#: The places that group children's scores, coarse to fine.
SCORE_GROUPS = ("region_name", "state_code", "city_id", "school_id")


def school_scores(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Per school and year: results ``n``, their ``mean`` score and the squares around it.

    Results without a school or a listed city are left out.  Schools are summed up
    before their cities are placed, so a large city is no hot key."""
    listed = directory.groupBy("city_id").agg(
        F.min("region_name").alias("region_name"), F.min("state_code").alias("state_code"))
    return (students.where(F.col("school_id").isNotNull())
            .groupBy("yr", "city_id", "school_id").agg(
                F.count("score").alias("n"), F.mean("score").alias("mean"),
                (F.var_pop("score") * F.count("score")).alias("squares"))
            .join(listed, "city_id"))


def score_inequality(schools: DataFrame) -> DataFrame:
    """How the squared differences between scores divide over regions, states, cities,
    schools and the children of one school, per year.

    ``schools`` is the outcome of ``school_scores``; it is read several times."""
    levels = [schools.groupBy("yr").agg(F.sum("n").alias("groups"),
                                        F.sum("squares").alias("sum_squares"))]
    fine = schools
    for depth in range(len(SCORE_GROUPS) - 1, -1, -1):
        keys = ["yr", *SCORE_GROUPS[:depth]]
        coarse = fine.groupBy(*keys).agg(
            F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"))
        above = coarse.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("mean").alias("_mean"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        apart = F.col("mean") - F.col("_mean")
        levels.insert(0, fine.join(above, same).groupBy("yr").agg(
            F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * apart * apart).alias("sum_squares")))
        fine = coarse
    names = ("region", "state", "city", "school", "child")
    stacked = combine.union_aligned(*[
        t.withColumns({"level": F.lit(name), "_depth": F.lit(k)})
        for k, (name, t) in enumerate(zip(names, levels, strict=True))])
    year = Window.partitionBy("yr")
    above = F.lag("groups", 1, 1).over(year.orderBy("_depth"))
    return stacked.select(
        "yr", "level", "groups", "sum_squares",
        F.try_divide(100 * F.col("sum_squares"), F.sum("sum_squares").over(year)).alias("share_pct"),
        F.try_divide("sum_squares", (F.col("groups") - above).cast("double")).alias("mean_square"))


def indicator_vs_students(indicators: DataFrame, students: DataFrame) -> DataFrame:
    published = (indicators.where(F.col("rate").isNotNull())
                 .groupBy("city_id", "yr", "network").agg(F.max("rate").alias("published_rate")))
    computed = (network_rates(students).where(F.col("weighted_rate").isNotNull())
                .select("city_id", "yr", "network", F.col("weighted_rate").alias("student_rate")))
    return published.join(computed, ["city_id", "yr", "network"]).select(
        "city_id", "yr", "network", "published_rate", "student_rate",
        (F.col("student_rate") - F.col("published_rate")).alias("diff"))


# ----------------------------------------------------------- approximate

def approx_quantiles(students: DataFrame, directory: DataFrame, k: int = 1000) -> DataFrame:
    """Quartiles and median of scores per state and year.

    A KLL sketch is built per (city, yr) with partial aggregation, so only
    one small sketch per city-year is joined to the directory; the sketches
    are then merged per state.  With ``k`` = 1000 the rank error is about
    0.3%, a sketch is exact while it holds fewer than ``k`` scores, and the
    returned quantiles are scores of the group.
    """
    per_city = students.groupBy("city_id", "yr").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("score", k).alias("sk"))
    placed = metrics.assign(per_city, city_state(directory), "city_id")
    merged = placed.groupBy("state_code", "yr").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sk").alias("sk"))
    q = F.kll_sketch_get_quantile_double("sk", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.select("state_code", "yr", "n", q.alias("q")).select(
        "state_code", "yr", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def approx_distinct_students(assessments: DataFrame, directory: DataFrame,
                             lg_k: int = 14) -> DataFrame:
    """Rows and approximate distinct students per state and year.

    HLL sketches are built per (city, yr) with partial aggregation, then the
    small sketch table is placed in states and unioned.  With ``lg_k`` = 14
    the relative standard error is about 0.8%, and small groups stay in the
    sketch's exact coupon mode.
    """
    per_city = assessments.groupBy("city_id", "yr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("student_id", lg_k).alias("sk"))
    placed = metrics.assign(per_city, city_state(directory), "city_id")
    return placed.groupBy("state_code", "yr").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("approx_students"))

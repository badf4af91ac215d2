"""Analytical-layer products built on the indicators: a wide dashboard row
per city and year, and a model of each city's risk of missing its goal."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.plans import literacy as L


def city_names(city_dir: DataFrame, state_dir: DataFrame) -> DataFrame:
    """One descriptive row per city: its first listing (by state code, then
    name) with the state's official name (first listing by name)."""
    first = city_dir.groupBy("city_id").agg(F.min(F.struct(
        "state_code", F.col("name").alias("city_name"), "region_name")).alias("c"))
    states = state_dir.groupBy(F.col("code").alias("state_code")).agg(
        F.min("name").alias("state_name"))
    return (first.select("city_id", "c.state_code", "c.city_name", "c.region_name")
                 .join(states, "state_code", "left"))


def dashboard(students: DataFrame, city_goals: DataFrame, city_dir: DataFrame,
              state_dir: DataFrame) -> DataFrame:
    """One wide row per (city_id, yr) with a city: names, rates, goal, gap,
    goal status, change since the previous year and rank within the state."""
    # The city rates feed four branches; compute them once (one row per city
    # and year) and cut the lineage so the students are not re-ranked per branch.
    rates = L.city_rates(students).where(F.col("city_id").isNotNull()).checkpoint()
    gaps = L.city_goal_gap(rates, city_goals).select("city_id", "yr", "goal_pct", "gap", "met")
    evo = L.rate_evolution(rates, "city_id").select("city_id", "yr", "prev_yr", "rate_change",
                                                   "weighted_change")
    names = city_names(city_dir, state_dir)
    out = (rates.join(gaps, ["city_id", "yr"], "left")
                .join(evo, ["city_id", "yr"], "left")
                .join(names, "city_id", "left"))
    in_state = Window.partitionBy("state_code", "yr").orderBy(F.col("weighted_rate").desc())
    out = out.withColumn("state_rank", F.when(
        F.col("state_code").isNotNull() & F.col("weighted_rate").isNotNull(),
        F.rank().over(in_state)).cast("int"))
    return out.select(
        "city_id", "yr", "city_name", "state_code", "state_name", "region_name", "students",
        "passed", "rate", "weighted_rate", "goal_pct", "gap", "met", "prev_yr", "rate_change",
        "weighted_change", "state_rank")


FEATURES = ("goal_pct", "prev_weighted_rate", "has_prev", "required_gain", "prev_change",
            "published_rate", "has_published", "log_prev_students")


def risk_features(rates: DataFrame, city_goals: DataFrame,
                  city_indicators: DataFrame) -> DataFrame:
    """Per (city_id, yr) of ``rates`` with a goal: what was known before that year (the
    previous observed weighted rate and its change, the published indicator
    of earlier years, the previous sample size) and the goal itself; ``label``
    is 1.0 when the goal was missed, NULL when not yet judged."""
    gaps = L.city_goal_gap(rates, city_goals).where(F.col("goal_pct").isNotNull())
    w = Window.partitionBy("city_id").orderBy("yr")
    hist = rates.select(
        "city_id", "yr",
        F.lag("weighted_rate").over(w).alias("prev_weighted_rate"),
        (F.lag("weighted_rate").over(w) - F.lag("weighted_rate", 2).over(w)).alias("prev_change"),
        F.lag("students").over(w).alias("prev_students"))
    published = (city_indicators.where(F.col("rate").isNotNull())
                 .groupBy("city_id", F.col("yr").alias("pub_yr")).agg(F.avg("rate").alias("pub")))
    latest_pub = (gaps.select("city_id", "yr")
                  .join(published, "city_id")
                  .where(F.col("pub_yr") < F.col("yr"))
                  .groupBy("city_id", "yr").agg(F.max(F.struct("pub_yr", "pub")).alias("p"))
                  .select("city_id", "yr", F.col("p.pub").alias("published_rate")))
    df = (gaps.join(hist, ["city_id", "yr"], "left").join(latest_pub, ["city_id", "yr"], "left"))
    return df.select(
        "city_id", "yr", "goal_pct",
        F.coalesce("prev_weighted_rate", F.lit(0.0)).alias("prev_weighted_rate"),
        F.col("prev_weighted_rate").isNotNull().cast("double").alias("has_prev"),
        (F.col("goal_pct") - F.coalesce("prev_weighted_rate", "goal_pct")).alias("required_gain"),
        F.coalesce("prev_change", F.lit(0.0)).alias("prev_change"),
        F.coalesce("published_rate", F.lit(0.0)).alias("published_rate"),
        F.col("published_rate").isNotNull().cast("double").alias("has_published"),
        F.log1p(F.coalesce("prev_students", F.lit(0)).cast("double")).alias("log_prev_students"),
        F.when(F.col("met").isNotNull(), (~F.col("met")).cast("double")).alias("label"))


def holdout(df: DataFrame, share: float = 0.2) -> DataFrame:
    """A stable split by city: the same cities are held out on every run."""
    return df.withColumn("held_out", F.pmod(F.xxhash64("city_id"), F.lit(100)) < int(share * 100))


def fit_risk(labelled: DataFrame, max_iter: int = 50):
    """A logistic regression of ``label`` on the features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=0.01),
    ]).fit(labelled).stages[-1]


def goal_miss_risk(students: DataFrame, city_goals: DataFrame, city_indicators: DataFrame,
                   max_iter: int = 50) -> tuple[DataFrame, float]:
    """Train a logistic regression on judged city-years (held-out cities
    excluded) and score every city-year with a goal.  Returns the scores
    (city_id, yr, risk, label, held_out) and the held-out area under ROC."""
    # One row per city and year; the features read it several times.
    rates = L.city_rates(students).where(F.col("city_id").isNotNull()).checkpoint()
    feats = holdout(risk_features(rates, city_goals, city_indicators))
    model = fit_risk(feats.where(F.col("label").isNotNull() & ~F.col("held_out")), max_iter)
    scored = feats.withColumn("risk", logistic_score(model))
    test = scored.where(F.col("label").isNotNull() & F.col("held_out"))
    return scored.select("city_id", "yr", "risk", "label", "held_out"), binned_auc(test)


def risk_backtest(students: DataFrame, city_goals: DataFrame, city_indicators: DataFrame,
                  year: int) -> tuple[DataFrame, float]:
    """Each city's risk of missing its goal of ``year`` as it stood a year before, and what happened.

    The model learns from the year before ``year``.  Results, indicators and goal
    reports of ``year`` and later decide only which cities are judged and which
    missed.  A goal first reported later counts as unknown, like missing results.
    Returns ``city_id``, ``risk`` and ``missed`` per judged city, and the area under ROC.
    When no goal was judged the year before, every risk is one half.
    """
    rates = L.city_rates(students).where(F.col("city_id").isNotNull()).checkpoint()
    judged = L.city_goal_gap(rates, city_goals).where(
        (F.col("yr") == year) & F.col("met").isNotNull()).select("city_id", (~F.col("met")).alias("missed"))
    # The year's own rates only say which cities to describe: features look at the years before.
    known = rates.withColumn("weighted_rate", F.when(F.col("yr") < year, F.col("weighted_rate")))
    feats = risk_features(known, city_goals.where(F.col("yr") < year),
                          city_indicators.where(F.col("yr") < year)).checkpoint()
    lessons = feats.where((F.col("yr") == year - 1) & F.col("label").isNotNull())
    risk = F.lit(0.5) if lessons.isEmpty() else logistic_score(fit_risk(lessons))
    scored = (judged.join(feats.where(F.col("yr") == year), "city_id", "left")
              .fillna(0.0, list(FEATURES)).select("city_id", risk.alias("risk"), "missed"))
    return scored, binned_auc(scored.withColumn("label", F.col("missed").cast("double")))


def logistic_score(lr_model, features=FEATURES):
    """The fitted model's probability of a miss as a built-in expression,
    1 / (1 + exp(-(intercept + coefficients . features))): scoring stays in
    generated code and needs no model object on the executors."""
    margin = F.lit(float(lr_model.intercept))
    for name, w in zip(features, lr_model.coefficients.toArray()):
        margin = margin + F.lit(float(w)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def binned_auc(scored: DataFrame, score: str = "risk", label: str = "label",
               bins: int = 1000) -> float:
    """Area under the ROC curve from a histogram of scores: the data is
    aggregated into at most ``bins`` rows, and pairs inside one bin count as
    half-ordered, so the value is exact up to the bin width."""
    hist = (scored.groupBy(F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("b"))
                  .agg(F.sum(label).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
                  .orderBy("b").collect())
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if not total_pos or not total_neg:
        return float("nan")
    below_neg, area = 0.0, 0.0
    for r in hist:
        area += r.pos * (below_neg + 0.5 * r.neg)
        below_neg += r.neg
    return area / (total_pos * total_neg)

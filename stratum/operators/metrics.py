"""Analytical operators: pass rates, means, trends, goal gaps and rankings.

Rates are additive in a few parts (students, passed, weight of all rows,
weight of passed rows), so every coarser level is computed by re-aggregating
a finer level.  Large inputs are reduced to one row per (city, year) with
partial (map-side) aggregation first; only that small result is joined to a
directory and rolled up, which keeps a hot city from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import safe_ratio

PARTS = ("students", "passed", "w_all", "w_passed", "x_all", "x_passed")

# Weights are summed as exact decimals: the sum does not depend on the order
# in which partial aggregates meet, so results are the same for any
# partitioning and equal rates tie exactly.
# Weights too large or too small for such a decimal are summed as doubles beside it.
EXACT_WEIGHT = "decimal(38,18)"
EXACT_FROM, EXACT_TO = 1e-6, 1e15


def rate_parts(students: DataFrame, by: Sequence[str], passed: str = "passed",
               weight: str = "weight", extra: Sequence[Column] = ()) -> DataFrame:
    """Additive parts of the literacy rate per ``by`` group (NULLs group),
    plus any ``extra`` aggregates computed in the same pass."""
    p, size = F.col(passed), F.abs(F.col(weight))
    exact = (size == 0) | size.between(EXACT_FROM, EXACT_TO)
    w = F.when(exact, F.col(weight).try_cast(EXACT_WEIGHT))
    x = F.when(~exact, F.col(weight).cast("double"))
    zero = F.lit(0).cast(EXACT_WEIGHT)
    return students.groupBy(*by).agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(p).alias("passed"),
        F.sum(w).alias("w_all"),
        F.coalesce(F.sum(F.when(p, w).otherwise(zero)), zero).alias("w_passed"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("x_all"),
        F.coalesce(F.sum(F.when(p, x)), F.lit(0.0)).alias("x_passed"),
        *extra,
    )


def rollup_parts(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-aggregate rate parts to the coarser grouping ``by``."""
    return parts.groupBy(*by).agg(*(F.sum(p).alias(p) for p in PARTS))


def total_weight(exact: str = "w_all", extreme: str = "x_all") -> Column:
    """The weight that two parts make up, as a double; zero when no row has a weight."""
    return F.coalesce(F.col(exact).cast("double"), F.lit(0.0)) + F.col(extreme)


def rates_from_parts(parts: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``rate`` = 100 * passed / students and ``weighted_rate`` = 100 * (weight
    of passed rows / weight of all rows), NULL when no row has a weight;
    ``keep`` names further part columns to carry along."""
    return parts.select(
        *by, "students", "passed", *keep,
        safe_ratio(F.col("passed").cast("double"), F.col("students").cast("double"), 100.0)
        .alias("rate"),
        # Ratio first, then scale: a group where every weighted row passed
        # gets exactly 100.0 (and none exactly 0.0), so equal rates tie.
        (F.lit(100.0) * F.try_divide(total_weight("w_passed", "x_passed"), total_weight()))
        .alias("weighted_rate"),
    )


def pass_rate(students: DataFrame, by: Sequence[str]) -> DataFrame:
    """Plain and weighted literacy rate per ``by`` group."""
    return rates_from_parts(rate_parts(students, by), by)


def first_attribute(dim: DataFrame, key: str, attr: str, alias: str | None = None) -> DataFrame:
    """One row per ``key`` with the smallest ``attr`` of its listings, so a
    repeated directory key cannot multiply the rows it is joined to."""
    return dim.groupBy(key).agg(F.min(attr).alias(alias or attr))


def assign(parts: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Attach a one-row-per-key mapping; unmatched or NULL keys get NULL."""
    return parts.join(mapping, on=key, how="left")


def weighted_mean(students: DataFrame, by: Sequence[str], value: str = "score",
                  weight: str = "weight") -> DataFrame:
    """Plain and weight-weighted mean of ``value`` per group, in double
    precision for values and weights of any size."""
    v, w = F.col(value).cast("double"), F.col(weight).cast("double")
    agg = students.groupBy(*by).agg(
        F.count(F.lit(1)).alias("students"),
        F.sum(v).alias("__sv"), F.count(v).alias("__nv"),
        F.sum(w * v).alias("__swv"), F.sum(F.when(v.isNotNull(), w)).alias("__sw"))
    return agg.select(
        *by, "students",
        F.try_divide(F.col("__sv").cast("double"), F.col("__nv").cast("double"))
        .alias(f"mean_{value}"),
        F.try_divide(F.col("__swv").cast("double"), F.col("__sw").cast("double"))
        .alias(f"weighted_mean_{value}"))


def previous_change(df: DataFrame, entity: Sequence[str], time: str,
                    measures: Sequence[str], changes: Sequence[str]) -> DataFrame:
    """For each row: the previous ``time`` of the same entity and the change
    of each measure since then (NULL when either side is NULL)."""
    w = Window.partitionBy(*entity).orderBy(time)
    out = df.withColumn(f"prev_{time}", F.lag(time).over(w))
    for m in measures:
        out = out.withColumn(f"prev_{m}", F.lag(m).over(w))
    for m, name in zip(measures, changes):
        out = out.withColumn(name, F.col(m) - F.col(f"prev_{m}"))
    return out


def latest_goal(goals_long: DataFrame, entity: Sequence[str], report: str = "yr",
                year: str = "goal_year", value: str = "goal_pct") -> DataFrame:
    """One goal per (entity, goal year): rows of the latest report count, and
    the largest non-NULL value among them wins (NULL if all are NULL)."""
    best = F.max(F.struct(F.col(report).alias("r"), F.col(value).alias("v")))
    return (goals_long.groupBy(*entity, year).agg(best.alias("__best"))
                      .select(*entity, year, F.col("__best.v").alias(value)))


def compare_to_goal(rates: DataFrame, goals: DataFrame, entity: Sequence[str],
                    time: str = "yr", year: str = "goal_year",
                    actual: str = "weighted_rate", goal: str = "goal_pct") -> DataFrame:
    """Left-join each rate row to its goal of the same year; add ``gap`` and
    ``met`` (NULL when either side is NULL)."""
    g = goals.withColumnRenamed(year, time)
    joined = rates.join(g, on=[*entity, time], how="left")
    return joined.select(
        *entity, time, actual, goal,
        (F.col(actual) - F.col(goal)).alias("gap"),
        (F.col(actual) >= F.col(goal)).alias("met"),
    )


def top_n(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order_by`` with a 1-based
    ``rank``.  The window group limit drops rows beyond ``n`` before the
    shuffle as well as after it."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
              .filter(F.col(rank) <= n))


def competition_rank(df: DataFrame, group: Sequence[str], value: str,
                     rank: str = "rank", size: str = "cities") -> DataFrame:
    """``rank`` = 1 + number of group rows with a strictly higher ``value``;
    ``size`` = rows in the group."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (df.withColumn(rank, F.rank().over(w).cast("int"))
              .withColumn(size, F.count(F.lit(1)).over(Window.partitionBy(*group))))


def linear_trend(df: DataFrame, entity: Sequence[str], x: str, y: str,
                 origin: int = 2000) -> DataFrame:
    """Ordinary least-squares line of ``y`` on integer ``x`` per entity, over
    rows with both set, for entities with at least two distinct ``x``.

    The sums are exact: ``x`` is centred on ``origin`` (small integers), and
    ``y`` and ``x * y`` are summed as decimals; the closed-form slope and
    intercept are then evaluated once in double precision.  The fit is
    therefore the same for any partitioning or row order.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc = (F.col(x) - F.lit(origin)).cast("decimal(10,0)")
    yd = F.col(y).cast("decimal(24,17)")
    sums = pts.groupBy(*entity).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_distinct(x).cast("int").alias("years_used"),
        F.sum(xc.cast("bigint")).cast("double").alias("sx"),
        F.sum((xc * xc).cast("bigint")).cast("double").alias("sxx"),
        F.sum(yd).cast("double").alias("sy"),
        F.sum(yd * xc).cast("double").alias("sxy"))
    n, sx, sxx, sy, sxy = (F.col(c) for c in ("n", "sx", "sxx", "sy", "sxy"))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    centred_intercept = (sy - F.col("slope") * sx) / n
    return (sums.where(F.col("years_used") >= 2)
                .withColumn("slope", slope)
                .withColumn("intercept", centred_intercept - F.col("slope") * F.lit(float(origin)))
                .select(*entity, "years_used", "slope", "intercept"))

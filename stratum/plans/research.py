"""Results of single children: how they grow at each school, and how to publish them safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators import metrics
from stratum.plans import literacy as L


def school_growth(students: DataFrame) -> DataFrame:
    """How far each school's children get compared with others who started alike.

    A child's peers are the results of the same year, by children whose latest earlier
    result is from the same year and lies in the same 25-point band.  Growth is the
    share of peers with a lower score, plus half of those with an equal one, in percent.
    Results without a school count as peers only.

    A few years and bands make huge groups of peers, so children are never ranked one by
    one: equal scores are counted first, then whole points, then scores within a point.
    """
    earlier = Window.partitionBy("student_id").orderBy("yr")
    group = ["yr", "prev_yr", "band"]
    held = (students.where("student_id is not null")
            .select("school_id", "yr", "score", F.lag("yr").over(earlier).alias("prev_yr"),
                    L.score_band(F.lag("score").over(earlier)).alias("band"))
            .where("prev_yr is not null")
            .groupBy(*group, "score", "school_id").agg(F.count("*").alias("n"))).checkpoint()
    scores = (held.groupBy(*group, "score").agg(F.sum("n").alias("equal"))
              .withColumn("point", L.score_band(F.col("score"), 1)))
    everyone = Window.partitionBy(*group)
    before = everyone.orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    points = scores.groupBy(*group, "point").agg(F.sum("equal").alias("n")).select(
        *group, "point", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("below"),
        F.sum("n").over(everyone).alias("peers"))
    lower = (Window.partitionBy(*group, "point").orderBy("score")
             .rowsBetween(Window.unboundedPreceding, -1))
    growth = scores.join(points, [*group, "point"]).select(
        *group, "score", (100 * (F.col("below") + F.coalesce(F.sum("equal").over(lower), F.lit(0))
                                 + F.col("equal") / 2) / F.col("peers")).alias("growth"))
    return (held.where("school_id is not null").join(growth, [*group, "score"])
            .groupBy("school_id", "yr")
            .agg(F.sum("n").alias("children"),
                 (F.sum(F.col("n") * F.col("growth")) / F.sum("n")).alias("mean_growth")))


def release_levels(students: DataFrame, directory: DataFrame, least: int = 10) -> DataFrame:
    """For each year, school and city the level at which its results may be published.

    Levels are school, city, state, region and nation.  A place publishes the results
    that no smaller place did, if there are at least ``least`` of them in a year.
    ``level`` is NULL where even the nation has too few; ``n`` counts the results.
    """
    cells = students.groupBy("yr", "school_id", "city_id").agg(F.count("*").alias("n"))
    cells = metrics.assign(metrics.assign(cells, L.city_state(directory), "city_id"),
                           L.city_region(directory), "city_id")
    cells = cells.withColumns({"level": F.lit(None).cast("string"), "place": F.lit(None).cast("string")})
    for level, column in (("school", "school_id"), ("city", "city_id"), ("state", "state_code"),
                          ("region", "region_name"), ("nation", None)):
        place = F.col(column) if column else F.lit(None).cast("string")
        waiting = F.col("level").isNull() & (place.isNotNull() if column else F.lit(True))
        sums = cells.where(waiting).groupBy("yr", place.alias("_place")).agg(F.sum("n").alias("_n"))
        enough = sums.where(F.col("_n") >= least).select(F.col("yr").alias("_yr"), "_place")
        found = waiting & F.col("_found")
        cells = (cells.join(enough.withColumn("_found", F.lit(True)),
                            F.col("yr").eqNullSafe(F.col("_yr")) & place.eqNullSafe(F.col("_place")), "left")
                 .withColumns({"level": F.when(found, level).otherwise(F.col("level")),
                               "place": F.when(found, place).otherwise(F.col("place"))})
                 .drop("_yr", "_place", "_found").checkpoint())
    return cells.select("yr", "school_id", "city_id", "n", "level", "place")


def release_results(students: DataFrame, levels: DataFrame) -> DataFrame:
    """Every result that may be published, with the place that hides its child."""
    keys = ("yr", "school_id", "city_id")
    known = levels.where("level is not null").select(
        *(F.col(c).alias(f"_{c}") for c in keys), "level", "place")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return students.join(known, same).select("yr", "level", "place", "score", "weight", "passed")

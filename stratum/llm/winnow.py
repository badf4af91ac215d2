"""Document fingerprints by winnowing, with built-in functions alone.

A text's words are hashed in overlapping runs.  Of every window of neighbouring run
hashes the smallest is chosen, the rightmost one of equals, and kept with its
position.  Any passage that two texts share and that spans a whole window therefore
leaves at least one common hash in both fingerprints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Words in a hashed run and runs in a window: passages of RUN + SPAN - 1 words are always found.
RUN, SPAN = 5, 8
#: Longer stretches without white space count as several words of so many characters.
WORD_CHARS = 16
#: Low bits of a choice that hold its position, counted down so that the rightmost is smallest.
POSITION_BITS = 24


def winnow(docs: DataFrame, text: str = "text", choices: str = "choices", run: int = RUN,
           span: int = SPAN) -> DataFrame:
    """``docs`` with the choices of each whole text in the array column ``choices``.

    Each is one number: the hash of a run of ``run`` words, letters' case aside, above
    the run's position.  A text with fewer words is one run; null, empty and blank texts
    have no choices.
    """
    low = (1 << POSITION_BITS) - 1
    words = docs.withColumn("_words", F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(rf"\S{{1,{WORD_CHARS}}}"),
                             F.lit(0)), lambda word: F.xxhash64(word)))

    def packed(position: Column) -> Column:
        value = F.xxhash64(*(F.get("_words", position + k) for k in range(run)))
        return value.bitwiseAND(F.lit(~low)).bitwiseOR(
            F.lit(low) - position.cast("long").bitwiseAND(F.lit(low)))

    count = F.size("_words")
    runs = words.withColumn("_runs", F.when(count > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(count - run, F.lit(0))), packed)).otherwise(
            F.array().cast("array<long>")))
    count = F.size("_runs")
    smallest = F.transform(
        F.sequence(F.lit(0), F.greatest(count - span, F.lit(0))),
        lambda start: F.least(*(F.get("_runs", start + k) for k in range(span))))
    return runs.withColumn(choices, F.when(count > 0, F.array_distinct(smallest))
                           .otherwise(F.col("_runs"))).drop("_words", "_runs")


def positions(choices: Column | str) -> Column:
    """The choices as an array of ``hash`` and ``position`` in words."""
    low = (1 << POSITION_BITS) - 1
    choices = F.col(choices) if isinstance(choices, str) else choices
    return F.transform(choices, lambda x: F.struct(
        F.shiftright(x, POSITION_BITS).alias("hash"),
        (F.lit(low) - x.bitwiseAND(F.lit(low))).cast("int").alias("position")))


def likeness(a: str, b: str) -> Column:
    """Twice the common hashes over all hashes of two fingerprints, wherever they stand.

    Two fingerprints without any choices are equal, so their likeness is 1.
    """
    left, right = (F.array_distinct(F.transform(c, lambda x: F.shiftright(x, POSITION_BITS)))
                   for c in (a, b))
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(left, right)) / total)


def digest(choices: str) -> Column:
    """A fingerprint as one short string, equal for equal hashes at equal positions."""
    return F.md5(F.array_join(F.col(choices).cast("array<string>"), ","))


def with_next(rows: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """``rows`` with the given columns of the row that has the next larger ``key``.

    After the last row comes the first.  ``key`` holds different integers.  Rows are cut
    into ranges of the key, each closed by a copy of the next range's first row, so one
    exchange suffices and no task sees more than a range.
    """
    spark = rows.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count)]
    found = rows.agg(F.min(key).alias("least"), F.percentile_approx(
        key, shares, 100 * count).alias("cuts")).first()
    if found.least is None:
        return rows.select("*", *(F.col(c).alias(prefix + c) for c in columns))
    cuts = sorted({int(c) for c in found.cuts} - {int(found.least)})
    step = max(1, math.isqrt(len(cuts)))
    groups = [cuts[k:k + step] for k in range(0, len(cuts), step)]
    at = F.col(key).cast("long")

    def passed(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound <= at))

    if cuts:
        heads = F.array(*(F.lit(group[0]) for group in groups))
        inner = F.array(*(F.array(*map(F.lit, group)) for group in groups))
        group = passed(heads)
        bucket = F.when(group == 0, 0).otherwise(
            (group - 1) * step + passed(F.get(inner, group - 1)))
        starts = F.array_contains(F.get(inner, F.greatest(group - 1, F.lit(0))), at)
    else:
        bucket, starts = F.lit(0), F.lit(False)
    place = lambda where, order, own: F.struct(
        where.cast("int").alias("bucket"), order.alias("order"), F.lit(own).alias("own"))
    rows = rows.withColumn("_bucket", bucket).withColumn("_place", F.explode(F.filter(F.array(
        place(F.col("_bucket"), at, True),
        F.when(starts, place(F.col("_bucket") - 1, at, False)),
        F.when(at == int(found.least), place(F.lit(len(cuts)), F.lit((1 << 63) - 1), False))),
        lambda x: x.isNotNull())))
    following = Window.partitionBy("_place.bucket").orderBy("_place.order")
    return (rows.select("*", *(F.lead(c).over(following).alias(prefix + c) for c in columns))
            .where("_place.own").drop("_bucket", "_place"))

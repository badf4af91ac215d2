"""Batch operators over the landing-folder log (one row per landed file).

A file body holds JSON objects, one per line.  Lines are split and inspected
with built-in higher-order functions inside each row, so a file never needs
a shuffle of its own lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import (is_json_object, iso_offset_timestamp, json_object_keys,
                                       non_blank_lines, utc_date)

# The seven fields the event stream declares.
EVENT_FIELDS = ("student_id", "city_id", "yr", "network", "score", "weight", "event_ts")

_MICROS_PER_HOUR = 3_600_000_000


def file_audit(files: DataFrame, name: str = "file_name", landed: str = "landed_at",
               body: str = "body") -> DataFrame:
    """Per file: non-blank lines, lines that are not one JSON object, and how
    many files of the whole log carry a byte-identical body.

    Bodies are compared by their SHA-256 digest, so the count and the join
    back to the files shuffle 32-byte keys instead of whole bodies (a false
    match would need a digest collision)."""
    lines = non_blank_lines(body)
    per_file = files.select(
        name, landed, F.sha2(F.col(body), 256).alias("__digest"),
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda x: ~is_json_object(x))).cast("bigint")
        .alias("bad_lines"))
    same = per_file.groupBy("__digest").agg(F.count(F.lit(1)).alias("same_body_files"))
    return per_file.join(same, on="__digest", how="left").select(
        name, landed, "lines", "bad_lines", "same_body_files")


def volume_alerts(files: DataFrame, days: int = 7, landed: str = "landed_at",
                  body: str = "body") -> DataFrame:
    """Per calendar day (UTC) from the first landing to the last: files, non-blank lines,
    the mean of lines over the ``days`` days before and an alert.

    The alert is 'low' under half of that mean, 'high' over twice of it.  Days without
    files count as zero; the first ``days`` days have nothing to be compared with."""
    daily = files.groupBy(utc_date(landed).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.size(non_blank_lines(body)).cast("bigint")).alias("lines")).checkpoint()
    calendar = (daily.agg(F.min("landing_date").alias("first"), F.max("landing_date").alias("last"))
                .select("first", F.explode(F.sequence("first", "last")).alias("landing_date")))
    earlier = daily.select("lines", F.explode(F.sequence(
        F.date_add("landing_date", 1), F.date_add("landing_date", days))).alias("landing_date"))
    earlier = earlier.groupBy("landing_date").agg(F.sum("lines").alias("before"))
    usual = F.when(F.col("landing_date") >= F.date_add("first", days),
                   F.coalesce("before", F.lit(0)) / F.lit(float(days)))
    counted = calendar.join(daily, "landing_date", "left").join(earlier, "landing_date", "left")
    return counted.select(
        "landing_date", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("lines", F.lit(0)).alias("lines"), usual.alias("usual_lines")).withColumn(
        "alert", F.when(F.col("lines") < F.col("usual_lines") / 2, "low")
                  .when(F.col("lines") > F.col("usual_lines") * 2, "high"))


def arrival_lag(files: DataFrame, late_after_hours: float = 24.0, name: str = "file_name",
                landed: str = "landed_at", body: str = "body") -> DataFrame:
    """Per landing date (UTC): files, events, late events and the largest lag
    between event time and landing time, in hours.

    An event is a line that is a JSON object whose ``event_ts`` is ISO-8601
    text with an offset.  Lags are computed inside each file's row; only the
    per-file summaries are aggregated by date.
    """
    def lag(line):
        ts = iso_offset_timestamp(F.get_json_object(line, "$.event_ts"))
        return F.when(is_json_object(line),
                      F.unix_micros(F.col(landed)) - F.unix_micros(ts))

    lags = F.filter(F.transform(non_blank_lines(body), lag), lambda x: x.isNotNull())
    late_us = int(late_after_hours * _MICROS_PER_HOUR)
    per_file = files.select(
        utc_date(landed).alias("landing_date"),
        F.size(lags).alias("events"),
        F.size(F.filter(lags, lambda x: x > F.lit(late_us))).alias("late_events"),
        F.array_max(lags).alias("max_lag_us"))
    return per_file.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("late_events").cast("bigint").alias("late_events"),
        (F.max("max_lag_us") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lag_hours"))


def extra_fields(files: DataFrame, declared: Sequence[str] = EVENT_FIELDS,
                 name: str = "file_name", body: str = "body") -> DataFrame:
    """Top-level event fields the declared schema does not name: events
    carrying each and distinct files holding such events."""
    keys = files.select(name, F.explode(non_blank_lines(body)).alias("line")).select(
        name, F.explode(F.array_distinct(json_object_keys("line"))).alias("field"))
    return (keys.where(~F.col("field").isin(list(declared)))
                .groupBy("field").agg(F.count(F.lit(1)).alias("events"),
                                      F.count_distinct(name).alias("files")))

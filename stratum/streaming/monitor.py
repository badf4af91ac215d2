"""Ingestion that keeps the figures of every batch in a table.

Spark itself remembers only the latest batches of a running stream.  Here each batch
writes its events and its figures into partitions of its own number.  A batch that is
replayed after a failure replaces both, so neither table loses or repeats a row,
however long the stream runs and however often it is restarted.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.streaming.ingest import drain, read_landing, small_file_settings
from stratum.streaming.stateful import foreach_batch, write_batch_partition

log = logging.getLogger(__name__)

FIGURES = "started_at timestamp, input_rows bigint, duration_ms bigint"


def monitored_ingest(spark: SparkSession, landing: str, events_path: str, figures_path: str,
                     checkpoint: str, every: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append landed events to ``events_path`` and each batch's figures to ``figures_path``."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        started, clock = datetime.now(timezone.utc), time.monotonic()
        counted = Observation()
        write_batch_partition(batch.observe(counted, F.count(F.lit(1)).alias("rows")),
                              events_path, batch_id)
        rows = counted.get["rows"]
        figures = [(started, rows, round(1000 * (time.monotonic() - clock)))]
        write_batch_partition(spark.createDataFrame(figures, FIGURES).coalesce(1),
                              figures_path, batch_id)
        log.info("batch %d: %d rows", batch_id, rows)

    events = read_landing(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return foreach_batch(events, take_in, checkpoint, every)


def batch_report(spark: SparkSession, figures_path: str) -> DataFrame:
    """One row per batch, numbered from 1: when it began, its rows, its duration and all rows so far.

    Should a clock go back between batches, a batch counts as begun with the one before."""
    try:
        figures = spark.read.schema(f"{FIGURES}, batch_id bigint").parquet(figures_path)
    except AnalysisException:  # no batch yet
        figures = spark.createDataFrame([], f"{FIGURES}, batch_id bigint")
    # One row per batch: small next to what the batches took in.
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return figures.select(
        F.row_number().over(Window.orderBy("batch_id")).cast("bigint").alias("batch_no"),
        F.max("started_at").over(so_far).alias("started_at"), "input_rows", "duration_ms",
        F.sum("input_rows").over(so_far).alias("total_rows"))


def drain_monitored(spark: SparkSession, landing: str, events_path: str, figures_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> int:
    """Take in all files present and return the rows that this run took in."""
    def total() -> int:
        return batch_report(spark, figures_path).agg(F.sum("input_rows")).first()[0] or 0

    before = total()
    with small_file_settings(spark, landing):
        drain(monitored_ingest(spark, landing, events_path, figures_path, checkpoint,
                               max_files_per_trigger=max_files_per_trigger))
    rows = total() - before
    log.info("this run took in %d rows", rows)
    return rows

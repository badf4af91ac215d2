"""Landing folder -> raw events table, incrementally and restartably.

Files in the landing folder are immutable and uniquely named.  The file
source lists new files on each trigger and records them in the checkpoint,
so a restarted query resumes without reading a file twice or skipping one.
Each non-blank line of a file is one JSON event decoded against a declared
schema: missing, NULL or mistyped fields become NULL, a line that is not a
JSON object becomes an all-NULL row, and extra fields are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from stratum.functions.columns import decode_json_object, has_text
from stratum.sources.lake import RAW, Lake

# The declared seven-field event schema.  The file source reads every field
# as nullable; required fields are checked downstream.
EVENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("network", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("event_ts", T.StringType()),
])

REQUIRED_FIELDS = ("student_id", "city_id", "yr", "event_ts")

log = logging.getLogger(__name__)

# Name of the observed metric counting decoded (non-blank) lines.
LINES_METRIC = "landed_lines"


def decode_lines(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA,
                 line: str = "value") -> DataFrame:
    """One decoded row per non-blank line (see ``decode_json_object``)."""
    text = lines.where(has_text(line)).select(F.col(line).alias("__line"))
    if text.isStreaming:
        # Non-blank lines per micro-batch, reported in the query's progress.
        text = text.observe(LINES_METRIC, F.count(F.lit(1)).alias("lines"))
    return text.select(*decode_json_object("__line", schema))


def read_landing(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA,
                 max_files_per_trigger: int | None = None, decoder: str = "exact",
                 archive: str | None = None, by_line: bool = False) -> DataFrame:
    """A streaming DataFrame of the events landed in ``path``.

    Files are read whole, which takes a fraction of the time that opening a small
    file line by line does.  ``by_line`` is for compressed files and for
    files too large for a task's memory.

    ``decoder="exact"`` (the default) reads lines as text and decodes each
    with exact JSON type rules.  ``decoder="reader"`` uses Spark's JSON file
    source with the declared schema, which also turns a JSON number in a
    text field into its text and the string "NaN" in a number field into
    NaN.

    ``archive`` names a folder on the same storage, outside of ``path``, to which
    the file source moves the files of finished batches.  Listing then takes time by
    the new files, not by all that ever landed.  Give each landing folder a
    single stream if it is archived.
    """
    options = {}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    if max_files_per_trigger:
        # What was listed is kept until a batch takes it, so the folder is not listed for every batch.
        options |= {"maxFilesPerTrigger": str(max_files_per_trigger),
                    "maxCachedFiles": str(2 ** 31 - 1)}
    if decoder == "reader":
        return (spark.readStream.options(**options).schema(schema)
                .option("mode", "PERMISSIVE").json(path))
    if by_line:
        return decode_lines(spark.readStream.options(**options).text(path), schema)
    # Lines end as they do for Spark's text source, which also skips a byte order mark.
    text = F.regexp_replace("body", "^\uFEFF", "")
    lines = read_landing_files(spark, path, **options).select(
        F.explode(F.split(text, "\r\n|\r|\n")).alias("value"))
    return decode_lines(lines, schema)


_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


def read_landing_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A streaming DataFrame with one row per landed file: ``file_name`` and
    its whole text ``body``.  ``options`` are those of Spark's file source."""
    # Spark's text source sets up a line reader and its codecs for every file, which takes
    # several times as long as reading a small file.
    raw = spark.readStream.format("binaryFile").schema(_FILE).options(**options).load(path)
    name = F.col("_metadata.file_name")
    packed = F.raise_error(F.concat(F.lit("compressed files are only read by line: "), name))
    return raw.select(name.alias("file_name"), F.when(name.rlike(_COMPRESSED), packed)
                      .otherwise(F.col("content").cast("string")).alias("body"))


#: Settings under which a stream over many small files runs.  By default Spark counts
#: opening a file like reading 4 MB, so every 32 files become a task and an output file.
SMALL_FILES = {"spark.sql.files.openCostInBytes": str(64 * 1024)}
#: On a disk, the driver looks up a batch's files faster than tasks can report them to it.
#: Object stores answer slowly, so there the look-up stays a parallel job.
ON_DISK = {"spark.sql.sources.parallelPartitionDiscovery.threshold": str(2 ** 31 - 1)}


@contextmanager
def small_file_settings(spark: SparkSession, landing: str) -> Iterator[None]:
    """Settings of the session for streams over the landing folder that run within.

    The file source asks its session for them at every batch, not only at the start."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    wanted = SMALL_FILES | (ON_DISK if files.getUri().getScheme() == "file" else {})
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def start_sink(sdf: DataFrame, table: str, checkpoint: str, every: str | None = None,
               fmt: str = "parquet", mode: str = "append",
               query_name: str | None = None, path: str | None = None) -> StreamingQuery:
    """Append a stream to a catalog table, position kept in ``checkpoint``.

    ``every`` is a processing-time trigger such as ``"10 seconds"`` for
    always-on ingestion; without it the query drains what is present and
    stops.  ``path`` fixes where a new table keeps its files.
    """
    writer = (sdf.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if path:
        writer = writer.option("path", path)
    return writer.toTable(table)


def append_stream(sdf: DataFrame, table: str, checkpoint: str, every: str | None = None,
                  fmt: str = "parquet", path: str | None = None) -> StreamingQuery:
    """Append events, unchanged, to a table; the position is kept in
    ``checkpoint`` so a rerun resumes where the last one stopped."""
    return start_sink(sdf, table, checkpoint, every, fmt=fmt, mode="append", path=path)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Block until a drain-and-stop query has processed all present files."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def batch_input_rows(progress) -> int:
    """Input rows of one micro-batch: the decoded non-blank lines when the
    stream observed them, else the rows the source read."""
    observed = (progress.observedMetrics or {}).get(LINES_METRIC)
    if observed is not None and observed["lines"] is not None:
        return int(observed["lines"])
    return int(progress.numInputRows)


def input_rows(query: StreamingQuery) -> int:
    """Input rows over the latest micro-batches of one run (an idle run reports a
    single zero-row batch).  ``recentProgress`` keeps the last
    ``spark.sql.streaming.numRecentProgressUpdates`` batches;
    ``monitor.monitored_ingest`` keeps the figures of all."""
    return sum(batch_input_rows(p) for p in query.recentProgress)


def progress_report(spark: SparkSession, runs) -> DataFrame:
    """Per recent micro-batch of each run (1-based): batch id, trigger time, input
    rows and trigger duration in milliseconds (0 when not reported).  Built
    from the queries' progress records, which are small metadata."""
    rows = []
    for i, q in enumerate(runs, start=1):
        for p in q.recentProgress:
            rows.append((i, int(p.batchId), p.timestamp, batch_input_rows(p),
                         int((p.durationMs or {}).get("triggerExecution", 0))))
    return spark.createDataFrame(
        rows, "run int, batch_id bigint, timestamp string, input_rows bigint, duration_ms bigint")


class ProgressLog(StreamingQueryListener):
    """Input rows per micro-batch of every query of the session, for
    always-on queries whose ``recentProgress`` keeps only the latest
    batches.  Register with ``spark.streams.addListener``."""

    def __init__(self):
        self.batches: dict[str, list[tuple[int, int]]] = {}

    def onQueryStarted(self, event) -> None:
        self.batches.setdefault(str(event.id), [])

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.batches.setdefault(str(p.id), []).append((int(p.batchId), batch_input_rows(p)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def input_rows(self, query: StreamingQuery) -> int:
        """Input rows over every reported batch of ``query`` (each batch
        once, even if reported twice)."""
        return sum(dict(self.batches.get(str(query.id), [])).values())


#: The driver plans a batch file by file, and a restarted stream plans its last batch once more
#: even if that was finished.  So more files make more batches, not larger ones.
FILES_PER_BATCH = 50_000


@dataclass
class IngestRun:
    """Outcome of one drain of the landing folder."""

    query: StreamingQuery
    input_rows: int
    table: str
    table_rows: int | None


def ingest_stream(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                  table: str = "events", schema: T.StructType = EVENT_SCHEMA,
                  every: str | None = None, by_line: bool = False,
                  max_files_per_trigger: int = FILES_PER_BATCH) -> IngestRun:
    """Drain the landing folder into the raw events table and report the
    rows processed and the rows the table holds afterwards (``None`` when it
    does not exist).  Each line taken in is one row, so the rows processed are
    those by which the table grew, in however many batches."""
    lake.ensure_layer(spark, RAW)
    full = lake.table_name(RAW, table)
    # A later process finds the table and the position of an earlier one.
    lake.attach(spark, RAW, table)
    before = lake.row_count(spark, RAW, table) or 0
    with small_file_settings(spark, landing):
        events = read_landing(spark, landing, schema, max_files_per_trigger, by_line=by_line)
        query = drain(append_stream(events, full, checkpoint, every, path=lake.location(RAW, table)))
    rows = lake.row_count(spark, RAW, table)
    run = IngestRun(query, (rows or 0) - before, full, rows)
    if run.table_rows is None:
        log.info("%s: %d rows processed; the table does not exist yet", full, run.input_rows)
    else:
        log.info("%s: %d rows processed, %d rows in the table", full, run.input_rows,
                 run.table_rows)
    return run

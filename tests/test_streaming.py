"""Streaming jobs over small landing folders written by the tests.

The event lines below are made up for the tests (ids, cities, scores)."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from stratum.sources.lake import RAW, Lake
from stratum.streaming import monitor
from stratum.streaming.ingest import append_stream, drain, ingest_stream, read_landing


def event(student="s1", city="c1", yr=2025, score=750.0, weight=1.0, ts="2025-03-01T10:00:00+00:00", **extra):
    d = {"student_id": student, "city_id": city, "yr": yr, "network": "municipal",
         "score": score, "weight": weight, "event_ts": ts, **extra}
    return json.dumps({k: v for k, v in d.items() if v is not ...})


def land(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def fresh(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/landing")
    return root, f"{root}/landing", Lake.for_run(spark)


def test_decoding_rules(spark):
    root, landing, lake = fresh(spark)
    land(landing, "a.json",
         event(student=...),                       # missing id
         '{"student_id": "s2", "yr": "2025", "score": "n/a", "device": {"os": "x"}}',
         '{"student_id": "s3", "city_id": "c1", "yr": 20',   # truncated
         "   ",
         event(student="s4", notes="long text"))
    run = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    rows = lake.read(spark, RAW, "events").collect()
    assert run.input_rows == 4 and run.table_rows == 4
    by_id = {r.student_id: r for r in rows}
    assert by_id[None].city_id in ("c1", None)
    assert by_id["s2"].yr is None and by_id["s2"].score is None
    assert by_id["s4"].score == 750.0
    assert sum(all(v is None for v in r) for r in rows) == 1


def test_restart_reads_each_file_once(spark):
    root, landing, lake = fresh(spark)
    land(landing, "f1.json", event("a"), event("b"))
    first = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    again = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    land(landing, "f2.json", event("c"))
    third = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    assert [first.input_rows, again.input_rows, third.input_rows] == [2, 0, 1]
    assert sorted(r.student_id for r in lake.read(spark, RAW, "events").collect()) == ["a", "b", "c"]


def test_empty_landing_folder(spark):
    root, landing, lake = fresh(spark)
    run = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    assert run.input_rows == 0
    assert run.table_rows in (0, None)


def test_progress_report_per_run(spark):
    from stratum.streaming.ingest import progress_report
    root, landing, lake = fresh(spark)
    land(landing, "p1.json", event("a"), "{broken")
    first = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    idle = ingest_stream(spark, landing, lake, f"{root}/ckpt")
    report = progress_report(spark, [first.query, idle.query])
    totals = {r.run: r.total for r in report.groupBy("run").agg(F.sum("input_rows").alias("total")).collect()}
    assert totals == {1: 2, 2: 0}


def test_exact_decoding_of_mistyped_fields(spark):
    root, landing, lake = fresh(spark)
    land(landing, "t.json",
         '{"student_id": 12345, "city_id": "c1", "yr": 2025.0, "score": "NaN", "weight": 1}',
         '{"student_id": "s9", "yr": 99999999999, "score": 700, "weight": 1e0, "event_ts": 5}',
         '[{"student_id": "s8"}, {"student_id": "s7"}]')
    ingest_stream(spark, landing, lake, f"{root}/ckpt")
    rows = {r.city_id or r.student_id or "none": r for r in lake.read(spark, RAW, "events").collect()}
    a = rows["c1"]
    assert (a.student_id, a.yr, a.score, a.weight) == (None, None, None, 1.0)
    b = rows["s9"]
    assert (b.yr, b.score, b.weight, b.event_ts) == (None, 700.0, 1.0, None)
    assert all(v is None for v in rows["none"])


def test_always_on_ingest_with_progress_listener(spark):
    import time
    from stratum.streaming.ingest import ProgressLog, append_stream, read_landing
    root, landing, lake = fresh(spark)
    lake.ensure_layer(spark, RAW)
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        query = append_stream(read_landing(spark, landing), lake.table_name(RAW, "live"),
                              f"{root}/ckpt", every="1 second")
        try:
            land(landing, "w1.json", event("a"), event("b"))
            query.processAllAvailable()
            land(landing, "w2.json", event("c"), "", "{oops")
            query.processAllAvailable()
        finally:
            query.stop()
        deadline = time.time() + 10
        while log.input_rows(query) < 4 and time.time() < deadline:
            time.sleep(0.2)  # listener events arrive asynchronously
        assert log.input_rows(query) == 4
        assert lake.read(spark, RAW, "live").count() == 4
    finally:
        spark.streams.removeListener(log)


def test_batch_figures_survive_many_batches_and_restarts(spark):
    root, landing, _ = fresh(spark)
    figures = f"{root}/figures"

    def run() -> int:
        return monitor.drain_monitored(spark, landing, f"{root}/events", figures, f"{root}/ckpt",
                                       max_files_per_trigger=1)

    assert run() == 0 and monitor.batch_report(spark, figures).isEmpty()
    for k in range(104):
        land(landing, f"{k:03d}.json", event(str(k)), *["not an object"] * (k % 2))
    assert run() == 156
    land(landing, "later.json", event("x"), "")
    assert run() == 1 and run() == 0
    # A batch whose last step was lost is taken in again.
    last = max(os.listdir(f"{root}/ckpt/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{root}/ckpt/commits/{name}"):
            os.remove(f"{root}/ckpt/commits/{name}")
    assert run() == 0
    rows = sorted(monitor.batch_report(spark, figures).collect(), key=lambda r: r.batch_no)
    assert [r.batch_no for r in rows] == list(range(1, 106))
    assert [r.total_rows for r in rows] == list(np.cumsum([r.input_rows for r in rows]))
    assert all(a.started_at <= b.started_at for a, b in zip(rows, rows[1:]))
    assert rows[-1].total_rows == spark.read.parquet(f"{root}/events").count() == 157


def test_finished_files_move_to_the_archive(spark):
    root, landing, _ = fresh(spark)
    os.makedirs(f"{root}/archive")
    names = [f"{k}.json" for k in range(3)]
    for name in names:
        land(landing, name, event(name))
        drain(append_stream(read_landing(spark, landing, archive=f"{root}/archive"), "archived",
                            f"{root}/ckpt", path=f"{root}/events"))
    assert spark.read.parquet(f"{root}/events").count() == 3
    kept = {f for _, _, files in os.walk(f"{root}/archive") for f in files if f.endswith(".json")}
    waiting = {f for f in os.listdir(landing) if f.endswith(".json")}
    assert kept | waiting == set(names) and not kept & waiting and kept


def test_many_small_files_make_few_tasks(spark, tmp_path):
    """640 files are read by a task for each core, not by one for every 32 files."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in range(640):
        (landing / f"{k}.json").write_text('{"student_id": "%d"}' % k)
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    lake = Lake.for_run(spark)
    assert ingest_stream(spark, str(landing), lake, str(tmp_path / "position")).input_rows == 640
    assert len(lake.read(spark, RAW, "events").inputFiles()) <= 8
    assert spark.conf.get(key) == before


def test_files_read_whole_give_the_same_rows_as_line_by_line(spark, capsys):
    """All kinds of line ends, a byte order mark, an empty file and bytes that are no text."""
    root, landing, lake = fresh(spark)
    for k, body in enumerate([f"\ufeff{event('a')}\r\n{event('b')}\r{event('c')}\n\n", "", event("d"),
                              f"{event('e')}\n   \n{{broken"]):
        with open(f"{landing}/{k}.json", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    with open(f"{landing}/bytes.json", "wb") as fh:
        fh.write(b"\xff\xfe\n")  # made up: not valid UTF-8
    rows = []
    for by_line in (False, True):
        run = ingest_stream(spark, landing, lake, f"{root}/{by_line}", f"events_{by_line}".lower(),
                            by_line=by_line)
        assert run.input_rows == 7
        run.query.explain()
        assert ("FileScan text" in capsys.readouterr().out) == by_line
        rows.append(sorted(map(str, lake.read(spark, RAW, f"events_{by_line}".lower()).collect())))
    assert rows[0] == rows[1]


def test_a_drain_takes_many_files_in_bounded_batches(spark):
    root, landing, lake = fresh(spark)
    for i in range(5):
        land(landing, f"f{i}.json", event(f"s{i}"))
    run = ingest_stream(spark, landing, lake, f"{root}/ckpt", max_files_per_trigger=2)
    assert [p.numInputRows for p in run.query.recentProgress if p.numInputRows] == [2, 2, 1]
    again = ingest_stream(spark, landing, lake, f"{root}/ckpt", max_files_per_trigger=2)
    assert (run.input_rows, again.input_rows) == (5, 0)
    rows = lake.read(spark, RAW, "events").collect()
    assert sorted(r.student_id for r in rows) == [f"s{i}" for i in range(5)]

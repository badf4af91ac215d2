"""A lake outlives the process that wrote it."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from stratum.functions.columns import (decode_json_object, has_text, is_json_object,
                                       iso_offset_timestamp)
from stratum.streaming.ingest import EVENT_SCHEMA

RUN = """
import sys
from stratum.session import build_session
from stratum.sources.lake import CLEAN, Lake
from stratum.streaming.ingest import ingest_stream
root, rows = sys.argv[1], int(sys.argv[2])
spark = build_session("run", master="local[2]", conf={
    "spark.checkpoint.dir": f"{root}/work", "spark.sql.warehouse.dir": f"{root}/warehouse",
    "spark.sql.shuffle.partitions": "2"})
lake = Lake.from_session(spark)
lake.write_snapshot(spark.range(rows), CLEAN, "numbers")
run = ingest_stream(spark, f"{root}/landing", lake, f"{root}/position")
print("RESULT", lake.row_count(spark, CLEAN, "numbers"), run.input_rows, run.table_rows)
"""


def _run(root: Path, rows: int) -> list[int]:
    done = subprocess.run([sys.executable, "-c", RUN, str(root), str(rows)], capture_output=True,
                          text=True, timeout=300, cwd=Path(__file__).resolve().parents[1])
    assert done.returncode == 0, done.stderr[-2000:]
    return [int(x) for x in done.stdout.split("RESULT")[1].split()]


def test_second_process_replaces_snapshots_and_resumes_the_stream(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in range(2):  # events made up for this test
        (landing / f"{k}.json").write_text(json.dumps({"student_id": str(k), "yr": 2025}))
    assert _run(tmp_path, 5) == [5, 2, 2]
    (landing / "2.json").write_text(json.dumps({"student_id": "2", "yr": 2025}))
    assert _run(tmp_path, 3) == [3, 1, 3]


def test_one_rule_says_what_an_event_line_is(spark):
    # Lines made up for this test, some deliberately broken, and whether each is one object.
    lines = [('{"student_id": "a"}', True), ('  {"student_id": "a"}\r', True), ("{}", True),
             ('{"student_id": "a"} more', False), ('{"student_id": "a"}{"yr": 1}', False),
             ('{"student_id": "a"},{"yr": 1}', False), ("{'student_id': 'a'}", False),
             ('{"yr": 1, "yr": 2}', False), ('["a"]', False), ('"a"', False), ("3", False),
             ('{"student_id": "a"', False), ('{"student_id": "a"},1] x', False),
             ('{"student_id": "a"},1] {}', False)]
    rows = spark.createDataFrame(lines, "line string, expected boolean").select(
        "expected", is_json_object("line").alias("found"),
        *decode_json_object("line", EVENT_SCHEMA)).collect()
    assert [r.found for r in rows] == [r.expected for r in rows]
    assert all(r.student_id is None for r in rows if not r.expected)
    blank = spark.createDataFrame([("\t",), (" ",), ("",), ("\r",), ("x",)], "line string")
    assert [r[0] for r in blank.select(has_text("line")).collect()] == [False] * 4 + [True]


def test_every_form_of_utc_offset_is_read(spark):
    texts = ["2025-03-01T10:00:00+00:00", "2025-03-01T10:00+00:00", "2025-03-01T07:00:00-0300",
             "2025-03-01T07:00-03", "2025-03-01T10:00:00.000Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_seconds(iso_offset_timestamp("t"))).collect()
    assert {r[0] for r in rows} == {1740823200}

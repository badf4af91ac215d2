"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from stratum.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_runnable_jobs():
    jobs = available_jobs()
    assert "city_pass_rate" in jobs and "build_clean_layer" not in jobs


def test_job_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/national"
    assert main(["job", "national_pass_rate", "--data", data_dir("sf0.001"), "--out", out,
                 "--lake", "cli"]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.yr for r in rows) == [2022, 2023, 2024, 2025]

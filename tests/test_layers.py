"""The raw layer: exact copies with lineage, replaced on rerun, and the
freshness report read back from the stamped columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.sources.inputs import BATCH_SOURCES, read_input
from stratum.sources.lake import RAW, Lake
from tests.conftest import data_dir


def test_raw_copies_are_exact_and_stamped(spark):
    path = data_dir("sf0.001")
    lake = Lake.for_run(spark)
    report = {r.table_name: r for r in jobs.ingest_manifest(spark, path, lake).collect()}
    assert set(report) == set(BATCH_SOURCES)
    for name in ("assessments", "state_directory", "city_goals"):
        source = read_input(spark, path, name)
        copy = lake.read(spark, RAW, name)
        stamps = copy.agg(F.count_distinct("_ingested_at").alias("t"),
                          F.count_distinct("_source_table").alias("s"),
                          F.first("_source_table").alias("name")).first()
        assert (stamps.t, stamps.s, stamps.name) == (1, 1, name)
        body = copy.drop("_ingested_at", "_source_table")
        assert body.columns == source.columns
        assert body.exceptAll(source).count() == 0 and source.exceptAll(body).count() == 0
        assert report[name].rows == source.count()


def test_rerun_replaces_rows(spark):
    path = data_dir("sf0.001")
    lake = Lake.for_run(spark)
    jobs.ingest_manifest(spark, path, lake, names=("state_goals",))
    first = lake.read(spark, RAW, "state_goals").drop("_ingested_at").collect()
    jobs.ingest_manifest(spark, path, lake, names=("state_goals",))
    second = lake.read(spark, RAW, "state_goals").drop("_ingested_at").collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(first, key=key) == sorted(second, key=key)


def test_freshness_reports_rows_and_load_time(spark):
    path = data_dir("sf0.001")
    got = {r.source_table: r for r in jobs.source_freshness(spark, path).collect()}
    assert set(got) == set(BATCH_SOURCES)
    for name, r in got.items():
        assert r.rows == read_input(spark, path, name).count()
        assert r.last_ingested_at is not None


def test_fixed_load_time(spark):
    lake = Lake.for_run(spark)
    jobs.ingest_manifest(spark, data_dir("sf0.001"), lake, names=("national_goals",),
                         at="2025-01-01 00:00:00")
    t = lake.read(spark, RAW, "national_goals").select("_ingested_at").distinct().collect()
    assert [str(r[0]) for r in t] == ["2025-01-01 00:00:00"]


def _folder_with_empty(spark, empty: str) -> str:
    """A copy of the smallest table set in which ``empty`` has no rows."""
    import tempfile
    from stratum.sources.inputs import RAW_INPUTS
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_INPUTS:
        df = read_input(spark, data_dir("sf0.001"), name)
        (df.limit(0) if name == empty else df).write.parquet(f"{root}/{name}.parquet")
    return root


def test_city_sample_fails_without_ids(spark):
    import pytest
    folder = _folder_with_empty(spark, "city_indicators")
    with pytest.raises(ValueError):
        jobs.city_id_sample(spark, folder)

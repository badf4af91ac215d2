"""Readers see a load as a whole or not at all."""

from __future__ import annotations

import pytest

from stratum.plans import publish
from stratum.plans import literacy as L
from stratum.sources.inputs import BATCH_SOURCES, read_input
from stratum.sources.lake import Lake
from tests.conftest import data_dir


def test_only_sound_loads_are_published(spark, monkeypatch):
    lake = Lake.for_run(spark)
    whole = {name: read_input(spark, data_dir("sf0.001"), name) for name in BATCH_SOURCES}
    results = whole["assessments"]
    assert publish.published(spark, lake) == {}
    assert not publish.load_and_publish(spark, lake, whole | {"state_goals": whole["state_goals"].limit(0)}, 1)
    assert publish.published(spark, lake) == {}
    assert publish.load_and_publish(spark, lake, whole | {"assessments": results.where("yr < 2025")}, 2)
    began = publish.published(spark, lake)

    def seen() -> set[tuple[str, int]]:
        return {(r.table_name, r.load_no) for r in publish.release(spark, lake).collect()}

    names = ("states", "cities", "goals", "students")
    assert seen() == {(n, 2) for n in names}
    assert not publish.load_and_publish(spark, lake, whole | {"assessments": results.where("yr = 2025")}, 3)

    with monkeypatch.context() as patch:  # broken off between building and publishing
        def broken(*_):
            raise KeyboardInterrupt
        patch.setattr(publish, "quality_report", broken)
        with pytest.raises(KeyboardInterrupt):
            publish.load_and_publish(spark, lake, whole, 4)
    assert seen() == {(n, 2) for n in names}
    assert publish.load_and_publish(spark, lake, whole, 4)
    assert seen() == {(n, 4) for n in names}
    now = publish.published(spark, lake)["students"]
    assert now.count() == L.clean_students(results).count()
    assert began["students"].count() == now.where("yr < 2025").count() < now.count()

    log = {r.load_no: (r.accepted, r.reason) for r in publish.load_log(spark, lake).collect()}
    assert log == {1: (False, "state_goals is empty"), 2: (True, ""), 4: (True, ""),
                   3: (False, "no results of 2022; no results of 2023; no results of 2024")}
    publish.return_to(spark, lake, 2)
    assert seen() == {(n, 2) for n in names}
    with pytest.raises(ValueError):
        publish.return_to(spark, lake, 3)

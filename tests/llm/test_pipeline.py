"""Each stage of the corpus pipeline on small documents, with odd ones among them."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"w{k}" for k in range(300)]
#: Columns that the stages' own operators also use.
CLASHING = ("score", "toxic", "severity", "n_words", "n_removed", "_chunk", "class_id", "piece", "bucket")


@pytest.fixture(scope="module")
def folder(spark):
    """Documents and labels made up for these tests: junk in capitals, stand-ins for insults."""
    draw = random.Random(6)
    rows, labels = [], []
    for k in range(400):
        words = draw.choices(WORDS, k=50)
        if k % 4 == 1:
            words = [w.upper() + "!!" for w in words]
        if k % 7 == 3:
            words[5:5] = ["grumbo", "snarfle"]
        rows.append([k, " ".join(words)])
        labels.append((k, int(k % 4 != 1), int(k % 7 == 3)))
    rows += [[1000, None], [1001, ""], [1002, " \t"], [1003, rows[0][1]], [1004, rows[0][1]],
             [1005, rows[2][1].replace("w", "v", 1)], [1006, "w1 w2 " + rows[4][1] + " w3"],
             [1007, " ".join(draw.choices(WORDS, k=30_000))]]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(k, t, "s", None, len(t or "")) for k, t in rows],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    docs.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING)).repartition(3).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _kept(spark, docs, folder, stage) -> dict[int, tuple]:
    """What a stage keeps; all columns but text and n_chars must be as they were."""
    out = stage(spark, docs, folder)
    assert out.schema.names == docs.schema.names
    before = {r.doc_id: r for r in docs.collect()}
    rows = out.collect()
    for row in rows:
        assert all(row[c] == before[row.doc_id][c] for c in docs.columns if c not in ("text", "n_chars"))
    found = {r.doc_id: r.text for r in rows}
    assert len(found) == len(rows) and stage(spark, docs.limit(0), folder).isEmpty()
    return found


def test_quality_drops_junk_alone(spark, docs, folder):
    kept = _kept(spark, docs, folder, corpus_pipeline.keep_good)
    assert {k for k in range(400) if k not in kept} == set(range(1, 400, 4))
    assert {1003, 1004, 1005, 1006, 1007} <= kept.keys()


def test_toxicity_drops_insults_alone(spark, docs, folder):
    kept = _kept(spark, docs, folder, corpus_pipeline.keep_harmless)
    assert {r.doc_id for r in docs.collect()} - kept.keys() == set(range(3, 400, 7))


def test_one_near_copy_of_each_group_stays(spark, docs, folder):
    kept = _kept(spark, docs, folder, corpus_pipeline.keep_one_of_near_copies)
    assert {r.doc_id for r in docs.collect()} - kept.keys() == {1001, 1003, 1004, 1005, 1006}


def test_repeated_passages_go_and_emptied_documents_too(spark, docs, folder):
    kept = _kept(spark, docs, folder, corpus_pipeline.cut_repeats)
    assert {r.doc_id for r in docs.collect()} - kept.keys() == {1003, 1004}
    assert kept[1006].split() == ["w1", "w2", "w3"] and len(kept[1005].split()) == 1
    assert kept[1000] is None and kept[1001] == ""


def test_every_document_is_packed(spark, docs, folder):
    rows = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), folder).isEmpty()

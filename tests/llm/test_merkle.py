"""Merkle manifests against a plain version that holds everything in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stratum.llm import merkle


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The top of the tree and, per leaf, the digests beside its path."""
    beside = [[] for _ in nodes]
    level = [(digest, [k]) for k, digest in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[k:k + arity] for k in range(0, len(level), arity)]
        for run in runs:
            for slot, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf] += [digest for k, (digest, _) in enumerate(run) if k != slot]
        level = [(_hash("".join(d for d, _ in run)), [k for _, own in run for k in own]) for run in runs]
    return level[0][0], beside


ROWS = [(k * 7 % 101, "en" if k % 3 else None, "é" * (k % 4) if k % 5 else None, "clash")
        for k in range(80)] + [(200, "xx", "lone leaf", None)]
ROWS += [(k, "de", f"t{k}", "") for k in range(300, 309)]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_equal_a_plain_tree(spark, arity):
    table = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, path string").repartition(5)
    leaves = table.withColumn("leaf", merkle.record_digest("doc_id", "text"))
    found = merkle.prove(leaves, arity=arity).withColumns(
        {"beside": merkle.path_digest(), "folded": merkle.fold("leaf")}).collect()
    groups = {}
    for key, lang, text, _ in sorted(ROWS):
        text = "-" if text is None else f"{len(text.encode())}:{text}"
        groups.setdefault(lang, []).append((key, _hash(f"{len(str(key))}:{key}{text}")))
    names = sorted(groups, key=lambda x: (x is not None, x))
    trees = [_tree([leaf for _, leaf in groups[name]], arity) for name in names]
    root, above = _tree([top for top, _ in trees], arity)
    expected = {
        key: (leaf, top, root, _hash("".join(own + up)), root)
        for name, (top, beside), up in zip(names, trees, above, strict=True)
        for (key, leaf), own in zip(groups[name], beside, strict=True)}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.beside, r.folded) for r in found} == expected
    assert len(found) == len(ROWS)


def test_changed_missing_and_new_records_are_not_verified(spark):
    table = spark.createDataFrame([(k, "en", f"text {k}") for k in range(20)],
                                  "doc_id long, lang string, text string")
    manifest = merkle.prove(table.withColumn("leaf", merkle.record_digest("text")))
    later = table.where("doc_id != 3").withColumn(
        "text", F.when(F.col("doc_id") == 5, "Text 5").otherwise(F.col("text"))).union(
        spark.createDataFrame([(99, "en", "new")], table.schema))
    found = {r.doc_id: r.verified for r in merkle.verify(later, manifest, ["text"]).collect()}
    assert found == {k: k not in (3, 5, 99) for k in [*range(20), 99]}


def test_repeated_records_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, None, None)] * 2,
                                  "doc_id long, lang string, text string")
    leaves = table.withColumn("leaf", merkle.record_digest("text"))
    found = merkle.prove(leaves).withColumn("folded", merkle.fold("leaf")).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert merkle.prove(leaves.where("false")).isEmpty()

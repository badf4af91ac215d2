"""Links between embeddings and the groups that links form, against plain versions."""

from __future__ import annotations

import numpy as np

from stratum.llm.embedding_links import link_embeddings, near_blocks
from stratum.llm.groups import components


def test_components_follow_long_paths(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (100, 90), (60, 61)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90, 60: 60, 61: 60}
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    rows = [(int(k), (centres[k % 30] + draw.normal(size=16) * 0.1 * (k % 4)).tolist()) for k in range(1500)]
    rows += [(2000 + k, rows[0][1]) for k in range(5)]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None, 1.0]),
           (3005, [1.0, 2.0]), (3006, [2.0, 4.0]), (3007, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in link_embeddings(table).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([k for k, _ in rows])
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(linked, label, 1 << 40).min(axis=1))
        if (new == label).all():
            break
        label = new
    for k, (key, _) in enumerate(rows):
        assert (found[key].n_links, found[key].component_id) == (linked[k].sum(), label[k])
    assert [(found[k].n_links, found[k].component_id) for k, _ in odd] == [
        (0, 3000), (0, 3001), (0, 3002), (0, 3003), (0, 3004), (1, 3005), (1, 3005), (0, 3007)]
    assert link_embeddings(table.where("vec_id < 0")).isEmpty()


def test_blocks_meet_without_being_shuffled(spark, capsys):
    boxes = [(k, 2, [float(k), 0.0], [k + 0.5, 0.0], bytes(8)) for k in range(6)] + [(6, 3, [0.0], [9.0], bytes(8))]
    blocks = spark.createDataFrame(
        boxes, "block long, length int, low array<double>, high array<double>, vectors binary").repartition(3).checkpoint()
    found = near_blocks(blocks, 0.7)
    assert {(r.block, r.block_b) for r in found.collect()} == {(k, k) for k in range(7)} | {
        (k, k + 1) for k in range(5)}
    found.explain()
    assert "Exchange" not in capsys.readouterr().out

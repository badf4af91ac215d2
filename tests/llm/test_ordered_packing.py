"""Order-preserving packing: the cut search against all choices, and pieces against the tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import ordered_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("shortest", [1, 4])
def test_cuts_cost_the_least(shortest):
    draw = np.random.default_rng(4)
    for _ in range(40):
        steps = draw.integers(1, 9, 60)
        places = np.append(0, np.cumsum(steps))
        costs = draw.choice([0.0, 0.5, 3.0], 61)
        total, before = ordered_packing.choose_cuts(places, costs, 16, shortest)
        best = [0.0]
        for k in range(1, 61):
            options = []
            for start in range(k):
                size = int(places[k] - places[start])
                if size <= 16:
                    exact = size >= shortest and size & (size - 1) == 0
                    options.append(best[start] + (0 if exact else 16 - size))
            best.append(min(options) + costs[k] + ordered_packing.WINDOW)
        assert np.allclose(total, best)
        assert (places[1:] - places[before[1:]] <= 16).all() and (before[1:] < np.arange(1, 61)).all()


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["alpha", "beta", "gamma.", "delta!", "naïve", "42", "x?", "\n"]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(120)]
    return [*plain, None, "", " ", "日本語。テスト。" * 30, "y" * 4000, " ".join(["endless"] * 9000), *plain[:3]]


@pytest.mark.parametrize("stretch", [1, 1_000_000])
def test_pieces_cover_every_document_in_order(spark, stretch):
    texts = _texts()
    table = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)],
                                  "doc_id long, text string, start int").coalesce(1)
    rows = sorted(ordered_packing.pack_in_order(table, f"file://{TOKENIZER}", 64, stretch=stretch).collect(),
                  key=lambda r: (r.sequence_id, r.offset))
    tool = Tokenizer.from_file(TOKENIZER)
    reached, sizes = {}, {}
    for row in rows:
        ids = [*tool.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        own = np.array(ids[row.start:row.start + row.length], "<u4")
        assert row.start == reached.get(row.doc_id, 0) and row.doc_tokens == len(ids)
        assert row.length == len(own) > 0 and row.ids_crc32 == zlib.crc32(own.tobytes())
        assert row.offset == sizes.get(row.sequence_id, 0)
        reached[row.doc_id] = row.start + row.length
        sizes[row.sequence_id] = row.offset + row.length
        if reached[row.doc_id] == len(ids):
            reached[row.doc_id] = None
    assert reached == dict.fromkeys(range(len(texts)))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    padding = sum(64 - n for n in sizes.values() if n & (n - 1))
    assert max(sizes.values()) <= 64 and padding < 0.03 * sum(sizes.values())


def test_an_empty_table_has_no_pieces(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert ordered_packing.pack_in_order(table, f"file://{TOKENIZER}").isEmpty()

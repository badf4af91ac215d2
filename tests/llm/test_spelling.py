"""Spelling variants against comparing all words with one another."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stratum.llm import fm_index, spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_index_finds_all_words_one_edit_away_before_the_exact_part():
    draw = random.Random(1)
    for _ in range(30):
        signs = "abcé"[:draw.randint(1, 4)]
        words = sorted({"".join(draw.choices(signs, k=draw.randint(1, 7))) for _ in range(50)})
        asked = ["".join(draw.choices(f"{signs}z", k=draw.randint(1, 7))) for _ in range(30)]
        exact = [draw.randint(0, len(a)) for a in asked]
        found = set(zip(*fm_index.pairs_one_edit_apart(words, asked, exact), strict=True))
        assert found == {(a, w) for a, n in zip(asked, exact, strict=True) for w in words
                         if w.endswith(a[len(a) - n:]) and _near(a[:len(a) - n], w[:len(w) - n])}


@pytest.mark.parametrize("block", [7, 200_000])
def test_near_words_equal_all_pairs(spark, block):
    draw = random.Random(2)
    words = {"".join(draw.choices("abñ", k=draw.randint(1, 8))) for _ in range(300)} | {"x" * 3000, "x" * 3001}
    table = spark.createDataFrame([(w,) for w in [*words, "", None]], "word string")
    found = [(r.word, r.near) for r in spelling.near_words(table, block).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if _near(a, b)}


def test_variants_follow_their_forms(spark):
    draw = random.Random(3)
    words = ["receive", "recieve", "receivee", "receiveee", "received", "été", "letters", "lettres", "façades"]
    texts = [" ".join(draw.choices(words, [90, 3, 9, 1, 2, 50, 20, 20, 4], k=40)) + "." for _ in range(60)]
    texts += ["Receive RECEIVE ÉTÉÉÉÉ×letters2letters", None, "", "receivee " * 5]
    table = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)],
                                  "doc_id long, text string, word string")
    counts = Counter(
        "".join(c.lower() if c.isascii() else c for c in run)
        for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if _near(word, w))
        forms[word] = (near[0][1] if near and -near[0][0] >= 5 * n else None, len(near))
    found = {r.word: r for r in spelling.group_variants(spelling.letter_runs(table)).collect()}
    assert found.keys() == counts.keys()
    for word, row in found.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        assert (row.n, row.form, row.n_near, row.root) == (counts[word], *forms[word], root)
        assert row.form_n == (counts[row.form] if row.form else None)
    assert any(r.form != r.root and r.form for r in found.values())
    assert spelling.group_variants(spelling.letter_runs(table.where("false"))).isEmpty()

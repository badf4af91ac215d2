"""Operators on texts against plain versions over small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import bpe, licenses, main_text, near_dups, packing, quality, repeats, toxicity, winnow

WORDS = [f"w{k}" for k in range(400)]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(seed: int = 1) -> list[str | None]:
    """Random texts with near and exact copies, shared passages, blanks, repeats and odd signs."""
    draw = random.Random(seed)
    plain = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(WORDS, k=60))
    near = [t.replace(t.split()[3], "other", 1) for t in plain if len(t.split()) > 70]
    return [*plain, *plain[:5], *near, *(f"{t}\n{passage} {t}" for t in plain[5:9]), None, "", " \t\n",
            "a", "same " * 300, "same " * 340, "x" * 5000, "日本語 текст <|endoftext|> 'll é  \r\n\n  y",
            " ".join(draw.choices(WORDS, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3 + 1, t, "clash", 7) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, n_words int").repartition(4)


@pytest.fixture(scope="module")
def texts(docs):
    return dict(sorted((r.doc_id, r.text) for r in docs.collect()))


def test_tokens_equal_the_tokenizers_library(spark, docs, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    out = bpe.decode_ids(bpe.encode_texts(docs, f"file://{TOKENIZER}"), f"file://{TOKENIZER}")
    for row in out.collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == (texts[row.doc_id] or "") and row.bucket == "clash"
    one_pass = bpe.recode(docs, f"file://{TOKENIZER}")
    assert one_pass.exceptAll(out.select(one_pass.columns)).isEmpty()
    assert one_pass.count() == len(texts)


def test_automaton_follows_the_order_of_merges():
    merges = [(b"a", b"b"), (b"a", b"a"), (b"b", b"a"), (b"ab", b"a")]
    labels = [b"a", b"b", *(x + y for x, y in merges)]
    automaton = bpe.MergeAutomaton({label: k for k, label in enumerate(labels)}, merges)

    def merged(word: bytes) -> list[bytes]:
        parts = [bytes([c]) for c in word]
        for pair in merges:
            k = 0
            while k < len(parts) - 1:
                if (parts[k], parts[k + 1]) == pair:
                    parts[k:k + 2] = [parts[k] + parts[k + 1]]
                k += 1
        return parts

    for number in range(1, 512):
        word = bin(number)[3:].replace("0", "a").replace("1", "b").encode()
        assert [labels[t] for t in automaton.encode(word)] == merged(word)


def test_packing_places_every_piece_once_without_gaps(docs, texts):
    pieces = packing.token_pieces(docs, f"file://{TOKENIZER}", capacity=128, keep_ids=True)
    rows = packing.pack(pieces, capacity=128).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert by_doc.keys() == texts.keys()
    for own in by_doc.values():
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert all(r.length == 128 for r in own[1:]) and own[-1].ids[-1] == 2
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert sum(r.length for r in own) <= 128
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 128 + 1


def test_repeated_windows_are_cut(docs, texts):
    first: dict[tuple[str, ...], int] = {}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    for key, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), key)
    for row in repeats.remove_repeats(docs).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < row.doc_id
                for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert (row.text or "").split() == " ".join(
            w for k, w in enumerate(own) if k not in gone).split()
        assert (row.text is None) == (texts[row.doc_id] is None)


def _shingles(text: str | None) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def test_near_copies_share_a_class(docs, texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in texts:
            both = (sets[a] & sets[b]).total()
            linked = both and both >= 0.8 * (sets[a] | sets[b]).total()
            if a < b and (linked or (texts[a] or "") == (texts[b] or "")):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r.doc_id: r.class_id for r in near_dups.near_duplicates(docs).collect()}
    assert found == {k: find(k) for k in texts}
    assert len(set(found.values())) < len(found) - 5


def test_a_chain_of_near_copies_is_one_class(spark):
    """Only neighbours are alike enough for a link, so a single lost link would part the chain."""
    words = [f"v{k}" for k in range(700)]
    rows = [(k + 10, " ".join(words[16 * k:16 * k + 200])) for k in range(30)]
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {10}


def test_a_large_group_without_a_centre_is_one_class(spark):
    """Two variants are alike enough only if their changes lie close, so no few texts reach all."""
    draw = random.Random(4)
    rows = []
    for k in range(600):
        words = [f"v{j}" for j in range(300)]
        for j in draw.sample(range(300), 4):
            words[j] = f"new{k}x{j}"
        rows.append((k, " ".join(words)))
    column: dict[tuple[str, ...], int] = {}
    held = np.zeros((600, 20_000), np.float32)
    for k, text in rows:
        for shingle in _shingles(text):
            held[k, column.setdefault(shingle, len(column))] = 1
    common = held @ held.T
    linked = common >= 0.8 * (2 * 296 - common)
    label = np.arange(600)
    while (new := np.where(linked, label, 600).min(axis=1)).tolist() != label.tolist():
        label = new
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(label.tolist()))


def test_fingerprints_choose_the_rightmost_smallest_run(docs, texts):
    rows = winnow.winnow(docs).select("doc_id", winnow.positions("choices").alias("chosen"), F.transform(
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\S{1,16}"), F.lit(0)),
        lambda w: F.xxhash64(w)).alias("words")).collect()
    for row in rows:
        chosen = {c.position: c.hash for c in row.chosen}
        runs = max(1, len(row.words) - 4) if row.words else 0
        assert bool(chosen) == bool(runs) and all(0 <= p < runs for p in chosen)
        # Every window of eight runs holds a choice.
        assert all(any(p in chosen for p in range(k, k + 8)) for k in range(runs - 7))


def test_next_row_follows_the_key(docs, texts):
    rows = winnow.with_next(docs.select("doc_id", "text"), "doc_id", ["text"]).collect()
    keys = list(texts)
    expected = {k: texts[keys[(i + 1) % len(keys)]] for i, k in enumerate(keys)}
    assert len(rows) == len(keys) and {r.doc_id: r.next_text for r in rows} == expected


def test_licences_are_found_as_lines_and_paragraphs(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    wrapped = licenses.TEMPLATES["MIT"][3].replace(" to ", "\nto ")
    rows = [(1, f"Some words.\n{apache.upper()}\nMore words."), (2, f"Intro\n\n{wrapped}\n\nEnd"),
            (3, "A text about the weather and other things."), (4, None), (5, ""), (6, "!!")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}


def test_licences_are_found_inside_lines_with_their_versions(spark):
    header = licenses.TEMPLATES["GPL-2.0"][3].replace(" the ", "\nthe ")
    rows = [(1, "Copyright 2020 Jane Doe. Released under the MIT License.", "MIT"),
            (2, f"{header}\nimport os\nprint(os.name) and so on for many more words", "GPL-2.0"),
            (3, "This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
            (4, "This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
            (5, "Our tool, licensed under the Apache License, Version 2.0, runs everywhere.", "Apache-2.0"),
            (6, "Released under the BSD 2-Clause License.", "BSD-2-Clause"),
            (7, "Licensed under the Apache License, Version 1.1.", None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(k, name) for k, _, name in rows if name}


def test_main_text_leaves_clutter_out(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='ad-1'>Buy</div><div class='story s{0}'><h1>Head &amp; more</h1><p>One\n two<br>three "
            "<b>four{1}</b><p>Last &lt;b&gt;<aside>Side</aside><script>x = '</p>'</script></div>"
            "<section id='comments'><p>Reader {1}</p></section><footer>End</footer></body></html>")
    rows = [(k, "http://a.example/x", page.format(k, " word" * k)) for k in range(4)]
    rows += [(8, None, None), (9, "::", ""), (10, "http://[bad", "just text <b>here"), (11, "http://a.example", "<p>")]
    out = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[2] == "Head & more\n\nOne two three four word word\n\nLast <b>"
    assert (out[8], out[9], out[10], out[11]) == ("", "", "just text here", "")


def test_main_text_holds_title_lead_columns_and_tables():
    long = "word " * 60
    menu = "<nav>Menu</nav><div class='top'><a href='/'>Start page</a></div>"
    inner = f"<h1>Title</h1><p>Lead</p><div class='text'><p>{long}</p></div><div class='more'>End</div>"
    whole = ["Title", "Lead", long.strip(), "End"]
    for page in (f"<body>{menu}<article>{inner}</article><div>Beside</div></body>",
                 f"<body>{menu}<div class='page'>{inner}</div></body>"):
        assert main_text.read_path(page, main_text.best_path(page)).split("\n\n") == whole
    table = f"<main><p>Before</p><table><tr><td>{long}<td>{long}</table><p>After</p></main>"
    assert main_text.read_path(table, main_text.best_path(table)).split("\n\n") == [
        "Before", long.strip(), long.strip(), "After"]


def _main_text(page: str) -> list[str]:
    return main_text.read_path(page, main_text.best_path(page)).split("\n\n")


@pytest.mark.parametrize("outer", ["class='content has-sidebar'", "class='layout no-sidebar'", "class=sidebar",
                                   "id='search-engines'", "id='side-effects'", "id=aspnetForm"])
def test_names_that_only_contain_clutter_words_keep_their_text(outer):
    for tag in ("div", "section", "form"):
        assert _main_text(f"<body><{tag} {outer}><h1>Title</h1><p>{'word ' * 30}</{tag}>") == [
            "Title", ("word " * 30).strip()]


def test_article_headers_stay_and_comments_and_footers_go():
    long = ("word " * 30).strip()
    said = "<article class='comment'><p>I disagree with every single word of it, I really do</article>"
    for head in ("<div class='entry-header'>", "<div class='article-header'>", "<div class=header>", "<header>"):
        assert _main_text(f"<body><div class=site-header>Site</div><article>{head}<h1>Title</h1></div></header>"
                          f"<p>{long}</p>{said}</article><footer>End</footer>") == ["Title", long]
    assert _main_text(f"<body><div class=story><h1>Title</h1><p>{long}</div>"
                      "<div class='copyright'>All rights reserved, 2024</div>") == ["Title", long]


def test_the_path_that_most_pages_of_a_host_favour_decides(spark):
    page = "<body><div class='text'><p>{0}</div><div class='notes'><p>{1}</div></body>"
    rows = [(k, "http://a.example/x", page.format("word " * 40, "")) for k in range(3)]
    rows += [(9, "http://a.example/y", page.format("Short.", "note " * 40)),
             (10, "http://b.example/y", page.format("Short.", "note " * 40))]
    out = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[9] == "Short." and out[10].startswith("Short.\n\nnote")


def test_deep_pages_take_linear_time():
    import time
    page = "<div class=a>" * 8000 + "text" + "</b>" * 8000
    start = time.perf_counter()
    assert _main_text(page) == ["text"]
    assert time.perf_counter() - start < 2


def test_quality_and_toxicity_are_learned_from_labels(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for k in range(900):
        words = draw.choices(WORDS, k=40)
        bad, rude = k % 4 == 0, k % 7 == 0
        if bad:  # junk made up for this test
            words = [w.upper() + "!!" for w in words]
        if rude:  # stand-ins for insults
            words[5:5] = draw.sample(["grumbo", "snarfle", "blorken"], k=draw.randint(1, 3))
        rows.append((k, " ".join(words)))
        labels.append((k, int(not bad), int(rude)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, known)).collect()
    held = [r for r in scored if 600 <= r.doc_id < 900]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in held]) > 0.97
    graded = toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()
    held = [r for r in graded if 600 <= r.doc_id < 900]
    assert np.mean([r.toxic == (r.doc_id % 7 == 0) for r in held]) > 0.97
    assert not any(r.toxic for r in graded if r.doc_id >= 900)
    more = {n: np.mean([r.severity for r in held if r.doc_id % 7 == 0 and sum(
        w in rows[r.doc_id][1] for w in ("grumbo", "snarfle", "blorken")) == n]) for n in (1, 3)}
    assert more[3] > more[1]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_dups.near_duplicates(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert bpe.recode(none, f"file://{TOKENIZER}").isEmpty()
    assert packing.pack(packing.token_pieces(none, f"file://{TOKENIZER}")).isEmpty()
    assert winnow.with_next(winnow.winnow(none), "doc_id", ["text"]).isEmpty()
    assert licenses.scan_licenses(none).isEmpty()
    assert quality.score_quality(docs, quality.fit_quality(none, labels)).count() == docs.count()
    assert not toxicity.grade_toxicity(docs, toxicity.fit_toxicity(none, labels)).where("toxic").count()


def test_interior_symbols_depend_on_the_window_alone():
    draw = np.random.default_rng(3)
    inside = draw.integers(1, 5, 13).astype(np.uint64)
    for passage in (inside, np.full(13, 3, np.uint64), np.tile([1, 2], 7)[:13].astype(np.uint64)):
        found = set()
        for before in range(12):
            around = draw.integers(1, 5, before + 20).astype(np.uint64)
            words = np.concatenate([around[:before], passage, around[before:]])
            found.add(int(repeats.interior_symbols(words, np.zeros(len(words), np.int64))[before]))
        assert len(found) == 1


def test_dual_descent_parts_separable_rows():
    texts = pa.array(["good fine day"] * 20 + ["BAD BAD!! BAD"] * 20)
    model = quality.fit(texts, np.repeat([1, 0], 20))
    assert (model.scores(texts) >= 0.5).tolist() == [True] * 20 + [False] * 20

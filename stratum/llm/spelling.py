"""Group spelling variants: rare words with the common word that they are one edit away from.

Two words one edit apart agree in the first half of either one or in its second half.  So
each word is looked up twice: once among the words that share its second half, and once,
all read backwards, among those that share its first half.  Words travel to the block of
their halves, and each block searches a suffix index of its own (``fm_index``).
"""

from __future__ import annotations

from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.fm_index import pairs_one_edit_apart
from stratum.llm.shipping import ship_code
from stratum.llm.tables import stored

#: Index entries of a block.
BLOCK = 200_000


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word``: every run of Latin letters of at least ``min_length`` in ``text``.

    Letters are A to Z and the code points U+00C0 to U+00FF; only A to Z become small.  A
    run is never cut, and a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    word = F.col("_run")
    plain = F.octet_length(word) == F.char_length(word)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("_run")).select(
        "doc_id", F.when(plain, F.lower(word)).otherwise(
            F.translate(word, capitals, capitals.lower())).alias("word"))


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs ``word``, ``near`` of the distinct ``word`` values that are one edit apart.

    An edit inserts, deletes or replaces one code point.  Each pair comes in both
    directions.  A half that more than ``block`` words share is dealt over several blocks,
    and words with this half are looked up in all of them.  Nulls and empty words have
    no pairs.
    """
    ship_code(words.sparkSession)
    words = words.select("word").where("word != ''")
    sides = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word").select(
        "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word"))
    length = F.char_length("word")

    def half(n: Column) -> Column:
        return F.floor(F.when(F.col("backwards"), n / 2).otherwise((n + 1) / 2)).cast("int")

    def ending(n: Column) -> Column:
        return F.substring("word", length - n + 1, n)

    # Its partners are as long, one longer or one shorter, so a word is filed under both halves.
    entries = sides.withColumn("_n", F.explode(F.array_distinct(F.array(
        half(length - 1), half(length), half(length + 1))))).select(
        "backwards", ending(F.least("_n", length)).alias("half"), "word")
    hot = (entries.groupBy("backwards", "half").agg(F.ceil(F.count("*") / block).alias("parts"))
           .where("parts > 1"))
    entries = stored(entries, "spelling")
    parts = F.coalesce("parts", F.lit(1))
    lookups = sides.select("backwards", ending(half(length)).alias("half"), "word",
                           half(length).alias("exact"))
    lookups = lookups.join(hot, ["backwards", "half"], "left").select(
        "*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    filed = entries.withColumn("exact", F.lit(None).cast("int")).join(
        hot, ["backwards", "half"], "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    blocks = max(1, ceil(entries.count() / block))
    address = F.pmod(F.xxhash64("half", "part"), F.lit(blocks))

    def search(table: pa.Table) -> pa.Table:
        backwards = table["backwards"][0].as_py()
        texts, exact = table["word"].to_pylist(), table["exact"].to_pylist()
        asked = [k for k, n in enumerate(exact) if n is not None]
        pair = pairs_one_edit_apart([t for t, n in zip(texts, exact, strict=True) if n is None],
                                    [texts[k] for k in asked], [exact[k] for k in asked])
        return pa.table([pa.array([w[::-1] for w in side] if backwards else side, pa.string())
                         for side in pair], ["word", "near"])

    columns = ["backwards", "part", "half", "word", "exact"]
    found = filed.select(*columns).union(lookups.select(*columns)).withColumn(
        "block", address).groupBy("backwards", "block").applyInArrow(search, "word string, near string")
    return found.distinct()


def _roots(forms: DataFrame, depth: int) -> DataFrame:
    """``word`` and the ``root`` at the end of its forms, at most ``depth`` steps away."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(depth)) if depth > 1 else 0):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = stored(reached.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "spelling")
    return reached


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5,
                   ratio: float = 5) -> DataFrame:
    """Every distinct ``word`` of ``words`` with its count ``n``, its ``form`` and its ``root``.

    ``words`` has one row per occurrence; other columns are ignored.  Words of fewer than
    ``min_length`` code points or ``min_count`` occurrences, and nulls, are left out.  A word's
    form is its most frequent near word (of equal ones the first in code-point order), if
    that occurs at least ``ratio`` times as often; otherwise it is null.  ``n_near`` counts the
    near words and ``form_n`` is the form's count.  The root follows the forms to the last
    one; a word without a form is its own.  ``ratio`` must be above 1, so that forms
    never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = stored(words.where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling")
    near = near_words(counts).join(counts.withColumnsRenamed({"word": "near", "n": "_n"}), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("_n"), F.col("near"))).alias("_best"))
    top = -F.col("_best")["col1"]
    chosen = top >= F.col("n") * ratio
    table = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("_best")["near"]).alias("form"),
        F.when(chosen, top).alias("form_n")), "spelling")
    # Counts grow by the ratio with each step, which bounds the steps.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _roots(table.where("form is not null"), int(log(most, ratio)) + 1)
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

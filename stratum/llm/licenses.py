"""Find licence notices and licence texts in documents, with built-in functions alone.

Each line, each paragraph and each whole text is compared with a list of templates by
the Dice coefficient over their word pairs.  A coefficient bounds how much two sizes
may differ, so most parts are compared with few templates or none.  Version numbers
and words that tell kindred licences apart must agree as well.  Notices inside of a line
or paragraph are found around word pairs that templates hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.license_texts import TEMPLATES

#: Least Dice coefficient of a finding.
LIKENESS = 0.8
#: Words that tell licences with otherwise like names apart.
KINDS = r"\b(lesser|affero|nc|nd|sa)\b"
#: A word with the signs behind it; a version number is one word.
_WORD = r"([\p{L}\p{N}]+(?:\.\p{N}+)*)[^\p{L}\p{N}]*"


def _words(text: Column) -> Column:
    """The letters and digits of a text in lower case, parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _pairs(words: Column) -> Column:
    """The different pairs of neighbouring words; a single word is its own pair."""
    size = F.size(words)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(size - 2, F.lit(0))),
        lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1))))


def _numbers(text: Column) -> Column:
    """The numbers in a text, without zeros at the end of a version."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\d+(?:\.\d+)*"), F.lit(0)),
                       lambda number: F.regexp_replace(number, r"(\.0)+$", ""))


def _kinds(text: Column) -> Column:
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(KINDS), F.lit(1))))


def _inner_parts(docs: DataFrame, templates: DataFrame, likeness: float) -> DataFrame:
    """``doc_id`` and ``part``: sentences and word windows that may hold a template.

    A part that is alike enough lacks few of a template's word pairs, so it holds one of
    any larger choice of them.  The longest pairs are chosen, which are rare elsewhere.
    Around each, windows as long as the template and the sentence are taken.
    """
    spark = docs.sparkSession
    anchors = set()
    found = templates.select(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(1)).alias("words"))
    for (words,) in found.distinct().collect():
        pairs = {}
        for k, pair in enumerate(zip(words, words[1:], strict=False)):
            pairs.setdefault(pair, []).append(k)
        spare = int(len(pairs) * (1 - likeness / (2 - likeness))) + 1
        for pair in sorted(pairs, key=lambda pair: (-len("".join(pair)), pair))[:spare]:
            anchors.update((*pair, k, len(words)) for k in pairs[pair])
    if not anchors:
        return docs.select("doc_id", F.col("text").alias("part")).limit(0)
    known = spark.createDataFrame(sorted(anchors), "a string, b string, before int, length int").select(
        F.xxhash64("a", "b").alias("pair"), "before", "length").distinct()
    rows = known.collect()
    reach = max(row.length for row in rows)
    wanted = sorted({row.pair for row in rows})
    pair_at = lambda k: F.xxhash64(F.get("words", k), F.get("words", k + 1))
    places = docs.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(1))).select(
        "doc_id", "text", "words", F.filter(
            F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0))),
            lambda k: pair_at(k).isin(wanted)).alias("places"))
    # An outer explosion: for a plain one the places would be worked out a second time.
    near = places.select("doc_id", F.explode_outer(F.when(F.size("places") > 0, F.transform(
        F.array(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))), lambda signs: F.transform(
            "places", lambda k: F.struct(
                pair_at(k).alias("pair"), F.least(k, F.lit(reach)).alias("place"),
                F.slice(signs, F.greatest(k - reach, F.lit(0)) + 1, 2 * reach).alias("signs")))
    )[0])).alias("near")).where("near is not null").select("doc_id", "near.*")
    start = F.greatest(F.col("place") - F.col("before"), F.lit(0)) + 1
    window = F.array_join(F.slice("signs", start, F.col("length")), "")
    before = F.array_join(F.slice("signs", F.lit(1), F.col("place")), "")
    after = F.array_join(F.slice("signs", F.col("place") + 1, F.lit(reach)), "")
    sentence = F.concat(F.regexp_extract(before, r"(?s)(?:^|.*[.!?:;]\s+)(.*)$", 1),
                        F.regexp_extract(after, r"(?s)^(.*?)(?:[.!?]\s|$)", 1))
    return near.join(F.broadcast(known), "pair").select(
        "doc_id", F.explode(F.array(window, sentence)).alias("part")).distinct()


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  likeness: float = LIKENESS) -> DataFrame:
    """Findings of licence templates in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``likeness`` (the best of all its parts) and
    ``n_parts`` (lines, paragraphs or whole texts that reach ``likeness``; 0 if notices
    stand only inside of them), one row for each licence that a document holds.  A part
    counts for the licence it is most like.  ``templates`` maps a licence's name to the
    texts that stand for it.  Null, empty and blank texts have no findings.
    """
    spark = docs.sparkSession
    rows = [(name, k, text) for name, texts in (templates or TEMPLATES).items()
            for k, text in enumerate(texts)]
    known = spark.createDataFrame(rows, "license string, version int, text string")
    whole = docs.select("doc_id", F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\r\n?", "\n").alias("text"))
    inner = _inner_parts(whole, known, likeness)
    known = (known.select("license", "version", _numbers(F.col("text")).alias("numbers"),
                          _kinds(F.col("text")).alias("kinds"), F.split(_words(F.col("text")), " ").alias("words"))
             .withColumn("pairs", _pairs(F.col("words")))
             .select("license", "version", "numbers", "kinds", F.size("pairs").alias("size"),
                     F.explode("pairs").alias("pair")))
    sizes = known.agg(F.min("size"), F.max("size")).first()
    ratio = likeness / (2 - likeness)
    parts = whole.select("doc_id", F.explode(F.array_distinct(
        F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), F.array("text")))).alias("part"), F.lit(False).alias("inner")).union(
            inner.select("doc_id", "part", F.lit(True)))
    paired = parts.select(
        "doc_id", "inner", F.xxhash64("part").alias("part"), F.col("part").alias("text"), F.split(_words(F.col("part")), " ").alias("words")
    ).withColumn("pairs", _pairs(F.col("words")))
    # The bounds stand inside the explosion: as a filter they would be pushed below the
    # columns above and work those out again for every pair.
    fits = F.size("pairs").between(int(sizes[0] * ratio), int(sizes[1] / ratio) + 1)
    # Worked out before the explosion, which would repeat it for every pair.
    paired = paired.withColumns({"part_numbers": F.when(fits, _numbers(F.col("text"))),
                                 "part_kinds": F.when(fits, _kinds(F.col("text")))})
    each = paired.select("doc_id", "inner", "part", F.size("pairs").alias("part_size"),
                         "part_numbers", "part_kinds",
                         F.explode(F.when(fits, F.col("pairs"))).alias("pair"))
    hits = (each.join(F.broadcast(known), "pair")
            .where((F.col("part_size") >= ratio * F.col("size"))
                   & (F.col("size") >= ratio * F.col("part_size")))
            .groupBy("doc_id", "inner", "part", "part_size", "license", "version", "size")
            .agg(F.count("*").alias("common"), *(F.first(c).alias(c) for c in (
                "numbers", "part_numbers", "kinds", "part_kinds")))
            .where((F.col("part_kinds") == F.col("kinds"))
                   & (F.size(F.array_except("numbers", "part_numbers")) == 0))
            .withColumn("likeness", 2.0 * F.col("common") / (F.col("part_size") + F.col("size")))
            .where(F.col("likeness") >= likeness))
    best = hits.groupBy("doc_id", "inner", "part").agg(
        F.max(F.struct("likeness", "license")).alias("best")).select("doc_id", "inner", "best.*")
    outer = F.when(~F.col("inner"), F.col("likeness"))
    return best.groupBy("doc_id", "license").agg(
        F.coalesce(F.max(outer), F.max("likeness")).alias("likeness"), F.count(outer).alias("n_parts"))

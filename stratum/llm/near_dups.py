"""Find near-copies among documents by weighted minimum hashing with darts.

A document is a weighted set: its word shingles, each weighing as often as it
occurs.  Darts fall on every unit of weight in an order that is a function of the
shingle alone, so two documents are hit by the same darts where they agree.  The
earliest dart of each coordinate makes the signature; documents that agree in a
band of coordinates are compared shingle by shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from stratum.llm.groups import components
from stratum.llm.shipping import ship_code
from stratum.llm.spans import (byte_view, gram_hashes, mix, pieces, span_hashes, word_spans)

#: Words in a shingle, least similarity of a link, bands of a signature and coordinates in a band.
WORDS, SIMILARITY, BANDS, DEPTH = 5, 0.8, 20, 4
#: Texts in a band's bucket up to which all are compared with one another, and the number
#: of texts that every member of a larger bucket is compared with first.
WHOLE, LEADERS = 32, 4
#: Texts in a block of a larger bucket, and shingles that two blocks are compared by at a time.
BLOCK, COLUMNS = 256, 4096
#: Tasks, at most, that the copies of one text are dealt over.
SHARES = 256

_NEXT, _DART = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_units(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each unit of shingle weight in each text, and its row.

    A shingle that stands in a text for the k-th time has another hash than at its
    first, so the plain likeness of two such sets is the weighted likeness of the
    texts.  A text with fewer words than a shingle is one shingle.
    """
    data, offsets = byte_view(texts)
    starts, ends, rows = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, lower=True)
    grams, gram_rows = gram_hashes(hashes, rows, words)
    count = np.bincount(rows, minlength=len(texts))
    few = np.flatnonzero((count > 0) & (count < words))
    if len(few):
        at = np.searchsorted(rows, few)
        total = np.zeros(len(few), np.uint64)
        for k in range(words - 1):
            more = count[few] > k
            total[more] = mix(total[more] + hashes[at[more] + k])
        grams, gram_rows = np.append(grams, total), np.append(gram_rows, few)
    keys = grams ^ mix(gram_rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    run = np.arange(len(keys)) - np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    return mix(grams[order] + run.astype(np.uint64) * _NEXT), gram_rows[order]


def dart_signatures(units: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """For each row and coordinate the earliest dart; rows without units stay at zero.

    Darts hit each unit of weight at random times.  Only those up to a time that
    suffices to fill all coordinates are thrown; rows with a gap go on for longer.
    """
    table = np.full((n_rows, size), np.iinfo(np.uint64).max, np.uint64)
    weight = np.bincount(rows, minlength=n_rows)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        live = np.flatnonzero(open_rows[rows])
        seeds, own, time = units[live], rows[live], np.zeros(len(live))
        while len(seeds):
            time = time - np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            hit = time <= until[own]
            seeds, own, time = seeds[hit], own[hit], time[hit]
            darts = mix(seeds ^ _DART)
            packed = ((time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32))
                      | (darts >> np.uint64(32)))
            np.minimum.at(table.reshape(-1), own * size + (darts % np.uint64(size)).astype(np.int64),
                          packed)
            seeds = mix(seeds + _NEXT)
        open_rows &= (table == np.iinfo(np.uint64).max).any(axis=1)
        until = until * 2
    table[weight == 0] = 0
    return table & np.uint64(0xFFFFFFFF)


def _sketches(words: int, bands: int, depth: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = part.column("text")
                units, rows = shingle_units(texts, words)
                signature = dart_signatures(units, rows, len(texts), bands * depth)
                keys = np.zeros((len(texts), bands), np.uint64)
                for k in range(depth):
                    keys = mix(keys + signature.reshape(len(texts), bands, depth)[:, :, k] + _NEXT)
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                sizes = np.where(np.bincount(rows, minlength=len(texts)) > 0, bands, 0)
                offsets = np.append(0, np.cumsum(sizes))
                data, at = byte_view(texts)
                digests = [hashlib.blake2b(data[a:b], digest_size=16).digest()
                           for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(keys[sizes > 0].reshape(-1).view(np.int64)))],
                    ["doc_id", "digest", "bands"])
    return sketch


def _unit_rows(words: int):
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                values, rows = shingle_units(part.column("text"), words)
                order = np.argsort(rows, kind="stable")
                offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=part.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(values[order].view(np.int64)))],
                    ["doc_id", "units"])
    return units


def _block_pairs(members: DataFrame) -> DataFrame:
    """Which texts to compare so that no two classes of a bucket stay unchecked.

    ``members`` has ``bucket``, ``doc_id`` and ``class_id``.  Buckets with several classes
    are dealt into blocks.  A class that fills blocks has them to itself, so its members
    meet the other classes but not one another.  Each ``task`` of the result
    compares the ``doc_id`` of one side with those of the other (``right``).
    """
    full = F.col("n") >= BLOCK
    held = members.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    mixed = held.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum(F.when(full, 0).otherwise(F.col("n"))).alias("rest"))
    held = held.join(mixed.where("classes > 1"), "bucket").select(
        "bucket", "class_id", F.when(full, F.col("class_id")).alias("owner"),
        F.ceil(F.when(full, F.col("n")).otherwise(F.col("rest")) / BLOCK).alias("parts"))
    dealt = members.join(held, ["bucket", "class_id"]).select(
        "bucket", "doc_id", F.struct(
            F.col("owner").isNotNull().alias("full"), F.coalesce("owner", F.lit(0)).alias("owner"),
            F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")).alias("block")).checkpoint()
    tasks = (dealt.select("bucket", "block").distinct().groupBy("bucket")
             .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
             .select("bucket", "blocks", F.posexplode("blocks").alias("before", "b"))
             .select("bucket", F.explode(F.slice("blocks", F.lit(1), F.col("before") + 1)).alias("a"), "b")
             .where("not (a.full and b.full and a.owner = b.owner)"))
    sides = tasks.select("bucket", F.xxhash64("bucket", "a", "b").alias("task"), F.explode(F.array(
        F.struct(F.col("a").alias("block"), F.lit(False).alias("right")),
        F.struct(F.col("b").alias("block"), F.lit(True).alias("right")))).alias("side"))
    return sides.select("bucket", "task", "side.*").join(dealt, ["bucket", "block"]).select(
        "task", "right", "doc_id")


def _common(values: np.ndarray, rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many units each row of the left side shares with each row of the right side."""
    place = np.where(right, np.cumsum(right), np.cumsum(~right)) - 1
    _, column = np.unique(values, return_inverse=True)
    on_right = right[rows]
    both = np.bincount(column[on_right], minlength=len(values)).astype(bool)
    both &= np.bincount(column[~on_right], minlength=len(values)).astype(bool)
    use = both[column]
    column, rows, on_right = (np.cumsum(both) - 1)[column[use]], rows[use], on_right[use]
    common = np.zeros(((~right).sum(), right.sum()), np.float32)
    order = np.argsort(column, kind="stable")
    column, rows, on_right = column[order], rows[order], on_right[order]
    for start in range(0, int(both.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        sides = []
        for side, size in ((~on_right[part], common.shape[0]), (on_right[part], common.shape[1])):
            table = np.zeros((size, COLUMNS), np.float32)
            table[place[rows[part][side]], column[part][side] - start] = 1
            sides.append(table)
        common += sides[0] @ sides[1].T
    return common


def _block_links(similarity: float):
    def links(table: pa.Table) -> pa.Table:
        """Every text that is linked across the sides, with the smallest one of its group."""
        table = table.combine_chunks()
        ids, right = (table[c].to_numpy() for c in ("doc_id", "right"))
        size = pc.list_value_length(table["units"]).to_numpy()
        values = pc.list_flatten(table["units"]).to_numpy()
        common = _common(values, np.repeat(np.arange(len(ids)), size), right).astype(np.float64)
        linked = common >= similarity * (size[~right][:, None] + size[right] - common)
        a, b = ids[~right], ids[right]
        most = np.iinfo(np.int64).max
        left, other = a.copy(), b.copy()
        while True:
            other = np.minimum(other, np.where(linked, left[:, None], most).min(axis=0, initial=most))
            new = np.minimum(left, np.where(linked, other, most).min(axis=1, initial=most))
            if (new == left).all():
                break
            left = new
        nodes, roots = np.append(a, b), np.append(left, other)
        found = nodes != roots
        return pa.table({"a": nodes[found], "b": roots[found]})
    return links


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                    bands: int = BANDS, depth: int = DEPTH) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every document of ``docs`` (``doc_id``, ``text``).

    Documents are linked when the weighted likeness of their shingles of ``words``
    words, letters' case aside, is at least ``similarity``; a class is everything
    linked over any path, named after its smallest ``doc_id``, which is the one kept.
    Equal texts are one class; so are all null and empty texts.

    Copies are merged before anything is compared.  The members of a small bucket are
    all compared with one another.  Those of a larger one are first compared with a few
    leaders, the texts that share buckets with most others, which joins most of a group
    at little cost.  Where several classes are left in a bucket, their members are then
    compared across classes, so any two texts that share a bucket are in one class or
    were compared.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = docs.mapInArrow(_sketches(words, bands, depth),
                               "doc_id long, digest binary, bands array<long>").checkpoint()
    texts = sketches.groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select("digest", "first.*")
    buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "bucket").checkpoint()
    small = (members.where(F.col("n") <= WHOLE).groupBy("bucket")
             .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
             .select("ids", F.posexplode("ids").alias("before", "b"))
             .select(F.explode(F.slice("ids", F.lit(1), F.col("before"))).alias("a"), "b"))
    central = members.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    large = members.where(F.col("n") > WHOLE).join(central, "doc_id").select(
        "bucket", "doc_id", F.struct("reach", -F.col("doc_id")).alias("rank")).checkpoint()
    leaders = (large.groupBy("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(LEADERS)).alias("part"))
               .agg(F.max("rank").alias("leader"))
               .select("bucket", (-F.col("leader.col2")).alias("leader")))
    pairs = (large.join(leaders, "bucket").where("doc_id != leader")
             .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
             .union(small).distinct().checkpoint())
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    units = docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        _unit_rows(words), "doc_id long, units array<long>").checkpoint()
    common = F.size(F.array_intersect("ua", "ub"))
    links = (pairs.join(units.toDF("a", "ua"), "a").join(units.toDF("b", "ub"), "b")
             .where(common >= similarity * (F.size("ua") + F.size("ub") - common))
             .select("a", "b"))
    classes = components(links)
    members = large.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("class_id")).checkpoint()
    further = (_block_pairs(members).join(units, "doc_id").groupBy("task")
               .applyInArrow(_block_links(similarity), "a long, b long").distinct().checkpoint())
    if not further.isEmpty():
        classes = components(classes.union(further))
    classes = classes.select(F.struct(F.col("node").alias("doc_id")).alias("first"), "component")
    # A text can have any number of copies, so those of one text are dealt over several tasks.
    dealt = sketches.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).alias("share"))
    named = (dealt.groupBy("digest")
             .agg(F.min(F.struct("doc_id")).alias("first"), F.collect_set("share").alias("shares"))
             .join(classes, "first", "left")
             .select("digest", F.explode("shares").alias("share"),
                     F.coalesce("component", "first.doc_id").alias("class_id")))
    return (dealt.join(named, ["digest", "share"]).select("doc_id", "class_id")
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))

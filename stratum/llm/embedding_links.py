"""Link embeddings that point almost the same way, by an epsilon grid order join.

Unit vectors are projected on their leading principal dimensions and sorted by the
cells of a grid there, as wide as the greatest distance of a link.  The sequence is
cut into blocks, and two blocks are joined only if their projections come that
close: a projection never lengthens a distance, so no link is lost.  A join halves
its blocks again and skips the parts that are provably too far apart.

The blocks are stored once.  Each task reads the two stretches of the sequence that
it joins, so the disk holds as much as there are vectors, however many blocks meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stratum.llm.groups import components
from stratum.llm.shipping import ship_code

#: Least cosine of a link.
COSINE = 0.95
#: Leading dimensions of the grid, vectors that they are fitted on, vectors in a block,
#: in a piece of it that is compared at once, and in the smallest part of a piece.
DIMENSIONS, SAMPLE, BLOCK, PIECE, PART = 4, 4096, 8192, 1024, 256
#: Stretches that the sequence is cut into, unless they would be shorter than a block or
#: longer than a task should hold.
STRETCHES, LONGEST = 100, 100_000


def _rows(column: pa.Array) -> np.ndarray:
    """An array column whose rows are equally long, as a table."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    """The rows as unit vectors, in double precision."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """Orthonormal columns along which the vectors differ most."""
    centred = vectors - vectors.mean(axis=0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    return axes[:, ::-1][:, :count]


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one length as blocks, each with its box on the grid."""
    counter = TaskContext.get().partitionId() << 32
    for batch in batches:
        for length, rows in _by_length(batch.column("embedding")):
            for start in range(0, len(rows), BLOCK):
                own = batch.take(pa.array(rows[start:start + BLOCK]))
                places = _rows(own.column("place"))
                yield pa.RecordBatch.from_pylist([{
                    "block": counter, "length": length, "low": places.min(axis=0),
                    "high": places.max(axis=0), "places": places.tobytes(),
                    "ids": own.column("vec_id").to_numpy().tobytes(),
                    "copies": own.column("copies").to_numpy().tobytes(),
                    "vectors": _rows(own.column("embedding")).tobytes()}], _BLOCK)
                counter += 1


_BLOCK = pa.schema([("block", pa.int64()), ("length", pa.int32()),
                    ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                    ("places", pa.binary()), ("ids", pa.binary()), ("copies", pa.binary()),
                    ("vectors", pa.binary())])


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors have at least this cosine.

    Single precision, with its greatest error allowed for, finds the few pairs whose
    cosine is then taken in double precision."""
    slack = 1e-6 + 2e-7 * a.shape[1]
    linked = a.astype(np.float32) @ b.astype(np.float32).T >= cosine - slack
    rows, columns = np.nonzero(linked)
    if 16 * len(rows) > linked.size:
        return a @ b.T >= cosine
    linked[rows, columns] = np.einsum("ij,ij->i", a[rows], b[columns]) >= cosine
    return linked


def near_pairs(a: np.ndarray, b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray,
               cosine: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have at least this cosine, as a table of booleans.

    The longer interval is halved until both are short; parts whose boxes lie too far
    apart are skipped.
    """
    linked = np.zeros((len(a), len(b)), bool)
    reach = 2 - 2 * cosine + 1e-9
    pending = [(0, len(a), 0, len(b))]
    while pending:
        i, j, k, m = pending.pop()
        apart = np.maximum(place_a[i:j].min(axis=0) - place_b[k:m].max(axis=0),
                           place_b[k:m].min(axis=0) - place_a[i:j].max(axis=0)).clip(min=0)
        if apart @ apart > reach:
            continue
        if max(j - i, m - k) <= PART:
            linked[i:j, k:m] = _linked(a[i:j], b[k:m], cosine)
        elif j - i >= m - k:
            half = (i + j) // 2
            pending += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            pending += [(i, j, k, half), (i, j, half, m)]
    return linked


def _smallest_reached(linked: np.ndarray, ids: np.ndarray, others: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
    """For both sides, the smallest id that each vector reaches over any links of the table."""
    rows, columns = np.nonzero(linked)
    left, right = ids.copy(), others.copy()
    while True:
        before = left.sum() + right.sum(), left.copy(), right.copy()
        np.minimum.at(right, columns, left[rows])
        np.minimum.at(left, rows, right[columns])
        if (before[1] == left).all() and (before[2] == right).all():
            return left, right


def _joiner(cosine: float, number: str):
    def side(row: dict, suffix: str) -> list[tuple[np.ndarray, ...]]:
        """The ids, copies, unit vectors and places of a block, cut into pieces."""
        ids, copies = (np.frombuffer(row[c + suffix], np.int64) for c in ("ids", "copies"))
        units = _units(np.frombuffer(row["vectors" + suffix], number).reshape(len(ids), -1))
        places = np.frombuffer(row["places" + suffix]).reshape(len(ids), -1)
        return [tuple(x[k:k + PIECE] for x in (ids, copies, units, places))
                for k in range(0, len(ids), PIECE)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                first, second = side(row, ""), side(row, "_b")
                one_block = row["block"] == row["block_b"]
                for i, (ids, copies, units, places) in enumerate(first):
                    for j, (more, more_copies, more_units, more_places) in enumerate(second):
                        if one_block and j < i:
                            continue
                        linked = near_pairs(units, more_units, places, more_places, cosine)
                        same = one_block and i == j
                        if same:
                            np.fill_diagonal(linked, False)
                        if not linked.any():
                            continue
                        roots, more_roots = _smallest_reached(linked, ids, more)
                        if same:
                            roots = more_roots = np.minimum(roots, more_roots)
                        found = [(ids, linked @ more_copies.astype(np.float64), roots)]
                        if not same:
                            found.append((more, copies.astype(np.float64) @ linked, more_roots))
                        for names, counts, root in found:
                            own = counts > 0
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(names[own]), pa.array(counts[own].astype(np.int64)),
                                 pa.array(root[own])], ["vec_id", "links", "root"])
    return join


def near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Every two blocks, and each with itself, whose boxes are at most ``width`` apart.

    A join by keys would shuffle a copy of a block for each block that it meets.  Here
    a task reads the stored blocks of two partitions."""
    gaps = F.zip_with(F.zip_with("low", "high_b", lambda x, y: x - y),
                      F.zip_with("low_b", "high", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    others = blocks.select(*(F.col(c).alias(f"{c}_b") for c in blocks.columns))
    near = ((F.col("length") == F.col("length_b")) & (F.col("block") <= F.col("block_b"))
            & (apart <= width ** 2 + 1e-9))
    return blocks.join(others.hint("shuffle_replicate_nl"), near).drop(
        "length", "low", "high", "length_b", "low_b", "high_b")


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly, copies
    included; ``component_id`` is the smallest ``vec_id`` reached over any links, and
    that one is kept.  Vectors that are null, empty or zero, or hold null or non-finite
    numbers, link with nothing, nor do vectors of different lengths.

    Equal vectors are merged first, so copies add nothing to the join.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.coalesce(sound, F.lit(False)))
    merged = usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    sample = (usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
              .select("embedding").toArrow().column("embedding").combine_chunks())
    width = math.sqrt(2 - 2 * cosine)
    axes = {length: principal_axes(_units(_rows(sample.take(pa.array(rows)))), DIMENSIONS)
            for length, rows in _by_length(sample)}

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        places = np.zeros((len(column), DIMENSIONS))
        for length, rows in _by_length(column):
            basis = axes.get(length, np.eye(length)[:, :DIMENSIONS])
            places[rows, :basis.shape[1]] = _units(_rows(column.take(pa.array(rows)))) @ basis
        return pa.array(list(places), pa.list_(pa.float64()))

    cells = [F.floor(F.col("place")[k] / width) for k in range(DIMENSIONS)]
    order = [F.size("embedding"), *cells]
    count = vectors.count()
    parts = max(1, -(-count // min(max(BLOCK, count // STRETCHES), LONGEST)))
    blocks = (merged.withColumn("place", project("embedding"))
              .repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .coalesce(parts).mapInArrow(_blocks, (
                  "block long, length int, low array<double>, high array<double>, places binary, "
                  "ids binary, copies binary, vectors binary")).checkpoint())
    joined = near_blocks(blocks, width)
    number = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    found = joined.mapInArrow(_joiner(cosine, number), "vec_id long, links long, root long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "root")).toDF("vec_id", "component")
    # Copies find their result by two hashes, which are shorter than a vector.
    key = ["key", "second_key"]
    usable = usable.select("vec_id", F.xxhash64("embedding").alias("key"),
                           F.xxhash64(F.lit(1), "embedding").alias("second_key"))
    known = (usable.groupBy(*key).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
             .join(links, "vec_id", "left").join(groups, "vec_id", "left")
             .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    alone = vectors.where(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable.join(known, key).select("vec_id", "n_links", "component_id")
            .union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")))

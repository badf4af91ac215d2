"""Pack tokenised documents into sequences of a fixed length with little waste.

A packing depends only on how many pieces there are of each length.  Spark counts
them, the driver matches the at most ``capacity`` counts, and Spark numbers the
pieces of each length and looks up each one's place.  So no text, token or
piece passes through the driver, whatever the size of the input.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stratum.llm.bpe import read_definition, tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                 keep_ids: bool = False) -> DataFrame:
    """The token pieces of every document of ``docs`` (``doc_id``, ``text``).

    A document is its token ids and then ``end_id``; a null text is empty, so that
    it has the end token alone.  Only a document longer than ``capacity`` is cut:
    all pieces but the first are full.  ``ids_crc32`` is the checksum of the piece's
    ids as little-endian 32-bit numbers; ``keep_ids`` adds the ids themselves.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = tokenizer(definition)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            ids, offsets = tool.encode_batch([x or "" for x in batch.column("text").to_pylist()])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            rows = []
            for name, start, stop in zip(names, offsets[:-1].tolist(), offsets[1:].tolist(),
                                         strict=True):
                edge, piece, at = stop - (stop - start - 1) // capacity * capacity, 0, start
                while at < stop:
                    own = ids[at:edge]
                    rows.append((name, piece, at - start, edge - at, zlib.crc32(own),
                                 *([own.astype(np.int32)] if keep_ids else [])))
                    at, edge, piece = edge, edge + capacity, piece + 1
            columns = list(zip(*rows, strict=True)) or [()] * (6 if keep_ids else 5)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECES + (", ids array<int>" if keep_ids else ""))


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for all pieces, given how many there are of each length.

    Pieces above a third of the capacity fit at most twice into a sequence: each
    longest one is matched with the longest that still fits.  Shorter pieces, long
    ones first, go where the least room is left.  Work is done on whole counts, so
    it depends on the number of lengths alone.

    Returns runs ``(length, first, number, per_sequence, sequence, offset)``: the
    pieces ``first`` to ``first + number - 1`` of that length fill sequences from
    ``sequence`` on, ``per_sequence`` in each, from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    large = sorted(length for length in left if 3 * length > capacity)
    groups: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}
    gaps: list[int] = []

    def put(items: tuple[tuple[int, int], ...], n: int) -> None:
        gap = capacity - sum(length * per for length, per in items)
        if gap not in groups:
            groups[gap] = []
            insort(gaps, gap)
        groups[gap].append((items, n))

    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest:
            n = left[longest] // 2
            if n:
                put(((longest, 2),), n)
            left[longest] -= 2 * n
            if left[longest]:
                partner = large[at - 1] if at else None
        if left[longest]:
            n = min(left[longest], left[partner]) if partner else left[longest]
            put(((longest, 1), (partner, 1)) if partner else ((longest, 1),), n)
            left[longest] -= n
            if partner:
                left[partner] -= n
                if not left[partner]:
                    large.remove(partner)
        if not left[longest]:
            large.pop()
    for length in sorted((x for x, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                items, bins = groups[gap].pop()
                if not groups[gap]:
                    del groups[gap], gaps[at]
            else:
                gap, items, bins = capacity, (), n
            per = min(gap // length, n)
            full = min(bins, n // per)
            put((*items, (length, per)), full)
            if items and bins > full:
                put(items, bins - full)
            n -= per * full
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for gap in gaps:
        for items, bins in groups[gap]:
            offset = 0
            for length, per in items:
                runs.append((length, used[length], per * bins, per, sequence, offset))
                used[length] += per * bins
                offset += per * length
            sequence += bins
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each one's sequence and place there.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
    Pieces of one sequence stand without gaps from offset 0 on.  Pieces of a length
    are numbered within many even shares, so a length that most documents have is
    as cheap as any other.
    """
    spark = pieces.sparkSession
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = pieces.withColumn(
        "_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares))).checkpoint()
    sizes = kept.groupBy("length", "_share").agg(F.count("*").alias("_n")).checkpoint()
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(
        match_lengths(counts, capacity),
        "_length long, _first long, _number long, _per long, _sequence long, _offset long")
    before = sizes.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_share")) - F.col("_n")).drop("_n")
    within = F.row_number().over(Window.partitionBy("_share", "length").orderBy("doc_id", "piece"))
    number = F.col("_number_in_length")
    placed = (kept.withColumn("_within", within - 1)
              .join(before, ["_share", "length"])
              .withColumn("_number_in_length", F.col("_within") + F.col("_before"))
              .join(F.broadcast(runs), (F.col("length") == F.col("_length"))
                    & (number >= F.col("_first")) & (number < F.col("_first") + F.col("_number"))))
    at = number - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(at / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + at % F.col("_per") * F.col("length")).alias("offset"))

"""Remove passages that earlier documents already hold, found by recompression.

Recompression shortens a sequence in rounds: runs of one symbol become one symbol,
then neighbouring pairs get a name of their own, where a symbol's hash says whether
it stands left or right in pairs.  Names are hashes of what they stand for, so all
tasks give equal content equal names without talking to each other.  Whatever
surrounds a repeated passage, its interior ends up as the same symbols.

Every window of words is filed under such an interior symbol.  Only windows whose
symbol stands in several documents can be repeats; those are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from stratum.llm.shipping import ship_code
from stratum.llm.spans import byte_view, gram_hashes, mix, pieces, span_hashes, word_spans

#: Words in a window, words in a base symbol, and rounds of recompression.
WINDOW, BASE, ROUNDS = 13, 5, 2
#: Bytes of text that are worked on together.
CHUNK_BYTES = 16 << 20

_SALT = np.uint64(0x9FB21C651E98DF25)


def interior_symbols(words: np.ndarray, rows: np.ndarray, window: int = WINDOW,
                     base: int = BASE, rounds: int = ROUNDS) -> np.ndarray:
    """For every window of words a symbol that its own words alone determine.

    Base symbols are overlapping runs of ``base`` words.  In each round a window gives
    up the symbols at its edges that could pair with what stands outside.  It is
    filed under the smallest name of the last round that leaves it any symbol.
    """
    names, owner = gram_hashes(words, rows, base)
    width = window - base
    if len(names) <= width:
        return np.zeros(0, np.uint64)
    low = np.flatnonzero(owner[:-width] == owner[width:])
    high = low + width
    found = np.zeros(len(low), np.uint64)
    active = np.arange(len(low))

    def settle(which: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        best = names[first]
        for k in range(1, width + 1):
            more = np.flatnonzero(first + k <= last)
            if not len(more):
                break
            best[more] = np.minimum(best[more], names[first[more] + k])
        found[which] = best

    for turn in range(rounds):
        fresh = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))
        place = np.cumsum(fresh) - 1
        runs, run_owner = names[fresh], owner[fresh]
        left = mix(runs ^ _SALT >> np.uint64(turn + 1)) >> np.uint64(63) == 1
        first, last = place[low], place[high]
        first, last = first + ~left[first], last - left[last]
        empty = first > last
        settle(active[empty], low[empty], high[empty])
        pair = np.append(left[:-1] & ~left[1:] & (run_owner[1:] == run_owner[:-1]), False)
        named = runs.copy()
        at = np.flatnonzero(pair)
        named[at] = mix(runs[at] * _SALT + runs[at + 1])
        begins = ~np.append(False, pair[:-1])
        place = np.cumsum(begins) - 1
        names, owner = named[begins], run_owner[begins]
        active, low, high = active[~empty], place[first[~empty]], place[last[~empty]]
    settle(active, low, high)
    return found


class _Windows:
    """All windows of a chunk of documents in the order of their ids."""

    def __init__(self, table: pa.Table, window: int, symbols: bool = False):
        ids = table.column("doc_id").combine_chunks().cast(pa.int64()).fill_null(-(1 << 63))
        ids = ids.to_numpy(zero_copy_only=False)
        hashes, owners, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
        for part, start in _parts(table):
            data, offsets = byte_view(part.column("text"))
            begins, ends, rows = word_spans(data, offsets)
            words = span_hashes(data, begins, ends)
            grams, own = gram_hashes(words, rows, window)
            hashes.append(grams)
            owners.append(ids[start + own])
            if symbols:
                names.append(interior_symbols(words, rows, window))
        self.hashes, self.docs = np.concatenate(hashes), np.concatenate(owners)
        self.symbols = np.concatenate([np.zeros(0, np.uint64), *names])

    def firsts(self, values: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Different values, the first document of each, and for every entry whether an
        earlier document of this chunk has its value."""
        order = np.argsort(values, kind="stable")
        ranked, owner = values[order], docs[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        first = owner[fresh]
        later = np.zeros(len(values), bool)
        later[order] = owner > first[np.cumsum(fresh) - 1] if len(first) else False
        return ranked[fresh], first, later


def _parts(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, int]]:
    start = 0
    for batch in table.combine_chunks().to_batches():
        for part in pieces(batch, "text"):
            yield part, start
            start += part.num_rows


def _messages(values: np.ndarray, docs: np.ndarray | None, chunk: int, buckets: int) -> pa.Table:
    """Values dealt out to buckets by their hash, one row for each bucket."""
    bucket = ((values >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((bucket,)) if docs is None else np.lexsort((docs, bucket))
    names, starts = np.unique(bucket[order], return_index=True)
    return pa.table([
        pa.array(names, pa.int32()), pa.array(np.full(len(names), chunk), pa.int32()),
        _packed(values[order], starts),
        _packed(np.zeros(0, np.int64) if docs is None else docs[order], starts * (docs is not None))],
        schema=_MESSAGE)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of 64-bit ``values`` that begins at ``starts``."""
    ends = np.append(starts, len(values)) * 8
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
        ).cast(pa.binary())


_MESSAGE = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("values", pa.binary()),
                      ("docs", pa.binary())])
_MESSAGE_TYPE = "bucket int, chunk int, values binary, docs binary"
_REPLY = pa.schema([("chunk", pa.int32()), ("values", pa.binary())])
_REPLY_TYPE = "chunk int, values binary"


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return byte_view(table.column(column))[0].view(kind)


def _answer(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its values stand elsewhere.

    Without documents, these are the values that several chunks have; with them, the
    values that another chunk has in an earlier document.
    """
    values = _read(table, "values", np.uint64)
    owner = np.repeat(table.column("chunk").to_numpy(),
                      pc.binary_length(table.column("values")).to_numpy() // 8)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    group = np.cumsum(fresh) - 1
    docs = _read(table, "docs", np.int64)
    if len(docs):
        first = np.minimum.reduceat(docs[order], np.flatnonzero(fresh))
        chosen = docs[order] > first[group]
    else:
        chosen = np.bincount(group)[group] > 1
    ranked, owner = ranked[chosen], owner[order][chosen]
    order = np.argsort(owner, kind="stable")
    ranked, owner = ranked[order], owner[order]
    names, starts = np.unique(owner, return_index=True)
    return pa.table([pa.array(names, pa.int32()), _packed(ranked, starts)], schema=_REPLY)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def _cut(part: pa.RecordBatch, repeated: np.ndarray, window: int) -> tuple[pa.Array, ...]:
    """Texts without the words of repeated windows, and how many words they had and lost."""
    texts = part.column("text")
    data, offsets = byte_view(texts)
    starts, ends, rows = word_spans(data, offsets)
    count = np.bincount(rows, minlength=len(texts))
    whole = np.flatnonzero(rows[:1 - window] == rows[window - 1:]) if len(rows) >= window else []
    begins = np.asarray(whole, np.int64)[repeated]
    depth = np.zeros(len(rows) + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + window, -1)
    gone = np.cumsum(depth)[:-1] > 0
    lost = np.bincount(rows[gone], minlength=len(texts))
    if gone.any():
        # A word goes with the white space up to the next word of its text.
        until = np.append(starts[1:], len(data))
        until = np.minimum(until, offsets[rows + 1])
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, until[gone], -1)
        stays = np.cumsum(edge)[:-1] == 0
        offsets = np.append(0, np.cumsum(stays))[offsets]
        data = data[stays]
        cut = pa.Array.from_buffers(pa.large_string(), len(texts), [
            None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])
        texts = pc.if_else(texts.is_null(), None, cut).cast(pa.string())
    return texts, pa.array(count, pa.int64()), pa.array(lost, pa.int64())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without passages that stand in a document with a smaller ``doc_id``.

    Words are runs of anything but ASCII white space.  A word goes if it lies in a
    window of ``window`` consecutive words that also starts in an earlier document;
    the rest of the text stays as it is.  ``n_words`` and ``n_removed`` count each
    text's words before and those that went.  Null texts stay null, with no words.
    All other columns are kept; any named like a new one is replaced.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.drop("n_words", "n_removed")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    by_chunk = dealt.groupBy("_chunk")

    def in_order(table: pa.Table) -> pa.Table:
        return table.sort_by("doc_id")

    def file_symbols(table: pa.Table) -> pa.Table:
        windows = _Windows(table, window, symbols=True)
        return _messages(np.unique(windows.symbols), None, table["_chunk"][0].as_py(), chunks)

    def file_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _MESSAGE.empty_table()
        windows = _Windows(in_order(table), window, symbols=True)
        _, _, later = windows.firsts(windows.symbols, windows.docs)
        inside = np.unique(windows.symbols[later])
        kept = _among(windows.symbols, np.append(_read(shared, "values", np.uint64), inside))
        values, first, _ = windows.firsts(windows.hashes[kept], windows.docs[kept])
        return _messages(values, first, table["_chunk"][0].as_py(), chunks)

    def cut_texts(table: pa.Table, earlier: pa.Table) -> pa.Table:
        table = in_order(table).combine_chunks()
        windows = _Windows(table, window)
        _, _, later = windows.firsts(windows.hashes, windows.docs)
        repeated = later | _among(windows.hashes, _read(earlier, "values", np.uint64))
        out, used = [], 0
        for part, _ in _parts(table):
            counts = pc.fill_null(part.column("text"), "")
            data, offsets = byte_view(counts)
            own = np.bincount(word_spans(data, offsets)[2], minlength=part.num_rows)
            n = int(np.maximum(own - window + 1, 0).sum())
            texts, words, lost = _cut(part, repeated[used:used + n], window)
            used += n
            part = part.set_column(part.schema.get_field_index("text"), "text", texts)
            out.append(part.append_column("n_words", words).append_column("n_removed", lost)
                       .drop_columns(["_chunk"]))
        return pa.Table.from_batches(out)

    shared = (by_chunk.applyInArrow(file_symbols, _MESSAGE_TYPE)
              .groupBy("bucket").applyInArrow(_answer, _REPLY_TYPE))
    earlier = (by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(file_windows, _MESSAGE_TYPE)
               .groupBy("bucket").applyInArrow(_answer, _REPLY_TYPE))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(cut_texts, schema)

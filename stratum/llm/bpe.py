"""Byte-pair encoding by a compiled automaton.

A tokenizer file lists merges in order.  ``MergeAutomaton`` turns that list
into a deterministic automaton whose arcs are labelled with tokens and whose
paths are exactly the segmentations that the merges produce.  It starts with
one state that every byte leads back to and adds a gadget for each merge
``(left, right)``: a new arc for the joined token, and no ``right`` arc any more
from the state that ``left`` leads to.

Encoding walks the arcs that spell a word; decoding emits the arcs' labels.
Only distinct words are walked in Python.  Splitting texts into words and
putting the ids of all words in place are array operations.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.shipping import ship_code
from stratum.llm.spans import mix, pieces

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Endings that are words of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
#: The code points with Unicode's White_Space property.
BLANKS = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Distinct words whose ids one Python worker keeps.
CACHE_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that tokenizer files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class MergeAutomaton:
    """The deterministic token automaton of an ordered list of merges."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.size = max(vocabulary.values(), default=0) + 1
        self.labels = [b""] * self.size
        for label, token in vocabulary.items():
            self.labels[token] = label
        self._made = [-1] * self.size
        self._halves: list[tuple[int, int] | None] = [None] * self.size
        self._cut: dict[int, int] = {}
        self._arcs: dict[int, bool] = {}
        self.tokens = {label: t for label, t in vocabulary.items() if len(label) == 1}
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, vocabulary[left], vocabulary[right], vocabulary[left + right])
        # The longest token behind each four bytes; without one, three bytes at most.
        self._reach: dict[bytes, int] = {}
        for label in self.tokens:
            if len(label) > 3:
                self._reach[label[:4]] = max(len(label), self._reach.get(label[:4], 0))

    def _add_gadget(self, step: int, left: int, right: int, joined: int) -> None:
        """Join ``left`` and ``right`` wherever both arcs still follow one another.

        The state behind ``left`` loses its ``right`` arc from this step on.  The
        joined token leads to the state that ``right`` led to so far, which it
        shares until a later merge changes it.
        """
        if not self._follows(left, right, step):
            return
        self._cut[left * self.size + right] = step
        if self._made[joined] < 0 and self._halves[joined] is None:
            self._made[joined], self._halves[joined] = step, (left, right)
            self.tokens[self.labels[joined]] = joined

    def _follows(self, left: int, right: int, step: int) -> bool:
        """Whether a ``right`` arc leaves the state behind ``left`` before merge ``step``."""
        while True:
            cut = self._cut.get(left * self.size + right)
            if cut is not None and cut < step:
                return False
            if self._made[left] < 0 and self._made[right] < 0:
                return True
            if self._made[right] > self._made[left]:
                # An arc made later left every state that its left half left.
                step = min(step, self._made[right] + 1)
                right = self._halves[right][0]
            else:
                # Before its own gadgets, this state was the one behind the right half.
                step = min(step, self._made[left])
                left = self._halves[left][1]

    def leads_on(self, left: int, right: int) -> bool:
        """The finished transition table: may ``right`` follow ``left``?  Filled on first use."""
        key = left * self.size + right
        known = self._arcs.get(key)
        if known is None:
            known = self._arcs[key] = self._follows(left, right, 1 << 60)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        tokens, arcs, reach, size = self.tokens, self._arcs, self._reach, self.size
        n, start, path, ends = len(word), 0, [], []
        dead = None
        stop = reach.get(word[:4], 3)
        while start < n:
            while stop > start:
                token = tokens.get(word[start:stop])
                if token is not None and (dead is None or stop not in dead):
                    if not path:
                        break
                    known = arcs.get(path[-1] * size + token)
                    if known or known is None and self.leads_on(path[-1], token):
                        break
                stop -= 1
            if stop > start:
                path.append(token)
                ends.append(start)
                start = min(stop, n)
                stop = start + reach.get(word[start:start + 4], 3)
            else:
                # Every prefix has one segmentation, so a dead end stays dead.
                dead = dead or set()
                dead.add(start)
                stop, start = start - 1, ends.pop()
                path.pop()
        return path

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    table[list(BLANKS)] = SPACE
    return table


def split_words(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin, in code points of several texts that begin at ``starts``.

    A word is a run of letters, numbers or other signs with at most one space
    before it, a contraction, or white space up to the last blank before a word.
    """
    n = len(chars)
    kind = _classes()[chars]
    fresh = np.zeros(n + 1, bool)
    fresh[starts] = True
    fresh[n] = True
    first = fresh[:-1].copy()
    first[1:] |= kind[1:] != kind[:-1]
    last_blank = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~fresh[1:-1])
    first[last_blank] = True
    joined = last_blank[chars[last_blank] == 0x20]
    first[joined + 1] = False
    marks = np.flatnonzero((chars == 0x27) & first[:n])
    for ending in CONTRACTIONS:
        hit = marks[marks + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            hit = hit[(chars[hit + k] == ord(letter)) & ~fresh[hit + k]]
        first[hit + 1] = False
        after = hit + len(ending) + 1
        first[after[after < n]] = True
    return np.flatnonzero(first)


class Tokenizer:
    """Encodes batches of texts exactly as the tokenizer file prescribes."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        raw = lambda word: bytes(map(letters.__getitem__, word))
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        model = parsed["model"]
        vocabulary = {raw(w): t for w, t in model["vocab"].items() if w not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(vocabulary, [(raw(a), raw(b)) for a, b in pairs])
        labels = self.automaton.labels
        labels.extend([b""] * (max([len(labels) - 1, *self.special.values()]) + 1 - len(labels)))
        for word, token in self.special.items():
            labels[token] = word.encode()
        self._known: dict[int, bytes] = {}

    def _parts(self, texts: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Texts cut at special tokens and, when very long, between two plain words."""
        parts, rows, special = [], [], {}
        for row, text in enumerate(texts):
            pending = [text]
            for word in self.special:
                if word in text:
                    pending = [x for part in pending for piece in part.split(word)
                               for x in (piece, word)][:-1] if len(pending) == 1 else [
                        x for part in pending for x in _around(part, word, self.special)]
            for part in pending:
                if part in self.special:
                    special[len(parts)] = self.special[part]
                    parts.append("")
                    rows.append(row)
                    continue
                for piece in _lengths(part):
                    parts.append(piece)
                    rows.append(row)
        return parts, rows, special

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one array, and the offset of each text in it."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        start, size = 0, 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size > 1_000_000 or stop == len(texts):
                got, counts[start:stop] = self._encode(texts[start:stop])
                ids.append(got)
                start, size = stop, 0
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(counts, out=offsets[1:])
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), offsets

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, rows, special = self._parts(texts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        offsets = np.zeros(len(parts) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(chars):
            starts = split_words(chars, offsets[:-1][lengths > 0])
            ends = np.append(starts[1:], len(chars))
            keys, first, which = np.unique(_char_hashes(chars, starts, ends),
                                           return_index=True, return_inverse=True)
            packed = self._look_up(joined, keys, starts[first], ends[first])
            sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            flat = np.frombuffer(b"".join(packed), np.uint32)
            begins = np.cumsum(sizes) - sizes
            per_word = sizes[which]
            reached = np.cumsum(per_word)
            ids = flat[np.repeat(begins[which] - (reached - per_word), per_word)
                       + np.arange(reached[-1])]
            word_ends = np.append(0, reached)[np.searchsorted(starts, offsets)]
        else:
            ids, word_ends = np.zeros(0, np.uint32), np.zeros(len(parts) + 1, np.int64)
        counts = np.diff(word_ends)
        if special:
            at = np.fromiter(special, np.int64, len(special))
            ids = np.insert(ids, word_ends[at], list(special.values()))
            counts[at] = 1
        return ids, np.bincount(rows, counts, len(texts)).astype(np.int64)

    def _look_up(self, joined: str, keys: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> list[bytes]:
        known, encode = self._known, self.automaton.encode
        if len(known) > CACHE_WORDS:
            known.clear()
        keys = keys.tolist()
        out = list(map(known.get, keys))
        new = [k for k, got in enumerate(out) if got is None]
        for k, start, end in zip(new, starts[new].tolist(), ends[new].tolist(), strict=True):
            ids = encode(joined[start:end].encode("utf-8", "replace"))
            out[k] = known[keys[k]] = array("I", ids).tobytes()
        return out


def _around(part: str, word: str, special: dict[str, int]) -> Iterator[str]:
    if part in special:
        yield part
        return
    for k, piece in enumerate(part.split(word)):
        if k:
            yield word
        yield piece


def _lengths(text: str, size: int = 1_000_000) -> Iterator[str]:
    """A long text in pieces, cut only where a single space parts two ASCII letters."""
    start = 0
    while len(text) - start > size:
        cut = start + size
        while cut < len(text) - 1 and not (
                text[cut] == " " and text[cut - 1].isascii() and text[cut - 1].isalpha()
                and text[cut + 1].isascii() and text[cut + 1].isalpha()):
            cut += 1
        if cut >= len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


_BASE = 0xD6E8FEB86659FD93
_tables: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _char_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points."""
    if len(_tables[0]) <= len(chars):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(1 << len(chars).bit_length(), np.uint64(base))
            steps[0] = 1
            _tables[k] = np.cumprod(steps)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _tables[0][:len(chars)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _tables[1][starts])


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file's text, read by Spark so that it may lie in any store."""
    ship_code(spark)
    return spark.read.text(path, wholetext=True).first()[0]


_loaded: dict[int, Tokenizer] = {}


def tokenizer(definition: str) -> Tokenizer:
    """The compiled tokenizer of this Python worker, built once per definition."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(definition)
    return _loaded[key]


@lru_cache(maxsize=1)
def arc_labels(definition: str) -> list[bytes]:
    """The bytes that each token stands for; all that decoding needs of a tokenizer file."""
    parsed, letters = json.loads(definition), _byte_letters()
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    known = {**parsed["model"]["vocab"], **special}
    labels = [b""] * (max(known.values(), default=-1) + 1)
    for word, token in known.items():
        labels[token] = word.encode() if word in special else bytes(map(letters.__getitem__, word))
    return labels


def encoder(definition: str):
    """A column function: texts to arrays of token ids; a null text gives no ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tool = tokenizer(definition)
        for batch in texts:
            found = [pa.array([], pa.list_(pa.int32()))]
            for start in range(0, len(batch), 500):
                ids, offsets = tool.encode_batch([x or "" for x in batch[start:start + 500].to_pylist()])
                found.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                      pa.array(ids.view(np.int32))))
            yield pa.concat_arrays(found)
    return encode


def spell(labels: list[bytes], ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The text that the labels of each span of ``ids`` spell."""
    return pa.array((b"".join(map(labels.__getitem__, ids[start:stop].tolist())).decode(
        "utf-8", "replace") for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                                   strict=True)), pa.string())


def decoder(definition: str):
    """A column function: arrays of token ids to the text that their labels spell."""
    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = arc_labels(definition)
        for batch in arrays:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy(zero_copy_only=False)
            yield spell(labels, batch.flatten().to_numpy(zero_copy_only=False),
                        np.append(0, np.cumsum(lengths)))
    return decode


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``.

    The ids are those of the tokenizer file's own library without special tokens
    added; a special token's string inside a text is that token.  A null or empty
    text has an empty array.  All other columns stay as they are.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)
    return docs.withColumn(ids, encoder(definition)(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ids spells in column ``text``.

    Bytes that form no character become replacement signs; null ids give an empty text.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)
    return docs.withColumn(text, decoder(definition)(F.col(ids)))


def recode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the text ``decoded`` from them for every row of ``docs``.

    The same as ``encode_texts`` and then ``decode_ids``, in one pass: a worker holds
    two megabytes of text at a time, or one longer document.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = tokenizer(definition)
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, offsets = tool.encode_batch([x or "" for x in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(ids.view(np.int32))),
                     spell(tool.automaton.labels, ids, offsets)],
                    ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        both, "doc_id long, token_ids array<int>, decoded string")

"""Search a list of words for those one edit away, in a full-text index of their suffixes.

The index holds the words in one string, parted by delimiters, and knows for every
suffix which sign stands before it.  All suffixes that start with a pattern are
neighbours in suffix order, so a pattern is a pair of ranks; putting one more sign in
front of the pattern takes two rank look-ups.  Many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np

_BRANCHES = 2_000_000  # most patterns times signs to try in one step


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, each compared up to its first 0, ties by place.

    Ranks by the first sign are refined to ranks by the first two, four and so on.
    """
    n = len(text)
    stops = np.flatnonzero(text == 0)
    left = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n)
    rank = text.astype(np.int64)
    size, longest = 1, int(left.max(initial=0))
    while size <= longest:
        inside = np.flatnonzero(left >= size)
        key = rank * (n + 1)
        key[inside] += rank[inside + size] + 1
        rank = np.unique(key, return_inverse=True)[1]
        size *= 2
    return np.argsort(rank, kind="stable")


class SuffixIndex:
    """The words ``words``, which must be distinct, in code-point order and not empty."""

    def __init__(self, words: list[str]):
        self.words = words
        letters = _codes(words)
        self.alphabet, letters = np.unique(letters, return_inverse=True)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.zeros(len(letters) + len(words) + 1, np.int64)
        text[1 + np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths)] = letters + 1
        order = suffix_order(text)
        before = text[order - 1]
        self.signs = len(self.alphabet) + 1  # the delimiter is sign 0
        before[0] = self.signs + 1  # nothing stands before the first delimiter
        self._n = len(text)
        by_sign = np.argsort(before, kind="stable")
        self._seen = before[by_sign] * (self._n + 1) + by_sign
        every = np.arange(self.signs + 1)
        self._shift = (np.searchsorted(np.sort(text), every)
                       - np.searchsorted(self._seen, every * (self._n + 1)))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The signs of all words, and where each word ends; unknown signs match nothing."""
        codes = _codes(words)
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        known = self.alphabet[at] == codes
        return np.where(known, at + 1, self.signs), np.cumsum(np.fromiter(map(len, words), np.int64))

    def extend(self, low: np.ndarray, high: np.ndarray, sign: np.ndarray | int):
        """The ranks of suffixes that have ``sign`` in front of those ranked ``low`` to ``high``."""
        base = sign * np.int64(self._n + 1)
        shift = self._shift[sign]
        return (np.searchsorted(self._seen, base + low) + shift,
                np.searchsorted(self._seen, base + high) + shift)

    def one_edit_away(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word) by number, with one sign inserted, deleted or replaced.

        The last ``exact`` signs of a pattern must match as they are; the edit lies
        before them.  A pair may occur more than once.
        """
        signs, ends = self.encode(patterns)
        lengths = np.diff(np.append(0, ends))
        begins = ends - lengths
        who = np.arange(len(patterns))
        low, high = np.zeros(len(who), np.int64), np.full(len(who), len(self.words) + 1)
        finished = []

        for step in range(int(exact.max(initial=0))):
            now = exact[who] > step
            low[now], high[now] = self.extend(low[now], high[now], signs[ends[who[now]] - 1 - step])
            alive = low < high
            who, low, high = who[alive], low[alive], high[alive]
        clean = (who, lengths[who] - exact[who], low, high)
        edited = tuple(np.zeros(0, np.int64) for _ in range(4))

        while len(clean[0]) or len(edited[0]):
            who, left, low, high = edited
            whole = left == 0
            first, last = self.extend(low[whole], high[whole], 0)
            found = first < last
            finished.append((who[whole][found], first[found]))
            edited = self._match(signs, begins, *(x[~whole] for x in edited))
            branches = self._branches(signs, begins, *clean)
            edited = tuple(map(np.concatenate, zip(edited, *branches, strict=True)))
            clean = self._match(signs, begins, *(x[clean[1] > 0] for x in clean))
        pairs = list(zip(*finished, strict=True))
        if not pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(pairs[0]), np.concatenate(pairs[1])

    def _match(self, signs, begins, who, left, low, high):
        """Each pattern with its next sign matched; those that match nothing are gone."""
        low, high = self.extend(low, high, signs[begins[who] + left - 1])
        alive = low < high
        return who[alive], left[alive] - 1, low[alive], high[alive]

    def _branches(self, signs, begins, who, left, low, high):
        """Every way to spend the one edit on the next sign."""
        rest = left > 0
        yield who[rest], left[rest] - 1, low[rest], high[rest]  # the pattern's sign is surplus
        step = max(1, _BRANCHES // self.signs)
        letters = np.arange(1, self.signs)
        for start in range(0, len(who), step):
            part = slice(start, start + step)
            one, other = (np.repeat(x[part], len(letters)) for x in (low, high))
            letter = np.tile(letters, len(who[part]))
            one, other = self.extend(one, other, letter)
            alive = np.flatnonzero(one < other)
            row = start + alive // len(letters)
            one, other, letter = one[alive], other[alive], letter[alive]
            yield who[row], left[row], one, other  # the word has one more sign
            swap = left[row] > 0
            swap[swap] = signs[begins[who[row[swap]]] + left[row[swap]] - 1] != letter[swap]
            row = row[swap]
            yield who[row], left[row] - 1, one[swap], other[swap]  # another sign stands there


def pairs_one_edit_apart(words: list[str], patterns: list[str], exact: list[int]
                         ) -> tuple[list[str], list[str]]:
    """Patterns and the words one edit away from them, each pair once (see ``one_edit_away``)."""
    words = sorted(set(words) - {""})
    if not words or not patterns:
        return [], []
    a, b = SuffixIndex(words).one_edit_away(patterns, np.array(exact, np.int64))
    found = np.unique(a * len(words) + b)
    return ([patterns[k] for k in (found // len(words)).tolist()],
            [words[k] for k in (found % len(words)).tolist()])

"""Grade how toxic texts are with a cumulative-link ordinal regression.

One set of word weights places a text on a single line; ordered thresholds on that
line part the grades.  The chance of reaching each grade follows a logistic curve
around its threshold, and their sum is the text's expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratum.llm.quality import fit_labelled
from stratum.llm.shipping import ship_code
from stratum.llm.spans import NOT_ALNUM, byte_view, distinct, pieces, span_hashes, word_spans

#: Words are hashed into this many columns.
COLUMNS = 1 << 22
#: Labelled texts that a model is fitted on, at most, and words and stems that it may weigh.
SAMPLE, FEATURES = 12_000, 2_000
#: Longer words also count by their first so many bytes, which endings leave alone.
STEMS = (4, 5)
#: A text counts as toxic from this chance of grade 1 or more on.
CHANCE = 0.3
#: Grades above 0 into which texts that are only marked as toxic are parted.
GRADES = 3

_SALT = np.uint64(0x9E3779B97F4A7C15)


def words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Column and row of every word, and of every stem of a longer word, letters' case aside."""
    data, offsets = byte_view(texts)
    starts, ends, rows = word_spans(data, offsets, NOT_ALNUM)
    longer = [ends - starts > n for n in STEMS]
    salts = np.repeat(np.arange(len(STEMS) + 1, dtype=np.uint64),
                      [len(starts), *(int(own.sum()) for own in longer)])
    hashes = span_hashes(data, np.concatenate([starts, *(starts[own] for own in longer)]),
                         np.concatenate([ends, *(starts[own] + n for own, n
                                                 in zip(longer, STEMS, strict=True))]), lower=True)
    return (((hashes + salts * _SALT) % np.uint64(COLUMNS)).astype(np.int64),
            np.concatenate([rows, *(rows[own] for own in longer)]))


@dataclass
class OrdinalModel:
    """Chosen columns in order, their weights, and the thresholds between grades."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of reaching grade 1, grade 2 and so on."""
        place = np.zeros(len(texts))
        if len(self.columns):
            words, rows = words_and_stems(texts)
            weighed = np.zeros(COLUMNS, bool)
            weighed[self.columns] = True
            hit = weighed[words]
            at = np.searchsorted(self.columns, words[hit])
            cells, counts = distinct(rows[hit] * len(self.columns) + at)
            place = np.bincount(cells // len(self.columns), np.log1p(counts)
                                * self.weights[cells % len(self.columns)], len(texts))
        return _logistic(place[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Column, row and number of every word and stem of a sample, piece by piece."""
    start = 0
    for part in pieces(pa.table({"text": texts}), "text"):
        columns, rows = words_and_stems(part.column("text"))
        cells, counts = distinct(rows * COLUMNS + columns)
        yield cells % COLUMNS, cells // COLUMNS + start, counts
        start += part.num_rows


def _telling_words(texts: pa.Array, toxic: np.ndarray, limit: int) -> np.ndarray:
    """The columns whose presence goes with toxic texts beyond chance, the clearest first.

    Kept are those four standard errors above what their frequency alone predicts
    that stand in toxic texts more often than not.
    """
    total, hits = np.zeros(COLUMNS, np.int32), np.zeros(COLUMNS, np.int32)
    for columns, rows, _ in _parts(texts):
        np.add.at(total, columns, 1)
        np.add.at(hits, columns[toxic[rows] > 0], 1)
    seen = np.flatnonzero(total)
    total, hits = total[seen].astype(np.float64), hits[seen].astype(np.float64)
    share = toxic.mean()
    z = (hits - total * share) / np.sqrt(total * share * (1 - share))
    # Odds smoothed by one text of each kind, so that rare words do not count as certain.
    odds = (hits + share) / (total + 1)
    ranked = np.lexsort((seen, -z * odds))
    ranked = ranked[(z[ranked] > 4) & (hits[ranked] >= 4) & (odds[ranked] > 0.5)]
    return np.sort(seen[ranked[:limit]])


def fit_ordinal(columns: np.ndarray, rows: np.ndarray, values: np.ndarray, size: int,
                grades: np.ndarray, penalty: float = 0.1, steps: int = 400
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds with the best penalised likelihood of the grades.

    ``values`` are the entries of a sparse table with ``size`` columns and a grade per row.
    The thresholds are a first one and positive distances, so they stay in order.
    """
    top = int(grades.max())
    weights, first = np.zeros(size), np.zeros(1)
    gaps = np.zeros(top - 1)
    # Adam's moving averages of the slope and its square.
    state = [np.zeros_like(v) for v in (weights, first, gaps) for _ in range(2)]
    lower, upper = np.maximum(grades - 1, 0), np.minimum(grades, top - 1)
    for step in range(1, steps + 1):
        thresholds = first + np.append(0, np.cumsum(np.exp(gaps)))
        place = np.bincount(rows, values * weights[columns], len(grades))
        reach = _logistic(place[:, None] - thresholds)
        above = np.where(grades > 0, reach[np.arange(len(grades)), lower], 1.0)
        beyond = np.where(grades < top, reach[np.arange(len(grades)), upper], 0.0)
        chance = np.maximum(above - beyond, 1e-12)
        up, down = above * (1 - above) / chance, beyond * (1 - beyond) / chance
        on_line = up - down
        on_threshold = (np.bincount(upper, down * (grades < top), top)
                        - np.bincount(lower, up * (grades > 0), top))
        slopes = [np.bincount(columns, values * on_line[rows], size) - penalty * weights,
                  np.array([on_threshold.sum()]),
                  np.cumsum(on_threshold[::-1])[::-1][1:] * np.exp(gaps)]
        for k, (value, slope) in enumerate(zip((weights, first, gaps), slopes, strict=True)):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += (0.1 * mean / (1 - 0.9 ** step)
                      / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8))
    return weights, first + np.append(0, np.cumsum(np.exp(gaps)))


def fit(texts: pa.Array, labels: np.ndarray, limit: int = FEATURES) -> OrdinalModel:
    """Fit a model to texts with grades, or with the labels 0 and 1 alone.

    In the latter case the toxic texts are parted into ``GRADES`` grades by how many
    different telling words they use.  Without toxic texts, or telling words, the
    model finds every text harmless.
    """
    grades = np.asarray(labels).astype(np.int64)
    # Copies of a text would make its chance words look telling.
    first = np.sort(np.unique(np.array([hash(t) for t in texts.to_pylist()], np.int64),
                              return_index=True)[1])
    texts, grades = texts.take(pa.array(first)), grades[first]
    toxic = (grades > 0).astype(float)
    chosen = (_telling_words(texts, toxic, limit) if 0 < toxic.sum() < len(toxic)
              else np.zeros(0, np.int64))
    if not len(chosen):
        return OrdinalModel(chosen, np.zeros(0), np.array([35.0]))
    found = []
    for columns, rows, counts in _parts(texts):
        at = np.searchsorted(chosen, columns).clip(max=len(chosen) - 1)
        own = chosen[at] == columns
        found.append((at[own], rows[own], np.log1p(counts[own])))
    at, rows, values = (np.concatenate(x) for x in zip(*found, strict=True))
    if grades.max() == 1:
        used = np.bincount(rows, minlength=len(grades))
        cuts = np.unique(np.quantile(used[toxic > 0], np.arange(1, GRADES) / GRADES))
        grades = np.where(toxic > 0, 1 + np.searchsorted(cuts, used, "left"), 0)
        grades = np.searchsorted(np.unique(grades), grades)
    return OrdinalModel(chosen, *fit_ordinal(at, rows, values, len(chosen), grades))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """A model from the labels ``toxic`` (0 harmless, higher worse) of documents in ``docs``.

    It is fitted on ``sample`` labelled texts at most.
    """
    return fit_labelled(docs, labels, "toxic", sample, fit)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade of each whole text, and ``toxic``.

    ``toxic`` is true when grade 1 or more has at least the chance ``CHANCE``.  Null and
    empty texts are as harmless as a text without any telling word.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = pieces(pa.RecordBatch.from_arrays([batch], ["text"]), "text")
            reach = np.concatenate([np.zeros((0, len(shared.value.thresholds))), *(
                shared.value.reach(part.column("text")) for part in parts)])
            yield pa.StructArray.from_arrays(
                [pa.array(reach.sum(axis=1)), pa.array(reach[:, 0] >= CHANCE)], ["severity", "toxic"])
    judged = docs.withColumn("_judged", judge("text"))
    return (judged.withColumn("severity", F.col("_judged.severity"))
            .withColumn("toxic", F.col("_judged.toxic")).drop("_judged"))

"""Score the quality of texts with a naive Bayes support vector machine.

A text is described by which short runs of words it contains, each word by its
letters and by its shape (case, digits, signs, repetition).  Every indicator is
scaled by how much more often it occurs in good than in bad texts, and a linear
model with hinge loss is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratum.llm.shipping import ship_code
from stratum.llm.spans import BLANK, byte_view, distinct, mix, pieces, span_hashes, word_spans

Model = TypeVar("Model")

#: Indicators are hashed into this many columns.
COLUMNS = 1 << 18
#: Labelled texts that a model is fitted on, at most.
SAMPLE = 12_000

_LOWER, _UPPER, _DIGIT, _STOP, _SIGN, _WIDE, _AGAIN, _SHORT = (1 << k for k in range(8))
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[BLANK] = 0
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = _LOWER, _UPPER, _DIGIT, _WIDE
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = _STOP


def indicators(texts: pa.Array, columns: int = COLUMNS) -> tuple[np.ndarray, np.ndarray]:
    """Column and row of every indicator that a text has, sorted by row, each once.

    Indicators are single words and runs of one to three word shapes, the latter
    also by the order of magnitude of their share of the text.
    """
    data, offsets = byte_view(texts)
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = span_hashes(data, starts, ends, lower=True)
    kinds = np.bitwise_or.reduceat(_KINDS[data], starts).astype(np.uint64)
    kinds |= np.where(ends - starts < 4, _SHORT, 0).astype(np.uint64)
    again = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    kinds[1:][again] |= np.uint64(_AGAIN)
    size = np.bincount(rows, minlength=len(texts))
    keys, owners = [words], [rows]
    shapes = np.zeros(len(kinds), np.uint64)
    for n in range(1, 4):
        if len(kinds) < n:
            break
        shapes = shapes[:len(kinds) - n + 1] * np.uint64(256) + kinds[n - 1:]
        whole = rows[:len(shapes)] == rows[n - 1:]
        runs, own = shapes[whole] | np.uint64(n << 32), rows[:len(shapes)][whole]
        pairs, counts = distinct(own.astype(np.uint64) << np.uint64(40) | runs)
        own = (pairs >> np.uint64(40)).astype(np.int64)
        runs = pairs & np.uint64((1 << 40) - 1)
        share = np.floor(-np.log2(counts / size[own])).astype(np.uint64)
        keys += [mix(runs), mix(runs | share + np.uint64(1) << np.uint64(40))]
        owners += [own, own]
    cells, _ = distinct(np.concatenate(owners) * columns
                        + (np.concatenate(keys) % np.uint64(columns)).astype(np.int64))
    return cells % columns, cells // columns


@dataclass
class LinearModel:
    """Weights per indicator, an offset, and the curve that turns margins into chances."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        columns, rows = indicators(texts, len(self.weights))
        size = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
        margins = np.bincount(rows, self.weights[columns], len(texts)) / size + self.offset
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(columns: np.ndarray, good: np.ndarray, size: int) -> np.ndarray:
    """How much commoner each indicator is among good than bad texts, as a logarithm."""
    up = 1 + np.bincount(columns[good], minlength=size)
    down = 1 + np.bincount(columns[~good], minlength=size)
    return np.log(up / up.sum()) - np.log(down / down.sum())


def dual_coordinate_descent(columns: np.ndarray, values: np.ndarray, ends: np.ndarray,
                            signs: np.ndarray, size: int, costs: np.ndarray,
                            passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear model with least hinge loss and norm.

    Row ``i`` has the entries ``ends[i]`` to ``ends[i + 1]``.  Each step solves for one
    row's multiplier exactly and updates the weights by the difference.
    """
    weights, offset = np.zeros(size), 0.0
    multipliers = np.zeros(len(signs))
    norms = np.add.reduceat(np.append(values ** 2, 0), ends[:-1]) * (np.diff(ends) > 0) + 1
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(signs)):
            own = slice(ends[i], ends[i + 1])
            at, x = columns[own], values[own]
            slope = signs[i] * (weights[at] @ x + offset) - 1
            new = min(max(multipliers[i] - slope / norms[i], 0.0), costs[i])
            if new != multipliers[i]:
                change = (new - multipliers[i]) * signs[i]
                weights[at] += change * x
                offset += change
                multipliers[i] = new
    return weights, offset


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins' chances best."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - target))
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _sample_indicators(texts: pa.Array, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The indicators of a whole sample, worked out piece by piece to save memory."""
    at, rows, start = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
    for part in pieces(pa.table({"text": texts}), "text"):
        own, owner = indicators(part.column("text"), columns)
        at.append(own.astype(np.int32))
        rows.append((owner + start).astype(np.int32))
        start += part.num_rows
    return np.concatenate(at), np.concatenate(rows)


def fit(texts: pa.Array, labels: np.ndarray, columns: int = COLUMNS, cost: float = 1.0
        ) -> LinearModel:
    """Fit a model to labelled texts; the chances come from a fifth of them kept apart."""
    good = np.asarray(labels) == 1
    if good.all() or not good.any():
        return LinearModel(np.zeros(columns), 0.0, 0.0, 4.0 if len(good) and good.all() else -4.0
                           if len(good) else 0.0)
    apart = np.arange(len(good)) % 5 == 4
    if good[apart].all() or not good[apart].any():
        apart[:] = False
    at, rows = _sample_indicators(texts, columns)
    ends = np.searchsorted(rows, np.arange(len(good) + 1))
    lengths = np.sqrt(np.maximum(np.diff(ends), 1))

    def train(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        entry = chosen[rows]
        ratios = log_count_ratios(at[entry], good[rows[entry]], columns)
        own_ends = np.append(0, np.cumsum(np.diff(ends)[chosen]))
        own_good = good[chosen]
        costs = cost * len(own_good) / 2 / np.where(own_good, own_good.sum(), (~own_good).sum())
        weights, offset = dual_coordinate_descent(
            at[entry], (ratios[at[entry]] / lengths[rows[entry]]).astype(np.float32), own_ends,
            np.where(own_good, 1.0, -1.0), columns, costs)
        return weights * ratios, offset

    weights, offset = train(~apart)
    judged = apart if apart.any() else ~apart
    margins = np.bincount(rows, weights[at], len(good)) / lengths + offset
    slope, shift = _curve(margins[judged], good[judged])
    return LinearModel(weights, offset, slope, shift)


def fit_labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                 fit: Callable[[pa.ChunkedArray, np.ndarray], Model]) -> Model:
    """What ``fit`` makes of at most ``rows`` labelled texts, chosen by a hash of the id.

    One task reads the sample and fits the model; the driver only receives the model.
    """
    ship_code(docs.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("long").alias("label")).where("label is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.orderBy(*order).limit(rows)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .repartition(1).sortWithinPartitions(*order).select("text", "label"))
    nothing = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int64())})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables([nothing, *(pa.Table.from_batches([b]).cast(nothing.schema) for b in batches)])
        model = fit(table["text"], table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    fitted = sample.mapInArrow(work, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit(nothing["text"], nothing["label"].to_numpy())


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LinearModel:
    """A quality model from the labels ``quality`` (1 good, 0 bad) of documents in ``docs``.

    It is fitted on ``sample`` labelled texts at most.  Without any labels, or with one
    kind only, every text gets the same score.
    """
    return fit_labelled(docs, labels, "quality", sample, fit)


def score_quality(docs: DataFrame, model: LinearModel, score: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good in column ``score``.

    Null and empty texts have no indicators and get the model's score for that.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = pieces(pa.RecordBatch.from_arrays([batch], ["text"]), "text")
            yield pa.array(np.concatenate([np.zeros(0), *(
                shared.value.scores(part.column("text")) for part in parts)]))
    return docs.withColumn(score, judge("text"))

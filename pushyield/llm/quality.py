"""Quality classifier: linear support vectors over n-gram indicators scaled by class log-count ratios.

The n-grams are of character shapes (letters, capitals, digits and the other
characters as they are) and of the mark "same word as the one before", so the
model judges form in any language.  Following naive Bayes support vectors,
each indicator is scaled by the log ratio of its smoothed counts in the two
classes; a hinge-loss model is then fitted by dual coordinate descent and its
margins are calibrated to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pushyield.llm.batches import training_rows, with_results
from pushyield.llm.words import distinct, word_borders, word_hashes

FEATURES_BITS = 16
SHAPE_LENGTHS = (1, 2, 3)
REPEAT_LENGTHS = (1, 2, 3, 4, 6, 8)
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram's indicator, its scale, and the line from margin to log odds."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        return float(self.weights[features] @ scaled) / (float(np.linalg.norm(scaled)) or 1.0) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def ngram_indicators(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each row the distinct feature numbers of its n-grams; none for an empty text."""
    start, end, first_word = word_borders(data, offsets)
    hashes = word_hashes(data, start, end)
    padded = np.concatenate([_SHAPE[data], np.zeros(4, np.uint8)])
    wide = np.ndarray(len(data), np.uint32, padded, strides=(1,)) if len(data) else np.zeros(0, np.uint32)
    shapes = [((wide & np.uint32((1 << 8 * n) - 1)) * np.uint32(0x9E3779B1) + np.uint32(n * 0x3C6EF372)) >> np.uint32(32 - FEATURES_BITS) for n in SHAPE_LENGTHS]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first_word[:-1][first_word[:-1] < len(hashes)]] = False
    changes = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
    runs, lengths = changes[::2], changes[1::2] - changes[::2]
    first_run = np.searchsorted(runs, first_word)
    seen = np.zeros(1 << FEATURES_BITS, np.int32)
    for row in range(len(offsets) - 1):
        longest = lengths[first_run[row]:first_run[row + 1]].max(initial=0)
        repeats = [n for n in REPEAT_LENGTHS if n <= longest]
        grams = [shape[offsets[row]:max(offsets[row], offsets[row + 1] - n + 1)] for shape, n in zip(shapes, SHAPE_LENGTHS)]
        yield distinct(np.concatenate([*grams, np.array(repeats, np.uint32)]), seen)


def fit_support_vectors(rows: Sequence[np.ndarray], labels: np.ndarray, rounds: int = 12, cost: float = 1.0) -> QualityModel:
    """Fit on feature numbers and 0/1 labels; with only one class (or no row) every score is that class's share."""
    size = 1 << FEATURES_BITS
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, size))
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [(v := ratios[x]) / (np.linalg.norm(v) or 1.0) for x in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(dual[i] - gradient / 2, 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    margins = np.array([weights[x] @ v + bias for x, v in zip(rows, values)])
    return QualityModel(weights, ratios, bias, *_calibrate(margins, labels))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to classes, by damped Newton steps with a weak prior."""
    inputs, line = np.stack([margins, np.ones_like(margins)]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        slopes = inputs @ (labels - chance) - 0.01 * line
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + 0.01 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, slopes), -2, 2)
    return float(line[0]), float(line[1])


def fit_quality(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model of labels.quality from the text of at most about `bound` labelled documents that are not held out."""
    def features(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([x.astype("<u4").tobytes() for x in ngram_indicators(data, offsets)], pa.binary())]

    sample = with_results(training_rows(documents, labels, "quality", bound), "text", ["doc_id", "label"], "features binary", features)
    rows = sample.toPandas().sort_values("doc_id")
    return fit_support_vectors([np.frombuffer(x, "<u4") for x in rows["features"]], rows["label"].to_numpy(int))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept columns, score (0 to 1, higher: better) and predicted (1 from the threshold on) of every whole text.

    A null or empty text is scored by the model's bias alone.  Equal texts get
    equal scores.
    """
    def score(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        margins = np.array([model.margin(x) for x in ngram_indicators(data, offsets)])
        scores = model.probability(margins)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return with_results(documents, "text", keep, "score double, predicted int", score)

"""Quality rules: gradient-boosted trees over document statistics.

Fixed rules reject very short and very repetitive texts.  For the others, trees
learned from labelled documents weigh a dozen statistics against each other.
Where a statistic can only speak against a text (symbols, repeated lines and
words), the trees are held to that: more of it never raises the score.  Fitted
trees are flat arrays of nodes, and all rows walk down all trees together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pushyield.llm.batches import training_rows, with_results
from pushyield.llm.words import mix, word_borders, word_hashes

#: Labelled documents that the trees are fitted on, at most.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_ROWS, SMOOTHING = 60, 3, 32, 0.2, 10, 5.0
#: Least score of a document that is kept.
ACCEPTED = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether more of it may only raise (1) or only lower (-1) the score.
STATISTICS = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": 0, "digits": 0,
              "letters": 0, "distinct_words": 0, "sentence_ends": 0, "line_words": 0, "short_words": 0}

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b" \t\n\x0b\x0c\r"


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _ENDS, _DIGITS, _CAPITALS = map(_marked, (b"#*$%&|<>", b".!?", b"0123456789", bytes(range(65, 91))))
_LETTERS = _marked(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def _per_row(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many marks are set between each border and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[borders])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    result = np.empty(len(keys), bool)
    result[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return result


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and STATISTICS of each row; all are 0 for a row without words.

    Words are told apart by 64-bit hashes, so a wrong count is possible but
    very unlikely.
    """
    start, end, first = word_borders(data, offsets)
    words, row = np.diff(first), np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
    hashes = mix(word_hashes(data, start, end) + row * _FACTOR)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[start] += 1
    in_word[end] -= 1
    characters = _per_row((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80), offsets)

    # a window of three words repeats if the same three follow each other elsewhere in the row
    windows = _repeated(mix(mix(hashes[:-2] * _FACTOR + hashes[1:-1]) * _FACTOR + hashes[2:])) if len(hashes) > 2 else np.zeros(0, bool)
    windows &= row[:-2] == row[2:] if len(row) > 2 else True
    covered = np.zeros(len(hashes), bool)
    for k in range(3 if len(windows) else 0):
        covered[k:k + len(windows)] |= windows
    breaks = _per_row(data == 10, offsets)
    lines = np.array([_repeated_lines(data[a:b].tobytes()) if n else 0 for a, b, n in zip(offsets[:-1], offsets[1:], breaks)], np.int64)
    counts = np.stack([words, characters, _per_row(_SYMBOLS[data], offsets), lines, _per_row(covered, first)], axis=1)

    # of equal words the first in order counts as distinct
    order = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(hashes), bool)
    fresh[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
    n, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    share = lambda table: _per_row(table[data], offsets) / size
    statistics = np.stack([
        np.log1p(words), characters / n, counts[:, 2] / n, lines / (breaks + 1), counts[:, 4] / n, share(_CAPITALS), share(_DIGITS), share(_LETTERS),
        _per_row(fresh, first) / n, _per_row(_ENDS[data[end - 1]] if len(end) else np.zeros(0, bool), first) / n, np.log1p(words / (breaks + 1)),
        _per_row(end - start <= 3, first) / n], axis=1)
    return counts, np.where(words[:, None] > 0, statistics, 0.0)


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees: statistic (-1: a leaf), threshold, number of the left child (the right one follows), and value."""

    roots: np.ndarray
    statistic: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(DEPTH if len(self.roots) else 0):
            above = np.take_along_axis(rows, np.maximum(self.statistic[at], 0), axis=1) > self.threshold[at]
            at = np.where(self.statistic[at] < 0, at, self.left[at] + above)
        return 1 / (1 + np.exp(-np.clip(self.start + self.value[at].sum(axis=1), -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: Sequence[int]) -> Trees:
    """Boosted trees for the log odds of label 1; directions are as in STATISTICS.  With one label only there are no trees."""
    nodes: list[list[float]] = []  # statistic, threshold, left, value
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, roots = float(np.log(share / (1 - share))), []
    if 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        places = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1) + np.arange(rows.shape[1]) * BINS
        signs, odds = np.repeat(directions, BINS).reshape(-1, BINS), np.full(len(rows), start)

        def grow(inside: np.ndarray, low: float, high: float, depth: int) -> int:
            """Add a node for these rows, with all values below it from low to high, and return its number."""
            number = len(nodes)
            g, h = slope[inside], curve[inside]
            nodes.append([-1, 0.0, 0, RATE * min(max(g.sum() / (h.sum() + SMOOTHING), low), high)])
            if depth:
                count, gs, hs = (np.bincount(places[inside].ravel(), None if w is None else np.repeat(w, rows.shape[1]), signs.size).reshape(signs.shape).cumsum(axis=1) for w in (None, g, h))
                ways = [np.clip(a / (b + SMOOTHING), low, high) for a, b in ((gs, hs), (g.sum() - gs, h.sum() - hs))]
                gain = sum(2 * v * a - v * v * (b + SMOOTHING) for v, a, b in zip(ways, (gs, g.sum() - gs), (hs, h.sum() - hs)))
                own = nodes[number][3] / RATE
                gain = gain - (2 * own * g.sum() - own * own * (h.sum() + SMOOTHING))
                gain[(count < LEAST_ROWS) | (len(inside) - count < LEAST_ROWS) | (signs * (ways[1] - ways[0]) < 0)] = 0
                which, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[which, cut] > 1e-6:
                    below = places[inside, which] <= which * BINS + cut
                    middle, sign = (ways[0][which, cut] + ways[1][which, cut]) / 2, directions[which]
                    bounds = [(low, middle), (middle, high)] if sign > 0 else [(middle, high), (low, middle)] if sign < 0 else [(low, high)] * 2
                    waiting.append((number, int(which), float(cuts[which][cut]), [(inside[below], *bounds[0], depth - 1), (inside[~below], *bounds[1], depth - 1)]))
                    return number
            odds[inside] += nodes[number][3]
            return number

        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve, waiting = labels - chance, chance * (1 - chance), []
            roots.append(grow(np.arange(len(rows)), -np.inf, np.inf, DEPTH))
            while waiting:
                # children of one node get neighbouring numbers
                number, which, threshold, children = waiting.pop()
                nodes[number][:3] = which, threshold, len(nodes)
                for child in children:
                    grow(*child)
    flat = np.array(nodes, float).reshape(-1, 4)
    return Trees(np.array(roots, np.int64), flat[:, 0].astype(np.int64), flat[:, 1], flat[:, 2].astype(np.int64), flat[:, 3], start)


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", bound: int = TRAINING_DOCUMENTS) -> Trees:
    """Trees from at most about `bound` labelled documents that are not held out."""
    def statistics(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array(document_statistics(data, offsets)[1].tolist(), pa.list_(pa.float64()))]

    sample = with_results(training_rows(documents, labels, label, bound), "text", ["doc_id", "label"], "statistics array<double>", statistics)
    taught = sample.toArrow().sort_by("doc_id")
    rows = taught["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit_trees(rows, taught["label"].to_numpy().astype(float), list(STATISTICS.values()))


def apply_rules(documents: DataFrame, trees: Trees, least_words: int = 50, most_repeated: int = 50, accepted: float = ACCEPTED, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept columns, the COUNTS, base_failed, kept and score of every whole text.

    base_failed: fewer than least_words words, or more than most_repeated
    percent of them in repeated windows of three.  kept: not so, and a score of
    at least `accepted`.  A null text counts as empty.  A very long text is
    handled alone, in linear time but for sorting its words.
    """
    def judge(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        counts, statistics = document_statistics(data, offsets)
        failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
        scores = trees.score(statistics)
        return [*[pa.array(np.ascontiguousarray(x), pa.int64()) for x in counts.T], pa.array(failed), pa.array(~failed & (scores >= accepted)), pa.array(scores)]

    results = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return with_results(documents, "text", keep, results, judge)

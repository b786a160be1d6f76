"""Toxicity: maximum-scoring segments of token log odds, judged by extreme-value statistics.

The score of a word or of its beginning is the lower bound of its log odds
between toxic and clean documents under a Dirichlet prior proportional to its
frequency in the whole corpus.  A linear scan finds every maximal segment of positive total score.
For random text the chance that any segment reaches a total S is at most
n * exp(-rate * S), so each segment's excess over log(n) counts as evidence and
the summed evidence gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.llm.batches import training_rows, with_results
from pushyield.llm.words import chunks, lower, word_borders, word_hashes

#: Labelled documents that word scores are fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Weight of the corpus-wide prior in words, deviations of the lower bound, and score of a neutral word.
PRIOR_WORDS, DEVIATIONS, NEUTRAL = 10_000.0, 2.5, -0.5
#: Chance of a clean document with as much evidence, at which the score is one half.
SIGNIFICANCE = 0.02
LEAST_TOXIC_CONTEXTS, LEAST_SCORE = 3, 0.7
#: A word also counts by its first bytes, so that an unseen form of a toxic stem is found.
PREFIX_BYTES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the words and word beginnings with a positive score, their scores, and the rate of the extreme-value bound."""

    words: np.ndarray
    scores: np.ndarray
    rate: float

    def word_scores(self, keys: np.ndarray) -> np.ndarray:
        """The highest score among each word's keys (rows: kinds of key)."""
        scores = np.full(keys.shape[1], NEUTRAL)
        for row in keys if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, row), len(self.words) - 1)
            scores = np.maximum(scores, np.where(self.words[at] == row, self.scores[at], NEUTRAL))
        return scores


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Start, end and total of every maximal segment of positive total, in one pass with a stack.

    A segment is maximal if no part of it and no longer one that holds it has a
    higher total, as Ruzzo and Tompa define it.  Each segment knows the nearest
    earlier one that begins at a lower total, so none is looked at again.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest that begins lower
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, k = at, len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = found[k][4]
        while k >= 0 and found[k][3] < total:
            start, before, lower = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = lower
        found.append((start, at + 1, before, total, k))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings (0: too short), starts and ends of the words, first word of each row."""
    data = lower(data)
    start, end, first = word_borders(data, offsets, letters=True)
    beginnings = [np.where(end - start > n, word_hashes(data, start, np.minimum(end, start + n)) ^ np.uint64(n), 0) for n in PREFIX_BYTES]
    return np.stack([word_hashes(data, start, end), *beginnings]), start, end, first


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct key with the word that follows it, chunk by chunk."""
    for batch in batches:
        for _, data, offsets in chunks(batch):
            keys = _keys(data, offsets)[0].view(np.int64)
            following = np.append(keys[0, 1:], 0)[:keys.shape[1]]
            rows = np.unique(np.stack([keys.ravel(), np.tile(following, len(keys))], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in rows[rows[:, 0] != 0].T], names=["key", "following"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Word scores from at most about `bound` labelled documents that are not held out, with a prior from all documents.

    In toxic documents a word counts once for each distinct word that follows
    it, so that copies of one document do not make its words look toxic.
    """
    sample = training_rows(documents, labels, "toxic", bound)
    contexts = sample.where("label = 1").select("text").mapInArrow(_contexts, "key long, following long").distinct()
    # the bounded sample bounds this list too
    listed = contexts.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TOXIC_CONTEXTS).toPandas()
    if not len(listed):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    keys, toxic = listed["key"].to_numpy(np.int64).view(np.uint64), listed["n"].to_numpy(float)
    order = np.argsort(keys)
    keys, toxic = keys[order], toxic[order]
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "label")), "doc_id", "left")
    (seen, everything), (clean, all_clean), (_, all_toxic) = _corpus_counts(labelled, keys)
    prior = PRIOR_WORDS * np.maximum(seen, 1) / max(everything, 1)
    high, low = toxic + prior, clean + prior
    odds = np.log(high / (all_toxic + PRIOR_WORDS)) - np.log(low / (all_clean + PRIOR_WORDS))
    scores = odds - DEVIATIONS * np.sqrt(1 / high + 1 / low)
    kept = scores > LEAST_SCORE
    return ToxicityModel(keys[kept], scores[kept], _rate(scores[kept], low[kept] / (all_clean + PRIOR_WORDS)))


def _corpus_counts(documents: DataFrame, keys: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """How often each listed key occurs, and the number of words, in all documents, in clean and in toxic ones."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, len(keys) + 1), np.int64)
        for batch in batches:
            for part, data, offsets in chunks(batch):
                found, _, _, first = _keys(data, offsets)
                labels = np.repeat(part.column("label").fill_null(-1).to_numpy(zero_copy_only=False), np.diff(first))
                counts[:, -1] += len(labels), (labels == 0).sum(), (labels == 1).sum()
                for row in found:
                    at = np.minimum(np.searchsorted(keys, row), len(keys) - 1)
                    hit = keys[at] == row
                    for total, which in zip(counts, (hit, hit & (labels == 0), hit & (labels == 1))):
                        total[:-1] += np.bincount(at[which], minlength=len(keys))
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, counts[:, some])], names=["key", *kinds])

    kinds = ("seen", "clean", "toxic")
    counted = documents.mapInArrow(count, "key long, seen long, clean long, toxic long")
    rows = counted.groupBy("key").agg(*[F.sum(c).alias(c) for c in kinds]).toPandas()
    result = []
    for column in kinds:
        counts = np.zeros(len(keys) + 1)
        counts[rows["key"].to_numpy(int)] = rows[column].to_numpy(float)
        result.append((counts[:-1], float(counts[-1])))
    return result


def _rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over clean text, where all other words are neutral."""
    low, high = 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        excess = float(shares @ np.exp(np.minimum(rate * scores, 500))) + (1 - shares.sum()) * np.exp(rate * NEUTRAL) - 1
        low, high = (rate, high) if excess < 0 else (low, rate)
    return max(low, 0.05)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept columns, score (0 to 1, higher: likelier toxic), predicted and the significant passages of every whole text.

    Passages are byte ranges of the UTF-8 text.  A null or empty text, or one
    without letters, has no passage and the lowest score.
    """
    least = -np.log(SIGNIFICANCE)

    def score(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        keys, start, end, first = _keys(data, offsets)
        scores = model.word_scores(keys)
        hits = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(hits, first)
        evidence, passages = np.zeros(len(part)), [[] for _ in range(len(part))]
        for row in np.flatnonzero(np.diff(bounds)):
            own = hits[bounds[row]:bounds[row + 1]]
            # the neutral words between two hits count as one step
            steps = np.empty(2 * len(own) - 1)
            steps[::2] = scores[own]
            steps[1::2] = NEUTRAL * (np.diff(own) - 1)
            length = np.log(first[row + 1] - first[row])
            for a, b, total in maximal_segments(steps.tolist()):
                if (excess := model.rate * total - length) > 0:
                    evidence[row] += excess
                    passages[row].append({"start": start[own[a // 2]] - offsets[row], "end": end[own[(b - 1) // 2]] - offsets[row]})
        result = 1 / (1 + np.exp(np.clip(least - evidence, -30, 30)))
        spans = pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return [pa.array(result), pa.array((result >= threshold).astype(np.int32)), spans]

    return with_results(documents, "text", keep, "score double, predicted int, passages array<struct<start: bigint, end: bigint>>", score)

"""Language identification by the nearest centroid.

A text is a vector of hashed n-grams of one to three bytes, weighted by term
frequency and inverse document frequency and scaled to length one.  Each
language has several centroids, found by clustering its training texts by
cosine.  A text gets the language of the most similar centroid; it is marked as
rejected if it is further from that centroid than nearly all training texts
are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.llm.batches import split_bucket, with_results
from pushyield.llm.words import chunks, lower

DIMENSIONS_BITS = 11
NGRAM_LENGTHS = (1, 2, 3)
#: Training texts of each language and centroids made from them, at most.
TRAINING_DOCUMENTS, CENTROIDS = 1_000, 4
#: Share of a centroid's training texts that would be rejected.
REJECTED_SHARE = 0.01
#: Rows that are turned into dense vectors at once.
BLOCK_ROWS = 512
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, centroids (rows), their languages and their least accepted cosines."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least: np.ndarray


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First row and n-gram counts (rows by dimensions) of blocks of rows."""
    size = 1 << DIMENSIONS_BITS
    data = lower(data)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    wide = np.ndarray(len(data), np.uint32, padded, strides=(1,)) if len(data) else np.zeros(0, np.uint32)
    grams = [((wide & np.uint32((1 << 8 * n) - 1)) * np.uint32(0x9E3779B1) + np.uint32(n * 0x3C6EF372)) >> np.uint32(32 - DIMENSIONS_BITS) for n in NGRAM_LENGTHS]
    for first in range(0, len(offsets) - 1, BLOCK_ROWS):
        own = offsets[first:first + BLOCK_ROWS + 1]
        yield first, np.stack([
            np.bincount(np.concatenate([gram[a:max(a, b - n + 1)] for gram, n in zip(grams, NGRAM_LENGTHS)]), minlength=size)
            for a, b in zip(own[:-1], own[1:])]).astype(np.float32)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and cosine of each vector's most similar centroid, a block of vectors at a time."""
    nearest, cosines = np.empty(len(vectors), np.int64), np.empty(len(vectors))
    for at in range(0, len(vectors), BLOCK_ROWS):
        scores = vectors[at:at + BLOCK_ROWS] @ centroids.T
        nearest[at:at + BLOCK_ROWS], cosines[at:at + BLOCK_ROWS] = scores.argmax(axis=1), scores.max(axis=1)
    return nearest, cosines


def cluster(vectors: np.ndarray, groups: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means of unit vectors: centroids, and the number and cosine of each vector's own."""
    chosen = np.random.default_rng(3).permutation(len(vectors))[:groups]
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest, _ = _nearest(vectors, centroids)
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(vectors[order], np.flatnonzero(np.diff(nearest[order], prepend=-1)))
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, *_nearest(vectors, centroids)


def fit_languages(documents: DataFrame, bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Centroids from up to about `bound` texts of each language; document frequencies from all rows that are not held out.

    Rows without text or language teach nothing.  Without any usable row the
    model knows no language.
    """
    rows = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (split_bucket("doc_id") != 0))
    totals = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), bound / F.col("n"))

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << DIMENSIONS_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in chunks(batch):
                for _, counts in ngram_counts(data, offsets):
                    found += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)], names=["gram", "n"])

    def counted(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([row.astype("<f4").tobytes() for _, block in ngram_counts(data, offsets) for row in block], pa.binary())]

    frequency = rows.select("text").mapInArrow(frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(1 << DIMENSIONS_BITS)
    found[frequency["gram"].to_numpy(int)] = frequency["n"].to_numpy(float)
    # one row for each language
    shares = {row["lang"]: row["share"] for row in totals.select("lang", share.alias("share")).collect()}
    if not shares:
        return LanguageModel(np.ones(len(found), np.float32), np.zeros((0, len(found)), np.float32), (), np.zeros(0))
    least_share = rows.sparkSession.createDataFrame([(k, int(v * (2**31 - 1))) for k, v in shares.items()], "lang string, most int")
    # small, as the model holds centroids of every language
    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(least_share), "lang").where(F.abs(F.hash(F.lit("training"), "doc_id")) <= F.col("most"))
    weights = np.log((1 + found.max()) / (1 + found)).astype(np.float32) + 0.1

    def learn(own: pa.Table) -> pa.Table:
        """The centroids of one language."""
        vectors = _vectors(np.stack([np.frombuffer(x, "<f4") for x in own.sort_by("doc_id")["counts"].to_pylist()]), weights)
        middle, nearest, cosines = cluster(vectors, CENTROIDS)
        least = [float(np.quantile(cosines[nearest == k], REJECTED_SHARE)) if (nearest == k).any() else 0.0 for k in range(len(middle))]
        return pa.table({"lang": own["lang"].slice(0, 1).take([0] * len(middle)), "k": pa.array(range(len(middle)), pa.int32()),
                         "centroid": pa.array([x.astype("<f4").tobytes() for x in middle], pa.binary()), "least": least})

    taught = with_results(sample, "text", ["doc_id", "lang"], "counts binary", counted)
    learned = taught.groupBy("lang").applyInArrow(learn, "lang string, k int, centroid binary, least double").toPandas().sort_values(["lang", "k"])
    centroids = np.array([np.frombuffer(x, "<f4") for x in learned["centroid"]], np.float32).reshape(-1, len(found))
    return LanguageModel(weights, centroids, tuple(learned["lang"]), learned["least"].to_numpy(float))


def identify_languages(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept columns, lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected for every whole text.

    A text that is null or has no letter gets `und`, score 0 and rejected; so
    does every text if the model knows no language.  Ties go to the first
    language in order.
    """
    def identify(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        names, scores, rejected = [UNDETERMINED] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
        plain = np.concatenate([[0], np.cumsum((lower(data) >= 97) & (lower(data) <= 122))])
        texts = part.column(part.schema.get_field_index("text"))
        for first, counts in ngram_counts(data, offsets) if model.languages else ():
            cosines = _vectors(counts, model.weights) @ model.centroids.T
            for row, best in enumerate(cosines.argmax(axis=1), first):
                if plain[offsets[row + 1]] > plain[offsets[row]] or any(map(str.isalpha, texts[row].as_py() or "")):
                    names[row] = model.languages[best]
                    scores[row] = min(max(float(cosines[row - first, best]), 0.0), 1.0)
                    rejected[row] = scores[row] < model.least[best]
        return [pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]

    return with_results(documents, "text", keep, "lang_pred string, score double, rejected boolean", identify)

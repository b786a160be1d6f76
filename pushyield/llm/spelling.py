"""Spelling variants: words one edit apart, found over a reduced alphabet.

1. Words are counted over all texts.
2. Every letter becomes one of SYMBOLS symbols, so that many words share a
   shape.  Words one edit apart have shapes at most one edit apart.
3. The full one-edit neighbourhood of each shape is joined with the shapes that
   occur.  Shapes and neighbours are rolling hashes, so a neighbour costs the same
   however long the word is.
4. The words of the shape pairs found are verified on their own letters.

Each word then points to a near word that is much more frequent, and on to the
last one of that chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushyield.session import stored

#: Symbols of the reduced alphabet; more of them mean more neighbours to look up and fewer words to verify.
SYMBOLS = 8
#: Letters whose neighbours are generated at once.
SLICE_LETTERS = 8192
#: Letters up to which the built-in edit distance is used.
LONG_WORD = 200

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def word_counts(documents: DataFrame, letters: str = "a-zÀ-ÿ", least_length: int = 6) -> DataFrame:
    """word and n (occurrences) of all runs of letters in `text`, with A-Z in lower case; null texts have none."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"[{letters}]{{{least_length},}}"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol (from 1), word number and place in the word of every letter, and the length of each word."""
    lengths = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    return (points % SYMBOLS + 1).astype(np.uint64), word, np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths), lengths


def _terms(words: pa.Array) -> tuple[np.ndarray, ...]:
    """What _symbols gives, the power of each place, each letter's sum of all terms before it, and the hash of each word."""
    symbols, word, place, lengths = _symbols(words)
    steps = np.full(max(int(lengths.max(initial=0)), 1), _BASE, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps)[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers, dtype=np.uint64)])
    end = np.cumsum(lengths)
    start = end - lengths
    return symbols, word, place, lengths, powers, total[:-1] - total[start][word], total[end] - total[start]


def shape_hashes(words: pa.Array) -> np.ndarray:
    """The hash of each word's symbols."""
    return _terms(words)[-1].view(np.int64)


def neighbour_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes of all shapes one edit from each word's shape, and of the shape itself, in slices."""
    symbols, word, place, lengths, powers, before, hashes = _terms(words)
    base, every = np.uint64(_BASE), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    last = np.cumsum(lengths)[lengths > 0] - 1
    ends = hashes[word[last]] + powers[last] * base * every[:, None]
    yield np.concatenate([np.arange(len(words)), np.tile(word[last], SYMBOLS)]), np.concatenate([hashes, ends.ravel()]).view(np.int64)
    for at in range(0, len(symbols), SLICE_LETTERS):
        s, w, p, b = (x[at:at + SLICE_LETTERS] for x in (symbols, word, powers, before))
        after = hashes[w] - b
        removed = b + (after - s * p) * _INVERSE
        replaced = hashes[w] + (every[:, None] - s) * p
        inserted = b + every[:, None] * p + after * base
        new = every[:, None] != s
        yield (np.concatenate([w, np.broadcast_to(w, new.shape)[new], np.tile(w, SYMBOLS)]),
               np.concatenate([removed, replaced[new], inserted.ravel()]).view(np.int64))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether two words differ by exactly one inserted, deleted or replaced character.

    The built-in edit distance takes quadratic time; beyond LONG_WORD letters
    what follows the first difference is compared instead.
    """
    unlike = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(unlike, True).cast("int")
    x, y, x_next, y_next = F.substr(a, at), F.substr(b, at), F.substr(a, at + 1), F.substr(b, at + 1)
    return F.when(F.length(a) <= LONG_WORD, F.levenshtein(a, b, 1) == 1).when(
        F.abs(F.length(a) - F.length(b)) <= 1, (at > 0) & ((x_next == y_next) | (x_next == y) | (x == y_next))).otherwise(False)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two different words that are one inserted, deleted or replaced character apart."""
    def shaped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shape_hashes(batch.column("word")))], names=["word", "n", "shape"])

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("shape").to_numpy()
            for word, near in neighbour_hashes(batch.column("word")):
                yield pa.RecordBatch.from_arrays([pa.array(own[word]), pa.array(near)], names=["shape", "other"])

    words = stored(vocabulary.select("word", "n").mapInArrow(shaped, "word string, n long, shape long"), "shapes")
    shapes = words.groupBy("shape").agg(F.min("word").alias("word"))
    around = shapes.select("shape", "word").mapInArrow(neighbours, "shape long, other long")
    # Spark cannot foresee how many neighbours there are: in a semi join it never broadcasts them, and stored pairs show their size
    pairs = stored(around.join(words.select(F.col("shape").alias("other")), "other", "left_semi").distinct(), "shape_pairs")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("shape").alias("other"))
    candidates = words.join(pairs, "shape").join(others, "other")
    return candidates.where(one_edit_apart("word", "near")).select("word", "n", "near", "near_n")


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word with enough letters and occurrences.

    Near words differ by one character.  A word's form is its near word with the
    most occurrences, the first in code point order of several, if that has at
    least `times` (2 or more) as many as the word; else null.  root follows
    forms to the last one and is the word itself without a form.  n_near counts
    near words, form_n is the form's n.  Null and empty texts have no words.
    """
    vocabulary = stored(word_counts(documents, least_length=least_length).where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    found = stored(near.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # every step multiplies n, which bounds the chain; each round doubles the steps followed
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(max(most / least_count, 1), times) + 1e-9)
    for _ in range(max(steps - 1, 0).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return vocabulary.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")

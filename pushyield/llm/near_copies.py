"""Near-duplicate documents by min-max hashing of word shingles.

1. Each document's set of shingles gives a fingerprint of the whole set and,
   under each of PERMUTATIONS hash permutations, its smallest and its largest
   value.  Both agree between two sets with a chance equal to their similarity,
   so half the permutations give a full signature, which is cut into bands.
2. Documents with equal sets are copies; the smallest id stands for them.
3. Representatives that share a band form candidate groups.
4. Groups are packed into blocks of bounded size; a larger group is spread over
   several blocks, and every pair of its blocks meets in one task.  There all
   links are confirmed on the full sets through an inverted index, and only a
   star for each linked group leaves the task.
5. Connected components of the confirmed links are the near-copy classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.llm.batches import with_results
from pushyield.llm.components import connected_components
from pushyield.session import stored
from pushyield.llm.words import lower, mix, word_borders, word_hashes

#: 2 * PERMUTATIONS values in bands of BAND_ROWS: a pair at 0.8 shares no band once in 300,000 cases.
PERMUTATIONS, BAND_ROWS = 80, 5
#: Documents and shingles that one side of a comparison holds, about; a longer text is a side of its own.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 400, 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of `words` words, with A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    data = lower(data)
    start, end, first = word_borders(data, offsets)
    hashes = word_hashes(data, start, end)
    for a, b in zip(first[:-1], first[1:]):
        own, length = hashes[a:b], min(words, b - a)
        joined = own[:len(own) - length + 1].copy() if length else own
        for k in range(1, length):
            joined = mix(joined * _FACTOR + own[k:len(own) - length + 1 + k])
        yield np.unique(joined + np.uint64(length))


def signature_bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of smallest and largest values."""
    low, high = np.full(len(factors), 2**64 - 1, np.uint64), np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 1024):
        values = shingles[at:at + 1024, None] * factors
        low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
    rows = np.stack([low, high], axis=1).reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for row in rows.T:
        keys = mix(keys * _FACTOR + row)
    return keys


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the later sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    cut = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    lengths = np.diff(np.append(cut, len(values)))
    # place of each shingle's owners in the sorted list, by set
    back = np.empty(len(order), np.int64)
    back[order] = np.repeat(np.arange(len(cut)), lengths)
    first = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets) - 1):
        terms = back[first[i]:first[i + 1]]
        terms = terms[lengths[terms] > 1]
        if not len(terms):
            continue
        runs = lengths[terms]
        at = np.arange(runs.sum()) + np.repeat(cut[terms] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
        shared = np.bincount(owner[at], minlength=len(sets))[i + 1:]
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)) + i + 1
        if len(near):
            yield i, near


def _stars(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest id of each group that linked_pairs connects to its other members."""
    group = np.arange(len(ids))
    for i, near in linked_pairs(sets, percent) if len(sets) else ():
        joined = np.unique(group[near])
        joined = joined[joined != group[i]]
        if len(joined):
            group[np.isin(group, joined)] = group[i]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group][least[group] != ids], ids[least[group] != ids]


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id reachable through links) and kept (doc_id = component_id).

    Links join documents whose shingle sets have 100 * intersection >= percent *
    union.  Texts that are null or have no word have an empty set and link with
    nothing.
    """
    factors = np.random.default_rng(11).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        sizes, prints, bands = [], [], []
        for shingles in shingle_sets(data, offsets, words):
            sizes.append(len(shingles))
            prints.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            bands.append(signature_bands(shingles, factors).view(np.int64) if len(shingles) else None)
        return [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    signed = stored(with_results(documents, "text", ["doc_id"], "n_shingles long, print binary, bands array<long>", sign), "signatures")
    copies = stored(signed.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "copies")
    links = _confirmed_links(documents, copies, words, percent)
    classes = connected_components(links)
    first = copies.select("print", "first_id").join(classes.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        F.col("print"), F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "print").join(first, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def _confirmed_links(documents: DataFrame, copies: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between representatives that connect all of them that are linked."""
    banded = copies.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("a"), F.max("first_id").alias("most")).where("a <> most").select("band", "a")
    chained = connected_components(banded.join(shared, "band").select("a", F.col("first_id").alias("b")))
    groups = stored(chained.join(copies.select(F.col("first_id").alias("id"), "n_shingles"), "id"), "groups")
    # the share of a block that documents fill, by number or by length
    filled = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = groups.groupBy("component").agg(filled.alias("filled"))
    bins = max(1, int(groups.agg(filled).first()[0] or 0))
    # a group of several blocks meets itself in every pair of blocks; small groups share a block
    blocks = F.ceil("filled")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = groups.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))
    task = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(-1).cast("long").alias("i"), F.pmod(F.xxhash64("component"), F.lit(bins)).alias("j")))).otherwise(pairs)
    place = placed.select(F.col("id").alias("doc_id"), F.when(F.col("blocks") > 1, F.col("component")).alias("big"), task.alias("tasks"))

    def shingles(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(data, offsets, words)], pa.binary())]

    # candidates grow with the corpus, so they are never broadcast; hashing them spares sorting the texts
    texts = documents.select("doc_id", "text").join(place.hint("shuffle_hash"), "doc_id")
    sets = with_results(texts, "text", ["doc_id", "big", "tasks"], "shingles binary", shingles)

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        a, b = _stars(ids, [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": a, "b": b})

    dealt = sets.select("doc_id", "shingles", "big", F.explode("tasks").alias("task"))
    return dealt.groupBy("big", "task").applyInArrow(compare, "a long, b long")

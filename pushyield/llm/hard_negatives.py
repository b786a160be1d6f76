"""Hard negatives by anchor clusters that share one sorted candidate list.

1. Anchors are clustered by direction.
2. For a cluster, candidates are sorted once by an upper bound of their inner
   product with any of its members: by the triangle inequality on angles, none
   is nearer to a candidate than the cluster's centre is, less its radius.
3. Every member walks that list, a step of candidates at a time, until the
   bound of what is left certifies that nothing better can follow.

Candidates come in blocks, so that a list fits in a task; the best of all
blocks are merged.  A first walk finds each anchor's positives, a second one the
negatives in the range of scores that each positive allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pushyield.llm.languages import cluster
from pushyield.llm.vectors import unit
from pushyield.session import stored

#: Anchors of a group on average, components of its candidates in one task, and candidates of one step of a walk.
MEMBERS, BLOCK_COMPONENTS, STEP = 1024, 2_000_000, 1024
#: Anchors that clusters are fitted on, and clusters, at most.
TRAINING_ANCHORS, MOST_CLUSTERS = 20_000, 1024
#: Sums of products up to here are exact in double precision.
EXACT = 2.0 ** 53
#: Below any score.
NONE = -(2 ** 62)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of each anchor's hard negatives.

    The score of two rows is the inner product of floor(scale * x) over their
    components; a missing component counts as 0.  An anchor's positives are its
    best `positives` other rows of the same label.  For each of them come the
    best `negatives` rows of other labels whose score is from `least` to `most`
    percent of the positive's.  Ties go to the smaller vec_id.  Rows without
    label or vector, or with null or non-finite components, take no part; rows
    with the anchor's own vec_id are not its partners.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("label").isNotNull() & finite).select("vec_id", "label", whole.alias("terms"), F.coalesce(anchors, F.lit(False)).alias("anchor")), "negatives")
    members = stored(_clustered(rows.where("anchor").select("vec_id", "label", "terms")), "anchors")

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    everything = members.withColumn("limits", F.lit(None).cast("array<long>"))
    own = stored(_walk(everything, rows, positives, least, most).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    limits = own.groupBy("anchor_id").agg(F.array_sort(F.collect_set("score")).alias("limits"))
    ranged = members.join(limits, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    found = _walk(ranged, rows, negatives, least, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    pairs = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("limit"))
    return found.join(pairs, ["anchor_id", "limit"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))


def _clustered(anchors: DataFrame) -> DataFrame:
    """Anchors with the number of the group that they walk in: up to about MEMBERS of one cluster."""
    total = anchors.count()
    share = min(1.0, TRAINING_ANCHORS / max(total, 1))
    sample = anchors.where(F.abs(F.hash(F.lit("anchors"), "vec_id")) <= int(share * (2**31 - 1))).select("vec_id", "terms").toArrow().sort_by("vec_id")
    directions = _dense(sample["terms"])
    directions = directions[directions.any(axis=1)]
    clusters = min(MOST_CLUSTERS, total // MEMBERS + 1)
    centres = cluster(unit(directions), clusters)[0] if clusters > 1 and len(directions) else np.zeros((1, 1))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _dense(batch.column("terms"), centres.shape[1])[:, :centres.shape[1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((rows @ centres.T).argmax(axis=1))], names=[*batch.schema.names, "cluster"])

    assigned = stored(anchors.mapInArrow(assign, StructType([*anchors.schema.fields, *StructType.fromDDL("cluster long").fields])), "clusters")
    # one row for each cluster, MOST_CLUSTERS at most
    sizes = [(row["cluster"], -(-row["count"] // MEMBERS)) for row in assigned.groupBy("cluster").count().collect()]
    starts = np.cumsum([0, *[parts for _, parts in sizes]]).tolist()
    parts = anchors.sparkSession.createDataFrame([(c, n, start) for (c, n), start in zip(sizes, starts)], "cluster long, parts long, start long")
    number = F.col("start") + F.pmod(F.xxhash64("vec_id"), "parts")
    return assigned.join(F.broadcast(parts), "cluster").select("vec_id", "label", "terms", number.alias("group"))


def _walk(members: DataFrame, rows: DataFrame, k: int, least: int, most: int) -> DataFrame:
    """anchor_id, limit, vec_id and score of the k best partners in each block of candidates.

    Without limits these are rows of the member's label; with limits, for each
    of them the rows of other labels with least to most percent of that score.
    """
    groups = (members.agg(F.max("group")).first()[0] or 0) + 1
    blocks = (rows.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_COMPONENTS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    walkers = members.select("group", every(blocks).alias("block"), "vec_id", "label", "terms", "limits", F.lit(True).alias("member"))
    candidates = rows.select(
        every(groups).alias("group"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "label", "terms",
        F.lit(None).cast("array<long>").alias("limits"), F.lit(False).alias("member"))
    return walkers.unionByName(candidates).groupBy("group", "block").applyInArrow(
        lambda table: _block_best(table, k, least, most), "anchor_id long, limit long, vec_id long, score long")


def _dense(column: pa.ChunkedArray | pa.Array, width: int = 1) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to the longest row and at least to width."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), max(int(lengths.max(initial=0)), width)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate the most that its inner product with a member of length one can be."""
    norms, own = np.linalg.norm(candidates, axis=1), np.linalg.norm(members, axis=1)
    directions = members[own > 0] / own[own > 0, None]
    centre = directions.sum(axis=0)
    length = np.linalg.norm(centre)
    if not length:
        return norms
    centre /= length
    radius = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre / np.maximum(norms, 1e-300), -1, 1))
    # the small addition covers rounding
    return norms * np.minimum(np.cos(np.maximum(angles - radius, 0)) + 1e-7, 1 + 1e-7)


def _best(walker: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each walker, by walker, falling score and vec_id."""
    order = np.lexsort((vec_id, -score, walker))
    first = np.flatnonzero(np.diff(walker[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < k]


def _block_best(table: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """Let the members of one group walk one block of candidates."""
    asked, given = table.filter(table["member"]), table.filter(pa.compute.invert(table["member"]))
    if not len(asked) or not len(given):
        return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "limit", "vec_id", "score")})
    vectors = _dense(pa.chunked_array([*asked["terms"].chunks, *given["terms"].chunks]))
    labels = pa.chunked_array([*asked["label"].chunks, *given["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    members, candidates = vectors[:len(asked)], vectors[len(asked):]
    bounds = _bounds(members, candidates)
    order = np.argsort(-bounds, kind="stable")
    candidates, bounds = candidates[order], bounds[order]
    ids, label, own_id, own_label = given["vec_id"].to_numpy()[order], labels[len(asked):][order], asked["vec_id"].to_numpy(), labels[:len(asked)]
    norms = np.linalg.norm(members, axis=1)
    if norms.max() * np.linalg.norm(candidates, axis=1).max() >= EXACT:
        members, candidates = members.astype(np.int64), candidates.astype(np.int64)

    # a walker is a member, or a member with one of its limits
    limits = asked["limits"].to_pylist()
    limited = limits[0] is not None
    member = np.repeat(np.arange(len(asked)), [len(x) if limited else 1 for x in limits])
    limit = [y for x in limits for y in x] if limited else [0] * len(member)
    # the whole numbers from least to most percent of each limit
    lowest, highest = (np.array(x, np.int64) for x in ([-(-least * y // 100) for y in limit], [most * y // 100 for y in limit]))
    walkers, worst, kept = np.arange(len(member)), np.full(len(member), NONE), np.zeros((3, 0), np.int64)  # kept: walker, score, vec_id
    for at in range(0, len(candidates), STEP):
        active, place = np.unique(member[walkers], return_inverse=True)
        scores = (members[active] @ candidates[at:at + STEP].T).astype(np.int64)[place]
        same = own_label[member[walkers], None] == label[at:at + STEP]
        if limited:
            fits = ~same & (scores >= lowest[walkers, None]) & (scores <= highest[walkers, None])
        else:
            fits = same & (own_id[member[walkers], None] != ids[at:at + STEP])
        # only what is among the best of this step and of those before is sorted
        scores = np.where(fits, scores, NONE)
        enough = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else NONE
        who, which = np.nonzero(fits & (scores >= np.maximum(worst[walkers], enough)[:, None]))
        kept = np.concatenate([kept, np.stack([walkers[who], scores[who, which], ids[at + which]])], axis=1)
        kept = kept[:, _best(*kept, k)]
        full = np.bincount(kept[0], minlength=len(member)) == k
        worst[full] = kept[1, np.flatnonzero(np.diff(kept[0], append=-1))][full[np.unique(kept[0])]]
        if at + STEP >= len(candidates):
            break
        # certified: what is left scores less than all that is kept, or than the limits allow
        reach = norms[member] * bounds[at + STEP]
        walkers = walkers[((worst <= reach) & (lowest <= reach if limited else True))[walkers]]
        if not len(walkers):
            break
    return pa.table({"anchor_id": own_id[member[kept[0]]], "limit": np.array(limit, np.int64)[kept[0]], "vec_id": kept[2], "score": kept[1]})

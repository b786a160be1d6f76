"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside them.

A vector is at home in the cell of its most similar centroid and visits every
other cell that may hold a vector near it.  Within a cell its residents are
compared with all residents and visitors, in blocks of bounded size, so a
crowded cell is spread over many tasks.  All links are found; the cells save
comparisons only as far as the vectors form clusters.  A task returns link counts and a spanning forest, never all pairs.
Equal vectors are compared once, with their number as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pushyield.llm.components import connected_components
from pushyield.llm.languages import cluster
from pushyield.session import stored

#: Vectors of a cell on average, cells at most, and training vectors for each cell.
CELL_VECTORS, MOST_CELLS, TRAINING_PER_CELL = 4000, 4096, 16
#: Vectors on one side of a block, and those multiplied with the other side at a time.
BLOCK_VECTORS, PRODUCT_VECTORS = 4000, 500


def usable(vector: str, least_norm: bool = True) -> Column:
    """Whether a vector is there, not empty, without null and non-finite components and (by default) not zero."""
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0) if least_norm else sound, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps extreme values finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least: float = 0.9, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """vec_id, n_links (other vectors linked directly), component_id (smallest id reachable) and kept for every row.

    Vectors of equal length with a cosine of at least `least` are linked.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing.
    """
    mark = F.when(usable("embedding"), F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y")))
    marked = vectors.select("vec_id", "embedding", mark.alias("mark"))
    copies = stored(marked.where("mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")), "vectors")
    homes = stored(_visits(copies, _centroids(copies, cell_vectors), least), "cells")

    # one row for each cell; residents visit their own cell too
    crowd = homes.select(F.explode("cells").alias("cell"), (F.col("cell") == F.col("cells")[0]).alias("home")).groupBy("cell").agg(
        F.count("*").alias("guests"), F.sum(F.col("home").cast("long")).alias("hosts")).where("hosts > 0")
    blocks = crowd.select("cell", *[F.greatest(F.ceil(F.col(c) / BLOCK_VECTORS), F.lit(1)).alias(c) for c in ("guests", "hosts")])
    visits = homes.select("id", "weight", "embedding", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell")).join(F.broadcast(blocks), "cell")
    own = lambda side: F.pmod(F.xxhash64("id"), F.col(side))
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("long"), F.col(side) - 1))
    columns = ["cell", "id", "weight", "embedding", "home"]
    hosts = visits.where("cell = home").select(*columns, F.lit(True).alias("host"), own("hosts").alias("i"), every("guests").alias("j"))
    guests = visits.select(*columns, F.lit(False).alias("host"), own("guests").alias("j"), every("hosts").alias("i"))
    found = stored(hosts.unionByName(guests).groupBy("cell", "i", "j").applyInArrow(
        lambda table: _block_links(table, least), "id long, links long, linked long"), "vector_links")

    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("linked is not null"), "id", "linked")
    known = copies.select("mark", "id", "weight").join(counts, "id", "left").join(classes, "id", "left").select(
        "mark", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return marked.select("vec_id", "mark").join(known, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _centroids(copies: DataFrame, cell_vectors: int) -> dict[int, np.ndarray]:
    """Centroids for each vector length that fills more than one cell, from a bounded sample of its vectors."""
    lengths = copies.groupBy(F.size("embedding").alias("length")).count().where(F.col("count") >= cell_vectors)
    result = {}
    # a length with its own cells has at least cell_vectors vectors, and data rarely mix more than a few
    for length, count in lengths.collect():
        cells = min(MOST_CELLS, count // cell_vectors + 1)
        share = min(1.0, cells * TRAINING_PER_CELL / count)
        chosen = (F.size("embedding") == length) & (F.abs(F.hash(F.lit("cells"), "id")) <= int(share * (2**31 - 1)))
        sample = copies.where(chosen).select("id", "embedding").toArrow().sort_by("id")
        if len(sample):
            result[length] = cluster(unit(matrix(sample["embedding"])), cells)[0]
    return result


def _visits(rows: DataFrame, centroids: dict[int, np.ndarray], least: float) -> DataFrame:
    """Rows with cells: the home cell first, then those to visit.  Every vector length has cells of its own.

    The residents of another cell lie beyond the plane halfway between its
    centroid and the home centroid.  Where that plane is further away than a
    link reaches, the cell is left out.  Of two cells only one sends visitors.
    """
    reach = np.sqrt(1 - np.clip(least, 0, 1) ** 2)

    def cells(vectors: np.ndarray, middles: np.ndarray) -> list[list[int]]:
        squares, numbers = (middles ** 2).sum(axis=1), np.arange(len(middles))
        scores = vectors @ middles.T
        home = scores.argmax(axis=1)
        gaps = np.sqrt(np.maximum(squares[home][:, None] + squares - 2 * middles[home] @ middles.T, 0))
        # the small addition covers rounding
        near = scores.max(axis=1, keepdims=True) - scores <= reach * gaps + 1e-6
        sends = ((home[:, None] + numbers) % 2 == 0) == (home[:, None] < numbers)
        return [[h, *np.flatnonzero(row)] for h, row in zip(home, near & sends)]

    def assign(batches):
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                same = batch.filter(pa.array(lengths == length))
                for at in range(0, len(same), PRODUCT_VECTORS):
                    part = same.slice(at, PRODUCT_VECTORS)
                    own = cells(unit(matrix(part.column("embedding"))), centroids[length]) if length in centroids else [[0]] * len(part)
                    numbered = [[int(length) * MOST_CELLS + int(c) for c in row] for row in own]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(numbered, pa.list_(pa.int64()))], names=[*part.schema.names, "cells"])

    source = rows.select("id", "weight", "embedding")
    return source.mapInArrow(assign, StructType([*source.schema.fields, *StructType.fromDDL("cells array<long>").fields]))


def _block_links(table: pa.Table, least: float) -> pa.Table:
    """Link counts (id, links) and links that connect (id, linked) of one block of residents and visitors."""
    host, resident = table["host"].to_numpy(), table["home"].to_numpy() == table["cell"].to_numpy()
    ids, weights, rows = table["id"].to_numpy(), table["weight"].to_numpy(), unit(matrix(table["embedding"]))
    hosts, guests = np.flatnonzero(host), np.flatnonzero(~host)
    numbers, place = np.unique(ids, return_inverse=True)
    links, group, forest = np.zeros(len(numbers)), np.arange(len(numbers)), []
    others = rows[guests].T
    for at in range(0, len(hosts), PRODUCT_VECTORS):
        h, g = np.nonzero(rows[hosts[at:at + PRODUCT_VECTORS]] @ others >= least)
        h, g = hosts[at + h], guests[g]
        # two residents meet twice
        once = ~resident[g] | (ids[h] < ids[g])
        h, g = h[once], g[once]
        links += np.bincount(place[h], weights[g], len(numbers)) + np.bincount(place[g], weights[h], len(numbers))
        for a, b in _sweep(place[h], place[g]):
            fresh, which = np.unique(group[b], return_index=True)
            for other, j in zip(fresh, b[which]):
                if other != group[a]:
                    group[group == other] = group[a]
                    forest.append((numbers[a], numbers[j]))
    some = np.flatnonzero(links)
    ends = np.array(forest, np.int64).reshape(-1, 2)
    none = lambda n: pa.nulls(n, pa.int64())
    return pa.table({
        "id": np.concatenate([numbers[some], ends[:, 0]]),
        "links": pa.chunked_array([pa.array(links[some].astype(np.int64)), none(len(ends))]),
        "linked": pa.chunked_array([none(len(some)), pa.array(ends[:, 1].copy())])})


def _sweep(a: np.ndarray, b: np.ndarray):
    """Each distinct a with all its b."""
    order = np.argsort(a, kind="stable")
    first, at = np.unique(a[order], return_index=True)
    return zip(first, np.split(b[order], at[1:])) if len(a) else ()

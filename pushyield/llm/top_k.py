"""Exact top-k search by inner product, one term at a time.

Components become whole numbers.  In each pair of a query block and a candidate
block, every dimension's posting list is scattered, times the queries' weights,
into dense score arrays; the best k of each block are then selected and merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushyield.llm.vectors import usable

#: Rows of a block; their scores take QUERY_ROWS * CANDIDATE_ROWS * 8 bytes.
QUERY_ROWS, CANDIDATE_ROWS = 256, 8192


def best_matches(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best other vectors for each row that `queries` holds for.

    Components are floor(scale * x); a missing component counts as 0.  Ties go
    to the smaller vec_id.  Vectors that are null or hold null or non-finite
    components take no part.  Every query is compared with every vector.
    """
    # a float stays exact as a double
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable("embedding", least_norm=False)).select("vec_id", queries.alias("query"), whole.alias("terms"))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("query").alias("queries")).first()
    across, down = sizes["rows"] // CANDIDATE_ROWS + 1, sizes["queries"] // QUERY_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = rows.where("query").select("vec_id", "terms", F.lit(True).alias("query"), own(down).alias("i"), every(across).alias("j"))
    found = rows.select("vec_id", "terms", F.lit(False).alias("query"), own(across).alias("j"), every(down).alias("i"))
    best = asked.unionByName(found).groupBy("i", "j").applyInArrow(lambda table: _block_best(table, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _postings(terms: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and value of every component that is not 0, by dimension."""
    terms = terms.combine_chunks()
    lengths = np.diff(terms.offsets.to_numpy())
    values = terms.flatten().to_numpy()
    row = np.repeat(np.arange(len(terms)), lengths)
    dimension = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = np.flatnonzero(values)
    some = some[np.argsort(dimension[some], kind="stable")]
    return row[some], dimension[some], values[some]


def _block_best(table: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each query within one pair of blocks."""
    table = table.sort_by("vec_id")
    asked, given = table.filter(table["query"]), table.filter(pa.compute.invert(table["query"]))
    queries, ids = asked["vec_id"].to_numpy(), given["vec_id"].to_numpy()
    scores = np.zeros((len(queries), len(ids)), np.int64)
    if len(queries) and len(ids):
        (query, term, weight), (document, dimension, value) = _postings(asked["terms"]), _postings(given["terms"])
        for d in np.unique(term):
            a, b = np.searchsorted(term, [d, d + 1])
            x, y = np.searchsorted(dimension, [d, d + 1])
            if y - x == len(ids):
                scores[query[a:b]] += weight[a:b, None] * value[x:y]
            else:
                scores[query[a:b, None], document[x:y]] += weight[a:b, None] * value[x:y]
    result = []
    for own, row in zip(queries, scores):
        allowed = ids != own
        row, others = row[allowed], ids[allowed]
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            chosen = np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]])
            row, others = row[chosen], others[chosen]
        result.append(np.stack([np.full(len(row), own), others, row]))
    rows = np.concatenate(result, axis=1) if result else np.zeros((3, 0), np.int64)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), rows.copy())))

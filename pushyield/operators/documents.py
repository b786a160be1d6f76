"""Nested JSON documents of the allocation for the serving side.

Per market: {market: {advertiser: {age_bucket: {platform: leaf}}}} over every
advertiser x bucket x platform seen in the market.  A leaf is ``{}`` for a
combination without data, else an array of seven one-key objects holding the
metrics as strings (NULL as "").  Keys are sorted; a NULL key is written
``__null__``.  Each level is one aggregation that folds the level below into
a sorted map, so no level gathers more than one market's grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.operators.reports import dense_grid

NULL_KEY = "__null__"
# Leaf metric names in document order, with the allocation column each holds.
LEAF_METRICS = [("RPM", "rpm"), ("percentiles", "share"), ("slope", "slope"), ("pre100s_dict", "score_linear"),
                ("pre100r_dict", "score_quadratic"), ("recs_dict", "alloc_by_slope"), ("recr_dict", "alloc_by_rpm")]


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["k"] < b["k"], F.lit(-1)).when(a["k"] > b["k"], F.lit(1)).otherwise(F.lit(0))


def _sorted_map(key: Column, value: Column) -> Column:
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v"))), _by_key))


def _key(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(NULL_KEY))


def leaf(has_data: Column) -> Column:
    metrics = F.array(*[F.create_map(F.lit(name), F.coalesce(F.col(c).cast("string"), F.lit("")))
                        for name, c in LEAF_METRICS])
    return F.parse_json(F.when(has_data, F.to_json(metrics)).otherwise(F.lit("{}")))


def market_documents(allocation: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per (as_of, market) of the configured markets with its
    document; a market without rows gets ``{market: {}}``."""
    metrics = [c for _, c in LEAF_METRICS]
    grid = dense_grid(allocation, metrics).withColumn("_leaf", leaf(F.col("has_data")))
    lvl3 = grid.groupBy("as_of", "market", "advertiser", "age_bucket").agg(
        _sorted_map(_key("platform"), F.col("_leaf")).alias("_m"))
    lvl2 = lvl3.groupBy("as_of", "market", "advertiser").agg(_sorted_map(_key("age_bucket"), F.col("_m")).alias("_m"))
    lvl1 = lvl2.groupBy("as_of", "market").agg(_sorted_map(_key("advertiser"), F.col("_m")).alias("_m"))
    docs = lvl1.select("as_of", "market", F.to_json(F.create_map(F.col("market"), F.col("_m"))).alias("document"))
    # the run date itself, so that a day without any row has its documents too
    run_date = allocation.sparkSession.range(1).select(F.lit(cfg.as_of).cast("date").alias("as_of"))
    runs = allocation.select("as_of").union(run_date).distinct()
    all_markets = runs.select("as_of", F.explode(F.array(*[F.lit(m) for m in cfg.all_markets])).alias("market"))
    empty = F.concat(F.lit('{"'), F.col("market"), F.lit('": {}}'))
    return (all_markets.join(docs, ["as_of", "market"], "left")
            .select("as_of", "market", F.coalesce(F.col("document"), empty).alias("document")))


def combined_document(documents: DataFrame, cfg: RunConfig) -> DataFrame:
    """The market documents of each run as one JSON array in market order."""
    rank = F.array_position(F.array(*[F.lit(m) for m in cfg.all_markets]), F.col("market"))
    ordered = F.sort_array(F.collect_list(F.struct(rank.alias("r"), F.col("document").alias("d"))))
    return (documents.groupBy("as_of").agg(ordered.alias("_docs"))
            .select("as_of", F.concat(F.lit("["), F.array_join(F.transform("_docs", lambda x: x["d"]), ","),
                                      F.lit("]")).alias("document")))

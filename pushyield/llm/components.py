"""Connected components of a link table by random contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """id and component (smallest id that links reach) of every id that occurs in a link.

    In each round every id moves to the neighbour, or stays, that comes first in
    the order of that round; links then join the new places.  This keeps
    components apart and together.  Two rounds by id, which end stars around
    their smallest id at once, are followed by one in a random order, which
    shrinks long chains by a constant factor.  Only counts reach the driver.  Null ids
    link nothing; an empty table gives an empty result.
    """
    links = stored(links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        place = (lambda to: F.xxhash64(F.lit(len(moves)), to)) if len(moves) % 3 == 2 else (lambda to: F.lit(0))
        both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).union(links.select(F.col("b"), F.col("a")))
        first = both.groupBy("id").agg(F.min(F.struct(place("to").alias("order"), "to")).alias("best"))
        stays = F.struct(place("id").alias("order"), F.col("id").alias("to"))
        moves.append(stored(first.select("id", F.least("best", stays)["to"].alias("to")), "moves"))
        moved = (links.join(moves[-1].select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                 .join(moves[-1].select(F.col("id").alias("b"), F.col("to").alias("y")), "b"))
        links = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component"))

    def follow(places: DataFrame, step: DataFrame) -> DataFrame:
        later = step.select(F.col("id").alias("at"), F.col("to").alias("next"))
        return places.join(later, places["to"] == later["at"], "left").select("id", F.coalesce("next", "to").alias("to"))

    places = reduce(follow, moves[1:], moves[0])
    smallest = places.groupBy("to").agg(F.min("id").alias("component"))
    return places.join(smallest, "to").select("id", "component")

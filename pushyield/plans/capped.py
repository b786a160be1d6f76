"""The recommended split under volume caps per advertiser.

Among all splits that keep the caps, the one closest to the recommendation (by
relative entropy) multiplies each capped advertiser by one factor in the whole
market and scales every segment back to 1.  The factors are fitted by Newton's
method: each step sums a few figures per market over all segments in Spark, and
only these sums, a handful for each market, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushyield.operators.keys import CELL, SEGMENT
from pushyield.session import stored

#: Steps of the fit at most, and the part of a market's volume by which a cap may be off.
STEPS, TOLERANCE = 60, 1e-10


class _Market:
    """The fit of one market: logarithms of the factors, and the step being tried."""

    def __init__(self, caps: np.ndarray):
        self.caps, self.at, self.best, self.step, self.parts, self.done = caps, np.zeros(len(caps)), np.inf, np.zeros(len(caps)), None, False
        self.last = self.at

    def learn(self, cost: float, parts: np.ndarray, products: np.ndarray) -> None:
        """Take the sums for the present factors, and choose the next ones."""
        cost -= float(self.at @ self.caps)
        if cost > self.best + 1e-13:
            # too far: half the step
            self.step = self.step / 2
            self.at = np.minimum(self.last + self.step, 0)
            return
        self.best, self.last, self.parts = cost, self.at, parts
        over = parts - self.caps
        free = (over > 0) | (self.at < 0)
        self.done = bool((np.abs(over[free]) <= TOLERANCE).all())
        if not self.done:
            curve = np.diag(parts) - products
            self.step = np.zeros(len(parts))
            self.step[free] = -np.linalg.solve(curve[np.ix_(free, free)] + 1e-12 * np.eye(free.sum()), over[free])
            self.step *= min(1.0, 8.0 / np.abs(self.step).max())
            self.at = np.minimum(self.at + self.step, 0)


def _by_market(values: Mapping[str, float], other: float) -> Column:
    """The value of each row's market."""
    result = F.lit(float(other))
    for market, value in values.items():
        result = F.when(F.col("market") == market, F.lit(float(value))).otherwise(result)
    return result


def capped_allocation(allocation: DataFrame, caps: Mapping[str, float] | float = 0.3) -> DataFrame:
    """Allocation rows of one run date (with ``receives``) under caps on each advertiser's part of a market's volume.

    Advertisers missing in ``caps`` have none.  If no split keeps a market's
    caps, its rows are marked not feasible and have no shares.
    """
    seg = Window.partitionBy(*SEGMENT)
    rows = stored(allocation.withColumn("volume", F.sum("receives").over(seg).cast("double")).withColumn(
        "given", F.min(F.col("alloc_by_rpm").isNotNull()).over(seg)).where("given").select(
        *CELL, "alloc_by_rpm", F.greatest("alloc_by_rpm", F.lit(0.0)).alias("p"), "volume"), "allocation")
    # the run's configuration bounds advertisers and markets
    names = sorted(r[0] for r in rows.select("advertiser").distinct().collect())
    limits = np.array([caps.get(name, 1.0) if isinstance(caps, Mapping) else caps for name in names], float)
    share = [F.sum(F.when(F.col("advertiser") == name, F.col("p")).otherwise(F.lit(0.0))).alias(f"p{i}") for i, name in enumerate(names)]
    segments = stored(rows.groupBy(*SEGMENT).agg(F.max("volume").alias("volume"), *share), "segments")
    mask = sum((F.when(F.col(f"p{i}") > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(len(names))), F.lit(0))

    volumes: dict[str, dict[int, float]] = {}
    for market, bits, volume in segments.groupBy("market", mask.alias("bits")).agg(F.sum("volume")).collect():
        volumes.setdefault(market, {})[bits] = volume
    feasible, closed = {}, {}
    for market, held in volumes.items():
        total = sum(held.values())
        # what only a group of advertisers can take must fit under their caps; if it just fits, they take nothing else
        room = {group: limits[[i for i in range(len(names)) if group >> i & 1]].sum() - sum(v for bits, v in held.items() if bits & ~group == 0) / total
                for group in range(1, 1 << len(names))}
        feasible[market] = min(room.values()) >= -TOLERANCE
        closed[market] = [group for group, left in room.items() if abs(left) <= TOLERANCE]
    fits = {market: _Market(limits) for market, ok in feasible.items() if ok}

    def shut(i: int, bits: Column) -> Column:
        """Whether advertiser i takes nothing in a segment with these advertisers."""
        found = F.lit(False)
        for market, groups in closed.items():
            for group in groups:
                if group >> i & 1:
                    found = found | ((F.col("market") == market) & (bits.bitwiseAND(F.lit(~group)) != 0))
        return found

    open_segments = segments.withColumn("bits", mask)
    open_segments = open_segments.select("market", "volume", *[F.when(shut(i, F.col("bits")), F.lit(0.0)).otherwise(F.col(f"p{i}")).alias(f"p{i}") for i in range(len(names))])
    for _ in range(STEPS):
        active = [market for market, fit in fits.items() if not fit.done]
        if not active:
            break
        scaled = open_segments.where(F.col("market").isin(active)).select("market", "volume", *[
            (F.col(f"p{i}") * _by_market({m: np.exp(fits[m].at[i]) for m in active}, 1.0)).alias(f"p{i}") for i in range(len(names))])
        scaled = scaled.withColumn("z", sum((F.col(f"p{i}") for i in range(len(names))), F.lit(0.0)))
        part = [F.col(f"p{i}") / F.col("z") for i in range(len(names))]
        pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
        sums = scaled.groupBy("market").agg(
            F.sum("volume"), F.sum(F.col("volume") * F.ln("z")), *[F.sum(F.col("volume") * q) for q in part],
            *[F.sum(F.col("volume") * part[i] * part[j]) for i, j in pairs])
        for market, volume, cost, *figures in sums.collect():
            figures = np.array(figures) / volume
            products = np.zeros((len(names), len(names)))
            for (i, j), value in zip(pairs, figures[len(names):]):
                products[i, j] = products[j, i] = value
            fits[market].learn(cost / volume, figures[:len(names)], products)

    ok = F.col("market").isin(list(fits))
    weight, part, closed_here, bit = F.lit(0.0), F.lit(None).cast("double"), F.lit(False), F.lit(0)
    for i, name in enumerate(names):
        own = F.col("advertiser") == name
        weight = F.when(own, _by_market({m: np.exp(fit.last[i]) for m, fit in fits.items()}, 1.0)).otherwise(weight)
        part = F.when(own, _by_market({m: fit.parts[i] for m, fit in fits.items()}, 0.0)).otherwise(part)
        closed_here = closed_here | (own & shut(i, F.col("bits")))
        bit = F.when(own, F.lit(1 << i)).otherwise(bit)
    weighed = rows.withColumn("bits", F.coalesce(F.sum(F.when(F.col("p") > 0, bit)).over(seg), F.lit(0))).withColumn("w", F.when(closed_here, F.lit(0.0)).otherwise(F.col("p") * weight))
    return weighed.select(*CELL, "alloc_by_rpm", ok.alias("feasible"), F.when(ok, F.col("w") / F.sum("w").over(seg)).alias("capped_share"),
                          F.when(ok, part).alias("advertiser_share"))


"""Lasting levels of a daily series: the cheapest split into runs of days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of a level, at least.
LEAST_DAYS = 3
#: Costs closer than this part of the series' whole variation are ties.
TIE = 1e-9


def level_starts(values: np.ndarray) -> list[int]:
    """Where each level begins in the cheapest split of a series.

    A split costs the squared distances from each level's mean, and for every
    level after the first 2 * ln(n) times half the mean squared step from day to
    day.  Ties go to fewer levels, then to earlier changes.  Solved from the end:
    the best split from a day on is its first level and the best split after it,
    so n days take about n * n steps.
    """
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return [0]
    centred = values - values.mean()
    one, two = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    costs, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    costs[n] = -penalty
    for start in range(n - LEAST_DAYS, -1, -1):
        ends = np.arange(start + LEAST_DAYS, n + 1)
        spread = two[ends] - two[start] - (one[ends] - one[start]) ** 2 / (ends - start)
        total = spread + penalty + costs[ends]
        tied = np.flatnonzero(total <= total.min() + TIE * two[n])
        best = tied[levels[ends[tied]].argmin()]
        costs[start], levels[start], following[start] = total[best], levels[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def rpm_change_points(daily: DataFrame) -> DataFrame:
    """The levels of each market's and advertiser's daily RPM (rows with day and rpm), numbered by date.

    A series holds one row per day, so a group grows with the calendar only.
    """
    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        values = table["rpm"].to_numpy()
        starts = level_starts(values)
        ends = [*starts[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        return pa.table({
            "market": table["market"].take(starts), "advertiser": table["advertiser"].take(starts),
            "level": pa.array(range(1, len(starts) + 1), pa.int32()),
            "first_day": table["day"].take(starts), "last_day": table["day"].take([b - 1 for b in ends]),
            "days": pa.array([b - a for a, b in zip(starts, ends)], pa.int32()), "mean_rpm": means,
            "change": pa.array([None, *np.diff(means)], pa.float64())})

    return daily.select("market", "advertiser", "day", F.col("rpm").cast("double")).groupBy("market", "advertiser").applyInArrow(
        split, "market string, advertiser string, level int, first_day date, last_day date, days int, mean_rpm double, change double")

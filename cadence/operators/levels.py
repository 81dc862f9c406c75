"""Demand that moves to a new level: series cut into runs around a mean of their own."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a level, at least.
SHORTEST = 7
#: Costs that differ by less than this share of the whole count as equal.
ROUNDING = 1e-11


def cut_levels(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels of a series start, the first at 0, by the cheapest cut.

    A cut costs the squared distances of all values from their level's mean, and for each further level three times the noise times
    the logarithm of the length. Noise is half the mean squared step between neighbours. Best cuts of what follows are
    found from the end on, so each is found once. Of equally cheap cuts the one with the fewest levels is taken, then the one that changes first.
    """
    n = len(values)
    noise = float((np.diff(values) ** 2).mean() / 2) if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    price, equal = 3 * noise * math.log(n), ROUNDING * squares[-1]
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = spread + price + cost[ends]
        near = np.flatnonzero(whole <= whole.min() + equal)
        best = near[np.lexsort((ends[near], levels[ends[near]]))[0]]
        cost[start], levels[start], following[start] = whole[best], levels[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_levels(days: DataFrame) -> DataFrame:
    """Return ``(zone_id, level, from_dteday, to_dteday, days, mean_cnt)``: each zone's levels of daily demand, in the order of dates.

    ``days`` has a row for each zone day. Rows without a finite ``cnt`` are left out. A group is a zone's days, 365 a year.
    """
    usable = F.col("cnt").isNotNull() & ~F.isnan("cnt") & (F.abs("cnt") < float("inf"))

    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("dteday")
        values, dates = rows["cnt"].to_numpy(), rows["dteday"].to_pylist()
        starts = cut_levels(values)
        ends = [*starts[1:], len(values)]
        return pa.table({
            "zone_id": rows["zone_id"].slice(0, len(starts)),
            "level": pa.array(range(1, len(starts) + 1), pa.int32()),
            "from_dteday": [dates[a] for a in starts],
            "to_dteday": [dates[b - 1] for b in ends],
            "days": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
            "mean_cnt": [float(values[a:b].mean()) for a, b in zip(starts, ends)],
        })

    rows = days.where(usable).select("zone_id", "dteday", F.col("cnt").cast("double").alias("cnt"))
    return rows.groupBy("zone_id").applyInArrow(cut, "zone_id long, level int, from_dteday string, to_dteday string, days long, mean_cnt double")

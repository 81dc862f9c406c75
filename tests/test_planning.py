"""Forecasts, ranges, alerts, levels and fitted curves against plain versions and their promises."""

import datetime as dt
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.operators import alerts, clustering, forecast, levels
from cadence.plans import clustering as cluster_plans
from tests.helpers import sf_dir


def plain_pools(scores, labels):
    """The nearest curve that never falls: neighbouring pools are merged while they fall."""
    pools = []
    for score in sorted(set(scores)):
        own = [label for x, label in zip(scores, labels) if x == score]
        pools.append([sum(own), len(own), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, more = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + more]
    return {score: total / n for total, n, members in pools for score in members}


def test_known_totals_equal_nested_search(spark):
    draw = np.random.default_rng(3)
    start = dt.datetime(2011, 12, 20)

    def table(count, most_hour):
        days = draw.integers(0, 25, count)
        return [
            (["1", "x", " 2"][draw.choice(3, p=[0.9, 0.05, 0.05])], int(draw.integers(1, 4)), str((start + dt.timedelta(int(day))).date()), float(draw.integers(0, most_hour)),
             [None, float(draw.integers(0, 900))][draw.random() < 0.95], start + dt.timedelta(hours=int(24 * day + draw.integers(-200, 300))))
            for day in days
        ]

    schema = "instant string, zone_id long, dteday string, hr double, cnt double, loaded_at timestamp_ntz"
    hours, days = {row[1:4] + row[5:]: row for row in table(600, 3)}.values(), {row[1:3] + row[5:]: row for row in table(120, 1)}.values()
    hours, days = list(hours), list(days)
    found = alerts.busy_alerts(*(spark.createDataFrame(rows + rows[:50], schema).repartition(3) for rows in (hours, days))).collect()
    expected = set()
    for instant, zone, day, hr, cnt, loaded in hours:
        if instant == "1" and cnt is not None:
            known = [(x[2], x[5], x[4]) for x in days if x[0] == "1" and x[4] is not None and x[1] == zone and x[2] <= day and x[5] <= loaded]
            date, _, total = max(known, default=(None, None, None))
            average = None if date is None else int(total) // 24
            expected.add((zone, day, int(hr), loaded, int(cnt), date, average, None if date is None else cnt > average))
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_levels_equal_trying_all_cuts():
    draw = np.random.default_rng(4)

    def cuts(n, start=0):
        yield [start]
        for cut in range(start + 2, n - 1):
            for more in cuts(n, cut):
                yield [start, *more]

    for _ in range(60):
        values = (np.repeat(draw.integers(0, 40, 4), draw.integers(1, 5, 4)) + draw.integers(0, 6, 1)[0] * draw.integers(0, 3, 1)[0]).astype(float)
        values += draw.integers(0, 3, len(values))
        n = len(values)
        noise = (np.diff(values) ** 2).mean() / 2
        costs = {}
        for cut in cuts(n) if n >= 4 and noise else [[0]]:
            parts = [values[a:b] for a, b in zip(cut, [*cut[1:], n])]
            costs[tuple(cut)] = sum(((x - x.mean()) ** 2).sum() for x in parts) + 3 * noise * math.log(n) * (len(cut) - 1)
        best = min(costs, key=lambda cut: (round(costs[cut], 7), len(cut), cut))
        assert levels.cut_levels(values, shortest=2) == list(best)


def test_planted_shift_is_found(spark):
    draw = np.random.default_rng(5)
    start = dt.date(2011, 1, 1)
    rows = [(1, str(start + dt.timedelta(k)), (100.0 if k < 40 else 180.0) + float(draw.normal() * 5)) for k in range(90)]
    rows += [(2, str(start + dt.timedelta(k)), 7.0) for k in range(30)] + [(2, "2011-03-01", None), (3, "2011-01-01", float("nan")), (4, "2011-01-01", 5.0)]
    found = levels.demand_levels(spark.createDataFrame(rows, "zone_id long, dteday string, cnt double").repartition(3)).orderBy("zone_id", "level").collect()
    assert [tuple(row)[:5] for row in found] == [
        (1, 1, "2011-01-01", "2011-02-09", 40), (1, 2, "2011-02-10", "2011-03-31", 50), (2, 1, "2011-01-01", "2011-01-30", 30), (4, 1, "2011-01-01", "2011-01-01", 1)
    ]


def test_pairs_equal_trying_all():
    draw = np.random.default_rng(6)
    for shape in ((5, 5), (3, 5), (5, 2), (1, 1)):
        costs = draw.random(shape)
        wide = costs if shape[0] <= shape[1] else costs.T
        best = min(sum(wide[k, b] for k, b in enumerate(order)) for order in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        pairs = clustering.cheapest_pairs(costs)
        assert sum(costs[pair] for pair in pairs) == pytest.approx(best) and len(pairs) == min(shape)


def test_tracks_follow_months():
    months = [{"yr": 0.0, "mnth": float(m), "cluster": k, "x": x} for m, row in ((1, [0, 10, 20]), (2, [19, 1]), (4, [2, 11, 18])) for k, x in enumerate(row)]
    found = [(row["mnth"], row["x"], row["track"], row["distance"]) for row in clustering.tracked(months, ["x"])]
    assert found == [(1, 0, 0, None), (1, 10, 1, None), (1, 20, 2, None), (2, 19, 2, 1.0), (2, 1, 0, 1.0), (4, 2, 0, 1.0), (4, 11, 3, None), (4, 18, 2, 1.0)]
    assert clustering.tracked([], ["x"]) == []


def test_every_full_month_has_the_same_tracks(spark):
    rows = cluster_plans.cluster_tracks(spark, sf_dir("sf0.001"))
    months = rows.groupBy("yr", "mnth").agg(F.count_distinct("track").alias("tracks"), F.count("*").alias("clusters"))
    assert months.where("tracks != clusters").isEmpty()


def test_leaves_count_the_values_of_their_rows():
    # the last two targets lie between two values and above all
    rows = pa.RecordBatch.from_pydict({"leaves": [[0, 1], [0, 0], [0, 1], [1, 1]], "target": [1.0, 5.0, 2.0, 9.0]})
    counts = forecast._leaf_counts(np.array([1.0, 5.0, 7.0]), 2, 2)
    found = {(row["tree"], row["leaf"]): row["counts"] for part in counts(iter([rows])) for row in part.to_pylist()}
    assert found == {(0, 0): [1, 2, 0], (0, 1): [0, 0, 1], (1, 0): [0, 1, 0], (1, 1): [1, 1, 1]}

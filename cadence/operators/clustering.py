"""K-means clustering of hourly records.

A single model uses ``pyspark.ml.clustering.KMeans``. Many models at once (one
per year and month, or one per k in a sweep) use :func:`lloyd`, which runs all
of them in the same passes: each task assigns its rows to the nearest centre
of every model the row belongs to, with NumPy, and returns per-cluster counts
and coordinate sums; Spark adds those up and the driver turns them into new
centres. Centres are ``models x k x features`` numbers, tiny whatever the
data size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.descent import BUCKET_COL, packed, unpacked

GROUP_COL = "_group"


def fit_kmeans(df: DataFrame, columns: list[str], k: int = 5, max_iter: int = 20, seed: int = 42):
    """Fit ``pyspark.ml`` k-means on the unscaled ``columns``."""
    vec = VectorAssembler(inputCols=columns, outputCol="_kv").transform(df.select(*columns))
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_kv").fit(vec)


def squared_distance(columns: list[str], centre) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(columns: list[str], centres) -> Column:
    """Struct (distance, cluster) of the nearest centre; ties go to the lower
    cluster, because ``array_min`` compares the distance, then the index."""
    cands = [
        F.struct(squared_distance(columns, c).alias("distance"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))


def assign(df: DataFrame, columns: list[str], centres, keep: list[Column]) -> DataFrame:
    n = nearest(columns, centres)
    return df.select(*keep, n.getField("cluster").alias("cluster"), n.getField("distance").alias("distance"))


def centre_table(spark, centres, sizes: dict[int, int], columns: list[str]) -> DataFrame:
    rows = [(i, int(sizes.get(i, 0)), *[float(v) for v in c]) for i, c in enumerate(centres)]
    schema = "cluster int, size bigint, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def display(columns: list[str]) -> Column:
    """'name: %.5f' for each coordinate, joined by ', '."""
    return F.concat_ws(", ", *[F.format_string(f"{c}: %.5f", F.col(c)) for c in columns])


@dataclass
class LloydModel:
    model: int
    group: int
    k: int
    centres: np.ndarray | None = None
    cost: float | None = None
    sizes: np.ndarray | None = None
    iterations: int = 0


def _nearest_of(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point, ties to the lower one. ``x`` has one line for each coordinate."""
    scores = (centres**2).sum(axis=1)[:, None] - 2 * (centres @ x)
    place = scores.argmin(axis=0)
    # products round more than differences do, so close calls are decided by these
    rounding = 1e-9 * (1 + np.einsum("ij,ij->j", x, x).max() + (centres**2).sum(axis=1).max())
    unsure = np.flatnonzero(np.count_nonzero(scores <= scores.min(axis=0) + rounding, axis=0) > 1)
    place[unsure] = ((x[:, unsure].T[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    return place


def _task(models: list[LloydModel], with_cost: bool):
    """Rows, coordinate sums and, if asked for, costs of each model's clusters in a task's blocks."""
    by_group: dict[int, list[LloydModel]] = {}
    for m in models:
        by_group.setdefault(m.group, []).append(m)

    def run(batches):
        found = {m.model: np.zeros((m.k, m.centres.shape[1] + 2)) for m in models}
        for x, _, groups in unpacked(batches):
            for g in np.unique(groups):
                # the last line of x has ones, which count the rows
                own = x if (groups == g).all() else x[:, groups == g]
                for m in by_group.get(int(g), []):
                    place = _nearest_of(own[:-1], m.centres)
                    found[m.model][:, :-1] += (place == np.arange(m.k)[:, None]).astype(float) @ own.T
                    if with_cost:
                        found[m.model][:, -1] += np.bincount(place, ((own[:-1] - m.centres[place].T) ** 2).sum(axis=0), m.k)
        rows = [(model, c, line[-2], line[:-2], line[-1]) for model, lines in found.items() for c, line in enumerate(lines) if line[-2]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["model", "cluster", "n", "s", "cost"])

    return run


def _pass(blocks: DataFrame, models: list[LloydModel], columns: list[str], with_cost: bool = False):
    parts = blocks.mapInArrow(_task(models, with_cost), "model long, cluster long, n double, s array<double>, cost double")
    sums = parts.groupBy("model", "cluster").agg(
        F.sum("n").alias("n"),
        F.array(*[F.sum(F.col("s")[j]) for j in range(len(columns))]).alias("s"),
        F.sum("cost").alias("cost"),
    )
    return sums.collect()


def initial_centres(blocks: DataFrame, max_k: int) -> dict[int, np.ndarray]:
    """Per group, the ``max_k`` distinct points with the smallest seeded hash
    (fewer when the group has fewer distinct points).

    Copies of a point share its hash. Each task keeps only that many points of each group, so few rows are ever compared.
    """

    def smallest(batches):
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for x, hashes, groups in unpacked(batches):
            for g in np.unique(groups):
                own = groups == g
                known, points = kept.get(int(g), (np.zeros(0), x[:-1, :0]))
                known, first = np.unique(np.append(known, hashes[own]), return_index=True)
                kept[int(g)] = known[:max_k], np.hstack([points, x[:-1, own]])[:, first[:max_k]]
        rows = [(g, h, point) for g, (known, points) in kept.items() for h, point in zip(known, points.T)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["group", "hash", "point"])

    found = blocks.mapInArrow(smallest, "group long, hash double, point array<double>").groupBy("group", "hash").agg(F.first("point").alias("point"))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy("hash"))).where(F.col("place") <= max_k)
    out: dict[int, list] = {}
    for row in best.orderBy("group", "hash").collect():
        out.setdefault(row.group, []).append(row.point)
    return {g: np.array(points) for g, points in out.items()}


def lloyd(
    data: DataFrame,
    columns: list[str],
    models: list[LloydModel],
    max_iter: int = 20,
    seed: int = 42,
    tol: float = 1e-4,
) -> list[LloydModel]:
    """Lloyd's algorithm for many models at once.

    ``data`` has the feature ``columns`` and a ``_group`` from 0 to 255; a model sees
    the rows of its group. It is read once and kept in blocks meanwhile. Each model starts from the first ``k`` of its
    group's seeded distinct points, stops after ``max_iter`` updates or when no
    centre moves more than ``tol``, and keeps a centre whose cluster empties.
    A last pass reports each model's sizes and cost for its final centres, so
    the cost never exceeds the total sum of squares about the group mean.
    """
    # of the hash, as many bits as a double holds
    h = F.shiftright(F.xxhash64(F.lit(seed), *columns), 11).cast("double")
    points = data.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("features"), h.alias("hash"), F.col(GROUP_COL).alias(BUCKET_COL))
    rows = packed(points, "features", "hash").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _moved(rows, columns, models, initial_centres(rows, max(m.k for m in models)), max_iter, tol)
    finally:
        rows.unpersist()


def _moved(
    rows: DataFrame, columns: list[str], models: list[LloydModel], starts: dict[int, np.ndarray], max_iter: int, tol: float
) -> list[LloydModel]:
    """The models that have rows, with centres moved from ``starts``, sizes and costs."""
    live = []
    for m in models:
        pts = starts.get(m.group)
        if pts is None:
            continue
        m.centres = pts[: m.k].copy()
        m.k = len(m.centres)
        live.append(m)
    active = list(live)
    for it in range(max_iter):
        if not active:
            break
        result = _pass(rows, active, columns)
        by_model: dict[int, dict[int, tuple]] = {}
        for r in result:
            by_model.setdefault(r["model"], {})[r["cluster"]] = (r["n"], np.array(r["s"]))
        still = []
        for m in active:
            new = m.centres.copy()
            for c, (n, s) in by_model.get(m.model, {}).items():
                if n > 0:
                    new[c] = s / n
            shift = np.sqrt(((new - m.centres) ** 2).sum(axis=1)).max()
            m.centres = new
            m.iterations = it + 1
            if shift > tol:
                still.append(m)
        active = still
    final = _pass(rows, live, columns, with_cost=True)
    for m in live:
        m.sizes = np.zeros(m.k, dtype=np.int64)
        m.cost = 0.0
    idx = {m.model: m for m in live}
    for r in final:
        m = idx[r["model"]]
        m.sizes[r["cluster"]] = int(r["n"])
        m.cost += r["cost"]
    return live


def cheapest_pairs(costs: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows and columns, as many as the shorter side has, with the lowest sum of costs.

    Goes through the rows of the shorter side and keeps the best pairing for each set of columns used so far.
    """
    if len(costs) > costs.shape[1]:
        return [(b, a) for a, b in cheapest_pairs(costs.T)]
    best: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
    for a, row in enumerate(costs.tolist()):
        longer: dict[int, tuple[float, list[tuple[int, int]]]] = {}
        for used, (total, pairs) in best.items():
            for b, cost in enumerate(row):
                new = used | 1 << b
                if new != used and (new not in longer or total + cost < longer[new][0]):
                    longer[new] = total + cost, [*pairs, (a, b)]
        best = longer
    return min(best.values())[1]


def tracked(clusters: list[dict], coordinates: list[str]) -> list[dict]:
    """The clusters of several months with their ``track`` and ``distance``.

    Each month's clusters are paired with those of the latest month before so that the squared distances between their centres have the lowest
    sum. Partners share a track; a cluster without an earlier partner starts a new one, with a null distance.
    """
    months: dict[tuple, list[dict]] = {}
    for row in sorted(clusters, key=lambda row: (row["yr"], row["mnth"], row["cluster"])):
        months.setdefault((row["yr"], row["mnth"]), []).append(row | {"track": None, "distance": None})
    before: list[dict] = []
    tracks = 0
    for rows in months.values():
        if before:
            old, new = (np.array([[row[name] for name in coordinates] for row in x]) for x in (before, rows))
            costs = ((old[:, None] - new) ** 2).sum(axis=2)
            for a, b in cheapest_pairs(costs):
                rows[b].update(track=before[a]["track"], distance=float(costs[a, b]))
        for row in rows:
            if row["track"] is None:
                row["track"], tracks = tracks, tracks + 1
        before = rows
    return [row for rows in months.values() for row in rows]

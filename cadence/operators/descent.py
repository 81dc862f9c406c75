"""Plain batch gradient descent for logistic and least-squares models.

Update rule, starting from zero: at iteration t each weight moves by
-(step / sqrt(t)) times the mean, over the rows in that iteration's sample, of
(prediction - label) times its input; the intercept likewise with input 1.
The prediction is w.x + b, or its logistic sigmoid.

Samples. Every row carries a sampling bucket (a hash of its key modulo
``N_BUCKETS``). At iteration t a model with fraction f uses the rows whose
bucket drew a uniform number below f from a generator seeded by (seed, t): a
repeatable random sample of about f of the rows. A fraction of 1 uses all rows.

Two engines implement the same rule:

- :func:`train` makes one distributed pass per iteration for a whole set of
  models: each task multiplies its rows by the weight matrix of all models with
  NumPy and returns one gradient sum per model, which Spark adds up. Used for
  the logistic loss.
- :func:`least_squares_stats` plus :func:`train_least_squares`: the squared
  loss's gradient only needs X'X, X'y and counts, so one pass collects them per
  sampling bucket (a fixed-size result, independent of the row count) and every
  iteration of every model then runs on the driver on small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOGISTIC = "logistic"
SQUARED = "squared"
N_BUCKETS = 128
# The sigmoid's argument is clamped so that huge steps saturate instead of
# overflowing; scores stay defined.
LOGIT_CLAMP = 700.0
BUCKET_COL = "_bucket"


@dataclass
class DescentModel:
    """One run's settings and weights. ``slots`` has 1 for each weight to train and 0 for those that
    stay zero, which leaves their inputs out of the model; all are trained without it.
    """

    step: float
    fraction: float = 1.0
    weights: np.ndarray | None = None
    intercept: float = 0.0
    fit_intercept: bool = True
    slots: np.ndarray | None = None
    history: dict[int, tuple[np.ndarray, float]] = field(default_factory=dict)


def sample_bucket(key: list[Column], seed: int = 42, n_buckets: int = N_BUCKETS) -> Column:
    """The sampling bucket of a row: a seeded hash of its key."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(n_buckets)).cast("int")


def bucket_draws(seed: int, t: int, n_buckets: int = N_BUCKETS) -> np.ndarray:
    return np.random.default_rng([seed, t]).random(n_buckets)


def in_sample(seed: int, t: int, fraction: float, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Boolean per bucket: is it in iteration ``t``'s sample?"""
    if fraction >= 1.0:
        return np.ones(n_buckets, dtype=bool)
    return bucket_draws(seed, t, n_buckets) < fraction


def _activate(z: np.ndarray, loss: str) -> np.ndarray:
    if loss == LOGISTIC:
        return 1.0 / (1.0 + np.exp(-np.clip(z, -LOGIT_CLAMP, LOGIT_CLAMP)))
    return z


def predict(features: Column, weights, intercept: float, loss: str) -> Column:
    """Column expression of one model's prediction (for scoring a few models)."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    z = F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    z = z + F.lit(float(intercept))
    if loss == LOGISTIC:
        z = F.greatest(F.lit(-LOGIT_CLAMP), F.least(F.lit(LOGIT_CLAMP), z))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return z


def _matrix(batch: pa.RecordBatch, features_col: str) -> np.ndarray:
    """The batch's feature arrays as an (n, slots + 1) matrix whose last column
    is 1 (the intercept input), read straight from the Arrow list buffer."""
    col = batch.column(batch.schema.get_field_index(features_col))
    n = len(col)
    flat = col.flatten().to_numpy(zero_copy_only=False) if n else np.zeros(0)
    x = flat.reshape(n, -1) if n else np.zeros((0, 0))
    return np.hstack([x, np.ones((n, 1))])


def _column(batch: pa.RecordBatch, name: str, dtype=float) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False).astype(dtype)


def packed(data: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """The rows in blocks for many short passes. An input with up to 256 different values in a block takes one byte a row."""

    def run(batches):
        for batch in filter(len, batches):
            tables, codes, plain = [], [], []
            for column in _matrix(batch, features_col).T:
                values, code = np.unique(column, return_inverse=True)
                small = len(values) <= 256
                tables.append(values if small else np.zeros(0))
                (codes if small else plain).append(code.astype(np.uint8) if small else column)
            sizes = np.array([len(values) for values in tables])
            parts = [sizes, np.concatenate(tables), np.array(codes, np.uint8), np.array(plain, float), _column(batch, label_col), _column(batch, BUCKET_COL, np.uint8)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["sizes", "tables", "codes", "plain", "y", "bucket"])

    # a pass over blocks is short, so a few tasks for each core do
    tasks = 2 * data.sparkSession.sparkContext.defaultParallelism
    rows = data.select(features_col, label_col, BUCKET_COL).coalesce(tasks)
    return rows.mapInArrow(run, "sizes binary, tables binary, codes binary, plain binary, y binary, bucket binary")


def unpacked(batches):
    """Inputs (one line for each, the last for the intercept), labels and buckets of each block."""
    for batch in batches:
        for k in range(len(batch)):
            sizes, tables, codes, plain, y, bucket = (
                np.frombuffer(column[k].as_buffer(), kind) for column, kind in zip(batch.columns, (np.int64, float, np.uint8, float, float, np.uint8))
            )
            codes, plain = iter(codes.reshape(-1, len(y))), iter(plain.reshape(-1, len(y)))
            x = np.empty((len(sizes), len(y)))
            for line, values in zip(x, np.split(tables, np.cumsum(sizes)[:-1])):
                line[:] = values[next(codes)] if len(values) else next(plain)
            yield x, y, bucket


def _gradient_task(theta: np.ndarray, sampled: np.ndarray, loss: str):
    """Per-partition gradient sums for all models. ``theta`` is (slots+1, M);
    ``sampled`` is (buckets, M), True where a bucket is in a model's sample."""

    def run(batches):
        grad = np.zeros_like(theta)
        count = np.zeros(theta.shape[1])
        for x, y, bucket in unpacked(batches):
            mask = sampled[bucket].astype(float)
            grad += x @ ((_activate(x.T @ theta, loss) - y[:, None]) * mask)
            count += mask.sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {
                "model": pa.array(np.arange(theta.shape[1]), pa.int32()),
                "g": pa.array([list(g) for g in grad.T], pa.list_(pa.float64())),
                "n": pa.array(count, pa.float64()),
            }
        )

    return run


def _trained(model: DescentModel, gradient: np.ndarray) -> np.ndarray:
    """The gradient of the weights and the intercept, zero for those that the model doesn't train."""
    slots = np.ones(len(gradient) - 1) if model.slots is None else model.slots
    return gradient * np.append(slots, model.fit_intercept)


def train(
    data: DataFrame,
    models: list[DescentModel],
    iterations: int,
    loss: str,
    features_col: str = "features",
    label_col: str = "label",
    record_at: set[int] | None = None,
    seed: int = 42,
) -> list[DescentModel]:
    """Run ``iterations`` steps for all ``models`` together, one pass each.

    ``data`` holds ``features`` (array of doubles), the label and the sampling
    bucket. It is read once and kept in blocks meanwhile. Without rows all models stay as they are.
    """
    first = data.select(features_col).first()
    if first is None:
        for m in models:
            m.history = {t: (m.weights, m.intercept) for t in record_at or ()}
        return models
    width = len(first[0])
    for m in models:
        m.weights = np.zeros(width) if m.weights is None else np.asarray(m.weights, dtype=float)
    rows = packed(data, features_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    for t in range(1, iterations + 1):
        theta = np.column_stack([np.append(m.weights, m.intercept) for m in models])
        sampled = np.column_stack([in_sample(seed, t, m.fraction) for m in models])
        parts = rows.mapInArrow(
            _gradient_task(theta, sampled, loss),
            "model int, g array<double>, n double",
        )
        sums = parts.groupBy("model").agg(
            Summarizer.sum(array_to_vector(F.col("g"))).alias("g"), F.sum("n").alias("n")
        ).collect()
        by_model = {r["model"]: r for r in sums}
        for i, m in enumerate(models):
            r = by_model.get(i)
            if r is not None and r["n"] > 0:
                g = _trained(m, r["g"].toArray() / r["n"])
                rate = m.step / np.sqrt(t)
                m.weights = m.weights - rate * g[:-1]
                m.intercept = float(m.intercept - rate * g[-1])
            if record_at and t in record_at:
                m.history[t] = (m.weights.copy(), m.intercept)
    rows.unpersist()
    return models


@dataclass
class LeastSquaresStats:
    """Per-bucket sufficient statistics of least squares with an intercept
    column: gram[b] = X1'X1, xy[b] = X1'y, n[b] rows, yy[b] = y'y."""

    gram: np.ndarray
    xy: np.ndarray
    n: np.ndarray
    yy: np.ndarray

    def total(self) -> "LeastSquaresStats":
        return LeastSquaresStats(
            self.gram.sum(0, keepdims=True), self.xy.sum(0, keepdims=True),
            self.n.sum(0, keepdims=True), self.yy.sum(0, keepdims=True),
        )


def _stats_task(features_col: str, label_col: str):
    def run(batches):
        acc: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x1 = _matrix(batch, features_col)
            y = _column(batch, label_col)
            buckets = _column(batch, BUCKET_COL, int)
            for b in np.unique(buckets):
                sel = buckets == b
                xb, yb = x1[sel], y[sel]
                cur = acc.get(int(b))
                part = [xb.T @ xb, xb.T @ yb, float(sel.sum()), float(yb @ yb)]
                acc[int(b)] = part if cur is None else [c + p for c, p in zip(cur, part)]
        if acc:
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array(list(acc), pa.int32()),
                    "gram": pa.array([list(v[0].ravel()) for v in acc.values()], pa.list_(pa.float64())),
                    "xy": pa.array([list(v[1]) for v in acc.values()], pa.list_(pa.float64())),
                    "n": pa.array([v[2] for v in acc.values()], pa.float64()),
                    "yy": pa.array([v[3] for v in acc.values()], pa.float64()),
                }
            )

    return run


def least_squares_stats(
    data: DataFrame, features_col: str = "features", label_col: str = "label", n_buckets: int = N_BUCKETS, slots: int = 0
) -> LeastSquaresStats:
    """One pass: X1'X1, X1'y, counts and y'y per sampling bucket.

    Each task emits at most one row per bucket; Spark sums them per bucket, so
    the driver receives ``n_buckets`` rows of (slots+1)^2 numbers whatever the
    size of the data. Without rows all statistics are zero, for ``slots`` inputs.
    """
    parts = data.select(features_col, label_col, BUCKET_COL).mapInArrow(
        _stats_task(features_col, label_col),
        "bucket int, gram array<double>, xy array<double>, n double, yy double",
    )
    rows = parts.groupBy("bucket").agg(
        Summarizer.sum(array_to_vector(F.col("gram"))).alias("gram"),
        Summarizer.sum(array_to_vector(F.col("xy"))).alias("xy"),
        F.sum("n").alias("n"),
        F.sum("yy").alias("yy"),
    ).collect()
    d = len(rows[0]["xy"]) if rows else slots + 1
    gram = np.zeros((n_buckets, d, d))
    xy = np.zeros((n_buckets, d))
    n = np.zeros(n_buckets)
    yy = np.zeros(n_buckets)
    for r in rows:
        b = r["bucket"]
        gram[b] = r["gram"].toArray().reshape(d, d)
        xy[b] = r["xy"].toArray()
        n[b] = r["n"]
        yy[b] = r["yy"]
    return LeastSquaresStats(gram, xy, n, yy)


def train_least_squares(
    stats: LeastSquaresStats,
    models: list[DescentModel],
    iterations: int,
    record_at: set[int] | None = None,
    seed: int = 42,
) -> list[DescentModel]:
    """Descent on the squared loss from sufficient statistics: the mean
    gradient over a sample S is (G_S theta - c_S) / n_S."""
    d = stats.xy.shape[1]
    n_buckets = stats.n.shape[0]
    for m in models:
        m.weights = np.zeros(d - 1) if m.weights is None else np.asarray(m.weights, dtype=float)
    for t in range(1, iterations + 1):
        for m in models:
            sel = in_sample(seed, t, m.fraction, n_buckets)
            n = stats.n[sel].sum()
            if n > 0:
                theta = np.append(m.weights, m.intercept)
                g = _trained(m, (stats.gram[sel].sum(0) @ theta - stats.xy[sel].sum(0)) / n)
                rate = m.step / np.sqrt(t)
                theta = theta - rate * g
                m.weights, m.intercept = theta[:-1], float(theta[-1])
            if record_at and t in record_at:
                m.history[t] = (m.weights.copy(), m.intercept)
    return models


def rmse_from_stats(stats: LeastSquaresStats, weights, intercept: float) -> float | None:
    """Root mean squared error of (weights, intercept) over the rows the
    statistics describe."""
    tot = stats.total()
    n = tot.n[0]
    if n <= 0:
        return None
    theta = np.append(np.asarray(weights, dtype=float), intercept)
    with np.errstate(all="ignore"):
        sse = theta @ tot.gram[0] @ theta - 2 * theta @ tot.xy[0] + tot.yy[0]
        value = float(np.sqrt(max(sse, 0.0) / n)) if np.isfinite(sse) else float("nan")
    return value


def score_task(thetas: np.ndarray, loss: str, features_col: str, keep: list[str]):
    """Per-partition scores of many models at once: column ``s{k}`` is model k."""

    def run(batches):
        for batch in batches:
            x1 = _matrix(batch, features_col) if batch.num_rows else np.zeros((0, thetas.shape[0]))
            with np.errstate(all="ignore"):
                scores = _activate(x1 @ thetas, loss)
            cols = {k: batch.column(batch.schema.get_field_index(k)) for k in keep}
            for k in range(thetas.shape[1]):
                cols[f"s{k}"] = pa.array(scores[:, k], pa.float64())
            yield pa.RecordBatch.from_pydict(cols)

    return run


#: Scores of one model that a task ranks at once, about.
RANKED = 2_000_000


def areas(data: DataFrame, thetas: np.ndarray, loss: str, rows: int, features_col: str = "features", label_col: str = "label") -> list[float | None]:
    """The area under the ROC curve of each model's scores over the ``rows`` rows of ``data``, tied scores counting half; null when a class is empty.

    One pass scores all models and deals their scores by ranges, which are ranked apart. A sample tells where to cut the ranges; it decides on
    their sizes alone. Equal scores are counted together before they are dealt.
    """
    parts = -(-rows // RANKED)
    cuts = np.zeros((thetas.shape[1], 0))
    if parts > 1:
        sample = data.select(features_col).sample(min(1.0, 20_000 / rows), seed=42).toArrow()
        known = np.concatenate([_activate(_matrix(batch, features_col) @ thetas, loss) for batch in sample.to_batches() if len(batch)])
        cuts = np.quantile(known, np.arange(1, parts) / parts, axis=0).T

    def dealt(batches):
        for batch in filter(len, batches):
            scores, y = _activate(_matrix(batch, features_col) @ thetas, loss), _column(batch, label_col)
            found = []
            for model, own in enumerate(scores.T):
                values, place = np.unique(own, return_inverse=True)
                n, p = np.bincount(place), np.bincount(place, y == 1)
                edges = [0, *np.searchsorted(values, cuts[model]), len(values)]
                for part, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        found.append((model, part, values[a:b].tobytes(), n[a:b].astype(np.int32).tobytes(), p[a:b].astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["model", "part", "scores", "n", "p"])

    def ranked(key: tuple, table: pa.Table) -> pa.Table:
        scores, n, p = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]) for name, kind in (("scores", float), ("n", np.int32), ("p", np.int32)))
        _, place = np.unique(scores, return_inverse=True)
        positives = np.bincount(place, p)
        negatives = np.bincount(place, n) - positives
        area = positives @ (np.cumsum(negatives) - negatives / 2)
        return pa.table({"model": [key[0].as_py()], "part": [key[1].as_py()], "area": [area], "p": [positives.sum()], "n": [negatives.sum()]})

    pieces = data.select(features_col, label_col).mapInArrow(dealt, "model long, part long, scores binary, n binary, p binary")
    found = pieces.groupBy("model", "part").applyInArrow(ranked, "model long, part long, area double, p double, n double").collect()
    totals = np.zeros((thetas.shape[1], 3))
    for row in sorted(found):
        area, _, below = totals[row.model]
        totals[row.model] += row.area + row.p * below, row.p, row.n
    return [float(area / (p * n)) if p and n else None for area, p, n in totals]

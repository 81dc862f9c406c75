"""Model training and scoring on prepared hourly examples.

Trees and forests use ``pyspark.ml`` learners on a 12-slot vector whose first
eight slots carry nominal metadata, so splits on categories are subsets of
levels. Learners cache each row's node id between levels (deep trees then skip
re-walking the tree per row), with the cache checkpointed to the session's
checkpoint directory every ten levels. Linear models use the gradient-descent trainer in
:mod:`cadence.operators.descent` on standardised one-hot vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import features as feat
from cadence.operators import metrics
from cadence.operators.descent import BUCKET_COL, N_BUCKETS, sample_bucket

TREE_INPUTS = [f"f_{n}" for n in feat.TREE_SLOT_NAMES]
FEWEST_SAMPLED = 500


def prepare_examples(
    clean: DataFrame,
    threshold: float = 200.0,
    seed: int = 42,
    scaled: bool = True,
    persist: bool = True,
    fit_on_train_only: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per clean hour: key, label, target, split flag, the tree vector
    (``tree_features``) and, when ``scaled``, the standardised one-hot array
    (``features``). The category dictionary and slot moments come from all
    clean rows, or from the training rows only with ``fit_on_train_only``.
    Columns named in ``keep`` stay.

    The result is persisted (memory, spilling to disk) because every training
    iteration and trial reads it; lost blocks are recomputed from lineage.
    """
    cols = [
        F.col("zone_id"), F.col("dteday"), F.col("hr").cast("int").alias("hr"),
        feat.busy_label(threshold).alias("label"),
        F.col("cnt").cast("double").alias("target"),
        feat.split_flag(seed).alias("is_train"),
        sample_bucket([F.col("zone_id"), F.col("dteday"), F.col("hr").cast("int")], seed).alias(BUCKET_COL),
        *feat.tree_input_columns(),
        *(keep or []),
    ]
    if scaled:
        fit_rows = clean.where(feat.split_flag(seed)) if fit_on_train_only else clean
        levels, moments = feat.level_profile(fit_rows)
        _, names = feat.one_hot_slots(levels)
        cols.append(feat.standardized(levels, moments).alias("features"))
    base = clean.select(*cols)
    assembled = VectorAssembler(inputCols=TREE_INPUTS, outputCol="tree_features").transform(base)
    out = assembled.drop(*TREE_INPUTS)
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    if scaled:
        out.slot_names = names
    return out


def split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where(F.col("is_train")), examples.where(~F.col("is_train"))


def tree_classifier(impurity: str = "gini", max_depth: int = 5, max_bins: int = 30, seed: int = 42):
    return DecisionTreeClassifier(
        featuresCol="tree_features", labelCol="label", impurity=impurity,
        maxDepth=max_depth, maxBins=max_bins, seed=seed, cacheNodeIds=True,
    )


def tree_regressor(max_depth: int = 5, max_bins: int = 30, seed: int = 42):
    return DecisionTreeRegressor(
        featuresCol="tree_features", labelCol="target", impurity="variance",
        maxDepth=max_depth, maxBins=max_bins, seed=seed, cacheNodeIds=True,
    )


def forest_regressor(num_trees: int = 20, max_depth: int = 5, max_bins: int = 30, seed: int = 42):
    return RandomForestRegressor(
        featuresCol="tree_features", labelCol="target", impurity="variance", numTrees=num_trees,
        maxDepth=max_depth, maxBins=max_bins, seed=seed, cacheNodeIds=True,
    )


def positive_probability(scored: DataFrame) -> DataFrame:
    """Add ``p1``, the predicted probability of label 1, as a double column."""
    return scored.withColumn("p1", vector_to_array(F.col("probability"))[1])


def score_trials(
    estimator, data: DataFrame, param_maps: list, score: Callable, parallelism: int = 4, deep: int = 15
) -> list[float]:
    """Fit one tree model per parameter map and return ``score(model)`` of each.

    Each fit is a sequence of Spark jobs over the same persisted table; running
    a few from separate threads keeps the cluster busy while a single fit's
    small jobs (one per tree level) wait on the driver. A model is dropped once it is
    scored, and trees deeper than ``deep``, which can have very many nodes, are
    fitted one at a time, so the driver never holds more than one of those.
    """

    def trial(params) -> float:
        return score(estimator.copy(params).fit(data))

    found: dict[int, float] = {}
    shallow = [k for k, params in enumerate(param_maps) if params[estimator.maxDepth] <= deep]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found.update(zip(shallow, pool.map(lambda k: trial(param_maps[k]), shallow)))
    for k, params in enumerate(param_maps):
        if k not in found:
            found[k] = trial(params)
    return [found[k] for k in range(len(param_maps))]


def race(estimator, data: DataFrame, rows: int, settings: list[list[dict]], error: Callable) -> tuple[dict | None, float | None]:
    """The setting whose model, fitted on all ``rows`` rows of ``data``, has the smallest ``error(model)``, and that error.

    Most settings are ruled out on samples, each of which holds the one before it. A ninth of the rows finds the best
    setting of each group, so a group should hold settings that rank alike at any size, such as bins of trees of one depth.
    A third of the rows then finds the better half of these, and only that half is fitted on all rows. A sample with
    fewer than ``FEWEST_SAMPLED`` rows decides nothing: all settings that are left go on. An error that is not finite
    never wins; if no other is left, both results are null.
    """

    def errors(share: int, chosen: list[dict]) -> list[float]:
        sample = data.where(F.col(BUCKET_COL) < N_BUCKETS // share) if share > 1 else data
        # a tree has at most two nodes for each row, so on few rows deep trees are small too
        deep = 15 if rows // share > 10_000 else max(params[estimator.maxDepth] for params in chosen)
        found = score_trials(estimator, sample, chosen, error, deep=deep)
        return [value if value is not None and math.isfinite(value) else math.inf for value in found]

    left = [params for group in settings for params in group]
    if rows // 9 >= FEWEST_SAMPLED:
        found = iter(errors(9, left))
        left = [min(zip(group, found), key=lambda pair: pair[1])[0] for group in settings]
    if rows // 3 >= FEWEST_SAMPLED:
        ranked = sorted(zip(errors(3, left), range(len(left))))
        left = [left[k] for _, k in ranked[: (len(left) + 1) // 2]]
    found = errors(1, left)
    best = metrics.best_index(found, maximize=False)
    return (None, None) if best is None else (left[best], found[best])

"""Model jobs: train on the training split, report validation metrics, score
rows and search parameter grids. All trials of a grid share one split."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import descent, metrics, trees
from cadence.operators import models as mdl
from cadence.operators.features import TREE_SLOT_NAMES, split_flag
from cadence.plans.demand import load_clean_hours
from cadence.plans.sql_rules import HOUR_CLEAN_CTE
from cadence.schema import FEATURE_CATEGORY_ARITY, HOUR_KEY
from cadence.session import checkpoint_root, scratch_path
from cadence.sources.sinks import write_keyed_table

METRIC_SCHEMA_AUC = "model string, train_rows bigint, validation_rows bigint, auc double"
METRIC_SCHEMA_RMSE = "model string, train_rows bigint, validation_rows bigint, rmse double"


def _examples(spark: SparkSession, data_dir: str, scaled: bool) -> DataFrame:
    checkpoint_root(spark)
    return mdl.prepare_examples(load_clean_hours(spark, data_dir), scaled=scaled)


def _counts(examples: DataFrame) -> tuple[int, int]:
    row = examples.agg(F.count_if(F.col("is_train")).alias("t"), F.count_if(~F.col("is_train")).alias("v")).first()
    return int(row["t"]), int(row["v"])


def fit_tree_classifier(examples: DataFrame, impurity="gini", max_depth=5, max_bins=30):
    train, _ = mdl.split(examples)
    return mdl.tree_classifier(impurity, max_depth, max_bins).fit(train)


def tree_classifier_auc(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Decision tree for busy hours (gini, depth 5, 30 bins); validation AUC.

    The tree is kept at ``model_path``, a new folder, for ``score_hours``.
    """
    ex = _examples(spark, data_dir, scaled=False)
    try:
        model = fit_tree_classifier(ex)
        if model_path:
            model.save(model_path)
        _, valid = mdl.split(ex)
        scored = model.transform(valid)
        auc = metrics.auc(scored, "probability")
        t, v = _counts(ex)
    finally:
        ex.unpersist()
    return spark.createDataFrame([("tree_classifier", t, v, auc)], METRIC_SCHEMA_AUC)


def score_hours(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every clean hour scored by the busy-hour tree kept at ``model_path``, or by one trained now on the training rows."""
    if model_path:
        model = DecisionTreeClassificationModel.load(model_path)
    else:
        ex = _examples(spark, data_dir, scaled=False)
        try:
            model = fit_tree_classifier(ex)
        finally:
            ex.unpersist()
    rows = mdl.prepare_examples(load_clean_hours(spark, data_dir), scaled=False, persist=False)
    scored = mdl.positive_probability(model.transform(rows))
    return scored.select(
        "zone_id", "dteday", "hr", "is_train", "label",
        F.col("p1").alias("probability"),
        F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def write_scores(spark: SparkSession, data_dir: str, out_path: str, model_path: str | None = None) -> None:
    """Batch prediction: train the tree, keep it at ``model_path`` (by default in the checkpoint
    folder) and write its scores keyed by (zone_id, dteday, hr)."""
    model_path = model_path or scratch_path(spark, "busy-hour-tree")
    tree_classifier_auc(spark, data_dir, model_path)
    write_keyed_table(score_hours(spark, data_dir, model_path), out_path, HOUR_KEY)


def demand_backtest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A forest trained on the first year's demand, held against the second year month by month.

    The fitted forest is kept at ``model_path`` (a new folder, by default in the checkpoint folder) and
    scoring starts from there. ``baseline_rmse`` is the error of always expecting the first year's mean.
    There are no rows if either year has none.
    """
    model_path = model_path or scratch_path(spark, "demand-forest")
    rows = mdl.prepare_examples(load_clean_hours(spark, data_dir), scaled=False, persist=False, keep=["yr", "mnth"])
    inputs = [k for k, name in enumerate(TREE_SLOT_NAMES) if name != "yr"]
    rows = VectorSlicer(inputCol="tree_features", outputCol="inputs", indices=inputs).transform(rows)
    first, second = (rows.where(F.col("yr") == year) for year in (0, 1))
    mean = first.agg(F.avg("target")).first()[0]
    schema = "mnth int, rows bigint, mean_cnt double, mean_prediction double, rmse double, baseline_rmse double"
    if mean is None:
        return spark.createDataFrame([], schema)
    mdl.forest_regressor().setFeaturesCol("inputs").fit(first).save(model_path)
    scored = RandomForestRegressionModel.load(model_path).transform(second)
    return scored.groupBy(F.col("mnth").cast("int").alias("mnth")).agg(
        F.count("*").alias("rows"),
        F.avg("target").alias("mean_cnt"),
        F.avg("prediction").alias("mean_prediction"),
        metrics.rmse_column(F.col("prediction"), F.col("target")).alias("rmse"),
        metrics.rmse_column(F.lit(mean), F.col("target")).alias("baseline_rmse"),
    )


def tree_regressor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree for the hourly count (variance, depth 5, 30 bins); validation RMSE."""
    ex = _examples(spark, data_dir, scaled=False)
    try:
        train, valid = mdl.split(ex)
        model = mdl.tree_regressor().fit(train)
        rmse = metrics.rmse(model.transform(valid), "prediction", "target")
        t, v = _counts(ex)
    finally:
        ex.unpersist()
    return spark.createDataFrame([("tree_regressor", t, v, rmse)], METRIC_SCHEMA_RMSE)


def forest_regressor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 30 bins, seed 42); validation RMSE."""
    ex = _examples(spark, data_dir, scaled=False)
    try:
        train, valid = mdl.split(ex)
        model = mdl.forest_regressor().fit(train)
        rmse = metrics.rmse(model.transform(valid), "prediction", "target")
        t, v = _counts(ex)
    finally:
        ex.unpersist()
    return spark.createDataFrame([("forest_regressor", t, v, rmse)], METRIC_SCHEMA_RMSE)


def _logistic(spark, data_dir, specs, iterations, record_at=None):
    """Train logistic models for every (step, fraction) in ``specs`` together."""
    ex = _examples(spark, data_dir, scaled=True)
    train, valid = mdl.split(ex)
    models = [descent.DescentModel(step=s, fraction=f, weights=np.zeros(len(ex.slot_names))) for s, f in specs]
    descent.train(train, models, iterations, descent.LOGISTIC, label_col="label", record_at=record_at)
    return ex, valid, models


def _least_squares(spark, data_dir, specs, iterations, record_at=None):
    """Train least-squares models from one pass of sufficient statistics over
    the training rows, and gather the validation rows' statistics too."""
    ex = _examples(spark, data_dir, scaled=True)
    try:
        train, valid = mdl.split(ex)
        names = ex.slot_names
        train_stats, valid_stats = (descent.least_squares_stats(rows, label_col="target", slots=len(names)) for rows in (train, valid))
        valid_stats = valid_stats.total()
        counts = _counts(ex)
    finally:
        ex.unpersist()
    models = [descent.DescentModel(step=s, fraction=f) for s, f in specs]
    descent.train_least_squares(train_stats, models, iterations, record_at=record_at)
    return models, valid_stats, names, counts


def _weights_frame(spark, names, model) -> DataFrame:
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, model.weights))]
    rows.append((-1, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "slot int, name string, weight double")


def logistic_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the default logistic model (10 steps of 1/sqrt(t))."""
    ex, _, models = _logistic(spark, data_dir, [(1.0, 1.0)], 10)
    names = ex.slot_names
    ex.unpersist()
    return _weights_frame(spark, names, models[0])


def linear_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the default least-squares model (100 steps of 0.01/sqrt(t))."""
    models, _, names, _ = _least_squares(spark, data_dir, [(0.01, 1.0)], 100)
    return _weights_frame(spark, names, models[0])


def _logistic_areas(valid: DataFrame, models: list[descent.DescentModel], rows: int) -> list[float | None]:
    """The validation AUC of each logistic model, all from one pass over the ``rows`` rows of ``valid``."""
    matrix = np.column_stack([np.append(m.weights, m.intercept) for m in models])
    return descent.areas(valid, matrix, descent.LOGISTIC, rows)


def logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model by plain gradient descent; validation AUC of its scores."""
    ex, valid, models = _logistic(spark, data_dir, [(1.0, 1.0)], 10)
    try:
        t, v = _counts(ex)
        auc = _logistic_areas(valid, models, v)[0] if t and v else None
    finally:
        ex.unpersist()
    return spark.createDataFrame([("logistic", t, v, auc)], METRIC_SCHEMA_AUC)


def linear_regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares by plain gradient descent; validation RMSE."""
    models, valid_stats, _, (t, v) = _least_squares(spark, data_dir, [(0.01, 1.0)], 100)
    m = models[0]
    rmse = descent.rmse_from_stats(valid_stats, m.weights, m.intercept) if t else None
    return spark.createDataFrame([("linear", t, v, rmse)], METRIC_SCHEMA_RMSE)


TREE_DEPTHS = [3, 5, 10, 15, 20, 25]
TREE_BINS = [50, 100, 200]
TREE_LEVELS = [FEATURE_CATEGORY_ARITY.get(name) for name in TREE_SLOT_NAMES]


def _flag_best(rows: list[tuple], metric_pos: int, maximize: bool) -> list[tuple]:
    best = metrics.best_index([r[metric_pos] for r in rows], maximize)
    return [r + (i == best,) for i, r in enumerate(rows)]


def _tree_blocks(spark: SparkSession, data_dir: str, target: str):
    """The examples as persisted blocks for growing many trees, their inputs, and whether there are training rows."""
    ex = _examples(spark, data_dir, scaled=False)
    try:
        data, inputs = trees.blocks(ex, TREE_LEVELS, target)
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        return data, inputs, _counts(ex)[0] > 0 and data.count() > 0
    finally:
        ex.unpersist()


def tune_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """36 trials over impurity, depth and bins, scored by validation AUC."""
    settings = [(impurity, bins) for impurity in ("gini", "entropy") for bins in TREE_BINS]
    data, inputs, trained = _tree_blocks(spark, data_dir, "label")
    found = {}
    try:
        if trained:
            shares = trees.scores(data, inputs, settings, TREE_DEPTHS, trees.by_score, "score double, rows double, positives double")
            found = {(*settings[row.tree], row.depth): row.auc for row in metrics.areas(shares, ["tree", "depth"]).collect()}
    finally:
        data.unpersist()
    grid = [(impurity, depth, bins) for impurity in ("gini", "entropy") for depth in TREE_DEPTHS for bins in TREE_BINS]
    rows = _flag_best([(i, d, b, found.get((i, b, d))) for i, d, b in grid], 3, maximize=True)
    return spark.createDataFrame(rows, "impurity string, max_depth int, max_bins int, auc double, is_best boolean")


def tune_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """18 trials over depth and bins, scored by validation RMSE."""
    settings = [("variance", bins) for bins in TREE_BINS]
    data, inputs, trained = _tree_blocks(spark, data_dir, "target")
    found = {}
    try:
        if trained:
            errors = trees.scores(data, inputs, settings, TREE_DEPTHS, trees.squared_error, "rows double, squares double")
            totals = errors.groupBy("tree", "depth").agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("rows"))).alias("rmse"))
            found = {(row.depth, settings[row.tree][1]): row.rmse for row in totals.collect()}
    finally:
        data.unpersist()
    rows = _flag_best([(d, b, found.get((d, b))) for d in TREE_DEPTHS for b in TREE_BINS], 2, maximize=False)
    return spark.createDataFrame(rows, "max_depth int, max_bins int, rmse double, is_best boolean")


#: Up to so many training rows, separate fits by Spark's learner are quick.
FEW_ROWS = 10_000


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth and bins with which a random forest predicts the hourly count best, and its validation RMSE.

    All 18 settings are fitted on all training rows, those of one number of bins by growing one forest. On few rows they
    race as separate forests instead. The setting and its RMSE are null if there are no validation rows, or fewer
    training rows than hours in a day, which are too few for a tree over hours.
    """
    ex = _examples(spark, data_dir, scaled=False)
    best, rmse = (None, None), None
    try:
        train, valid = mdl.split(ex)
        t, v = _counts(ex)
        if v and 24 <= t <= FEW_ROWS:
            est = mdl.forest_regressor()
            settings = [[{est.maxDepth: d, est.maxBins: b} for b in TREE_BINS] for d in TREE_DEPTHS]
            chosen, rmse = mdl.race(est, train, t, settings, lambda m: metrics.rmse(m.transform(valid), "prediction", "target"))
            best = (chosen[est.maxDepth], chosen[est.maxBins]) if chosen else best
        elif v and t > FEW_ROWS:
            data, inputs = trees.blocks(ex, TREE_LEVELS, "target", [F.col(name) for name in HOUR_KEY])
            data = data.persist(StorageLevel.MEMORY_AND_DISK)
            found = {bins: trees.forest_errors(data, inputs, bins, TREE_DEPTHS, v) for bins in TREE_BINS}
            data.unpersist()
            finite = [(error, depth, bins) for bins, errors in found.items() for depth, error in errors.items() if math.isfinite(error)]
            rmse, *best = min(finite, default=(None, None, None))
    finally:
        ex.unpersist()
    schema = "max_depth int, max_bins int, train_rows bigint, validation_rows bigint, rmse double"
    return spark.createDataFrame([(*best, t, v, rmse)], schema)


DESCENT_ITERATIONS = [5, 10, 20, 60, 100]
DESCENT_FRACTIONS = [0.5, 0.8, 1.0]


def _grid(steps):
    """Trials in grid order, and the (step, fraction) runs they come from: a
    shorter run is a prefix of the 100-iteration run with the same step and
    fraction, so weights are recorded after 5, 10, 20, 60 and 100 iterations."""
    specs = [(s, f) for s in steps for f in DESCENT_FRACTIONS]
    trials = [(it, s, f) for it in DESCENT_ITERATIONS for s in steps for f in DESCENT_FRACTIONS]
    return specs, trials


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """60 trials over iterations, step size and batch fraction, scored by validation AUC."""
    steps = [10.0, 50.0, 100.0, 200.0]
    specs, trials = _grid(steps)
    ex, valid, models = _logistic(spark, data_dir, specs, max(DESCENT_ITERATIONS), set(DESCENT_ITERATIONS))
    try:
        by_spec = {(m.step, m.fraction): m for m in models}
        thetas = [by_spec[(s, f)].history[it] for it, s, f in trials]
        matrix = np.column_stack([np.append(weights, intercept) for weights, intercept in thetas])
        aucs = descent.areas(valid, matrix, descent.LOGISTIC, _counts(ex)[1])
    finally:
        ex.unpersist()
    rows = _flag_best([(it, s, f, a) for (it, s, f), a in zip(trials, aucs)], 3, maximize=True)
    return spark.createDataFrame(rows, "iterations int, step_size double, fraction double, auc double, is_best boolean")


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """75 trials over iterations, step size and batch fraction, scored by validation RMSE."""
    steps = [0.01, 0.025, 0.05, 0.1, 1.0]
    specs, trials = _grid(steps)
    models, valid_stats, _, _ = _least_squares(
        spark, data_dir, specs, max(DESCENT_ITERATIONS), set(DESCENT_ITERATIONS)
    )
    by_spec = {(m.step, m.fraction): m for m in models}
    rmses = []
    for it, s, f in trials:
        w, b = by_spec[(s, f)].history[it]
        r = descent.rmse_from_stats(valid_stats, w, b)
        rmses.append(None if r is None or not math.isfinite(r) else r)
    rows = _flag_best([(it, s, f, r) for (it, s, f), r in zip(trials, rmses)], 3, maximize=False)
    return spark.createDataFrame(rows, "iterations int, step_size double, fraction double, rmse double, is_best boolean")


def auc_of_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of temperature as a score for busy hours (cnt > 200)."""
    clean = load_clean_hours(spark, data_dir).select(
        (F.col("cnt") > 200).cast("double").alias("label"), F.col("temp").cast("double").alias("score")
    )
    p, n = metrics.class_counts(clean)
    auc = metrics.auc(clean, "score", counts=(p, n))
    return spark.createDataFrame([(p, n, auc)], "positives bigint, negatives bigint, auc double")


AUC_OF_TEMP_SQL = f"""
WITH {HOUR_CLEAN_CTE},
g AS (SELECT temp AS s, count(*) FILTER (WHERE cnt > 200) AS pos, count(*) FILTER (WHERE NOT cnt > 200) AS neg
      FROM hour_clean GROUP BY temp),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
t AS (SELECT sum(pos)::BIGINT AS p, sum(neg)::BIGINT AS n, sum(pos * (below + neg / 2.0)) AS a FROM c)
SELECT p AS positives, n AS negatives, CASE WHEN p = 0 OR n = 0 THEN NULL ELSE a / (p * n) END AS auc FROM t
"""


def rmse_zone_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on validation rows of predicting each zone's training mean (or the
    overall training mean for zones without training rows)."""
    clean = load_clean_hours(spark, data_dir).withColumn("is_train", split_flag())
    train = clean.where(F.col("is_train"))
    valid = clean.where(~F.col("is_train"))
    overall = train.agg(F.avg("cnt")).first()[0]
    zone_means = train.groupBy("zone_id").agg(F.avg("cnt").alias("zone_mean"))
    pred = F.coalesce(F.col("zone_mean"), F.lit(overall))
    return valid.join(zone_means, "zone_id", "left").agg(
        F.count("*").alias("validation_rows"), metrics.rmse_column(pred, F.col("cnt")).alias("rmse")
    )


RMSE_ZONE_MEAN_BASELINE_SQL = f"""
WITH {HOUR_CLEAN_CTE},
s AS (SELECT *, (('0x' || substr(md5('42:' || zone_id::VARCHAR || ':' || dteday || ':' || hr::INTEGER::VARCHAR), 1, 8))::UBIGINT % 10) < 6 AS is_train FROM hour_clean),
zm AS (SELECT zone_id, avg(cnt) AS zone_mean FROM s WHERE is_train GROUP BY zone_id),
om AS (SELECT avg(cnt) AS m FROM s WHERE is_train)
SELECT count(*)::BIGINT AS validation_rows, sqrt(avg((coalesce(zm.zone_mean, om.m) - s.cnt) ^ 2)) AS rmse
FROM s LEFT JOIN zm USING (zone_id), om WHERE NOT s.is_train
"""


FEATURE_SETS = {
    "all": ["yr", "season", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
            "temp", "atemp", "hum", "windspeed"],
    "no_weather": ["yr", "season", "mnth", "hr", "holiday", "weekday", "workingday"],
    "calendar_and_hour": ["yr", "mnth", "hr", "workingday"],
    "no_hour": ["yr", "season", "mnth", "holiday", "weekday", "workingday", "weathersit",
                "temp", "atemp", "hum", "windspeed"],
}


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classifier (AUC) and regressor (RMSE) refitted on adjusted feature sets, with its validation metric.

    The linear models of all sets are trained together, each with only its own set's weights.
    """
    ex = _examples(spark, data_dir, scaled=True)
    rows = []
    try:
        train, valid = mdl.split(ex)
        counts = metrics.class_counts(valid)
        slots = [np.array([name.split("=")[0] in cols for name in ex.slot_names], float) for cols in FEATURE_SETS.values()]
        logistic = [descent.DescentModel(step=1.0, slots=used) for used in slots]
        descent.train(train, logistic, 10, descent.LOGISTIC)
        areas = _logistic_areas(valid, logistic, sum(counts)) if all(counts) else [None] * len(logistic)
        linear = [descent.DescentModel(step=0.01, slots=used) for used in slots]
        descent.train_least_squares(descent.least_squares_stats(train, label_col="target"), linear, 100)
        valid_stats = descent.least_squares_stats(valid, label_col="target")
        for k, (name, cols) in enumerate(FEATURE_SETS.items()):
            slicer = VectorSlicer(inputCol="tree_features", outputCol="subset", indices=[TREE_SLOT_NAMES.index(c) for c in cols])
            tr, va = slicer.transform(train), slicer.transform(valid)
            tree = mdl.tree_classifier().setFeaturesCol("subset").fit(tr)
            results = [
                ("logistic", "auc", areas[k]),
                ("linear", "rmse", descent.rmse_from_stats(valid_stats, linear[k].weights, linear[k].intercept)),
                ("tree_classifier", "auc", metrics.auc(tree.transform(va), "probability", counts=counts)),
            ]
            for model, learner in (("tree_regressor", mdl.tree_regressor()), ("forest_regressor", mdl.forest_regressor())):
                fitted = learner.setFeaturesCol("subset").fit(tr)
                results.append((model, "rmse", metrics.rmse(fitted.transform(va), "prediction", "target")))
            rows += [(model, name, len(cols), metric, value) for model, metric, value in results]
    finally:
        ex.unpersist()
    return spark.createDataFrame(rows, "model string, feature_set string, n_features int, metric string, value double")

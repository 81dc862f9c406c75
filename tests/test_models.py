import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import descent
from cadence.operators import models as mdl
from cadence.plans import models as plans
from cadence.plans.demand import load_clean_hours
from tests.helpers import assert_matches_sql, sf_dir


def _frame(spark, x, y, buckets=None):
    b = buckets if buckets is not None else np.arange(len(y)) % descent.N_BUCKETS
    rows = [([float(v) for v in x[i]], float(y[i]), int(b[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "features array<double>, label double, _bucket int").repartition(3)


def _numpy_descent(x, y, step, iters, loss, fraction=1.0, buckets=None, seed=42):
    w = np.zeros(x.shape[1])
    b = 0.0
    for t in range(1, iters + 1):
        keep = np.ones(len(y), bool) if fraction >= 1 else descent.in_sample(seed, t, fraction)[buckets]
        if keep.sum() == 0:
            continue
        z = x[keep] @ w + b
        p = 1 / (1 + np.exp(-z)) if loss == descent.LOGISTIC else z
        r = p - y[keep]
        w = w - step / np.sqrt(t) * (x[keep].T @ r) / keep.sum()
        b = b - step / np.sqrt(t) * r.mean()
    return w, b


def test_single_step_small_case(spark):
    df = _frame(spark, np.array([[-1.0], [1.0]]), np.array([-2.0, 2.0]))
    m = descent.train(df, [descent.DescentModel(step=0.5)], 1, descent.SQUARED)[0]
    assert abs(m.weights[0] - 1.0) < 1e-12 and abs(m.intercept) < 1e-12


@pytest.mark.parametrize("fraction", [1.0, 0.5])
def test_engines_match_numpy(spark, fraction):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0]) + 0.3 + rng.normal(size=600) * 0.1
    buckets = rng.integers(0, descent.N_BUCKETS, 600)
    df = _frame(spark, x, y, buckets).cache()
    a = descent.train(df, [descent.DescentModel(step=0.3, fraction=fraction)], 15, descent.SQUARED)[0]
    stats = descent.least_squares_stats(df)
    b = descent.train_least_squares(stats, [descent.DescentModel(step=0.3, fraction=fraction)], 15)[0]
    w, c = _numpy_descent(x, y, 0.3, 15, descent.SQUARED, fraction, buckets)
    assert np.allclose(a.weights, w, atol=1e-10) and abs(a.intercept - c) < 1e-10
    assert np.allclose(b.weights, w, atol=1e-9) and abs(b.intercept - c) < 1e-9
    rmse = descent.rmse_from_stats(stats, b.weights, b.intercept)
    assert abs(rmse - np.sqrt(np.mean((x @ b.weights + b.intercept - y) ** 2))) < 1e-8
    yl = (y > 0).astype(float)
    dfl = _frame(spark, x, yl, buckets)
    m = descent.train(dfl, [descent.DescentModel(step=1.0, fraction=fraction)], 10, descent.LOGISTIC)[0]
    w, c = _numpy_descent(x, yl, 1.0, 10, descent.LOGISTIC, fraction, buckets)
    assert np.allclose(m.weights, w, atol=1e-10) and abs(m.intercept - c) < 1e-10


def test_descent_on_an_empty_table(spark, tmp_dir):
    hours = spark.read.parquet(f"{sf_dir('sf0.001')}/hour_rentals.parquet")
    hours.limit(0).write.parquet(f"{tmp_dir}/hour_rentals.parquet")
    for job in (plans.logistic_auc, plans.linear_regression_rmse):
        assert tuple(job(spark, tmp_dir).first())[1:] == (0, 0, None)
    for job in (plans.logistic_sgd_weights, plans.linear_sgd_weights):
        assert {row.weight for row in job(spark, tmp_dir).collect()} == {0.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_jobs_match_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(plans.auc_of_temp(spark, d), plans.AUC_OF_TEMP_SQL, d)
    assert_matches_sql(plans.rmse_zone_mean_baseline(spark, d), plans.RMSE_ZONE_MEAN_BASELINE_SQL, d)


def test_models_beat_constant_predictors(spark):
    d = sf_dir("sf0.01")
    sd = load_clean_hours(spark, d).agg(F.stddev("cnt")).first()[0]
    tree = plans.tree_classifier_auc(spark, d).first()
    assert tree.auc > 0.8 and tree.train_rows + tree.validation_rows > 0
    assert plans.tree_regressor_rmse(spark, d).first().rmse < sd
    assert plans.forest_regressor_rmse(spark, d).first().rmse < sd
    assert plans.logistic_auc(spark, d).first().auc > 0.8
    scores = plans.score_hours(spark, d)
    bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0


def test_descent_weights_and_grids(spark):
    d = sf_dir("sf0.01")
    w = plans.linear_sgd_weights(spark, d).collect()
    assert w[-1].slot == -1 and w[-1].name == "intercept"
    assert [r.slot for r in w[:-1]] == list(range(len(w) - 1))
    assert any(r.name == "hr=17" for r in w)
    lin = plans.tune_linear(spark, d).collect()
    assert len(lin) == 75 and sum(r.is_best for r in lin) == 1
    best = [r for r in lin if r.is_best][0]
    assert best.rmse == min(r.rmse for r in lin if r.rmse is not None)


def test_descent_without_intercept(spark):
    df = _frame(spark, np.array([[-1.0], [1.0], [2.0]]), np.array([-1.0, 3.0, 5.0]))
    m = descent.train(df, [descent.DescentModel(step=0.2, fit_intercept=False)], 5, descent.SQUARED)[0]
    stats = descent.least_squares_stats(df)
    g = descent.train_least_squares(stats, [descent.DescentModel(step=0.2, fit_intercept=False)], 5)[0]
    x = np.array([[-1.0], [1.0], [2.0]])
    y = np.array([-1.0, 3.0, 5.0])
    w = np.zeros(1)
    for t in range(1, 6):
        w = w - 0.2 / np.sqrt(t) * x.T @ (x @ w - y) / 3
    assert m.intercept == 0.0 and g.intercept == 0.0
    assert np.allclose(m.weights, w) and np.allclose(g.weights, w)


def test_scaling_fitted_on_training_rows(spark):
    clean = load_clean_hours(spark, sf_dir("sf0.001"))
    ex = mdl.prepare_examples(clean, fit_on_train_only=True)
    train = np.array([r.features for r in ex.where("is_train").collect()])
    ex.unpersist()
    # on the rows it was fitted on, every varying slot has mean 0 and deviation 1
    sd = train.std(axis=0, ddof=1)
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(sd[sd > 0], 1.0)


@pytest.mark.parametrize("job,trials,metric,best", [(plans.tune_tree_classifier, 36, "auc", max), (plans.tune_tree_regressor, 18, "rmse", min)])
def test_tree_grids_score_every_trial(spark, job, trials, metric, best):
    rows = job(spark, sf_dir("sf0.001")).collect()
    scores = [row[metric] for row in rows]
    assert len({tuple(row)[:-2] for row in rows}) == trials and np.isfinite(scores).all()
    assert [row[metric] for row in rows if row.is_best] == [best(scores)]


def test_grid_of_logistic_models(spark):
    rows = plans.tune_logistic(spark, sf_dir("sf0.001")).collect()
    assert len({tuple(row)[:3] for row in rows}) == 60 and all(0 <= row.auc <= 1 for row in rows)
    assert [row.auc for row in rows if row.is_best] == [max(row.auc for row in rows)]


def test_default_logistic_weights(spark):
    rows = {row.name: row.weight for row in plans.logistic_sgd_weights(spark, sf_dir("sf0.01")).collect()}
    assert np.isfinite(list(rows.values())).all()
    # people cycle after work, not at night
    assert rows["hr=17"] > 0 > rows["hr=3"]


def test_feature_sets_of_every_model(spark):
    rows = plans.compare_feature_sets(spark, sf_dir("sf0.01")).collect()
    found = {(row.model, row.feature_set): row.value for row in rows}
    assert len(found) == len(rows) == 5 * len(plans.FEATURE_SETS) and np.isfinite(list(found.values())).all()
    for row in rows:
        if row.feature_set == "all":
            without_hour = found[row.model, "no_hour"]
            assert without_hour < row.value if row.metric == "auc" else without_hour > row.value


def test_left_out_slots_match_a_model_without_them(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(200, 3)), rng.integers(0, 2, 200).astype(float)
    used = np.array([1.0, 0.0, 1.0])
    for loss in (descent.LOGISTIC, descent.SQUARED):
        model = descent.train(_frame(spark, x, y), [descent.DescentModel(step=0.5, slots=used)], 8, loss)[0]
        weights, intercept = _numpy_descent(x[:, [0, 2]], y, 0.5, 8, loss)
        assert np.allclose(model.weights, [weights[0], 0, weights[1]]) and abs(model.intercept - intercept) < 1e-9


def test_kept_tree_scores_like_a_new_one(spark, tmp_dir):
    d = sf_dir("sf0.01")
    plans.tree_classifier_auc(spark, d, f"{tmp_dir}/tree")
    kept, new = plans.score_hours(spark, d, f"{tmp_dir}/tree"), plans.score_hours(spark, d)
    assert sorted(kept.collect()) == sorted(new.collect())


def test_backtest_by_month(spark, tmp_dir):
    d = sf_dir("sf0.01")
    months = {row.mnth: row for row in plans.demand_backtest(spark, d, f"{tmp_dir}/forest").collect()}
    clean = load_clean_hours(spark, d)
    low, high, mean = clean.where("yr = 0").agg(F.min("cnt"), F.max("cnt"), F.avg("cnt")).first()
    expected = clean.where("yr = 1").groupBy("mnth").agg(
        F.count("*").alias("rows"), F.avg("cnt").alias("mean_cnt"), F.sqrt(F.avg((F.col("cnt") - mean) ** 2)).alias("baseline")
    )
    expected = expected.collect()
    assert len(expected) == len(months)
    for row in expected:
        month = months[int(row.mnth)]
        assert month.rows == row["rows"] and np.allclose([month.mean_cnt, month.baseline_rmse], [row.mean_cnt, row.baseline])
        assert low <= month.mean_prediction <= high and month.rmse >= abs(month.mean_prediction - month.mean_cnt) - 1e-9
    squares = [sum(row["rows"] * row[name] ** 2 for row in months.values()) for name in ("rmse", "baseline_rmse")]
    assert squares[0] < squares[1]


class _PlainLearner:
    """Stands in for a tree learner: its model is the setting and the number of rows it was fitted on."""

    maxDepth = "depth"

    def __init__(self, params=None):
        self.params, self.fits = params, []

    def copy(self, params):
        learner = _PlainLearner(params)
        learner.fits = self.fits
        return learner

    def fit(self, data):
        self.fits.append((self.params["depth"], self.params["bins"], data.count()))
        return self.fits[-1]


def test_race_finds_the_best_setting_with_few_full_fits(spark):
    data = spark.range(18_000).select((F.col("id") % descent.N_BUCKETS).cast("int").alias(descent.BUCKET_COL)).cache()
    settings = [[{"depth": d, "bins": b} for b in (50, 100, 200)] for d in (3, 5, 10, 15, 20, 25)]
    learner = _PlainLearner()
    # made-up errors: deep trees need many rows, and one setting never gives a number
    def error(model):
        depth, bins, rows = model
        return math.nan if (depth, bins) == (20, 100) else abs(depth - 20) + abs(bins - 100) / 100 + depth * 1000 / rows
    best, value = mdl.race(learner, data, 18_000, settings, error)
    assert best == {"depth": 20, "bins": 50} and value == error((20, 50, 18_000))
    assert [sum(low < rows <= high for *_, rows in learner.fits) for low, high in ((0, 2000), (2000, 6000), (6000, 18_000))] == [18, 6, 3]
    few = _PlainLearner()
    assert mdl.race(few, data.limit(900), 900, settings, error)[0] is not None and len(few.fits) == 18
    assert mdl.race(_PlainLearner(), data, 18_000, settings, lambda model: math.inf) == (None, None)


def test_tuned_forest(spark, tmp_dir):
    d = sf_dir("sf0.001")
    hours = spark.read.parquet(f"{d}/hour_rentals.parquet")
    row = plans.tune_forest(spark, d).first()
    plain = plans.forest_regressor_rmse(spark, d).first()
    assert (row.train_rows, row.validation_rows) == (plain.train_rows, plain.validation_rows) and row.rmse < plain.rmse
    hours.limit(0).write.parquet(f"{tmp_dir}/hour_rentals.parquet")
    assert tuple(plans.tune_forest(spark, tmp_dir).first()) == (None, None, 0, 0, None)

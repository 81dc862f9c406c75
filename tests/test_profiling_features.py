import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import features as feat
from cadence.operators import stats
from cadence.plans import demand
from cadence.plans import features as fplans
from cadence.plans import profiling as pplans
from tests.helpers import assert_matches_sql, sf_dir

SQL_CASES = [
    (pplans.hour_summary, pplans.HOUR_SUMMARY_SQL),
    (pplans.month_summary, pplans.MONTH_SUMMARY_SQL),
    (pplans.hour_correlation, pplans.HOUR_CORRELATION_SQL),
    (pplans.day_type_correlation, pplans.DAY_TYPE_CORRELATION_SQL),
    (pplans.rounded_measures, pplans.ROUNDED_MEASURES_SQL),
    (fplans.category_levels, fplans.CATEGORY_LEVELS_SQL),
    (fplans.category_index, fplans.CATEGORY_INDEX_SQL),
    (fplans.one_hot_features, fplans.ONE_HOT_FEATURES_SQL),
    (fplans.tree_features, fplans.TREE_FEATURES_SQL),
    (fplans.hour_split, fplans.HOUR_SPLIT_SQL),
    (fplans.labeled_examples, fplans.LABELED_EXAMPLES_SQL),
    (fplans.standardized_features, fplans.STANDARDIZED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, digits=8)


def test_small_statistics(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    s = {r.column: r for r in stats.column_summary(df, ["a"]).collect()}["a"]
    assert (s["count"], s.mean, s.variance, s.norm_l1) == (3, 2.0, 1.0, 6.0)
    assert abs(s.norm_l2 - 3.741657) < 1e-6
    corr = {(r.column_a, r.column_b): r.corr for r in stats.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert abs(corr[("a", "b")] - 0.993399) < 1e-6
    assert corr[("a", "c")] is None
    r = spark.createDataFrame([(1.005,), (2.675,), (-2.5,), (-0.125,)], "x double")
    got = [x[0] for x in r.select(stats.round_half_up(F.col("x"), 2)).collect()]
    assert got == [1.01, 2.68, -2.5, -0.13]
    assert r.select(stats.round_half_up(F.col("x"), 0)).collect()[2][0] == -3.0


@pytest.mark.parametrize("middle", [0.0, 1e6, 1e8])
def test_correlation_far_from_zero(spark, middle):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(2000, 3)) @ draw.normal(size=(3, 3)) + middle
    rows = [(*map(float, row), 7.5 + middle) for row in x] + [(None, 1.0, 1.0, 7.5 + middle)]
    found = {(r.column_a, r.column_b): r.corr for r in stats.correlation_pairs(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd")).collect()}
    exact = np.corrcoef((x - x.mean(axis=0)).T)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        assert abs(found["abc"[i], "abc"[j]] - exact[i, j]) < 1e-9
    assert found["a", "d"] is None


def test_index_and_one_hot_small(spark):
    df = spark.createDataFrame([(10.0,), (2.0,), (1.0,)], "yr double")
    idx = {r.value: r["index"] for r in feat.category_index(feat.category_levels(df, ["yr"])).collect()}
    assert idx == {1.0: 0, 2.0: 1, 10.0: 2}


def test_standardized_matches_numpy(spark):
    d = sf_dir("sf0.01")
    onehot = fplans.one_hot_features(spark, d).orderBy("zone_id", "dteday", "hr").collect()
    scaled = fplans.standardized_features(spark, d).orderBy("zone_id", "dteday", "hr").collect()
    x = np.array([r.features for r in onehot])
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    expect = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), 0.0)
    got = np.array([r.features for r in scaled])
    assert got.shape == expect.shape
    assert np.allclose(got, expect, atol=1e-9)


def test_quantiles_are_within_rank_tolerance(spark):
    d = sf_dir("sf0.01")
    q = {r.city: r for r in pplans.approx_cnt_quantiles(spark, d).collect()}
    clean = fplans.load_clean_hours(spark, d) if hasattr(fplans, "load_clean_hours") else None
    from cadence.plans.demand import load_clean_hours

    rows = load_clean_hours(spark, d).select("city", "cnt").collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city, []).append(r.cnt)
    for city, vals in by_city.items():
        vals = sorted(vals)
        n = len(vals)
        assert q[city].rows == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = q[city][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_split_is_repeatable_across_partitioning(spark):
    d = sf_dir("sf0.01")
    a = sorted(fplans.hour_split(spark, d).collect())
    from cadence.plans.demand import load_clean_hours

    b = sorted(feat.hour_split(load_clean_hours(spark, d).repartition(11)).collect())
    assert a == b
    share = sum(r.is_train for r in a) / len(a)
    assert 0.55 < share < 0.65


def test_constant_column_has_no_correlation(spark):
    from cadence.operators.stats import correlation_pairs

    df = spark.createDataFrame([(0.1, float(k), 3.0 - 2 * k) for k in range(10)], "a double, b double, c double")
    found = {(r.column_a, r.column_b): r.corr for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert found[("a", "b")] is None and found[("a", "c")] is None
    assert abs(found[("b", "c")] + 1) < 1e-12


def test_ranks_run_on_across_ranges_of_values(spark):
    import pandas as pd

    from cadence.operators.stats import value_ranks

    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.permutation(4000) / 7, "b": rng.integers(0, 40, 4000) - 20.0})
    # keeps small ranges apart
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = value_ranks(spark.createDataFrame(rows), ["a", "b"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for column in rows:
        own = found[found.column == column].set_index("value")["rank"]
        assert own.index.is_unique and (rows[column].map(own) == rows[column].rank()).all()


def test_rank_correlation_equals_pandas(spark):
    from cadence.plans import demand, profiling
    from cadence.schema import NUMERIC_COLUMNS

    expected = demand.hour_clean(spark, sf_dir("sf0.001")).select(*NUMERIC_COLUMNS).toPandas().rank().corr()
    found = profiling.hour_rank_correlation(spark, sf_dir("sf0.001")).collect()
    assert len(found) == 105
    for row in found:
        value = expected.loc[row.column_a, row.column_b]
        assert (row.corr is None and value != value) or abs(row.corr - value) < 1e-9


def test_standardized_vector_equals_its_slots(spark):
    clean = demand.hour_clean(spark, sf_dir("odd"))
    # a dictionary from some rows only lacks levels that others have
    levels, moments = feat.level_profile(clean.where("hr < 20 and mnth > 2"))
    slots, _ = feat.one_hot_slots(levels)
    slow = F.array(*feat.standardize(slots, moments))
    assert clean.where(feat.standardized(levels, moments) != slow).isEmpty()
    assert not clean.isEmpty()

import numpy as np
from pyspark.sql import functions as F

from cadence.operators import clustering as cl
from cadence.plans import clustering as plans
from cadence.plans.demand import load_clean_hours
from cadence.schema import CLUSTER_COLUMNS
from tests.helpers import sf_dir


def test_lloyd_recovers_planted_clusters(spark):
    pts = [(0, 0.0), (0, 2.0), (0, 10.0), (0, 12.0), (1, 5.0), (1, 5.0), (1, 5.0)]
    df = spark.createDataFrame(pts, "_group int, x double").repartition(3)
    fitted = {m.model: m for m in cl.lloyd(df, ["x"], [cl.LloydModel(0, 0, 2), cl.LloydModel(1, 1, 2)])}
    assert sorted(fitted[0].centres[:, 0].tolist()) == [1.0, 11.0]
    assert fitted[0].cost == 4.0 and sorted(fitted[0].sizes.tolist()) == [2, 2]
    # a group with one distinct point gets one cluster
    assert fitted[1].k == 1 and fitted[1].sizes.tolist() == [3] and fitted[1].cost == 0.0


def test_assignment_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    r = cl.assign(df, ["x"], [[4.0], [6.0]], []).first()
    assert r.cluster == 0 and r.distance == 1.0


def _total_ss(spark, d):
    clean = load_clean_hours(spark, d)
    x = np.array(clean.select(*CLUSTER_COLUMNS).collect(), dtype=float)
    return x, ((x - x.mean(axis=0)) ** 2).sum()


def test_kmeans_laws(spark):
    d = sf_dir("sf0.01")
    x, total = _total_ss(spark, d)
    centres = plans.kmeans_centers(spark, d).collect()
    assert sum(r.size for r in centres) == len(x)
    for j, c in enumerate(CLUSTER_COLUMNS):
        assert all(x[:, j].min() - 1e-9 <= r[c] <= x[:, j].max() + 1e-9 for r in centres)
    assert centres[0].display.startswith("cnt: ")
    assigned = plans.kmeans_assign(spark, d)
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    assert sizes == {r.cluster: r.size for r in centres if r.size > 0}
    cost = assigned.agg(F.sum("distance")).first()[0]
    assert cost < total
    sweep = plans.kmeans_k_sweep(spark, d).collect()
    assert [r.k for r in sweep] == list(range(2, 11))
    assert all(0 <= r.cost <= total for r in sweep)


def test_kmeans_by_month_laws(spark):
    d = sf_dir("sf0.01")
    clean = load_clean_hours(spark, d)
    counts = {(r.yr, r.mnth): r["count"] for r in clean.groupBy("yr", "mnth").count().collect()}
    out = plans.kmeans_by_month(spark, d).collect()
    got = {}
    for r in out:
        got[(r.yr, r.mnth)] = got.get((r.yr, r.mnth), 0) + r.size
    assert got == counts


def test_assignment_uses_the_kept_model(spark, tmp_dir):
    d = sf_dir("sf0.01")
    centres = plans.kmeans_centers(spark, d, f"{tmp_dir}/model").collect()
    sizes = {r.cluster: r["count"] for r in plans.kmeans_assign(spark, d, f"{tmp_dir}/model").groupBy("cluster").count().collect()}
    assert sizes == {r.cluster: r.size for r in centres if r.size > 0}


def test_nearest_centres_keep_ties_far_from_zero():
    rng = np.random.default_rng(6)
    points = rng.integers(0, 5, (2000, 3)) + 1e5
    centres = points[:6] + np.array([0.5, 0, 0])
    expected = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (cl._nearest_of(points.T, centres) == expected).all()

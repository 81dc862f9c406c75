"""Clustering jobs over the clean hourly records (15 unscaled features)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import clustering as cl
from cadence.operators.features import row_key
from cadence.plans.demand import load_clean_hours
from cadence.schema import CLUSTER_COLUMNS
from cadence.session import scratch_path


def kmeans_centers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """k-means (k = 5, 20 iterations, seed 42): each centre, its size and a
    display line with the coordinates to five decimals.

    The model is kept at ``model_path``, a new folder, for ``kmeans_assign``.
    """
    clean = load_clean_hours(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cl.fit_kmeans(clean, CLUSTER_COLUMNS)
        if model_path:
            model.save(model_path)
        centres = [list(c) for c in model.clusterCenters()]
        assigned = cl.assign(clean, CLUSTER_COLUMNS, centres, [])
        sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    finally:
        clean.unpersist()
    table = cl.centre_table(spark, centres, sizes, CLUSTER_COLUMNS)
    return table.withColumn("display", cl.display(CLUSTER_COLUMNS))


def kmeans_assign(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every clean hour's nearest centre, and the squared distance.

    Centres come from the model that ``kmeans_centers`` kept at ``model_path``; without one it is run first.
    """
    if not model_path:
        model_path = scratch_path(spark, "hour-clusters")
        kmeans_centers(spark, data_dir, model_path)
    centres = [list(c) for c in KMeansModel.load(model_path).clusterCenters()]
    return cl.assign(load_clean_hours(spark, data_dir), CLUSTER_COLUMNS, centres, row_key())


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..10, all fitted in shared passes."""
    clean = load_clean_hours(spark, data_dir).select(*CLUSTER_COLUMNS).withColumn(cl.GROUP_COL, F.lit(0))
    fitted = cl.lloyd(clean, CLUSTER_COLUMNS, [cl.LloydModel(model=k, group=0, k=k) for k in range(2, 11)])
    return spark.createDataFrame([(m.model, float(m.cost)) for m in fitted], "k int, cost double")


def kmeans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 5) within every year and month, all months in shared passes."""
    clean = load_clean_hours(spark, data_dir)
    # yr in 0-1 and mnth in 1-12 hold for clean rows: at most 24 groups.
    group = (F.col("yr").cast("int") * 12 + F.col("mnth").cast("int") - 1).alias(cl.GROUP_COL)
    fitted = cl.lloyd(clean.select(group, *CLUSTER_COLUMNS), CLUSTER_COLUMNS, [cl.LloydModel(model=g, group=g, k=5) for g in range(24)])
    out_cols = [c for c in CLUSTER_COLUMNS if c not in ("yr", "mnth")]
    idx = [CLUSTER_COLUMNS.index(c) for c in out_cols]
    data = []
    for m in fitted:
        yr, mnth = float(m.group // 12), float(m.group % 12 + 1)
        for c in range(m.k):
            data.append((yr, mnth, c, int(m.sizes[c]), *[float(m.centres[c][j]) for j in idx]))
    schema = "yr double, mnth double, cluster int, size bigint, " + ", ".join(f"{c} double" for c in out_cols)
    return spark.createDataFrame(data, schema)


def cluster_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of ``kmeans_by_month`` followed from month to month: paired ones share a track."""
    months = kmeans_by_month(spark, data_dir)
    # at most five clusters for each of 24 months
    return spark.createDataFrame(cl.tracked([row.asDict() for row in months.collect()], months.columns[4:]), _track_schema(months))


def _track_schema(months: DataFrame) -> str:
    columns = [f"{name} {kind}" for name, kind in months.dtypes]
    return ", ".join([*columns[:3], "track int", "distance double", *columns[3:]])

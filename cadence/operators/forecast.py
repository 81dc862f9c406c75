"""What demand to expect: a week ahead from a zone's own past, and as a range."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import scratch_path

#: Days that must lie between what a forecast knows and the hour that it is for.
AHEAD = 7
#: Steps between the quantiles that a leaf keeps.
POINTS = 40
#: Steps between the values of the demand that leaves count, as quantiles of all training rows.
VALUES = 4000
PAST = ["week_before", "past_weeks", "past_month"]


def known_a_week_ahead(clean_hours: DataFrame) -> DataFrame:
    """Each clean hour with its zone's demand at that hour of the day a week before (``week_before``), on that weekday in the last four such weeks
    (``past_weeks``) and on days of its kind, working or not, in the four weeks up to then (``past_month``); null where there is none."""
    day = F.datediff(F.col("dteday").cast("date"), F.lit("2000-01-01"))
    rows = clean_hours.select("zone_id", "dteday", F.col("hr").cast("int").alias("hr"), "cnt", "yr", "workingday", day.alias("day"))
    hour = Window.partitionBy("zone_id", "hr").orderBy("day")
    alike = Window.partitionBy("zone_id", "hr", "workingday").orderBy("day")
    weeks = [F.max("cnt").over(hour.rangeBetween(-AHEAD * k, -AHEAD * k)) for k in range(1, 5)]
    rows = rows.withColumns({f"week_{k}": week for k, week in enumerate(weeks, 1)})
    named = F.array_compact(F.array(*[F.col(f"week_{k}") for k in range(1, 5)]))
    total = F.aggregate(named, F.lit(0.0), lambda a, b: a + b)
    return rows.select(
        "zone_id", "dteday", "hr", "cnt", "yr", "workingday",
        F.col("week_1").alias("week_before"),
        F.try_divide(total, F.size(named)).alias("past_weeks"),
        F.avg("cnt").over(alike.rangeBetween(-AHEAD - 27, -AHEAD)).alias("past_month"),
    )


def week_ahead(clean_hours: DataFrame) -> DataFrame:
    """Return ``(zone_id, dteday, hr, cnt, forecast, week_before)`` for every row of the second year (``yr`` 1).

    How much weight each view of the past deserves is learned from the first year. Where a view is missing, the others stand in, then the
    first year's mean for that hour and kind of day. Without rows in both years there is no forecast.

    The views of the past are kept in the checkpoint folder, as learning and forecasting read them several times.
    """
    views = known_a_week_ahead(clean_hours)
    path = scratch_path(views.sparkSession, "demand-views")
    views.write.parquet(path)
    rows = views.sparkSession.read.schema(views.schema).parquet(path)
    usual = rows.where("yr = 0").groupBy("workingday", "hr").agg(F.avg("cnt").alias("usual"))
    overall = rows.where("yr = 0").agg(F.avg("cnt")).first()[0]
    if overall is None:
        return rows.limit(0).select("zone_id", "dteday", "hr", "cnt", F.col("cnt").alias("forecast"), "week_before")
    # at most 48 rows: hours by kinds of day
    rows = rows.join(F.broadcast(usual), ["workingday", "hr"], "left").withColumn("usual", F.coalesce("usual", F.lit(overall)))
    filled = {f"{name}_filled": F.coalesce(name, *[x for x in PAST[::-1] if x != name], "usual") for name in PAST}
    rows = VectorAssembler(inputCols=list(filled), outputCol="past").transform(rows.withColumns(filled))
    model = LinearRegression(featuresCol="past", labelCol="cnt", regParam=1e-6, solver="normal").fit(rows.where("yr = 0"))
    forecast = F.greatest(F.lit(0.0), F.col("prediction"))
    return model.transform(rows.where("yr = 1")).select("zone_id", "dteday", "hr", "cnt", forecast.alias("forecast"), "week_before")


def _leaf_counts(values: np.ndarray, trees: int, leaves: int) -> Callable:
    """How many of a task's rows in each leaf have each of the ``values``; those between two count as the higher one."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((trees, leaves, len(values)))
        for batch in filter(len, source):
            leaf = batch.column("leaves").flatten().to_numpy().reshape(len(batch), -1)
            place = np.minimum(np.searchsorted(values, batch.column("target").to_numpy()), len(values) - 1)
            np.add.at(counts.reshape(-1), ((np.arange(trees) * leaves + leaf) * len(values) + place[:, None]).ravel(), 1.0)
        for tree, leaf in np.argwhere(counts.any(axis=2)):
            yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([leaf]), pa.array([counts[tree, leaf]])], ["tree", "leaf", "counts"])

    return run


def demand_ranges(forest, train: DataFrame, rows: DataFrame, keep: list[str], share: float = 0.9) -> DataFrame:
    """``rows`` with the range, ``low`` to ``high``, that should hold ``share`` of them, by a forest fitted on ``train``.

    Each leaf of each tree keeps quantiles of its training rows' demand, from counts that tasks add up. What to expect in a row are
    those of all leaves that it falls into, together. As leaves of different trees also cover other hours, that is too wide; where the training
    rows lie within theirs tells which part of it to take. Leaves number at most trees times two to the depth, so every task gets their quantiles.
    """
    forest = forest.copy().setLeafCol("leaves")

    def fallen(table: DataFrame) -> DataFrame:
        return forest.transform(table).withColumn("leaves", F.transform(vector_to_array("leaves"), lambda x: x.cast("int")))

    known = fallen(train).select("leaves", "target")
    steps = [k / POINTS for k in range(POINTS + 1)]
    values = np.unique(train.agg(F.percentile_approx("target", [k / VALUES for k in range(VALUES + 1)], 10 * VALUES)).first()[0])
    # half of a tree's nodes, and one more, are leaves
    sizes = len(forest.trees), max(tree.numNodes for tree in forest.trees) // 2 + 1
    counts = known.mapInArrow(_leaf_counts(values, *sizes), "tree long, leaf long, counts array<double>")
    points = np.full((*sizes, POINTS + 1), np.nan)
    for row in counts.groupBy("tree", "leaf").agg(Summarizer.sum(array_to_vector("counts")).alias("counts")).collect():
        rank = np.cumsum(np.rint(row.counts.toArray()))
        points[row.tree, row.leaf] = values[np.searchsorted(rank, np.maximum(1, np.ceil(np.array(steps) * rank[-1])))]
    shared = train.sparkSession.sparkContext.broadcast(points)

    def expected(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All expected values of each different combination of leaves, in order, and the combination of each row."""
        kinds, kind = np.unique(column.flatten().to_numpy().reshape(len(column), -1), axis=0, return_inverse=True)
        values = shared.value[np.arange(kinds.shape[1]), kinds].reshape(len(kinds), -1)
        return np.sort(values, axis=1), kind.ravel()

    def ranked(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, source):
            values, kind = expected(batch.column("leaves"))
            places = [np.searchsorted(values[k], x) / values.shape[1] for k, x in zip(kind, batch.column("target").to_numpy())]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.float64())], ["place"])

    ends = known.mapInArrow(ranked, "place double").agg(F.percentile_approx("place", [(1 - share) / 2, (1 + share) / 2])).first()[0]

    def ranges(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, source):
            values, kind = expected(batch.column("leaves"))
            found = [pa.array(values[kind, min(int(end * values.shape[1]), values.shape[1] - 1)]) for end in ends]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *found], [*keep, "low", "high"])

    schema = T.StructType([*rows.select(*keep).schema.fields]).add("low", "double").add("high", "double")
    return fallen(rows).select(*keep, "leaves").mapInArrow(ranges, schema)

"""Column profiles: summaries, correlations, quantiles and rounding.

Each statistic over many columns is computed in a single aggregation pass (a
wide ``agg``) and only then unpivoted to one row per column or pair, so the
table is scanned once however many columns are profiled.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import scratch_path


def _variance(x: Column) -> Column:
    """Sample variance, exactly zero for equal values, where merged partial results leave a trace of rounding."""
    return F.when(F.min(x) == F.max(x), F.var_samp(x) * 0.0).otherwise(F.var_samp(x))


def _inline(wide: DataFrame, keep: list[str], structs: list[Column]) -> DataFrame:
    return wide.select(*keep, F.inline(F.array(*structs)))


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample variance (null below two rows), min, max,
    non-zero count, L1 norm and L2 norm; ``position`` is the 1-based column order."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            _variance(x).alias(f"var{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.count_if(x != 0).alias(f"nz{i}"),
            F.sum(F.abs(x)).alias(f"l1{i}"),
            F.sqrt(F.sum(x * x)).alias(f"l2{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"var{i}").alias("variance"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
            F.col(f"nz{i}").alias("num_nonzeros"),
            F.col(f"l1{i}").alias("norm_l1"),
            F.col(f"l2{i}").alias("norm_l2"),
        )
        for i, c in enumerate(columns)
    ]
    return _inline(wide, [], structs)


def grouped_summary(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per group and column: count, mean, sample variance, min and max.

    The grouping is one partial-then-final aggregation with all columns' states
    side by side; the unpivot to one row per column happens after the shuffle.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            _variance(x).alias(f"var{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"var{i}").alias("variance"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _inline(wide, keys, structs)


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every unordered pair of ``columns``: one row per
    pair, ``column_a`` before ``column_b`` in the given order; null when either
    column has only one value.

    A first pass finds the means. The second sums products of distances from them, all pairs
    at once, which loses no precision however far from zero a column lies.
    """
    rows = df.select(*columns).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = rows.agg(*[F.avg(c) for c in columns]).first()
        x = [F.col(c) - F.lit(float(mean or 0.0)) for c, mean in zip(columns, means)]
        pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
        sums = rows.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
            *[(F.min(c) < F.max(c)).alias(f"varies{i}") for i, c in enumerate(columns)],
            *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs],
        ).first()
    finally:
        rows.unpersist()

    def spread(i: int, j: int) -> float:
        # rounding leaves the distances a little off zero in sum
        return sums[f"p{i}_{j}"] - sums[f"s{i}"] * sums[f"s{j}"] / sums["n"]

    found = []
    for i, j in pairs:
        if i != j:
            r = None
            if sums[f"varies{i}"] and sums[f"varies{j}"]:
                size = math.sqrt(spread(i, i)) * math.sqrt(spread(j, j))
                r = max(-1.0, min(1.0, spread(i, j) / size)) if size else None
            found.append((columns[i], columns[j], r))
    return df.sparkSession.createDataFrame(found, "column_a string, column_b string, corr double")


def value_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, rank)``: the mean rank of each distinct value within its column, from counts of the values.

    The counts are stored in ranges of values, so a column with as many values as rows is shared among tasks. A
    rank is a running sum within the range, plus what the column's ranges before it hold.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count("*").alias("n"))
    path = scratch_path(df.sparkSession, "value-counts")
    counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    totals = counts.groupBy("column", "range").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.partitionBy("column").orderBy("range")) - F.col("total")
    upto = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    ranked = counts.withColumn("upto", upto).join(totals.select("column", "range", before.alias("before")), ["column", "range"])
    return ranked.select("column", "value", (F.col("before") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))


def rank_correlation_pairs(df: DataFrame, columns: list[str], ranks: DataFrame) -> DataFrame:
    """Spearman correlation for every unordered pair of ``columns``: that of their ranks,
    given as by :func:`value_ranks`.

    Ranks are joined to the rows column by column; from a stored table Spark knows how
    small they are and sends them to the rows. They are scaled to lie around 0.
    """
    n = df.count()
    for c in columns:
        own = ranks.where(F.col("column") == c).select(F.col("value").alias(c), ((F.col("rank") - (n + 1) / 2) / max(n, 1)).alias(f"rank_{c}"))
        df = df.join(own, c)
    return correlation_pairs(df.select(*[F.col(f"rank_{c}").alias(c) for c in columns]), columns)


def day_type(holiday: Column, workingday: Column) -> Column:
    """2 on a holiday, else 0 on a working day, else 1 (weekend)."""
    return F.when(holiday == 1, 2.0).when(workingday == 1, 0.0).otherwise(1.0)


def quantiles_by_group(
    df: DataFrame, key: str, value: str, probs: list[float], names: list[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` with exact row counts.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so a
    group holding a large share of the rows is summarised before the shuffle;
    each answer is a value of the group whose rank is within rows/accuracy of
    the target rank.
    """
    q = F.percentile_approx(F.col(value), probs, accuracy)
    out = df.groupBy(key).agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select(key, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, on the
    shortest decimal text of the stored value (1.005 gives 1.01)."""
    return F.round(c, digits)

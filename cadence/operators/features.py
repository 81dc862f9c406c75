"""Feature preparation for the demand models.

Vectors are built with JVM column expressions only: one-hot slots are ``CASE``
expressions over a dictionary of category levels, which the validity rules of
the clean table bound to at most 57 values, so the dictionary is small by
construction and travels inside the plan as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.schema import (
    CATEGORY_COLUMNS,
    CATEGORY_LEVELS,
    FEATURE_CATEGORY_ARITY,
    FEATURE_CATEGORY_ORDER,
    ONE_BASED_CATEGORIES,
    WEATHER_COLUMNS,
)

def row_key() -> list[Column]:
    """The key of a clean hourly row, with ``hr`` as a whole number."""
    return [F.col("zone_id"), F.col("dteday"), F.col("hr").cast("int").alias("hr")]


def category_levels(clean: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct values of each category column with their row counts, all
    columns in one pass (unpivot, then a partial-then-final count)."""
    long = clean.unpivot([], columns, "column", "value")
    return long.groupBy("column", "value").agg(F.count("*").alias("rows"))


def category_index(levels: DataFrame) -> DataFrame:
    """Number each column's values 0..k-1 in ascending numeric order."""
    w = Window.partitionBy("column").orderBy("value")
    return levels.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("index"))


def _plain(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def one_hot_slots(levels: dict[str, list[float]]) -> tuple[list[Column], list[str]]:
    """Slot expressions and names: one-hot categories in feature order, then the
    weather measures."""
    exprs: list[Column] = []
    names: list[str] = []
    for c in FEATURE_CATEGORY_ORDER:
        for v in levels.get(c, []):
            exprs.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
            names.append(f"{c}={_plain(v)}")
    for c in WEATHER_COLUMNS:
        exprs.append(F.col(c).cast("double"))
        names.append(c)
    return exprs, names


def one_hot_features(clean: DataFrame, levels: dict[str, list[float]]) -> DataFrame:
    exprs, _ = one_hot_slots(levels)
    return clean.select(*row_key(), F.array(*exprs).alias("features"))


def tree_slots() -> list[Column]:
    """The 12 tree inputs: eight categories shifted to start at 0, then weather."""
    out = []
    for c in FEATURE_CATEGORY_ORDER:
        x = F.col(c).cast("double")
        out.append(x - 1.0 if c in ONE_BASED_CATEGORIES else x)
    out += [F.col(c).cast("double") for c in WEATHER_COLUMNS]
    return out


TREE_SLOT_NAMES = FEATURE_CATEGORY_ORDER + WEATHER_COLUMNS


def tree_features(clean: DataFrame) -> DataFrame:
    return clean.select(*row_key(), F.array(*tree_slots()).alias("features"))


def nominal(c: Column, name: str, levels: int) -> Column:
    """Tag a column as an unordered category with ``levels`` values, so tree
    learners split it on subsets of levels."""
    return c.alias(name, metadata={"ml_attr": {"type": "nominal", "name": name, "num_vals": levels}})


def tree_input_columns() -> list[Column]:
    """The 12 tree inputs as separate columns, categories declared nominal."""
    cols = []
    for name, expr in zip(TREE_SLOT_NAMES, tree_slots()):
        if name in FEATURE_CATEGORY_ARITY:
            cols.append(nominal(expr, f"f_{name}", FEATURE_CATEGORY_ARITY[name]))
        else:
            cols.append(expr.alias(f"f_{name}"))
    return cols


def level_profile(clean: DataFrame) -> tuple[dict[str, list[float]], list[tuple[float, float]]]:
    """Category dictionary and slot moments of the one-hot vector in one pass.

    Clean rows hold only whole-number categories inside their levels, so every
    possible value can be counted with one ``count_if`` each (57 in all) next to
    the weather measures' means and deviations. A one-hot slot with share p of
    n rows has mean p and sample deviation sqrt(n p (1 - p) / (n - 1)).
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in FEATURE_CATEGORY_ORDER:
        lo, hi = CATEGORY_LEVELS[c]
        aggs += [F.count_if(F.col(c) == v).alias(f"{c}__{v}") for v in range(lo, hi + 1)]
    for c in WEATHER_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    row = clean.agg(*aggs).first()
    n = row["_n"]
    levels: dict[str, list[float]] = {}
    moments: list[tuple[float, float]] = []
    for c in FEATURE_CATEGORY_ORDER:
        lo, hi = CATEGORY_LEVELS[c]
        for v in range(lo, hi + 1):
            k = row[f"{c}__{v}"]
            if k > 0:
                levels.setdefault(c, []).append(float(v))
                sd = math.sqrt(k * (n - k) / (n * (n - 1))) if n > 1 else 0.0
                moments.append((k / n, sd))
    for c in WEATHER_COLUMNS:
        moments.append((row[f"{c}__m"] or 0.0, row[f"{c}__s"] or 0.0))
    return levels, moments


def standardize(exprs: list[Column], moments: list[tuple[float, float]]) -> list[Column]:
    """(x - mean) / sd per slot; a slot with zero deviation becomes 0.0."""
    out = []
    for e, (m, s) in zip(exprs, moments):
        out.append((e - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
    return out


def standardized(levels: dict[str, list[float]], moments: list[tuple[float, float]]) -> Column:
    """The one-hot vector of a clean row with every slot centred and scaled by ``moments``.

    A category's slots depend on its value alone, so a row looks them up in a table with one line for each value.
    """
    left = iter(moments)
    parts = []
    for c in FEATURE_CATEGORY_ORDER:
        slots = [(v, *next(left)) for v in levels.get(c, [])]
        if slots:
            lo, hi = CATEGORY_LEVELS[c]
            lines = [[((v == value) - m) / s if s > 0 else 0.0 for value, m, s in slots] for v in range(lo, hi + 1)]
            parts.append(F.get(F.lit(lines), F.col(c).cast("int") - lo))
    weather = standardize([F.col(c).cast("double") for c in WEATHER_COLUMNS], list(left))
    return F.concat(*parts, F.array(*weather))


def split_flag(seed: int = 42, train_share: int = 6) -> Column:
    """True for training rows: the first 8 hex digits of MD5('seed:zone:day:hr'),
    as an unsigned integer, modulo 10 below ``train_share``.

    The flag depends only on the row key, so it is the same however the data is
    partitioned or re-read.
    """
    s = F.concat_ws(
        ":", F.lit(str(seed)), F.col("zone_id").cast("string"), F.col("dteday"),
        F.col("hr").cast("int").cast("string"),
    )
    head = F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")
    return (head % 10) < train_share


def busy_label(threshold: float = 200.0) -> Column:
    return (F.col("cnt") > threshold).cast("double")


def hour_split(clean: DataFrame, seed: int = 42) -> DataFrame:
    return clean.select(*row_key(), split_flag(seed).alias("is_train"))


def labeled_examples(clean: DataFrame, threshold: float = 200.0, seed: int = 42) -> DataFrame:
    return clean.select(
        *row_key(),
        busy_label(threshold).alias("label"),
        F.col("cnt").cast("double").alias("target"),
        split_flag(seed).alias("is_train"),
    )

"""Feature jobs: category dictionaries, one-hot and tree vectors, scaling, the
train/validation split and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import features as feat
from cadence.operators.features import row_key
from cadence.plans.demand import load_clean_hours
from cadence.plans.sql_rules import HOUR_CLEAN_CTE
from cadence.schema import CATEGORY_COLUMNS, FEATURE_CATEGORY_ORDER, WEATHER_COLUMNS


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the eight category columns with their row counts."""
    return feat.category_levels(load_clean_hours(spark, data_dir))


CATEGORY_LEVELS_SQL = f"WITH {HOUR_CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*)::BIGINT AS rows FROM hour_clean GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category value's 0-based rank within its column."""
    return feat.category_index(category_levels(spark, data_dir))


CATEGORY_INDEX_SQL = f"""
WITH levels AS ({CATEGORY_LEVELS_SQL})
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS index FROM levels
"""


def levels_of(clean: DataFrame) -> dict[str, list[float]]:
    return feat.level_profile(clean)[0]


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category slots followed by the four weather measures."""
    clean = load_clean_hours(spark, data_dir)
    return feat.one_hot_features(clean, levels_of(clean))


def _one_hot_sql() -> str:
    blocks = []
    for c in FEATURE_CATEGORY_ORDER:
        blocks.append(
            f"(SELECT coalesce(list(CASE WHEN l.value = h.{c} THEN 1.0 ELSE 0.0 END ORDER BY l.value), []) "
            f"FROM levels l WHERE l.\"column\" = '{c}')"
        )
    weather = "[" + ", ".join(f"h.{c}" for c in WEATHER_COLUMNS) + "]"
    return (
        f"WITH levels AS ({CATEGORY_LEVELS_SQL}), {HOUR_CLEAN_CTE.strip()} "
        f"SELECT h.zone_id, h.dteday, h.hr::INTEGER AS hr, "
        f"list_concat({', '.join(blocks)}, {weather})::DOUBLE[] AS features FROM hour_clean h"
    )


ONE_HOT_FEATURES_SQL = _one_hot_sql()


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-slot tree vector, 1-based categories shifted to start at 0."""
    return feat.tree_features(load_clean_hours(spark, data_dir))


TREE_FEATURES_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT zone_id, dteday, hr::INTEGER AS hr,
       [yr, season - 1, mnth - 1, hr, holiday, weekday, workingday, weathersit - 1,
        temp, atemp, hum, windspeed]::DOUBLE[] AS features
FROM hour_clean
"""


def standardized_slots(clean: DataFrame):
    """Standardised one-hot slot expressions, their names and moments."""
    levels, moments = feat.level_profile(clean)
    exprs, names = feat.one_hot_slots(levels)
    return feat.standardize(exprs, moments), names


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors centred and scaled per slot over all clean rows."""
    clean = load_clean_hours(spark, data_dir)
    scaled, _ = standardized_slots(clean)
    return clean.select(*row_key(), F.array(*scaled).alias("features"))


def hour_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 60:40 train/validation flag from a hash of the row key."""
    return feat.hour_split(load_clean_hours(spark, data_dir))


HOUR_SPLIT_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT zone_id, dteday, hr::INTEGER AS hr,
       (('0x' || substr(md5('42:' || zone_id::VARCHAR || ':' || dteday || ':' || hr::INTEGER::VARCHAR), 1, 8))::UBIGINT
        % 10) < 6 AS is_train
FROM hour_clean
"""


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy-hour label (cnt > 200), regression target and split flag per row."""
    return feat.labeled_examples(load_clean_hours(spark, data_dir))


LABELED_EXAMPLES_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT zone_id, dteday, hr::INTEGER AS hr, CASE WHEN cnt > 200 THEN 1.0 ELSE 0.0 END AS label, cnt AS target,
       (('0x' || substr(md5('42:' || zone_id::VARCHAR || ':' || dteday || ':' || hr::INTEGER::VARCHAR), 1, 8))::UBIGINT
        % 10) < 6 AS is_train
FROM hour_clean
"""


STANDARDIZED_FEATURES_SQL = f"""
WITH oh AS ({ONE_HOT_FEATURES_SQL}),
slots AS (SELECT zone_id, dteday, hr, unnest(features) AS x, unnest(range(len(features))) AS i FROM oh),
m AS (SELECT i, avg(x) AS mu, stddev_samp(x) AS sd FROM slots GROUP BY i)
SELECT zone_id, dteday, hr,
       list(CASE WHEN m.sd > 0 THEN (x - m.mu) / m.sd ELSE 0.0 END ORDER BY slots.i) AS features
FROM slots JOIN m USING (i) GROUP BY zone_id, dteday, hr
"""

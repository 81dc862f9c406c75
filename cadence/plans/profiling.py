"""Profiling jobs over the clean hourly records: summaries, correlations,
quantiles and rounded measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import stats
from cadence.operators.features import row_key
from cadence.plans.demand import load_clean_hours
from cadence.plans.sql_rules import HOUR_CLEAN_CTE
from cadence.schema import NUMERIC_COLUMNS, WEATHER_COLUMNS
from cadence.session import scratch_path


def hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the 15 numeric columns, one row per column."""
    return stats.column_summary(load_clean_hours(spark, data_dir), NUMERIC_COLUMNS)


def rows_read(spark: SparkSession, data_dir: str) -> int:
    """The number of clean rows the profiling job reports reading."""
    return load_clean_hours(spark, data_dir).count()


HOUR_SUMMARY_SQL = f"WITH {HOUR_CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column, count({c})::BIGINT AS count, avg({c}) AS mean, "
    f"var_samp({c}) AS variance, min({c}) AS min, max({c}) AS max, "
    f"count(*) FILTER (WHERE {c} <> 0)::BIGINT AS num_nonzeros, sum(abs({c})) AS norm_l1, "
    f"sqrt(sum({c} * {c})) AS norm_l2 FROM hour_clean"
    for i, c in enumerate(NUMERIC_COLUMNS)
)


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the 15 numeric columns per year and month."""
    return stats.grouped_summary(load_clean_hours(spark, data_dir), ["yr", "mnth"], NUMERIC_COLUMNS)


MONTH_SUMMARY_SQL = f"WITH {HOUR_CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT yr, mnth, '{c}' AS column, count({c})::BIGINT AS count, avg({c}) AS mean, "
    f"var_samp({c}) AS variance, min({c}) AS min, max({c}) AS max FROM hour_clean GROUP BY yr, mnth"
    for c in NUMERIC_COLUMNS
)


def _corr_sql(columns: list[str], source: str) -> str:
    parts = []
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN var_samp({a}) = 0 OR var_samp({b}) = 0 "
                f"THEN NULL ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr FROM {source}"
            )
    return " UNION ALL ".join(parts)


def hour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 15 numeric columns."""
    return stats.correlation_pairs(load_clean_hours(spark, data_dir), NUMERIC_COLUMNS)


def hour_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of the 15 numeric columns."""
    clean = load_clean_hours(spark, data_dir).select(*NUMERIC_COLUMNS)
    path = scratch_path(spark, "value-ranks")
    stats.value_ranks(clean, NUMERIC_COLUMNS).write.parquet(path)
    return stats.rank_correlation_pairs(clean, NUMERIC_COLUMNS, spark.read.parquet(path))


HOUR_CORRELATION_SQL = f"WITH {HOUR_CLEAN_CTE} " + _corr_sql(NUMERIC_COLUMNS, "hour_clean")


def day_type_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations with a derived day type (0 working, 1 weekend, 2 holiday)."""
    clean = load_clean_hours(spark, data_dir).select(
        *NUMERIC_COLUMNS, stats.day_type(F.col("holiday"), F.col("workingday")).alias("day_type")
    )
    return stats.correlation_pairs(clean, NUMERIC_COLUMNS + ["day_type"])


DAY_TYPE_CORRELATION_SQL = (
    f"WITH {HOUR_CLEAN_CTE}, typed AS (SELECT *, CASE WHEN holiday = 1 THEN 2.0 WHEN workingday = 1 "
    f"THEN 0.0 ELSE 1.0 END AS day_type FROM hour_clean) " + _corr_sql(NUMERIC_COLUMNS + ["day_type"], "typed")
)


def approx_cnt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly rentals per city."""
    return stats.quantiles_by_group(
        load_clean_hours(spark, data_dir), "city", "cnt", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def rounded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four weather measures rounded to two decimals, halves away from zero."""
    clean = load_clean_hours(spark, data_dir)
    return clean.select(*row_key(), *[stats.round_half_up(F.col(c), 2).alias(c) for c in WEATHER_COLUMNS])


ROUNDED_MEASURES_SQL = f"WITH {HOUR_CLEAN_CTE} SELECT zone_id, dteday, hr::INTEGER AS hr, " + ", ".join(
    f"round({c}::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS {c}" for c in WEATHER_COLUMNS
) + " FROM hour_clean"

"""Jobs on demand over time: history features, weather effects and restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import history
from cadence.plans.demand import load_clean_hours
from cadence.plans.sql_rules import HOUR_CLEAN_CTE
from cadence.sources import tables


def demand_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone hour's demand a day before, a week before and on average over the past week."""
    return history.demand_history(load_clean_hours(spark, data_dir))


DEMAND_HISTORY_FEATURES_SQL = f"""
WITH {HOUR_CLEAN_CTE}, timed AS (
    SELECT *, strptime(dteday, '%Y-%m-%d') + to_hours(hr::BIGINT) AS t FROM hour_clean
)
SELECT a.zone_id, a.dteday, a.hr::INT AS hr, a.cnt,
    max(b.cnt) FILTER (b.t = a.t - INTERVAL 1 DAY) AS cnt_day_before,
    max(b.cnt) FILTER (b.t = a.t - INTERVAL 7 DAY) AS cnt_week_before,
    avg(b.cnt) AS mean_week
FROM timed a LEFT JOIN timed b ON a.zone_id = b.zone_id AND b.t >= a.t - INTERVAL 7 DAY AND b.t < a.t
GROUP BY ALL
"""


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how far rentals fall below their clear-weather level when the weather is worse."""
    return history.weather_effect(load_clean_hours(spark, data_dir))


WEATHER_EFFECT_SQL = f"""
WITH {HOUR_CLEAN_CTE}, clear AS (
    SELECT zone_id, yr, mnth, workingday, hr, avg(cnt) AS expected FROM hour_clean WHERE weathersit = 1 GROUP BY ALL
)
SELECT city, weathersit::INT AS weathersit, count(*) AS rows, sum(cnt) AS actual_cnt, sum(expected) AS expected_cnt,
    sum(cnt) / nullif(sum(expected), 0) AS ratio
FROM hour_clean JOIN clear USING (zone_id, yr, mnth, workingday, hr) WHERE weathersit > 1 GROUP BY ALL
"""


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rentals per city as known when the month's books closed, beside today's figures."""
    return history.month_restatement(tables.hour_rentals(spark, data_dir))

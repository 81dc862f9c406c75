"""Jobs over the hourly and daily rental loads: cleaning, busy hours and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import cleaning, demand
from cadence.plans.sql_rules import (
    DAY_LATEST_CTE,
    HOUR_CLEAN_CTE,
    INT32_TEXT_SQL,
    VALID_DATE_SQL,
)
from cadence.schema import CATEGORY_LEVELS, DAY_KEY, HOUR_KEY
from cadence.sources import tables
from cadence.sources.sinks import pairs_text, tuple_text, write_keyed_table, write_ordered_text


def load_clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.hour_clean(tables.hour_rentals(spark, data_dir))


def hour_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current, valid version of every zone hour; input to profiling and models."""
    return load_clean_hours(spark, data_dir)


def write_hour_clean(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the clean hourly table, clustered by (zone_id, dteday, hr)."""
    write_keyed_table(load_clean_hours(spark, data_dir), out_path, HOUR_KEY)


HOUR_CLEAN_SQL = f"WITH {HOUR_CLEAN_CTE} SELECT * FROM hour_clean"


def day_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every zone day, nulls kept."""
    return cleaning.day_latest(tables.day_rentals(spark, data_dir))


def write_day_latest(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_keyed_table(day_latest(spark, data_dir), out_path, DAY_KEY)


DAY_LATEST_SQL = f"WITH {DAY_LATEST_CTE} SELECT * FROM day_latest"


def hour_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded hourly row failing a check, with the sorted list of reasons."""
    return cleaning.hour_validate(tables.hour_rentals(spark, data_dir))


def _reasons_sql() -> str:
    from cadence.schema import NUMERIC_COLUMNS

    checks = [f"CASE WHEN NOT coalesce({INT32_TEXT_SQL.format(c='instant')}, false) THEN 'instant' END",
              f"CASE WHEN NOT coalesce({VALID_DATE_SQL.format(c='dteday')}, false) THEN 'dteday' END"]
    checks += [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in NUMERIC_COLUMNS]
    checks += [
        f"CASE WHEN {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi} AND {c} = floor({c})) THEN 'range:{c}' END"
        for c, (lo, hi) in CATEGORY_LEVELS.items()
    ]
    checks.append(
        "CASE WHEN cnt IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL "
        "AND cnt <> casual + registered THEN 'sum' END"
    )
    return "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL))"


HOUR_VALIDATE_SQL = f"""
WITH tagged AS (SELECT *, {_reasons_sql()} AS reasons FROM hour_rentals)
SELECT * FROM tagged WHERE len(reasons) > 0
"""


def write_hour_quarantine(spark: SparkSession, data_dir: str, good_path: str, bad_path: str) -> None:
    """Quarantine failing rows and pass the others on, both as Parquet tables."""
    good, bad = cleaning.split_valid_hours(tables.hour_rentals(spark, data_dir))
    bad.write.parquet(bad_path)
    good.write.parquet(good_path)


def category_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and out-of-range values of each category column over all loaded rows."""
    return cleaning.category_range_check(tables.hour_rentals(spark, data_dir))


CATEGORY_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi} AND {c} = floor({c})))::BIGINT "
    f"AS out_of_range FROM hour_rentals"
    for c, (lo, hi) in CATEGORY_LEVELS.items()
)


def busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone day's hourly average (day total div 24) and the hours above it."""
    return demand.busy_hours(tables.day_rentals(spark, data_dir), tables.hour_rentals(spark, data_dir))


def write_busy_hours_text(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every busy-hours row, highest average first, one tuple per line."""
    busy = busy_hours(spark, data_dir)
    line = tuple_text(F.col("zone_id"), F.col("dteday"), F.col("avg_cnt"), pairs_text(F.col("busy_hours")))
    write_ordered_text(
        busy, out_path, line, [F.col("avg_cnt").desc(), F.col("zone_id"), F.col("dteday")]
    )


BUSY_HOURS_SQL = f"""
WITH day_side AS (
    SELECT zone_id, dteday, (cnt::BIGINT // 24)::BIGINT AS avg_cnt FROM day_rentals
    WHERE {INT32_TEXT_SQL.format(c="instant")} AND cnt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, dteday ORDER BY loaded_at DESC) = 1
), hour_side AS (
    SELECT zone_id, dteday, hr::INTEGER AS hr, cnt::BIGINT AS cnt FROM hour_rentals
    WHERE {INT32_TEXT_SQL.format(c="instant")} AND cnt IS NOT NULL AND hr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, dteday, hr ORDER BY loaded_at DESC) = 1
)
SELECT d.zone_id, d.dteday, d.avg_cnt,
       coalesce(list({{'hr': h.hr, 'cnt': h.cnt}} ORDER BY h.hr, h.cnt) FILTER (WHERE h.cnt > d.avg_cnt),
                []::STRUCT(hr INTEGER, cnt BIGINT)[]) AS busy_hours
FROM day_side d JOIN hour_side h USING (zone_id, dteday)
GROUP BY d.zone_id, d.dteday, d.avg_cnt
"""


def busy_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten zone days with the highest hourly average, with their busy hours."""
    return demand.top_busy_days(busy_hours(spark, data_dir), 10)


BUSY_DAYS_TOP10_SQL = f"""
WITH busy AS ({BUSY_HOURS_SQL})
SELECT (row_number() OVER (ORDER BY avg_cnt DESC, zone_id, dteday))::INTEGER AS rank,
       zone_id, dteday, avg_cnt, busy_hours
FROM busy ORDER BY avg_cnt DESC, zone_id, dteday LIMIT 10
"""


def hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone day's clean (hr, cnt) pairs in hour order, and their number."""
    return demand.hours_by_day(load_clean_hours(spark, data_dir))


HOURS_BY_DAY_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT zone_id, dteday,
       list({{'hr': hr::INTEGER, 'cnt': cnt::BIGINT}} ORDER BY hr) AS hours,
       count(*)::INTEGER AS n_hours
FROM hour_clean GROUP BY zone_id, dteday
"""


def daily_totals_from_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly records rolled up to daily totals per zone."""
    return demand.daily_totals(load_clean_hours(spark, data_dir))


def write_daily_totals(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_keyed_table(daily_totals_from_hours(spark, data_dir), out_path, DAY_KEY)


DAILY_TOTALS_FROM_HOURS_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT zone_id, dteday, min(city) AS city, sum(casual) AS casual, sum(registered) AS registered,
       sum(cnt) AS cnt, count(*)::BIGINT AS hours
FROM hour_clean GROUP BY zone_id, dteday
"""


def day_hour_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone day's reported total against the sum of its clean hours."""
    return demand.day_hour_reconcile(day_latest(spark, data_dir), load_clean_hours(spark, data_dir))


DAY_HOUR_RECONCILE_SQL = f"""
WITH {HOUR_CLEAN_CTE}, {DAY_LATEST_CTE},
hour_side AS (SELECT zone_id, dteday, sum(cnt) AS hour_cnt, count(*) AS hours FROM hour_clean GROUP BY ALL),
day_side AS (SELECT zone_id, dteday, cnt AS day_cnt, true AS has_day FROM day_latest)
SELECT coalesce(d.zone_id, h.zone_id) AS zone_id, coalesce(d.dteday, h.dteday) AS dteday,
       d.day_cnt, h.hour_cnt, coalesce(h.hours, 0)::BIGINT AS hours,
       CASE WHEN h.hours IS NULL THEN 'day_only' WHEN d.has_day IS NULL THEN 'hours_only'
            WHEN d.day_cnt = h.hour_cnt THEN 'match' ELSE 'mismatch' END AS status
FROM day_side d FULL OUTER JOIN hour_side h ON d.zone_id = h.zone_id AND d.dteday = h.dteday
"""


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rows loaded more than two days after their hour ended, and the worst delay."""
    return demand.late_row_report(tables.hour_rentals(spark, data_dir))


LATE_ROW_REPORT_SQL = f"""
WITH r AS (
    SELECT city, epoch_us(loaded_at) - epoch_us(strptime(dteday, '%Y-%m-%d') + to_hours((hr + 1)::BIGINT)) AS d_us
    FROM hour_rentals WHERE hr IS NOT NULL AND {VALID_DATE_SQL.format(c="dteday")}
)
SELECT city, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE d_us / 3600000000.0 > 48)::BIGINT AS late_rows,
       (count(*) FILTER (WHERE d_us / 3600000000.0 > 48)) / count(*) AS late_share,
       max(d_us / 3600000000.0) AS max_delay_hours
FROM r GROUP BY city
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand curve per city: mean count by working day and hour of day."""
    return demand.hourly_demand_profile(load_clean_hours(spark, data_dir))


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT city, workingday::INTEGER AS workingday, hr::INTEGER AS hr, count(*)::BIGINT AS rows,
       avg(cnt) AS mean_cnt, CASE WHEN sum(cnt) = 0 THEN NULL ELSE sum(casual) / sum(cnt) END AS casual_share
FROM hour_clean GROUP BY ALL
"""


def city_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and peaks per city."""
    return demand.city_month_summary(load_clean_hours(spark, data_dir))


CITY_MONTH_SUMMARY_SQL = f"""
WITH {HOUR_CLEAN_CTE}
SELECT city, yr, mnth, count(*)::BIGINT AS rows, sum(cnt) AS total_cnt, avg(cnt) AS mean_cnt,
       max(cnt) AS max_cnt, count(DISTINCT zone_id)::BIGINT AS zones
FROM hour_clean GROUP BY city, yr, mnth
"""


def busy_hour_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, working day and hour: zone days observed and days that hour was busy."""
    return demand.busy_hour_frequency(
        tables.day_rentals(spark, data_dir), tables.hour_rentals(spark, data_dir), tables.zones(spark, data_dir)
    )


BUSY_HOUR_FREQUENCY_SQL = f"""
WITH busy AS ({BUSY_HOURS_SQL}), {HOUR_CLEAN_CTE},
flag AS (SELECT zone_id, dteday, max(workingday)::INTEGER AS workingday FROM hour_clean GROUP BY ALL),
present AS (SELECT zone_id, dteday, hr::INTEGER AS hr FROM hour_clean
            WHERE (zone_id, dteday) IN (SELECT (zone_id, dteday) FROM busy)),
busy_rows AS (SELECT zone_id, dteday, unnest(busy_hours).hr AS hr FROM busy)
SELECT z.city, f.workingday, p.hr, count(*)::BIGINT AS zone_days, count(b.hr)::BIGINT AS busy_days
FROM present p
LEFT JOIN busy_rows b ON p.zone_id = b.zone_id AND p.dteday = b.dteday AND p.hr = b.hr
JOIN flag f ON p.zone_id = f.zone_id AND p.dteday = f.dteday
JOIN zones z ON p.zone_id = z.zone_id
GROUP BY z.city, f.workingday, p.hr
"""


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: active days, first and last day, rows outside service dates, rentals per dock."""
    return demand.zone_activity(load_clean_hours(spark, data_dir), tables.zones(spark, data_dir))


ZONE_ACTIVITY_SQL = f"""
WITH {HOUR_CLEAN_CTE},
per_day AS (SELECT zone_id, dteday, sum(cnt) AS day_cnt, count(*) AS n FROM hour_clean GROUP BY ALL)
SELECT p.zone_id, count(*)::BIGINT AS active_days, min(p.dteday) AS first_day, max(p.dteday) AS last_day,
       coalesce(sum(p.n) FILTER (WHERE p.dteday::DATE < z.opened_on
                                  OR (z.closed_on IS NOT NULL AND p.dteday::DATE > z.closed_on)), 0)::BIGINT
           AS rows_outside_service,
       CASE WHEN max(z.docks) = 0 THEN NULL ELSE avg(p.day_cnt) / max(z.docks) END AS rentals_per_dock_day
FROM per_day p LEFT JOIN zones z ON p.zone_id = z.zone_id
GROUP BY p.zone_id
"""


def busy_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: the share of zone days with at least one busy hour."""
    return demand.busy_share_by_month(busy_hours(spark, data_dir), tables.zones(spark, data_dir))


BUSY_SHARE_BY_MONTH_SQL = f"""
WITH busy AS ({BUSY_HOURS_SQL})
SELECT z.city, substr(b.dteday, 1, 7) AS month, count(*)::BIGINT AS zone_days,
       sum(CASE WHEN len(b.busy_hours) > 0 THEN 1 ELSE 0 END)::BIGINT AS busy_zone_days,
       sum(CASE WHEN len(b.busy_hours) > 0 THEN 1 ELSE 0 END) / count(*) AS busy_share
FROM busy b JOIN zones z ON b.zone_id = z.zone_id
GROUP BY z.city, substr(b.dteday, 1, 7)
"""

import pytest

from cadence.operators import demand
from cadence.plans import demand as plans
from tests.helpers import assert_matches_sql, sf_dir

SQL_CASES = [
    (plans.hour_clean, plans.HOUR_CLEAN_SQL),
    (plans.day_latest, plans.DAY_LATEST_SQL),
    (plans.busy_hours, plans.BUSY_HOURS_SQL),
    (plans.busy_days_top10, plans.BUSY_DAYS_TOP10_SQL),
    (plans.hours_by_day, plans.HOURS_BY_DAY_SQL),
    (plans.daily_totals_from_hours, plans.DAILY_TOTALS_FROM_HOURS_SQL),
    (plans.day_hour_reconcile, plans.DAY_HOUR_RECONCILE_SQL),
    (plans.late_row_report, plans.LATE_ROW_REPORT_SQL),
    (plans.hourly_demand_profile, plans.HOURLY_DEMAND_PROFILE_SQL),
    (plans.city_month_summary, plans.CITY_MONTH_SUMMARY_SQL),
    (plans.category_range_check, plans.CATEGORY_RANGE_CHECK_SQL),
    (plans.hour_validate, plans.HOUR_VALIDATE_SQL),
    (plans.busy_hour_frequency, plans.BUSY_HOUR_FREQUENCY_SQL),
    (plans.zone_activity, plans.ZONE_ACTIVITY_SQL),
    (plans.busy_share_by_month, plans.BUSY_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_busy_hours_small_cases(spark):
    day = spark.createDataFrame(
        [
            ("1", "2011-01-01", 47.0, 1, "2011-01-02 00:00:00"),
            ("2", "2011-01-02", 48.0, 1, "2011-01-03 00:00:00"),
            ("3", "2011-01-03", 240.0, 1, "2011-01-04 00:00:00"),
            ("5", "2011-01-05", 240.0, 1, "2011-01-06 00:00:00"),
            ("instant", "dteday", None, 1, "2011-01-06 00:00:00"),
        ],
        "instant string, dteday string, cnt double, zone_id bigint, loaded_at string",
    ).withColumn("loaded_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("loaded_at"))
    hour_rows = [("1", "2011-01-01", 0.0, 1.0), ("2", "2011-01-01", 1.0, 2.0), ("3", "2011-01-01", 10.0, 44.0)]
    hour_rows += [(str(10 + h), "2011-01-02", float(h), 2.0) for h in range(24)]
    hour_rows += [("40", "2011-01-04", 5.0, 9.0)]
    hour_rows += [("50", "2011-01-05", 2.0, 11.0), ("51", "2011-01-05", 10.0, 12.0), ("52", "2011-01-05", 11.0, 10.0)]
    # a header line loaded as data and a non-integer instant are both ignored
    hour_rows += [("instant", "2011-01-05", 3.0, 99.0), ("#7", "2011-01-05", 4.0, 99.0)]
    from pyspark.sql import functions as F

    hours = spark.createDataFrame(hour_rows, "instant string, dteday string, hr double, cnt double").select(
        "*", F.lit(1).cast("bigint").alias("zone_id"), F.to_timestamp(F.lit("2011-02-01 00:00:00")).alias("loaded_at")
    )
    got = {r.dteday: (r.avg_cnt, [(p.hr, p.cnt) for p in r.busy_hours]) for r in demand.busy_hours(day, hours).collect()}
    assert got == {
        "2011-01-01": (1, [(1, 2), (10, 44)]),
        "2011-01-02": (2, []),
        "2011-01-05": (10, [(2, 11), (10, 12)]),
    }
    top = demand.top_busy_days(demand.busy_hours(day, hours), 2).collect()
    assert [(r["rank"], r.dteday) for r in top] == [(1, "2011-01-05"), (2, "2011-01-02")]


@pytest.mark.parametrize("job", [plans.daily_totals_from_hours, plans.hours_by_day])
def test_day_jobs_shuffle_hours_once(spark, job):
    plan = job(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1

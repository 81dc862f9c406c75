"""Busy hours and other per-zone demand roll-ups of the hourly and daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.validation import hour_row_is_usable, int32_or_null, is_valid_date
from cadence.operators.cleaning import latest_per_key
from cadence.schema import DAY_KEY, HOUR_KEY

HOUR_PAIR = "struct<hr:int,cnt:bigint>"


def busy_hours(days: DataFrame, hours: DataFrame) -> DataFrame:
    """Each zone day's hourly average and the hours whose count exceeds it.

    Both inputs keep rows with an integer ``instant`` and a ``cnt`` (hours also
    need ``hr``), then the latest version per key. The hourly average is the day
    total divided by 24 and truncated, whatever the number of hour rows. The hour
    rows are joined to their day *before* grouping, so the comparison happens row
    by row and the group only gathers the busy hours. They are partitioned by zone day once,
    for finding the latest versions, the join and the grouping alike. Days whose hours are all
    quiet keep an empty list. Days without hours and hours without a day vanish.
    """
    day = latest_per_key(
        days.where(int32_or_null(F.col("instant")).isNotNull() & F.col("cnt").isNotNull()),
        DAY_KEY,
    ).select(*DAY_KEY, (F.col("cnt").cast("bigint") / 24).cast("bigint").alias("avg_cnt"))
    hour = latest_per_key(
        hours.where(
            int32_or_null(F.col("instant")).isNotNull()
            & F.col("cnt").isNotNull()
            & F.col("hr").isNotNull()
        ),
        HOUR_KEY,
    ).select(*DAY_KEY, F.col("hr").cast("int").alias("hr"), F.col("cnt").cast("bigint").alias("cnt"))
    joined = hour.join(day, DAY_KEY, "inner")
    busy = F.when(F.col("cnt") > F.col("avg_cnt"), F.struct("hr", "cnt"))
    return joined.groupBy(*DAY_KEY, "avg_cnt").agg(
        F.array_sort(F.collect_list(busy)).cast(f"array<{HOUR_PAIR}>").alias("busy_hours")
    )


def top_busy_days(busy: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``avg_cnt`` (ties by zone_id, dteday), ranked.

    ``limit`` after ``orderBy`` plans as a per-partition top-k
    (``TakeOrderedAndProject``), so no global sort happens; ranking then runs
    over at most ``k`` rows.
    """
    order = [F.col("avg_cnt").desc(), F.col("zone_id").asc(), F.col("dteday").asc()]
    top = busy.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *busy.columns
    )


def hours_by_day(clean_hours: DataFrame) -> DataFrame:
    """Each zone day's (hr, cnt) pairs in ascending hour, and their number.

    Clean rows are unique per (zone_id, dteday, hr) with hr in 0-23, so a group
    holds at most 24 pairs.
    """
    pairs = F.struct(F.col("hr").cast("int").alias("hr"), F.col("cnt").cast("bigint").alias("cnt"))
    return (
        clean_hours.groupBy(*DAY_KEY)
        .agg(F.array_sort(F.collect_list(pairs)).alias("hours"))
        .withColumn("n_hours", F.size("hours").cast("int"))
    )


def daily_totals(clean_hours: DataFrame) -> DataFrame:
    """Daily casual, registered and total rentals per zone, and the hours counted."""
    return clean_hours.groupBy(*DAY_KEY).agg(
        F.min("city").alias("city"),
        F.sum("casual").alias("casual"),
        F.sum("registered").alias("registered"),
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("hours"),
    )


def day_hour_reconcile(latest_days: DataFrame, clean_hours: DataFrame) -> DataFrame:
    """Compare each zone day's reported total with the sum of its clean hours.

    The hours are summed per day first (partial aggregation), so the full outer
    join sees at most one row per key on each side.
    """
    hour_side = clean_hours.groupBy(*DAY_KEY).agg(
        F.sum("cnt").alias("hour_cnt"), F.count("*").alias("hours")
    )
    day_side = latest_days.select(*DAY_KEY, F.col("cnt").alias("day_cnt"), F.lit(True).alias("_has_day"))
    both = day_side.join(hour_side, DAY_KEY, "full_outer")
    status = (
        F.when(F.col("hours").isNull(), "day_only")
        .when(F.col("_has_day").isNull(), "hours_only")
        .when(F.col("day_cnt") == F.col("hour_cnt"), "match")
        .otherwise("mismatch")
    )
    return both.select(
        *DAY_KEY,
        "day_cnt",
        "hour_cnt",
        F.coalesce(F.col("hours"), F.lit(0)).cast("bigint").alias("hours"),
        status.alias("status"),
    )


def hour_end(dteday_col: str = "dteday", hr_col: str = "hr"):
    """The wall-clock time at which a row's hour ends: dteday 00:00 plus hr + 1
    hours, without a time zone, like ``loaded_at``."""
    start = F.try_to_date(F.col(dteday_col), "yyyy-MM-dd").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.col(hr_col).cast("long") + 1, start)


def delay_hours(loaded_col: str = "loaded_at"):
    """Hours between the end of a row's hour and its load, on the same clock."""
    micros = F.timestamp_diff(
        "MICROSECOND", hour_end(), F.col(loaded_col).cast("timestamp_ntz")
    )
    return micros / F.lit(3_600_000_000.0)


def late_row_report(hours: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per city: rows, rows loaded more than ``late_after_hours`` after their hour
    ended, their share and the worst delay in hours. Repeated rows all count."""
    rows = hours.where(F.col("hr").isNotNull() & is_valid_date(F.col("dteday")))
    rows = rows.select("city", delay_hours().alias("delay_h"))
    return rows.groupBy("city").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay_h") > late_after_hours).alias("late_rows"),
        (F.count_if(F.col("delay_h") > late_after_hours) / F.count("*")).alias("late_share"),
        F.max("delay_h").alias("max_delay_hours"),
    )


def hourly_demand_profile(clean_hours: DataFrame) -> DataFrame:
    """Mean demand and casual share by city, working day and hour of day."""
    return clean_hours.groupBy(
        "city",
        F.col("workingday").cast("int").alias("workingday"),
        F.col("hr").cast("int").alias("hr"),
    ).agg(
        F.count("*").alias("rows"),
        F.avg("cnt").alias("mean_cnt"),
        F.try_divide(F.sum("casual"), F.sum("cnt")).alias("casual_share"),
    )


def city_month_summary(clean_hours: DataFrame) -> DataFrame:
    """Monthly totals, means and peaks per city, with the number of zones.

    One city holds a large share of rows; the partial aggregation before the
    shuffle reduces each task's rows to one per (city, yr, mnth), so the hot city
    costs no more in the exchange than any other.
    """
    return clean_hours.groupBy("city", "yr", "mnth").agg(
        F.count("*").alias("rows"),
        F.sum("cnt").alias("total_cnt"),
        F.avg("cnt").alias("mean_cnt"),
        F.max("cnt").alias("max_cnt"),
        F.count_distinct("zone_id").alias("zones"),
    )


def busy_hour_frequency(days: DataFrame, hours: DataFrame, zones: DataFrame) -> DataFrame:
    """How often each hour of the day is busy, per city and working-day flag.

    Takes loaded rows with all their versions. Per (city, workingday, hr): zone_days, the zone days
    of the busy-hours job with a clean row for that hour, and busy_days, those where its
    count was above the day's hourly average. One aggregation finds for each hour both its clean
    version and the one that the busy-hours job compares, so hours are read and shuffled once.
    """
    counted = int32_or_null(F.col("instant")).isNotNull() & F.col("cnt").isNotNull()
    averages = latest_per_key(days.where(counted), DAY_KEY).select(*DAY_KEY, (F.col("cnt").cast("bigint") / 24).cast("bigint").alias("avg_cnt"))
    flag = F.when(hour_row_is_usable(), F.col("workingday")).otherwise(-1)
    versions = (
        hours.where(F.col("hr").isNotNull())
        .repartition(*DAY_KEY)
        .groupBy(*HOUR_KEY)
        .agg(
            F.max_by(flag, "loaded_at").cast("int").alias("workingday"),
            F.max_by("cnt", F.when(counted, F.col("loaded_at"))).cast("bigint").alias("cnt"),
        )
    )
    day = Window.partitionBy(*DAY_KEY)
    rows = versions.select(
        *DAY_KEY,
        F.col("hr").cast("int").alias("hr"),
        "cnt",
        (F.col("workingday") >= 0).alias("clean"),
        F.max("workingday").over(day).alias("workingday"),
        F.count("cnt").over(day).alias("counted_hours"),
    ).where("clean and counted_hours > 0")
    return (
        rows.join(averages, DAY_KEY)
        .join(zones.select("zone_id", "city"), "zone_id")
        .groupBy("city", "workingday", "hr")
        .agg(F.count("*").alias("zone_days"), F.count_if(F.col("cnt") > F.col("avg_cnt")).alias("busy_days"))
    )


def zone_activity(clean_hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: days with clean rows, first and last of them, rows dated
    outside the zone's service period (before ``opened_on`` or after
    ``closed_on``), and mean daily rentals per dock.

    The hours are reduced to one row per zone day before meeting the zones
    table, and to one row per zone before the final join.
    """
    per_day = clean_hours.groupBy(*DAY_KEY).agg(F.sum("cnt").alias("day_cnt"), F.count("*").alias("n"))
    z = zones.select("zone_id", "docks", "opened_on", "closed_on")
    day = F.to_date("dteday", "yyyy-MM-dd")
    outside = (day < F.col("opened_on")) | (F.col("closed_on").isNotNull() & (day > F.col("closed_on")))
    joined = per_day.join(z, "zone_id", "left")
    return joined.groupBy("zone_id").agg(
        F.count("*").alias("active_days"),
        F.min("dteday").alias("first_day"),
        F.max("dteday").alias("last_day"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_outside_service"),
        F.try_divide(F.avg("day_cnt"), F.max("docks")).alias("rentals_per_dock_day"),
    )


def busy_share_by_month(busy: DataFrame, zones: DataFrame) -> DataFrame:
    """Per city and month (``yyyy-MM``): zone days covered by the busy-hours job,
    those with at least one busy hour, and their share.

    The busy-hours rows are reduced to one flag per zone day before the join
    with the zones table, then counted per city and month with partial
    aggregation, so a city holding most zones adds no single heavy task.
    """
    flags = busy.select(
        "zone_id",
        F.substring("dteday", 1, 7).alias("month"),
        (F.size("busy_hours") > 0).cast("int").alias("has_busy"),
    )
    return (
        flags.join(zones.select("zone_id", "city"), "zone_id")
        .groupBy("city", "month")
        .agg(F.count("*").alias("zone_days"), F.sum("has_busy").cast("bigint").alias("busy_zone_days"))
        .withColumn("busy_share", F.col("busy_zone_days") / F.col("zone_days"))
    )

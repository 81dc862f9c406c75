"""Demand looked at over time: its recent past, what weather took from it, and how its books changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.validation import hour_row_is_usable, is_valid_date
from cadence.schema import DAY_KEY, HOUR_KEY


def demand_history(clean_hours: DataFrame) -> DataFrame:
    """Each zone hour's count with that of the same hour a day and a week before, and the mean of the past week.

    Hours are numbered through time, 24 a day, so each value is a window over a range of those numbers:
    missing hours give null or are left out, never shift to others. A zone has at most 24 rows a day.
    """
    number = F.datediff(F.col("dteday").cast("date"), F.lit("2000-01-01")) * 24 + F.col("hr").cast("int")
    zone = Window.partitionBy("zone_id").orderBy("hour_number")
    return clean_hours.select("zone_id", "dteday", F.col("hr").cast("int").alias("hr"), "cnt", number.alias("hour_number")).select(
        "zone_id",
        "dteday",
        "hr",
        "cnt",
        F.max("cnt").over(zone.rangeBetween(-24, -24)).alias("cnt_day_before"),
        F.max("cnt").over(zone.rangeBetween(-168, -168)).alias("cnt_week_before"),
        F.avg("cnt").over(zone.rangeBetween(-168, -1)).alias("mean_week"),
    )


def weather_effect(clean_hours: DataFrame) -> DataFrame:
    """Per city and kind of bad weather: rentals beside those expected from clear hours.

    What to expect is the zone's mean in clear hours of the same year, month, kind of day and
    hour; rows without such hours are left out.
    """
    alike = Window.partitionBy("zone_id", "yr", "mnth", "workingday", "hr")
    rows = clean_hours.withColumn("expected", F.avg(F.when(F.col("weathersit") == 1, F.col("cnt"))).over(alike))
    return (
        rows.where("weathersit > 1 and expected is not null")
        .groupBy("city", F.col("weathersit").cast("int").alias("weathersit"))
        .agg(F.count("*").alias("rows"), F.sum("cnt").alias("actual_cnt"), F.sum("expected").alias("expected_cnt"))
        .withColumn("ratio", F.try_divide("actual_cnt", "expected_cnt"))
    )


def month_restatement(hours: DataFrame) -> DataFrame:
    """Monthly rentals per city as known when the month's books closed, on the 4th of the next, and as known now.

    One aggregation finds both versions of each zone hour, after rows are dealt by zone day, as a task would otherwise sort all
    that it read. A version whose row is unusable is left out; older rows never stand in.
    """
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    month = F.trunc(F.try_to_date("dteday", "yyyy-MM-dd"), "month")
    close = F.date_add(F.add_months(month, 1), 3).cast("timestamp_ntz")
    row = F.struct("city", "cnt", hour_row_is_usable().alias("usable"))
    versions = (
        hours.where(F.col("hr").isNotNull() & is_valid_date(F.col("dteday")))
        .repartition(*DAY_KEY)
        .groupBy(*HOUR_KEY)
        .agg(F.max_by(row, F.when(loaded < close, loaded)).alias("reported"), F.max_by(row, loaded).alias("current"))
    )
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("row")) for kind in ("reported", "current")])
    picked = versions.select(F.substring("dteday", 1, 7).alias("month"), F.inline(kinds)).where("row.usable")

    def total(kind: str, value):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))

    return picked.groupBy("row.city", "month").agg(
        total("reported", F.lit(1)).alias("reported_hours"),
        total("reported", F.col("row.cnt")).cast("double").alias("reported_cnt"),
        total("current", F.lit(1)).alias("current_hours"),
        total("current", F.col("row.cnt")).cast("double").alias("current_cnt"),
    )

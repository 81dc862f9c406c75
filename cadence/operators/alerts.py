"""What was known at the moment a row was loaded."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.validation import int32_or_null, is_valid_date


def busy_alerts(hours: DataFrame, days: DataFrame) -> DataFrame:
    """Return ``(zone_id, dteday, hr, loaded_at, cnt, known_dteday, avg_cnt, is_busy)`` for each loaded version of an hour.

    The hour is held against the latest day of its zone, up to its own date, of which a total was loaded by then; of that
    total's versions the newest loaded by then counts. Hours are grouped by zone and year, so a long history is shared
    among tasks. Each group gets the zone's days up to its end, a twenty-fourth as many a year.
    """
    counted = int32_or_null(F.col("instant")).isNotNull() & F.col("cnt").isNotNull() & is_valid_date(F.col("dteday"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    day = F.datediff(F.col("dteday").cast("date"), F.lit("1970-01-01")).alias("day")
    year = F.substring("dteday", 1, 4).cast("int").alias("year")
    loaded, cnt = F.timestamp_diff("MICROSECOND", epoch, F.col("loaded_at").cast("timestamp_ntz")).alias("loaded"), F.col("cnt").cast("bigint").alias("cnt")
    hours = hours.where(counted & F.col("hr").isNotNull()).select("zone_id", year, "dteday", day, F.col("hr").cast("int").alias("hr"), "loaded_at", loaded, cnt)
    hours = hours.dropDuplicates(["zone_id", "dteday", "hr", "loaded_at"])
    days = days.where(counted).select("zone_id", year, day, loaded, cnt).dropDuplicates(["zone_id", "day", "loaded"])
    years = hours.select("zone_id", F.col("year").alias("upto")).distinct()
    days = days.join(years, "zone_id").where("year <= upto").select("zone_id", F.col("upto").alias("year"), "day", "loaded", "cnt")

    def known(hours: pa.Table, days: pa.Table) -> pa.Table:
        at, day, total = latest_known(*(hours[name].to_numpy() for name in ("day", "loaded")), *(days[name].to_numpy() for name in ("day", "loaded", "cnt")))
        none = ~at
        columns = {name: hours[name] for name in ("zone_id", "dteday", "hr", "loaded_at", "cnt")}
        return pa.table(columns | {"known_day": pa.array(day, pa.int32(), mask=none), "total": pa.array(total, pa.int64(), mask=none)})

    schema = hours.select("zone_id", "dteday", "hr", "loaded_at", "cnt").schema.add("known_day", "integer").add("total", "long")
    found = hours.groupBy("zone_id", "year").cogroup(days.groupBy("zone_id", "year")).applyInArrow(known, schema)
    average = (F.col("total") / 24).cast("bigint")
    return found.select(
        "zone_id", "dteday", "hr", "loaded_at", "cnt",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("known_day")).cast("string").alias("known_dteday"),
        average.alias("avg_cnt"),
        (F.col("cnt") > average).alias("is_busy"),
    )


def latest_known(day: np.ndarray, loaded: np.ndarray, days: np.ndarray, loads: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, dated ``day`` and loaded at ``loaded``: whether any total was known, the latest such day, and its total.

    From the row's own date the search goes back to days that were loaded ever earlier, skipping those in between, as they were loaded later still.
    """
    order = np.lexsort((loads, days))
    days, loads, totals = days[order], loads[order], totals[order]
    starts = np.flatnonzero(np.diff(days, prepend=days[:1] - 1))
    dates, first = days[starts], loads[starts]
    earlier, stack = np.full(len(dates), -1), []
    for k, load in enumerate(first.tolist()):
        while stack and first[stack[-1]] >= load:
            stack.pop()
        earlier[k] = stack[-1] if stack else -1
        stack.append(k)
    at = np.searchsorted(dates, day, "right") - 1
    while True:
        late = np.flatnonzero(at >= 0)
        late = late[first[at[late]] > loaded[late]]
        if not len(late):
            break
        at[late] = earlier[at[late]]
    found = at >= 0
    # versions by day and time of load, both as numbers from 0, so that one search finds the newest
    times = np.unique(loads)
    keys = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(days)))) * (len(times) + 1) + np.searchsorted(times, loads)
    version = np.searchsorted(keys, at[found] * (len(times) + 1) + np.searchsorted(times, loaded[found], "right"), "left") - 1
    known_day, total = np.zeros((2, len(day)), np.int64)
    known_day[found], total[found] = dates[at[found]], totals[version]
    return found, known_day, total

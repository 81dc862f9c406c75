"""Turning loaded rows into current, valid versions, and listing what fails.

Loads are re-delivered (exact copies) and revised (same key, later ``loaded_at``).
The current version of a key is its row with the latest ``loaded_at``; rows that
share key and ``loaded_at`` are identical, so any one of them stands for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.validation import (
    hour_row_is_usable,
    in_levels,
    int32_or_null,
    is_valid_date,
)
from cadence.schema import CATEGORY_COLUMNS, DAY_KEY, HOUR_KEY, NUMERIC_COLUMNS


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "loaded_at", partitions: int | None = None) -> DataFrame:
    """Keep one row per key, which includes the zone and the day: the one with the largest ``order_col``.

    Rows are dealt by zone day before they are sorted. So a task sorts its share of the
    zone days, not all rows of the files that it read, and jobs on whole days need no further shuffle.
    A caller that knows the number of rows can say how many ``partitions`` suit it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.repartition(*([partitions] if partitions else []), *DAY_KEY)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def hour_clean(hours: DataFrame) -> DataFrame:
    """The current, valid version of every zone hour.

    Rows without ``hr`` are dropped; per (zone_id, dteday, hr) the latest load
    wins; the key is then dropped if that row has a null number, an invalid date
    or a category outside its levels. Older versions never stand in.
    """
    latest = latest_per_key(hours.where(F.col("hr").isNotNull()), HOUR_KEY)
    return latest.where(hour_row_is_usable())


def day_latest(days: DataFrame) -> DataFrame:
    """The current version of every zone day with a valid date; nulls kept."""
    return latest_per_key(days.where(is_valid_date(F.col("dteday"))), DAY_KEY)


def validation_reasons() -> Column:
    """Sorted distinct list of the checks an hourly row fails (empty when none)."""
    checks: list[Column] = [
        F.when(int32_or_null(F.col("instant")).isNull(), F.lit("instant")),
        F.when(~is_valid_date(F.col("dteday")), F.lit("dteday")),
    ]
    checks += [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in NUMERIC_COLUMNS]
    checks += [
        F.when(F.col(c).isNotNull() & ~in_levels(c), F.lit(f"range:{c}"))
        for c in CATEGORY_COLUMNS
    ]
    checks.append(
        F.when(
            F.col("cnt").isNotNull()
            & F.col("casual").isNotNull()
            & F.col("registered").isNotNull()
            & (F.col("cnt") != F.col("casual") + F.col("registered")),
            F.lit("sum"),
        )
    )
    return F.array_sort(F.array_compact(F.array(*checks)))


def hour_validate(hours: DataFrame) -> DataFrame:
    """Every loaded hourly row that fails a check, with its reasons; repeated rows
    are each listed. This is the quarantine side of :func:`split_valid_hours`."""
    return hours.withColumn("reasons", validation_reasons()).where(F.size("reasons") > 0)


def split_valid_hours(hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split loaded rows into (passing rows, failing rows with reasons)."""
    tagged = hours.withColumn("reasons", validation_reasons())
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad


def category_range_check(hours: DataFrame) -> DataFrame:
    """Per category column: null count and out-of-range count over all loaded rows.

    One aggregation pass computes all sixteen counts; the result is unpivoted to
    one row per column.
    """
    aggs = []
    for c in CATEGORY_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~in_levels(c)).alias(f"{c}__out"))
    wide = hours.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__out").alias("out_of_range"),
            )
            for c in CATEGORY_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))

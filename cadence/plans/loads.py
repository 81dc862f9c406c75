"""Incremental loading jobs: upserts by load day and streaming ingestion.

Each job writes its tables and checkpoints to a new folder below the session's
checkpoint directory (``spark.checkpoint.dir``), processes everything that is
available and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.validation import hour_row_is_usable
from cadence.plans.demand import BUSY_HOURS_SQL, HOUR_CLEAN_SQL
from cadence.plans.sql_rules import VALID_DATE_SQL
from cadence.plans.text import WORD_COUNT_SQL
from cadence.session import scratch_path
from cadence.sources import tables
from cadence.streaming import loads
from cadence.streaming.word_totals import ADDED, WITHDRAWN, WordTotals


def hour_upsert_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly loads applied day by day as upserts; the final clean rows."""
    out = scratch_path(spark, "hour-upsert")
    table = loads.upsert_by_load_day(spark, tables.hour_rentals(spark, data_dir), out)
    current = table.current()
    return current.where(hour_row_is_usable())


def stream_hour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly loads as a stream: quarantine, upsert, final clean rows."""
    src = loads.table_stream(spark, data_dir, "hour_rentals")
    return loads.stream_hour_upsert(src, scratch_path(spark, "stream-hour-upsert"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over streamed text lines; the final counts."""
    src = loads.table_stream(spark, data_dir, "text_lines")
    return loads.stream_word_count(src, scratch_path(spark, "stream-word-count"))


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals from streamed hourly loads, rows later than 48 hours dropped."""
    src = loads.table_stream(spark, data_dir, "hour_rentals")
    return loads.stream_daily_totals(src, scratch_path(spark, "stream-daily-totals"))


def stream_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy hours kept current over streamed hourly and daily loads."""
    hours = loads.table_stream(spark, data_dir, "hour_rentals")
    days = loads.table_stream(spark, data_dir, "day_rentals")
    return loads.stream_busy_hours(hours, days, scratch_path(spark, "stream-busy-hours"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly export lines parsed as they arrive; the typed rows."""
    src = loads.table_stream(spark, data_dir, "csv_lines")
    return loads.stream_csv_ingest(src, scratch_path(spark, "stream-csv-ingest"))


def word_count_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word counts after every document was added and those with odd ids were withdrawn again."""
    totals = WordTotals(spark, scratch_path(spark, "word-totals"))
    lines = tables.text_lines(spark, data_dir).select("doc_id", "line_id", "text")
    totals.apply(lines.withColumn("change", F.lit(ADDED)))
    totals.apply(lines.where("doc_id % 2 != 0").withColumn("change", F.lit(WITHDRAWN)))
    totals.compact()
    return totals.current()


# The incremental jobs end in the same rows as their batch counterparts.

HOUR_UPSERT_BY_LOAD_DAY_SQL = HOUR_CLEAN_SQL
STREAM_HOUR_UPSERT_SQL = HOUR_CLEAN_SQL
STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
WORD_COUNT_WITHDRAWALS_SQL = WORD_COUNT_SQL.replace("FROM tokens", "FROM tokens WHERE doc_id % 2 = 0")
STREAM_BUSY_HOURS_SQL = BUSY_HOURS_SQL

STREAM_DAILY_TOTALS_SQL = f"""
WITH counting AS (
    SELECT * FROM hour_rentals
    WHERE hr IS NOT NULL AND cnt IS NOT NULL AND {VALID_DATE_SQL.format(c="dteday")}
      AND (epoch_us(loaded_at) - epoch_us(strptime(dteday, '%Y-%m-%d') + to_hours((hr + 1)::BIGINT))) / 3600000000.0 <= 48
    QUALIFY row_number() OVER (PARTITION BY zone_id, dteday, hr ORDER BY loaded_at DESC) = 1
)
SELECT zone_id, dteday, sum(cnt) AS cnt, count(*)::BIGINT AS hours FROM counting GROUP BY zone_id, dteday
"""

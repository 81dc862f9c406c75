"""Jobs over the raw exported CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.plans.sql_rules import INT32_TEXT_SQL
from cadence.sources import csv_lines as csv
from cadence.sources import tables
from cadence.sources.sinks import tuple_text, write_ordered_text


def csv_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split at every comma, exactly as written."""
    return csv.csv_field_split(tables.csv_lines(spark, data_dir))


CSV_FIELD_SPLIT_SQL = """
SELECT line_id, string_split(line, ',') AS fields, len(string_split(line, ','))::INTEGER AS n_fields FROM csv_lines
"""


def integer_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose first field is a 32-bit integer id."""
    return csv.integer_id_lines(tables.csv_lines(spark, data_dir))


INTEGER_ID_LINES_SQL = f"""
WITH f AS (SELECT line_id, path, line_no, split_part(line, ',', 1) AS first FROM csv_lines)
SELECT line_id, path, line_no, TRY_CAST(first AS INTEGER) AS id FROM f WHERE {INT32_TEXT_SQL.format(c="first")}
"""


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and data lines of each exported file."""
    return csv.file_row_counts(tables.csv_lines(spark, data_dir))


FILE_ROW_COUNTS_SQL = """
SELECT path, count(*)::BIGINT AS lines, (count(*) - 1)::BIGINT AS data_lines FROM csv_lines GROUP BY path
"""


def hour_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 17-field records from the hourly export lines (bad lines quarantined)."""
    good, _ = csv.hour_csv_parse(tables.csv_lines(spark, data_dir))
    return good


def day_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 16-field records from the daily export lines (bad lines quarantined)."""
    good, _ = csv.day_csv_parse(tables.csv_lines(spark, data_dir))
    return good


def write_parsed_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed hourly and daily rows, and the quarantined lines with reasons."""
    lines = tables.csv_lines(spark, data_dir)
    for name, parse in [("hour", csv.hour_csv_parse), ("day", csv.day_csv_parse)]:
        good, bad = parse(lines)
        good.write.parquet(f"{out_dir}/{name}_rows")
        bad.write.parquet(f"{out_dir}/{name}_quarantine")


def busy_hours_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busy-hours job on the raw files, with positional comma splitting."""
    return csv.busy_hours_from_files(tables.csv_lines(spark, data_dir))


def write_busy_hours_from_files(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the rows (highest average first) as text, and rejected lines per file."""
    lines = tables.csv_lines(spark, data_dir)
    busy = csv.busy_hours_from_files(lines)
    pairs = F.concat(
        F.lit("["),
        F.array_join(F.transform("busy_hours", lambda p: F.concat(F.lit("("), p.hr, F.lit(","), p.cnt.cast("string"), F.lit(")"))), ","),
        F.lit("]"),
    )
    write_ordered_text(
        busy, f"{out_dir}/busy_hours", tuple_text(F.col("folder"), F.col("dteday"), F.col("avg_cnt"), pairs),
        [F.col("avg_cnt").desc(), F.col("folder"), F.col("dteday")],
    )
    csv.rejected_lines_per_file(lines).write.parquet(f"{out_dir}/rejected_per_file")


BUSY_HOURS_FROM_FILES_SQL = f"""
WITH pos AS (
    SELECT line_id, path, regexp_replace(path, '/(day|hour)\\.csv$', '') AS folder,
           regexp_extract(path, '/(day|hour)\\.csv$', 1) AS kind,
           string_split(regexp_replace(line, '\\r$', ''), ',') AS f
    FROM csv_lines
), ok AS (SELECT * FROM pos WHERE {INT32_TEXT_SQL.format(c="f[1]")}),
day AS (
    SELECT line_id AS day_line, folder, f[2] AS dteday, TRY_CAST(f[16] AS INTEGER) AS day_cnt
    FROM ok WHERE kind = 'day' AND len(f) >= 16 AND {INT32_TEXT_SQL.format(c="f[16]")}
), hour AS (
    SELECT folder, f[2] AS dteday, f[6] AS hr, TRY_CAST(f[17] AS INTEGER)::BIGINT AS cnt
    FROM ok WHERE kind = 'hour' AND len(f) >= 17 AND {INT32_TEXT_SQL.format(c="f[17]")}
)
SELECT d.folder, d.dteday, (d.day_cnt // 24)::BIGINT AS avg_cnt,
       coalesce(list({{'hr': h.hr, 'cnt': h.cnt}}
                     ORDER BY TRY_CAST(h.hr AS DOUBLE) IS NULL, TRY_CAST(h.hr AS DOUBLE),
                              CASE WHEN TRY_CAST(h.hr AS DOUBLE) IS NULL THEN h.hr END, h.cnt, h.hr)
                FILTER (WHERE h.cnt > d.day_cnt // 24), []::STRUCT(hr VARCHAR, cnt BIGINT)[]) AS busy_hours
FROM day d JOIN hour h ON d.folder = h.folder AND d.dteday = h.dteday
GROUP BY d.day_line, d.folder, d.dteday, d.day_cnt
"""

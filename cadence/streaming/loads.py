"""Applying hourly loads as upserts, batch by batch, with restart and replay
safety; and the Structured Streaming jobs over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import word_tokens
from cadence.functions.validation import hour_row_is_usable, int32_or_null, is_valid_date
from cadence.operators.cleaning import latest_per_key, validation_reasons
from cadence.operators.demand import HOUR_PAIR, busy_hours, delay_hours
from cadence.schema import DAY_KEY, HOUR_KEY
from cadence.sources import csv_lines as csv
from cadence.streaming.keyed_table import BATCH, KeyedTable, Progress


#: Stored batches that a stream's tables may have before its next run merges them.
MOST_BATCHES = 200

#: Hourly rows that one task sorts, about, when loads are applied by day.
ROWS_PER_TASK = 25_000


def load_day_id(ts_col: str = "loaded_at"):
    """The batch id of a row: its load date as yyyymmdd."""
    return F.date_format(F.col(ts_col), "yyyyMMdd").cast("long")


def upsert_by_load_day(
    spark: SparkSession, hours: DataFrame, out_dir: str, days_per_job: int | None = None
) -> KeyedTable:
    """Apply hourly loads (rows with ``hr``) as one batch per load date, oldest
    first, into a table keyed by (zone_id, dteday, hr).

    A restarted run resumes with the last applied batch: more rows of that date may
    have arrived since, and applying it again overwrites its own folder. All waiting
    load dates are written by one Spark job, each date still its own batch partition in few files, and are
    then recorded. So the loads are read once for them, as files seldom keep load dates apart. With
    ``days_per_job`` a job writes up to so many dates, and a run that is stopped keeps those recorded before. Each job
    selects its dates with a range filter on ``loaded_at`` that reaches the Parquet scan, so files and row
    groups outside the range are skipped. Within a batch only the latest
    version of each key is kept; across batches the table's read side keeps
    the latest ``loaded_at``.
    """
    table = KeyedTable(spark, f"{out_dir}/table", HOUR_KEY, "loaded_at")
    path = table.data_path
    progress = Progress(spark, f"{out_dir}/progress")
    rows = hours.where(F.col("hr").isNotNull())
    done = progress.last()
    day_ids = rows.groupBy(load_day_id().alias("_day")).count()
    if done is not None:
        day_ids = day_ids.where(F.col("_day") >= done)
    counts = dict(sorted(day_ids.collect()))
    days = list(counts)
    ts = F.col("loaded_at").cast("timestamp_ntz")
    step = days_per_job or max(1, len(days))
    for i in range(0, len(days), step):
        chunk = days[i : i + step]
        lo, hi = _day_start(chunk[0]), _day_start(chunk[-1], plus_days=1)
        part = rows.where((ts >= F.lit(lo)) & (ts < F.lit(hi))).withColumn("_day", load_day_id())
        # a shuffle into more than 200 partitions sorts what a task has read, which takes memory
        most = max(200, int(spark.conf.get("spark.sql.shuffle.partitions")))
        tasks = min(1 + sum(counts[day] for day in chunk) // ROWS_PER_TASK, most)
        batch = latest_per_key(part, HOUR_KEY + ["_day"], partitions=tasks).withColumnRenamed("_day", BATCH)
        (
            # with a partition for each date, only dates that are large themselves are split into several files
            batch.hint("rebalance", len(chunk), BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )
        progress.record(chunk)
    return table


def _day_start(day_id: int, plus_days: int = 0):
    import datetime as dt

    d = dt.datetime.strptime(str(day_id), "%Y%m%d") + dt.timedelta(days=plus_days)
    return d


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder`` as its loads arrive.

    ``name.parquet`` is either a folder of part files or a single file, beside which
    later loads may arrive as ``name-*.parquet``.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table.inputFiles()[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}{{,-*}}.parquet").parquet(folder)
    return reader.parquet(path)


def stream_hour_upsert(source: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rows failing validation and upsert rows with ``hr`` into a
    keyed table; returns the stored rows that pass the clean-table rules."""
    spark = source.sparkSession
    table = KeyedTable(spark, f"{out_dir}/table", HOUR_KEY, "loaded_at")
    table.compact(MOST_BATCHES)
    quarantine = f"{out_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # not persisted: unpacked rows take many times the room of the files, which are soon read again
        tagged = batch.withColumn("reasons", validation_reasons())
        (
            tagged.where(F.size("reasons") > 0).withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH).parquet(quarantine)
        )
        table.write_batch(latest_per_key(batch.where(F.col("hr").isNotNull()), HOUR_KEY), batch_id)

    _run(source.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    current = table.current()
    if current is None:
        return source.sparkSession.createDataFrame([], source.schema)
    return current.where(hour_row_is_usable())


def stream_word_count(source: DataFrame, out_dir: str) -> DataFrame:
    """Running word counts kept in checkpointed streaming state; each
    micro-batch's changed counts are upserted into a keyed table."""
    spark = source.sparkSession
    table = KeyedTable(spark, f"{out_dir}/table", ["word"])
    table.compact(MOST_BATCHES)
    counts = source.select(F.explode(word_tokens(F.col("text"))).alias("word")).groupBy("word").count()

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.select("word", "count"), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), f"{out_dir}/checkpoint")
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "word string, count bigint")
    return current.select("word", "count")


def stream_daily_totals(source: DataFrame, out_dir: str, late_after_hours: int = 48) -> DataFrame:
    """Daily totals from rows loaded within ``late_after_hours`` of their hour's
    end, using the latest version of each hour.

    Whether a row counts is decided by its own ``loaded_at``, so files may arrive in any
    order and late rows never change a total. Each micro-batch upserts its hours into a
    keyed table; there is no state that a long stream would let grow or a watermark cut off.
    A day whose cutoff the newest load has passed is closed: its total is written to the
    table ``emitted``, and again only if on-time rows in a delayed file change it.
    """
    spark = source.sparkSession
    hours = KeyedTable(spark, f"{out_dir}/hours", HOUR_KEY, "loaded_at")
    hours.compact(MOST_BATCHES)
    counting = source.where(
        F.col("hr").isNotNull() & F.col("cnt").isNotNull() & is_valid_date(F.col("dteday")) & (delay_hours() <= late_after_hours)
    ).select(*HOUR_KEY, "cnt", "loaded_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        hours.write_batch(latest_per_key(batch, HOUR_KEY), batch_id)

    _run(counting.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    current = hours.current()
    if current is None:
        return spark.createDataFrame([], "zone_id bigint, dteday string, cnt double, hours bigint")
    totals = current.groupBy(*DAY_KEY).agg(F.sum("cnt").alias("cnt"), F.count("*").alias("hours"))
    _emit_closed_days(totals, hours.stored(), f"{out_dir}/emitted", late_after_hours)
    return totals


def _emit_closed_days(totals: DataFrame, loads: DataFrame, path: str, late_after_hours: int) -> None:
    """Write the totals of closed days that aren't in the table at ``path`` yet, or differ there."""
    emitted = KeyedTable(totals.sparkSession, path, DAY_KEY)
    newest = loads.agg(F.max(F.col("loaded_at").cast("timestamp_ntz"))).first()[0]
    day = F.col("dteday").cast("date").cast("timestamp_ntz")
    cutoff = day + F.expr(f"INTERVAL '{24 + late_after_hours}' HOUR")
    closed = totals.where(cutoff <= F.lit(newest).cast("timestamp_ntz"))
    before = emitted.current()
    if before is not None:
        closed = closed.join(before, [*DAY_KEY, "cnt", "hours"], "left_anti")
    emitted.write_batch(closed, max(emitted.batches(), default=-1) + 1)


def stream_busy_hours(hour_source: DataFrame, day_source: DataFrame, out_dir: str) -> DataFrame:
    """Busy hours kept current while hourly and daily loads stream in.

    Each micro-batch upserts its usable rows (integer instant, a count, and an hour for
    hour rows) into a keyed table, then computes the busy hours of just the zone days
    that it touched and upserts them into the result. The days' date range reaches the scan of the
    keyed table, so old days are read only when a load for them arrives.
    """
    spark = hour_source.sparkSession
    key = [*HOUR_KEY, "kind"]
    rows = KeyedTable(spark, f"{out_dir}/rows", key, "loaded_at")
    result = KeyedTable(spark, f"{out_dir}/result", DAY_KEY)
    for table in (rows, result):
        table.compact(MOST_BATCHES)
    usable = int32_or_null(F.col("instant")).isNotNull() & F.col("cnt").isNotNull()
    columns = ["instant", "zone_id", "dteday", "hr", "cnt", "loaded_at", "kind"]
    hours = hour_source.where(usable & F.col("hr").isNotNull()).withColumn("kind", F.lit("hour")).select(columns)
    days = day_source.where(usable).withColumn("kind", F.lit("day")).withColumn("hr", F.lit(None).cast("double")).select(columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows.write_batch(latest_per_key(batch, key), batch_id)
        first, last = batch.agg(F.min("dteday"), F.max("dteday")).first()
        if first is not None:
            touched = batch.select(*DAY_KEY).distinct()
            known = rows.stored().where(F.col("dteday").between(first, last)).join(touched, DAY_KEY, "left_semi")
            busy = busy_hours(known.where("kind = 'day'"), known.where("kind = 'hour'"))
            result.write_batch(busy, batch_id)
        batch.unpersist()

    _run(hours.unionByName(days).writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    current = result.current()
    if current is None:
        return spark.createDataFrame([], f"zone_id bigint, dteday string, avg_cnt bigint, busy_hours array<{HOUR_PAIR}>")
    return current


def stream_csv_ingest(source: DataFrame, out_dir: str) -> DataFrame:
    """Parse hourly export lines as they arrive: typed rows are appended to a
    table and bad lines to a quarantine, both per micro-batch (a replayed
    micro-batch overwrites its own output)."""
    spark = source.sparkSession
    rows_path, bad_path = f"{out_dir}/rows", f"{out_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        good, bad = csv.hour_csv_parse(batch)
        for df, path in [(good, rows_path), (bad, bad_path)]:
            (
                df.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH).parquet(path)
            )

    _run(source.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return spark.read.parquet(rows_path).drop(BATCH)

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.plans import demand, loads as plans, text
from cadence.sources import tables
from cadence.streaming import loads
from tests.helpers import assert_matches_sql, normalise, sf_dir
from tests.test_cleaning import HOUR_SCHEMA, _hour


@pytest.fixture(autouse=True)
def compact_at_each_restart(monkeypatch):
    monkeypatch.setattr(loads, "MOST_BATCHES", 0)


def _same(a, b):
    assert a.columns == b.columns
    assert normalise(a.collect()) == normalise(b.collect())


def _split_file(src_table: str, dest: str, name: str, column: str, cut):
    """Write the rows before ``cut`` in ``column`` as the first load file and
    return the rest, to be written when the second load arrives."""
    t = pq.read_table(src_table)
    early = pc.less(t[column], cut)
    pq.write_table(t.filter(early), os.path.join(dest, f"{name}-1.parquet"))
    return t.filter(pc.invert(early))


def _arrive(dest: str, name: str, rest) -> None:
    pq.write_table(rest, os.path.join(dest, f"{name}-2.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_jobs_match_batch_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(demand.hour_validate(spark, d), demand.HOUR_VALIDATE_SQL, d)
    assert_matches_sql(plans.stream_daily_totals(spark, d), plans.STREAM_DAILY_TOTALS_SQL, d)
    assert_matches_sql(plans.stream_hour_upsert(spark, d), plans.STREAM_HOUR_UPSERT_SQL, d)
    assert_matches_sql(plans.stream_busy_hours(spark, d), plans.STREAM_BUSY_HOURS_SQL, d)


def test_upsert_by_load_day_resumes_and_replays(spark, tmp_dir):
    d = sf_dir("odd")
    hours = tables.hour_rentals(spark, d)
    out = os.path.join(tmp_dir, "upsert")
    # a run that stops in the middle of a load date
    loads.upsert_by_load_day(spark, hours.where(F.col("loaded_at") < F.lit("2011-07-01 12:00:00")), out, days_per_job=40)
    assert loads.Progress(spark, f"{out}/progress").last() == 20110701
    table = loads.upsert_by_load_day(spark, hours, out, days_per_job=40)
    from cadence.functions.validation import hour_row_is_usable

    final = table.current().where(hour_row_is_usable())
    _same(final, demand.hour_clean(spark, d))
    # replaying an applied batch leaves the table unchanged
    n_before = table.stored().count()
    batch = table.batches()[3]
    rows = table.stored().where(F.col("batch") == batch).drop("batch")
    table.write_batch(rows, batch)
    assert table.stored().count() == n_before
    _same(table.current().where(hour_row_is_usable()), demand.hour_clean(spark, d))


def test_waiting_load_dates_are_applied_by_one_job(spark, tmp_dir):
    """Each job reads the loads again, as files seldom keep load dates apart."""
    # made-up loads of one hour on 300 dates, some twice on a date or as copies, and one without an hour
    first = dt.datetime(2011, 1, 5)
    loaded = [f"{first + dt.timedelta(days=k // 2, hours=k % 2):%Y-%m-%d %H:%M}" for k in range(600)]
    rows = [_hour(cnt=float(k), loaded=at) for k, at in enumerate(loaded)]
    hours = spark.createDataFrame([*rows, *rows[:5], _hour(None, loaded="2013-01-01 00:00")], HOUR_SCHEMA)
    table = loads.upsert_by_load_day(spark, hours, f"{tmp_dir}/out")
    assert [r.cnt for r in table.current().collect()] == [599.0]
    assert sorted(r.cnt for r in table.stored().collect()) == [float(k) for k in range(1, 600, 2)]
    applied = spark.read.parquet(f"{tmp_dir}/out/progress")
    assert sorted(r.batch for r in applied.collect()) == table.batches() and len(table.batches()) == 300
    assert len(applied.inputFiles()) == 1
    # a restart applies the last date again, and nothing without loads
    assert loads.upsert_by_load_day(spark, hours, f"{tmp_dir}/out").stored().count() == 300
    assert loads.upsert_by_load_day(spark, hours.limit(0), f"{tmp_dir}/none").current() is None


def test_compacted_table_takes_old_and_new_batches(spark, tmp_dir):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v int, at int")

    def current():
        return sorted(tuple(row) for row in table.current().collect())

    table = loads.KeyedTable(spark, f"{tmp_dir}/table", ["k"], "at")
    table.compact()
    assert table.current() is None
    first, second = rows(("a", 1, 1), ("b", 1, 5)), rows(("a", 2, 2), ("b", 2, 4), ("c", 2, 2))
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    table.compact(more_than=2)
    assert table.stored().count() == 5
    table.compact()
    assert table.stored().count() == 3 and table.batches() == [0, 1]
    expected = [("a", 2, 2), ("b", 1, 5), ("c", 2, 2)]
    assert current() == expected
    # batches applied again change nothing, with more rows than before they add those
    table.write_batch(second, 1)
    table.write_batch(first, 0)
    assert current() == expected
    table.write_batch(second.union(rows(("d", 1, 1))), 1)
    table.write_batch(rows(("c", 3, 3)), 2)
    table.compact()
    assert current() == [*expected[:2], ("c", 3, 3), ("d", 1, 1)]
    # a compaction that stopped before it was recorded is as if it had not been
    rows(("z", 9, 9)).withColumn("batch", F.lit(9)).write.parquet(f"{tmp_dir}/table/data-lost-merged")
    assert len(current()) == 4


def test_stream_restart_loses_and_repeats_nothing(spark, tmp_dir):
    d = sf_dir("sf0.01")
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    import datetime as dt

    later_hours = _split_file(f"{d}/hour_rentals.parquet", src, "hour_rentals", "loaded_at", dt.datetime(2012, 1, 1))
    later_lines = _split_file(f"{d}/text_lines.parquet", src, "text_lines", "line_id", 2000)
    hour_schema = spark.read.parquet(f"{d}/hour_rentals.parquet").schema
    text_schema = spark.read.parquet(f"{d}/text_lines.parquet").schema

    def hour_stream():
        return spark.readStream.schema(hour_schema).option("pathGlobFilter", "hour_rentals-*.parquet").parquet(src)

    def text_stream():
        return spark.readStream.schema(text_schema).option("pathGlobFilter", "text_lines-*.parquet").parquet(src)

    up, wc = os.path.join(tmp_dir, "up"), os.path.join(tmp_dir, "wc")
    partial = loads.stream_hour_upsert(hour_stream(), up).count()
    partial_words = loads.stream_word_count(text_stream(), wc).agg(F.sum("count")).first()[0]
    _arrive(src, "hour_rentals", later_hours)
    _arrive(src, "text_lines", later_lines)
    final = loads.stream_hour_upsert(hour_stream(), up)
    _same(final, demand.hour_clean(spark, d))
    assert partial < final.count()
    words = loads.stream_word_count(text_stream(), wc)
    _same(words, text.word_count(spark, d).select("word", "count"))
    assert partial_words < words.agg(F.sum("count")).first()[0]


def test_csv_stream_matches_batch_parse(spark):
    d = sf_dir("odd")
    from cadence.plans import files

    _same(plans.stream_csv_ingest(spark, d), files.hour_csv_parse(spark, d))


def test_daily_totals_ignore_late_rows_and_emit_closed_days(spark, tmp_dir):
    import datetime as dt

    import pyarrow as pa

    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)

    def load(rows, name):
        # made-up hourly loads: (zone_id, dteday, hr, cnt, loaded_at)
        t = pa.table(
            {
                "zone_id": pa.array([r[0] for r in rows], pa.int64()),
                "dteday": [r[1] for r in rows],
                "hr": pa.array([r[2] for r in rows], pa.float64()),
                "cnt": pa.array([r[3] for r in rows], pa.float64()),
                "loaded_at": pa.array([r[4] for r in rows], pa.timestamp("us")),
            }
        )
        pq.write_table(t, os.path.join(src, f"hours-{name}.parquet"))

    day1 = dt.datetime(2011, 1, 1)
    load(
        [
            (1, "2011-01-01", 0.0, 5.0, day1 + dt.timedelta(hours=2)),
            (1, "2011-01-01", 1.0, 7.0, day1 + dt.timedelta(hours=3)),
            (1, "2011-01-02", 0.0, 4.0, day1 + dt.timedelta(hours=26)),
        ],
        "a",
    )
    schema = spark.read.parquet(os.path.join(src, "hours-a.parquet")).schema

    def stream():
        return spark.readStream.schema(schema).option("pathGlobFilter", "hours-*.parquet").parquet(src)

    out = os.path.join(tmp_dir, "totals")
    loads.stream_daily_totals(stream(), out)
    load(
        [
            # a revision within 48 hours of the hour's end replaces the first count
            (1, "2011-01-01", 0.0, 6.0, day1 + dt.timedelta(hours=40)),
            # a revision arriving later than 48 hours after the hour never counts
            (1, "2011-01-01", 1.0, 99.0, day1 + dt.timedelta(hours=60)),
            # a load four days on closes both days
            (1, "2011-01-05", 3.0, 1.0, day1 + dt.timedelta(days=4, hours=5)),
        ],
        "b",
    )
    final = {(r.dteday): (r.cnt, r.hours) for r in loads.stream_daily_totals(stream(), out).collect()}
    assert final == {"2011-01-01": (13.0, 2), "2011-01-02": (4.0, 1), "2011-01-05": (1.0, 1)}
    emitted = loads.KeyedTable(spark, os.path.join(out, "emitted"), ["zone_id", "dteday"])
    assert {r.dteday: r.cnt for r in emitted.current().collect()} == {"2011-01-01": 13.0, "2011-01-02": 4.0}
    # a delayed file with rows that were loaded on time still counts
    load([(1, "2011-01-02", 1.0, 10.0, day1 + dt.timedelta(hours=27)), (2, "2011-01-01", 1.0, 3.0, day1 + dt.timedelta(hours=3))], "c")
    final = {(r.zone_id, r.dteday): r.cnt for r in loads.stream_daily_totals(stream(), out).collect()}
    assert final == {(1, "2011-01-01"): 13.0, (1, "2011-01-02"): 14.0, (1, "2011-01-05"): 1.0, (2, "2011-01-01"): 3.0}
    assert {(r.zone_id, r.dteday): r.cnt for r in emitted.current().collect()} == {k: v for k, v in final.items() if k[1] != "2011-01-05"}


def test_busy_hours_stream_restart_keeps_days_current(spark, tmp_dir):
    import datetime as dt

    d = sf_dir("sf0.01")
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    cut = dt.datetime(2011, 9, 1)
    later_hours = _split_file(f"{d}/hour_rentals.parquet", src, "hour_rentals", "loaded_at", cut)
    later_days = _split_file(f"{d}/day_rentals.parquet", src, "day_rentals", "loaded_at", cut)
    h_schema = spark.read.parquet(f"{d}/hour_rentals.parquet").schema
    d_schema = spark.read.parquet(f"{d}/day_rentals.parquet").schema

    def streams():
        h = spark.readStream.schema(h_schema).option("pathGlobFilter", "hour_rentals-*.parquet").parquet(src)
        dd = spark.readStream.schema(d_schema).option("pathGlobFilter", "day_rentals-*.parquet").parquet(src)
        return h, dd

    out = os.path.join(tmp_dir, "busy")
    first = loads.stream_busy_hours(*streams(), out).count()
    _arrive(src, "hour_rentals", later_hours)
    _arrive(src, "day_rentals", later_days)
    final = loads.stream_busy_hours(*streams(), out)
    _same(final, demand.busy_hours(spark, d))
    assert 0 < first < final.count()


def test_streams_read_tables_stored_as_folders(spark, tmp_dir):
    d = sf_dir("odd")
    for name in ["hour_rentals", "day_rentals", "text_lines", "csv_lines"]:
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in [plans.stream_hour_upsert, plans.stream_word_count, plans.stream_daily_totals, plans.stream_busy_hours, plans.stream_csv_ingest]:
        _same(job(spark, tmp_dir), job(spark, d))


def test_newest_version_wins_in_any_time_zone(spark):
    d = sf_dir("odd")
    expected = normalise(demand.busy_hours(spark, d).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert normalise(plans.stream_busy_hours(spark, d).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_stream_keeps_no_unpacked_batch(spark, tmp_dir, monkeypatch):
    """A task would hold all rows of its files at once, which take many times the room of the files."""
    rows = spark.createDataFrame([_hour(), _hour(cnt=20.0, loaded="2011-01-05 00:00"), _hour(1.0, season=9.0)], HOUR_SCHEMA)
    rows.write.parquet(f"{tmp_dir}/in/hour_rentals.parquet")
    kept = []
    monkeypatch.setattr(type(rows), "persist", lambda self, *args: kept.append(self) or self)
    final = loads.stream_hour_upsert(loads.table_stream(spark, f"{tmp_dir}/in", "hour_rentals"), f"{tmp_dir}/out")
    assert [(r.zone_id, r.hr, r.cnt) for r in final.collect()] == [(1, 0.0, 20.0)]
    assert not kept
    refused = spark.read.parquet(f"{tmp_dir}/out/quarantine").select("hr", "cnt", "reasons").collect()
    assert sorted(tuple(row) for row in refused) == [(0.0, 20.0, ["sum"]), (1.0, 16.0, ["range:season"])]

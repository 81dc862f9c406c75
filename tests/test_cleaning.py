"""Cleaning rules on small tables with their results written out."""

from datetime import datetime

import pytest

from cadence.operators import cleaning, demand
from cadence.operators.history import month_restatement
from cadence.schema import HOUR_FIELDS, NUMERIC_COLUMNS

HOUR_SCHEMA = "instant string, dteday string, " + ", ".join(f"{c} double" for c in NUMERIC_COLUMNS) + ", zone_id long, city string, loaded_at timestamp_ntz"
DAY_SCHEMA = "zone_id long, dteday string, cnt double, loaded_at timestamp_ntz"


def _hour(hr=0.0, day="2011-01-03", loaded="2011-01-04 00:00", zone=1, city="Ulm", **changes):
    """A usable hourly row with 3 casual and 13 registered rentals, but for ``changes``."""
    usual = dict(instant="7", dteday=day, season=1.0, yr=0.0, mnth=1.0, hr=hr, holiday=0.0, weekday=1.0, workingday=1.0, weathersit=1.0,
                 temp=0.2, atemp=0.2, hum=0.8, windspeed=0.0, casual=3.0, registered=13.0, cnt=16.0)
    return *({**usual, **changes}[c] for c in HOUR_FIELDS), zone, city, datetime.fromisoformat(loaded)


@pytest.fixture
def hours(spark):
    return lambda *rows: spark.createDataFrame(rows, HOUR_SCHEMA)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame([(*row[:3], datetime.fromisoformat(row[3])) for row in rows], DAY_SCHEMA)


def test_clean_hours_take_the_newest_version_or_none(hours):
    rows = hours(
        _hour(0.0, cnt=10.0),
        _hour(0.0, cnt=20.0, loaded="2011-01-05 00:00"),
        _hour(0.0, cnt=20.0, loaded="2011-01-05 00:00"),
        # the newest version is unusable, so the hour goes: the older one doesn't stand in
        _hour(1.0),
        _hour(1.0, loaded="2011-01-05 00:00", temp=None),
        # an older unusable version does no harm
        _hour(2.0, season=9.0),
        _hour(2.0, loaded="2011-01-05 00:00", cnt=5.0),
        _hour(3.0, day="2011-02-30"),
        _hour(4.0, weekday=7.0),
        _hour(5.5),
        _hour(None),
        _hour(0.0, zone=2),
    )
    assert sorted((r.zone_id, r.hr, r.cnt) for r in cleaning.hour_clean(rows).collect()) == [(1, 0.0, 20.0), (1, 2.0, 5.0), (2, 0.0, 16.0)]


def test_latest_days_keep_nulls(days):
    rows = days(
        (1, "2011-01-03", 40.0, "2011-01-04 00:00"),
        (1, "2011-01-03", None, "2011-01-04 00:01"),
        (2, "2011-01-03", 7.0, "2011-01-04 00:00"),
        (2, "2011-13-03", 8.0, "2011-01-04 00:00"),
        (2, "dteday", None, "2011-01-04 00:00"),
    )
    assert sorted((r.zone_id, r.dteday, r.cnt) for r in cleaning.day_latest(rows).collect()) == [(1, "2011-01-03", None), (2, "2011-01-03", 7.0)]


def test_reasons_of_failing_rows(hours):
    header = dict.fromkeys(NUMERIC_COLUMNS) | {"instant": "instant", "dteday": "dteday"}
    header.pop("hr")
    rows = hours(
        _hour(),
        _hour(instant="+8"),
        _hour(instant="8\n"),
        _hour(instant="2147483648", cnt=17.0),
        _hour(instant="9", temp=None, season=0.0, weathersit=1.5),
        _hour(instant="9", casual=None, cnt=1.0),
        _hour(None, **header),
    )
    found = sorted(tuple(r.reasons) for r in cleaning.hour_validate(rows).collect())
    assert found == sorted([
        ("instant",),
        ("instant", "sum"),
        ("null:temp", "range:season", "range:weathersit"),
        ("null:casual",),
        tuple(sorted(["dteday", "instant", *(f"null:{c}" for c in NUMERIC_COLUMNS)])),
    ])


def test_late_rows_by_city(hours):
    rows = hours(
        # the hour from 0 to 1 ends at 1; two days later is not yet late
        _hour(0.0, loaded="2011-01-05 01:00"),
        _hour(0.0, loaded="2011-01-05 01:01"),
        _hour(23.0, loaded="2011-01-03 23:30"),
        _hour(0.0, loaded="2011-01-05 01:01"),
        _hour(0.0, city="Bonn", loaded="2011-01-03 00:30"),
        _hour(0.0, city="Bonn", day="3 January", loaded="2012-01-01 00:00"),
        _hour(None, city="Bonn", loaded="2012-01-01 00:00"),
    )
    found = {r.city: tuple(r)[1:] for r in demand.late_row_report(rows).collect()}
    assert found == {"Ulm": (4, 2, 0.5, pytest.approx(48 + 1 / 60)), "Bonn": (1, 0, 0.0, -0.5)}


def test_day_totals_against_hours(hours, days):
    latest = days(
        (1, "2011-01-03", 32.0, "2011-01-04 00:00"),
        (2, "2011-01-03", 17.0, "2011-01-04 00:00"),
        (3, "2011-01-03", None, "2011-01-04 00:00"),
        (4, "2011-01-03", None, "2011-01-04 00:00"),
    )
    clean = hours(_hour(0.0), _hour(1.0), _hour(0.0, zone=2), _hour(0.0, zone=3), _hour(0.0, zone=5))
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in demand.day_hour_reconcile(latest, clean).collect()) == [
        (1, 32.0, 32.0, 2, "match"),
        (2, 17.0, 16.0, 1, "mismatch"),
        (3, None, 16.0, 1, "mismatch"),
        (4, None, None, 0, "day_only"),
        (5, None, 16.0, 1, "hours_only"),
    ]


@pytest.mark.parametrize("job", [cleaning.hour_clean, month_restatement])
def test_versions_are_sorted_only_after_rows_are_dealt(hours, job):
    """Otherwise a task needs memory for all rows of the files that it reads."""
    plan = job(hours(_hour()))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan
    assert plan.rindex("Sort") < plan.rindex("Exchange hashpartitioning")

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators import history as operators
from cadence.plans import demand, history, text
from cadence.schema import NUMERIC_COLUMNS
from tests.helpers import assert_matches_sql, sf_dir

CASES = [
    (history.demand_history_features, history.DEMAND_HISTORY_FEATURES_SQL),
    (history.weather_effect, history.WEATHER_EFFECT_SQL),
    (text.doc_keywords, text.DOC_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def test_restated_months_by_hand(spark):
    # made-up loads: (zone, city, day, hour, count, weather, loaded at); the books close on February 4th
    rows = [
        (1, "A", "2011-01-10", 1.0, 5.0, 1.0, dt.datetime(2011, 1, 10, 3)),
        (1, "A", "2011-01-10", 1.0, 7.0, 1.0, dt.datetime(2011, 2, 4, 0)),
        (1, "A", "2011-01-31", 2.0, 4.0, 1.0, dt.datetime(2011, 2, 3, 23, 59)),
        (1, "A", "2011-01-31", 2.0, 4.0, 1.0, dt.datetime(2011, 2, 3, 23, 59)),
        (1, "A", "2011-01-31", 2.0, 9.0, 0.0, dt.datetime(2011, 3, 1)),
        (2, "B", "2011-12-31", 3.0, 6.0, 1.0, dt.datetime(2012, 1, 9)),
        (2, "B", "2011-1-1", 3.0, 6.0, 1.0, dt.datetime(2012, 1, 9)),
    ]
    hours = spark.createDataFrame(rows, "zone_id long, city string, dteday string, hr double, cnt double, weathersit double, loaded_at timestamp_ntz")
    hours = hours.withColumns({name: F.lit(1.0) for name in NUMERIC_COLUMNS if name not in hours.columns})
    found = {(r.city, r.month): tuple(r)[2:] for r in operators.month_restatement(hours).collect()}
    assert found == {("A", "2011-01"): (2, 9.0, 1, 7.0), ("B", "2011-12"): (0, 0.0, 1, 6.0)}


def test_restated_months_hold_every_clean_hour(spark):
    restated = history.month_restatement(spark, sf_dir("odd"))
    assert restated.agg(F.sum("current_hours")).first()[0] == demand.hour_clean(spark, sf_dir("odd")).count()

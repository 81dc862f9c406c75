"""Written outputs read back: keyed tables, ordered text folders, quarantines
and saved models."""

import os

from pyspark.ml.classification import DecisionTreeClassificationModel

from cadence.plans import demand, files, models, text
from cadence.sources import tables
from tests.helpers import normalise, sf_dir


def _text_lines(spark, path):
    """Lines of a written text folder in file order (files sort by part number)."""
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    out = []
    for p in parts:
        # tokens may hold carriage returns, so split on line feeds only
        with open(os.path.join(path, p), newline="") as fh:
            body = fh.read()
        out += body.split("\n")[:-1] if body else []
    return out


def test_keyed_tables_round_trip(spark, tmp_dir):
    d = sf_dir("odd")
    demand.write_hour_clean(spark, d, f"{tmp_dir}/clean")
    back = spark.read.parquet(f"{tmp_dir}/clean")
    assert normalise(back.collect()) == normalise(demand.hour_clean(spark, d).collect())
    demand.write_day_latest(spark, d, f"{tmp_dir}/days")
    assert spark.read.parquet(f"{tmp_dir}/days").count() == demand.day_latest(spark, d).count()
    demand.write_daily_totals(spark, d, f"{tmp_dir}/totals")
    assert spark.read.parquet(f"{tmp_dir}/totals").count() == demand.daily_totals_from_hours(spark, d).count()


def test_quarantine_splits_every_row(spark, tmp_dir):
    d = sf_dir("odd")
    demand.write_hour_quarantine(spark, d, f"{tmp_dir}/good", f"{tmp_dir}/bad")
    good = spark.read.parquet(f"{tmp_dir}/good")
    bad = spark.read.parquet(f"{tmp_dir}/bad")
    assert good.count() + bad.count() == tables.hour_rentals(spark, d).count()
    assert bad.count() == demand.hour_validate(spark, d).count()


def test_ordered_text_outputs(spark, tmp_dir):
    d = sf_dir("sf0.01")
    demand.write_busy_hours_text(spark, d, f"{tmp_dir}/busy")
    lines = _text_lines(spark, f"{tmp_dir}/busy")
    busy = demand.busy_hours(spark, d).collect()
    assert len(lines) == len(busy)
    avgs = [int(line[1:].split(",")[2]) for line in lines]
    assert avgs == sorted(avgs, reverse=True)
    top = demand.busy_days_top10(spark, d).first()
    assert lines[0].startswith(f"({top.zone_id},{top.dteday},{top.avg_cnt},[")
    text.write_word_count_text(spark, d, f"{tmp_dir}/words")
    words = _text_lines(spark, f"{tmp_dir}/words")
    first = text.word_count(spark, d).first()
    assert words[0] == f"({first.word},{first['count']})"
    assert len(words) == text.word_count(spark, d).count()


def test_parsed_exports_and_rejections(spark, tmp_dir):
    d = sf_dir("odd")
    files.write_parsed_exports(spark, d, tmp_dir)
    rows = spark.read.parquet(f"{tmp_dir}/hour_rows")
    bad = spark.read.parquet(f"{tmp_dir}/hour_quarantine")
    lines = tables.csv_lines(spark, d)
    data_lines = lines.where("path like '%/hour.csv' and line_no != 1").count()
    assert rows.count() + bad.count() == data_lines
    assert set(bad.columns) == {"path", "line_no", "line", "reason"}
    files.write_busy_hours_from_files(spark, d, f"{tmp_dir}/files")
    rejected = spark.read.parquet(f"{tmp_dir}/files/rejected_per_file")
    assert rejected.count() == lines.select("path").distinct().count()
    assert len(_text_lines(spark, f"{tmp_dir}/files/busy_hours")) == files.busy_hours_from_files(spark, d).count()


def test_scores_and_model_are_saved(spark, tmp_dir):
    d = sf_dir("sf0.001")
    models.write_scores(spark, d, f"{tmp_dir}/scores", f"{tmp_dir}/model")
    scores = spark.read.parquet(f"{tmp_dir}/scores")
    assert scores.count() == demand.hour_clean(spark, d).count()
    model = DecisionTreeClassificationModel.load(f"{tmp_dir}/model")
    assert model.depth <= 5

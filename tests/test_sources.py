import gzip
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cadence.operators import text
from cadence.sources import csv_lines, files

HEADER = ",".join(["instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
                   "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"])


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_hour_csv_round_trip_with_quotes_and_spaces(spark, tmp_dir):
    # made-up export rows in two files, with quoted first fields and spaces
    _write(os.path.join(tmp_dir, "a.csv"), [HEADER, '"1","2011-01-01",1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16'])
    _write(os.path.join(tmp_dir, "b.csv"), [HEADER, "2, 2011-01-01, 1, 0, 1, 1, 0, 6, 0, 1, 0.22, 0.2727, 0.8, 0, 8, 32, 40"])
    df = files.read_hour_csv(spark, tmp_dir)
    rows = sorted(df.collect())
    assert [(r.instant, r.dteday, r.hr, r.cnt) for r in rows] == [("1", "2011-01-01", 0.0, 16.0), ("2", "2011-01-01", 1.0, 40.0)]
    assert files.check_complete(df) == 0


def test_strict_read_fails_on_bad_number(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "bad.csv"), [HEADER, "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,zz"])
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.check_complete(files.read_hour_csv(spark, tmp_dir))
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.read_hour_csv(spark, tmp_dir).select("instant").collect()
    assert files.check_complete(files.read_hour_csv(spark, tmp_dir, strict=False)) == 1


@pytest.mark.parametrize("end", [",16,17", ",", ",1d", ""])
def test_strict_read_fails_on_misfit_line(spark, tmp_dir, end):
    _write(os.path.join(tmp_dir, "bad.csv"), ["", "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,NaN,0.81,0,3,13,16", "2,2011-01-01,1,0,1,1,0,6,0,1,0.24,0.3,0.81,0,3,13" + end])
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.read_hour_csv(spark, tmp_dir).count()


def test_text_files_keep_line_order(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "t1.txt"), ["Red  fish red", "", "fish, \t red\t"])
    lines = files.read_text_lines(spark, tmp_dir)
    assert [r.line_no for r in lines.orderBy("line_id").collect()] == [1, 2, 3]
    last = {r.word: r.last_position for r in text.last_word_position(text.token_positions(lines)).collect()}
    assert last == {"red": 2, "fish": 1, "fish,": 3, "red\t": 4}
    fields = files.read_delimited(spark, os.path.join(tmp_dir, "t1.txt")).collect()
    assert fields[2].fields == ["fish", " \t red\t"]


def test_text_reader_numbers_lines_across_blocks(spark, tmp_dir):
    for name, n in [("b.txt", 700), ("a.txt", 5)]:
        _write(os.path.join(tmp_dir, name), [f"{name} line {k}" for k in range(n)])
    _write(os.path.join(tmp_dir, "empty"), [])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = files.read_text_lines(spark, os.path.join(tmp_dir, "*.txt")).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = [(1, k + 1, f"a.txt line {k}") for k in range(5)] + [(2, k + 1, f"b.txt line {k}") for k in range(700)]
    assert [(r.doc_id, r.line_no, r.text) for r in rows] == expected


#: Made-up file contents: line ends of all kinds, byte order marks, bytes that are no UTF-8, and packed text.
ODD_FILES = {
    "empty": b"", "ends": b"a\rb\r\nc\n\rd\n\n", "mark": b"\xef\xbb\xbfx\ny", "only mark": b"\xef\xbb\xbf",
    "latin": b"caf\xe9\n\xc3\xa9\n", "other [1] {a,b}*?": b"\x00\n\xe2\x80\xa8\x0b\x0c\n", "packed.gz": gzip.compress(b"one\ntwo\n"),
}


@pytest.mark.parametrize("small", [0, 4, files.SMALL_FILE])
def test_lines_are_those_of_sparks_reader_whatever_a_files_size(spark, tmp_dir, monkeypatch, small):
    monkeypatch.setattr(files, "SMALL_FILE", small)
    for name, content in ODD_FILES.items():
        with open(os.path.join(tmp_dir, name), "wb") as f:
            f.write(content)
    order = F.monotonically_increasing_id()
    plain = spark.read.text(tmp_dir).select("_metadata.file_path", F.hex("value"), order).orderBy("file_path", order).collect()
    found = files.read_text_lines(spark, tmp_dir).select("path", F.hex("text"), "line_no", "doc_id", "line_id").orderBy("line_id").collect()
    assert [(r[0], r[1]) for r in found] == [(r[0], r[1]) for r in plain]
    paths = sorted({r[0] for r in plain})
    assert [r.doc_id for r in found] == [paths.index(r.path) + 1 for r in found]
    for path in paths:
        numbers = [r.line_no for r in found if r.path == path]
        assert numbers == list(range(1, len(numbers) + 1))


def test_small_files_are_read_once_and_not_shuffled(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "a.txt"), ["one", "two"])
    lines = files.read_text_lines(spark, tmp_dir).select("path", "line_no", "text")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_export_is_read_once_and_its_lines_stay_in_their_tasks(spark, tmp_dir):
    _write(os.path.join(tmp_dir, "a.csv"), [HEADER, "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16"])
    plan = files.read_hour_csv(spark, tmp_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_plain_records_are_those_that_fit_as_they_stand(spark):
    # made-up lines of two texts and two numbers, and whether they fit without anything to unquote or trim
    numbers = {"1": True, "-.5e-3": True, "+7.": True, "NaN": True, "-Infinity": True, "": False, ".": False, "1e": False, "1.2.3": False,
               "1d": False, "0x1": False, "+Infinity": False, " 1": False, '"1"': False, "1,1": False, "\u0661": False}
    lines = {f"a,b,{n},{m}": fits and more for n, fits in numbers.items() for m, more in numbers.items()}
    lines |= {",,1,2": True, "a,b,1,2\r": True, "a,b,1,2\r\r": False, "a,b,1,2\n": False, "a b,c,1,2": False, "a,b,1": False, "a,1,2": False}
    found = spark.createDataFrame([*lines.items()], "line string, fits boolean").withColumn("plain", F.col("line").rlike(files.plain_record(4)))
    assert found.where("plain != fits").collect() == []
    fields = found.where("plain").select("line", csv_lines.quoted_fields(F.col("line")).alias("fields")).collect()
    assert all(r.fields == r.line.removesuffix("\r").split(",") for r in fields)

import re

import pytest
from pyspark.sql import functions as F

from cadence.plans import files as plans
from cadence.schema import DAY_FIELDS, HOUR_FIELDS
from cadence.sources import csv_lines as csv
from tests.helpers import assert_matches_sql, normalise, sf_dir

SQL_CASES = [
    (plans.csv_field_split, plans.CSV_FIELD_SPLIT_SQL),
    (plans.integer_id_lines, plans.INTEGER_ID_LINES_SQL),
    (plans.file_row_counts, plans.FILE_ROW_COUNTS_SQL),
    (plans.busy_hours_from_files, plans.BUSY_HOURS_FROM_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _expected_parse(rows, names, suffix):
    """Straightforward per-line parse used as the expected answer."""
    out = []
    for r in rows:
        if not r.path.endswith(suffix) or r.line_no == 1:
            continue
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        parts = [""]
        quotes_left = line.count('"')
        for character in line:
            quotes_left -= character == '"'
            if character == "," and quotes_left % 2 == 0:
                parts.append("")
            else:
                parts[-1] += character
        fields = []
        for p in parts:
            if len(p) >= 2 and p.startswith('"') and p.endswith('"'):
                p = p[1:-1].replace('""', '"')
            fields.append(re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", p))
        if len(fields) != len(names):
            continue
        if not all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in fields[2:]):
            continue
        out.append((r.path, r.line_no, fields[0], fields[1], *[float(v) for v in fields[2:]]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_line_by_line_parse(spark, folder):
    lines = spark.read.parquet(f"{sf_dir(folder)}/csv_lines.parquet")
    rows = lines.collect()
    for parse, names, suffix in [(csv.hour_csv_parse, HOUR_FIELDS, "/hour.csv"), (csv.day_csv_parse, DAY_FIELDS, "/day.csv")]:
        good, bad = parse(lines)
        assert good.columns == ["path", "line_no"] + names
        expect = _expected_parse(rows, names, suffix)
        assert normalise(good.collect()) == normalise(expect)
        n_data = sum(1 for r in rows if r.path.endswith(suffix) and r.line_no != 1)
        assert good.count() + bad.count() == n_data


def test_small_lines(spark):
    df = spark.createDataFrame([('1,"x,""y""", 2.5 ',)], "line string")
    assert df.select(csv.quoted_fields(F.col("line"))).first()[0] == ["1", 'x,"y"', "2.5"]
    ids = spark.createDataFrame(
        [(i, "p", i, t) for i, t in enumerate(["1,a", "+1", "instant,x", "1.5,a", "2147483648,a", " 1,a", '"1",a', ""])],
        "line_id long, path string, line_no long, line string",
    )
    assert [r.line_id for r in csv.integer_id_lines(ids).orderBy("line_id").collect()] == [0, 1]
    split = csv.csv_field_split(ids).orderBy("line_id").collect()
    assert split[-1].fields == [""] and split[-1].n_fields == 1


def test_line_breaks_and_many_quotes_are_data(spark):
    # deliberately corrupted lines, made up for this test
    good = "1,2011-01-01" + ",1" * 14
    lines = [good + ",16", good + ",16\u0085", good + ",1.0E-4", good + "," + '"' * 20_000, good + ",.5\r"]
    rows = [(k, "x/hour.csv", k + 2, line) for k, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, path string, line_no long, line string")
    parsed, bad = csv.hour_csv_parse(df)
    assert {r.line_no: r.cnt for r in parsed.collect()} == {2: 16.0, 4: 1e-4, 6: 0.5}
    assert {r.line_no for r in bad.collect()} == {3, 5}
    ids = spark.createDataFrame([(k, "p", k, x) for k, x in enumerate(["12", "12\r", "12\n", "12\u0085"])], df.schema)
    assert [r.line_id for r in csv.integer_id_lines(ids).collect()] == [0]


def test_fields_may_hold_any_character(spark):
    lines = ["a,b￿c,d", "￿1,￿0", '"x￿,1",￿', "￿"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    found = [row.f for row in table.select(csv.quoted_fields(F.col("line")).alias("f")).collect()]
    assert found == [["a", "b￿c", "d"], ["￿1", "￿0"], ["x￿,1", "￿"], ["￿"]]


def test_lines_without_quotes_or_blanks_are_only_split(spark):
    lines = ["1,a,,", "1,a,,\r", "1, a,,", '1,"a",,', "1,\u00a0a,,", "", ","]
    fields = csv.quoted_fields(F.col("line"))
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [row.f for row in table.select(fields.alias("f")).collect()] == [["1", "a", "", ""]] * 4 + [["1", "\u00a0a", "", ""], [""], ["", ""]]
    assert "rlike" in str(fields).lower()

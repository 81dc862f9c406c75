"""Parsing raw export lines ``(line_id, path, line_no, line)`` into records.

Two splitting styles exist:

- positional: split at every comma, nothing else (quotes, spaces and a trailing
  carriage return stay in the fields);
- quoted: split at commas outside double quotes, keep trailing empty fields,
  unquote each field (one enclosing pair removed, doubled quotes made single)
  and trim characters up to U+0020 at both ends.

Everything is column expressions; a file's lines are independent rows, so the
parse is a narrow, fully parallel map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import trim_controls
from cadence.functions.validation import DECIMAL_TEXT, int32_or_null
from cadence.schema import DAY_FIELDS, HOUR_FIELDS

# Marks places in a line while it is taken apart. With a 1 it stands for a separating comma, with a 0 for itself,
# so that lines may hold it too.
MARK = "\uffff"
SEPARATOR = MARK + "1"
FILE_SUFFIX = r"/(day|hour)\.csv\z"


def drop_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Positional split at every comma, keeping empty fields."""
    return F.split(line, ",", -1)


def csv_field_split(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line"))
    return lines.select("line_id", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


def first_field(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def integer_id_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text before the first comma is a 32-bit integer id."""
    ident = int32_or_null(first_field(F.col("line")))
    return lines.select("line_id", "path", "line_no", ident.alias("id")).where(F.col("id").isNotNull())


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Lines per file, and data lines: all but the first, whatever they hold."""
    return lines.groupBy("path").agg(F.count("*").alias("lines")).select(
        "path", "lines", (F.col("lines") - 1).alias("data_lines")
    )


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def quoted_fields(line: Column) -> Column:
    """Quote-aware split of a line (one trailing carriage return removed).

    Cut at its double quotes, a line alternates between pieces outside and inside
    quotes; commas separate fields in the outside ones. The last piece counts as
    outside, so a stray quote affects only what stands before it. Most lines hold neither quotes nor
    anything to trim, so splitting them is enough.
    """
    bare = drop_trailing_cr(line)
    pieces = F.split(F.replace(bare, F.lit(MARK), F.lit(MARK + "0")), '"', -1)

    def joined(pieces: Column) -> Column:
        def marked(piece: Column, i: Column) -> Column:
            outside = (F.size(pieces) - 1 - i) % 2 == 0
            return F.when(outside, F.replace(piece, F.lit(","), F.lit(SEPARATOR))).otherwise(piece)

        return F.array_join(F.transform(pieces, marked), '"')

    # as an element of an array the pieces are found once, not again for each of them
    fields = F.split(F.transform(F.array(pieces), joined)[0], SEPARATOR, -1)
    cleaned = F.transform(fields, lambda f: trim_controls(unquote(F.replace(f, F.lit(MARK + "0"), F.lit(MARK)))))
    return F.when(bare.rlike(r'["\x00-\x20]'), cleaned).otherwise(split_fields(bare))


def parse_typed(lines: DataFrame, field_names: list[str], suffix: str) -> tuple[DataFrame, DataFrame]:
    """Parse the data lines of files whose path ends in ``suffix``.

    Returns (typed rows, quarantined lines with a reason). A file's first line
    (line_no 1) is its header and is dropped whatever it holds. A line is good
    when it has exactly ``len(field_names)`` fields and all but the first two
    are decimal numbers; those become doubles, the first two stay text.
    """
    n = len(field_names)
    data = lines.where(F.col("path").endswith(suffix) & (F.col("line_no") != 1))
    parsed = data.select("path", "line_no", "line", quoted_fields(F.col("line")).alias("f"))
    numeric_ok = F.forall(F.slice(F.col("f"), 3, n - 2), lambda v: v.rlike(DECIMAL_TEXT))
    reason = (
        F.when(F.size("f") != n, F.format_string("field_count:%d", F.size("f")))
        .when(~numeric_ok, F.lit("not_a_number"))
    )
    tagged = parsed.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        F.col("f")[0].alias(field_names[0]),
        F.col("f")[1].alias(field_names[1]),
        *[F.col("f")[i].try_cast("double").alias(c) for i, c in enumerate(field_names) if i >= 2],
    )
    bad = tagged.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return good, bad


def hour_csv_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return parse_typed(lines, HOUR_FIELDS, "/hour.csv")


def day_csv_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return parse_typed(lines, DAY_FIELDS, "/day.csv")


def _positional(lines: DataFrame) -> DataFrame:
    """Folder, file kind and positional fields of every line with an integer id."""
    f = split_fields(drop_trailing_cr(F.col("line")))
    return lines.select(
        "line_id",
        "path",
        F.regexp_replace("path", FILE_SUFFIX, "").alias("folder"),
        F.regexp_extract("path", FILE_SUFFIX, 1).alias("kind"),
        f.alias("f"),
    ).where(int32_or_null(F.col("f")[0]).isNotNull())


def busy_hours_from_files(lines: DataFrame) -> DataFrame:
    """Busy hours from raw day and hour files joined per zone folder.

    Day lines give (dteday field 2, cnt field 16), hour lines (dteday 2, hr 6,
    cnt 17); lines without those fields or with a non-integer cnt are rejected.
    Repeated lines all count: every day line is an output row. Hour lines are
    joined to day lines first and compared row by row; each day line then
    gathers only its busy hours, ordered by hour as a number (non-numeric hours
    last, by text), then count.
    """
    pos = _positional(lines)
    day = pos.where((F.col("kind") == "day") & (F.size("f") >= 16)).select(
        F.col("line_id").alias("day_line"), "folder",
        F.col("f")[1].alias("dteday"), int32_or_null(F.col("f")[15]).alias("day_cnt"),
    ).where(F.col("day_cnt").isNotNull())
    hour = pos.where((F.col("kind") == "hour") & (F.size("f") >= 17)).select(
        "folder", F.col("f")[1].alias("dteday"), F.col("f")[5].alias("hr"),
        int32_or_null(F.col("f")[16]).alias("cnt"),
    ).where(F.col("cnt").isNotNull())
    day = day.withColumn("avg_cnt", (F.col("day_cnt") / 24).cast("bigint"))
    joined = day.join(hour, ["folder", "dteday"], "inner")
    hr_num = F.col("hr").try_cast("double")
    sort_key = F.struct(
        hr_num.isNull().alias("k1"),
        hr_num.alias("k2"),
        F.when(hr_num.isNull(), F.col("hr")).alias("k3"),
        F.col("cnt").cast("bigint").alias("k4"),
        F.col("hr").alias("k5"),
    )
    busy = F.when(F.col("cnt") > F.col("avg_cnt"), sort_key)
    grouped = joined.groupBy("day_line", "folder", "dteday", "avg_cnt").agg(
        F.array_sort(F.collect_list(busy)).alias("_busy")
    )
    pairs = F.transform(
        "_busy", lambda s: F.struct(s.getField("k5").alias("hr"), s.getField("k4").alias("cnt"))
    )
    return grouped.select("folder", "dteday", "avg_cnt", pairs.alias("busy_hours"))


def rejected_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines with an integer id that the positional busy-hours job rejects
    (too few fields, or a count that is not an integer). Headers and other lines
    without an id are no data and don't count."""
    f = split_fields(drop_trailing_cr(F.col("line")))
    kind = F.regexp_extract("path", FILE_SUFFIX, 1)
    need = F.when(kind == "day", 16).otherwise(17)
    cnt_ok = int32_or_null(F.get(f, need - 1)).isNotNull()
    ok = (F.size(f) >= need) & cnt_ok
    return lines.groupBy("path").agg(F.count_if(int32_or_null(f[0]).isNotNull() & ~ok).alias("rejected"))

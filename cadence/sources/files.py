"""Readers for exported files on disk: hourly and daily CSV exports and plain
text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.validation import DECIMAL, DECIMAL_TEXT
from cadence.schema import DAY_FIELDS, HOUR_FIELDS
from cadence.sources.csv_lines import quoted_fields

#: Bytes of a file that one task reads whole; Spark reckons that opening a file takes as long as reading so many.
SMALL_FILE = 4 * 1024 * 1024
#: Endings of files that ``spark.read.text`` unpacks.
COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def _read_export(spark: SparkSession, path: str, fields: list[str], strict: bool) -> DataFrame:
    """Records of export files with their file's ``path``, fields bound by position.

    The first line of each file is dropped, whatever it holds.
    """
    lines = read_text_lines(spark, path).select("path", "line_no", "text", quoted_fields(F.col("text")).alias("values"))
    values, header = F.col("values"), F.col("line_no") == 1
    if strict:
        numbers = F.forall(F.slice(values, 3, len(fields)), lambda v: v.rlike(DECIMAL_TEXT) | v.isin("NaN", "Infinity", "-Infinity"))
        fault = F.raise_error(F.concat(F.lit("line does not fit in "), "path", F.lit(": "), F.left("text", F.lit(500))))
        # most lines fit as they stand, which one search tells; only others are taken apart for the check
        plain = F.col("text").rlike(plain_record(len(fields)))
        fits = (F.size(values) == len(fields)) & numbers
        # as a filter the check runs whichever columns a job uses; one condition keeps it off the headers
        lines = lines.where(F.when(header, False).when(plain, True).when(fits, True).otherwise(fault.cast("boolean")))
    else:
        lines = lines.where(~header)
    typed = [F.get(values, i) if i < 2 else F.get(values, i).try_cast("double") for i in range(len(fields))]
    return lines.select("path", *(value.alias(name) for name, value in zip(fields, typed)))


def plain_record(n: int) -> str:
    """Pattern of a line with two fields of text and ``n - 2`` numbers, and nothing in it to unquote or trim."""
    text = r'[^",\x00-\x20]*'
    # once a number is found no part of it is given back, or lines that don't fit would take very long
    return rf"^{text},{text}(?:,(?>{DECIMAL}|NaN|-?Infinity)){{{n - 2}}}\r?\z"


def read_hour_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed hourly records from export files, with the ``path`` of each one's file.

    A file's first line is dropped. Enclosing quotes and control characters or spaces at the ends are no part of a
    value. With ``strict`` a line with another number of fields, or with an empty or non-numeric
    value where a number belongs, fails the read whichever columns a job uses; otherwise such values are null.
    """
    return _read_export(spark, path, HOUR_FIELDS, strict)


def read_day_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed daily records from export files, read like hourly ones."""
    return _read_export(spark, path, DAY_FIELDS, strict)


def check_complete(df: DataFrame) -> int:
    """Read every column of ``df`` and return the number of rows with a null in any column."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return int(df.agg(F.count_if(any_null)).first()[0])


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files split at every comma, nothing else: ``fields``."""
    return spark.read.text(path).select(F.split("value", ",", -1).alias("fields"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_id, doc_id, line_no, text, path)`` in reading order.

    Files are numbered by path; ``line_id`` orders files, then lines. Lines are those that
    ``spark.read.text`` finds. Files of up to ``SMALL_FILE`` bytes are read whole, by one task
    each, which numbers their lines at once. Larger ones are read in blocks by several tasks.
    """
    files = spark.read.format("binaryFile").load(path)
    in_blocks = (F.col("_metadata.file_size") > SMALL_FILE) | F.col("_metadata.file_name").rlike(COMPRESSED)
    lines = _lines_of_whole_files(files.where(~in_blocks))
    # only names are read here, and none if all files are small
    large = [re.sub(r"([\\*?{}\[\]])", r"\\\1", row.path) for row in files.where(in_blocks).select("path").collect()]
    if large:
        lines = lines.unionByName(_lines_of_blocks(spark.read.text(large)))
    # a left join, which is left out where a job uses neither number of the file
    numbers = lines.select("path").distinct().select("path", F.dense_rank().over(Window.orderBy("path")).cast("long").alias("doc_id"))
    return lines.join(numbers, "path", "left").select(
        (F.shiftleft("doc_id", 32) + F.col("line_no") - 1).alias("line_id"), "doc_id", "line_no", "text", "path"
    )


def _lines_of_whole_files(files: DataFrame) -> DataFrame:
    """Numbered lines ``(path, line_no, text)`` of files given with their ``content``."""
    content, mark = F.col("content"), F.lit(b"\xef\xbb\xbf")
    content = F.when(F.startswith(content, mark), F.substring(content, 4, SMALL_FILE)).otherwise(content)
    # one character stands for each byte, so that bytes come through which are no UTF-8
    text = F.decode(content, "ISO-8859-1")
    text = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    split = files.select(F.col("_metadata.file_path").alias("path"), F.split(text, "\n", -1).alias("lines"))
    # nothing follows the last line end
    lines = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    return split.select("path", F.posexplode(lines).alias("place", "line")).select(
        "path", (F.col("place") + 1).cast("long").alias("line_no"), F.encode("line", "ISO-8859-1").cast("string").alias("text")
    )


def _lines_of_blocks(lines: DataFrame) -> DataFrame:
    """Numbered lines ``(path, line_no, text)`` of files read line by line.

    A line's number is its place in its block plus the lines of the blocks before
    it, so only one row per block is ever ranked.
    """
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    blocks = blocks.select("path", "block", shift.alias("shift"))
    # few rows: one for each block, and each file here fills one at least, so the text stays where it was read
    return lines.join(F.broadcast(blocks), ["path", "block"]).select("path", (F.col("place") + F.col("shift") + 1).alias("line_no"), "text")

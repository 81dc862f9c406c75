"""What every job of this package means by a word, and how task code gets its texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import scratch_path

#: ASCII white space; everything between two runs of it is a word.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def texts(column: pa.Array) -> list[str]:
    """The column's strings, with empty ones for nulls."""
    return column.fill_null("").to_pylist()


def batches(source: Iterator[pa.RecordBatch], most_chars: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of incoming batches with a column ``text`` that hold about ``most_chars`` bytes of
    text each, or one longer text, so that very long documents don't add up in a worker."""
    for batch in source:
        start = size = 0
        for row, length in enumerate(pa.compute.binary_length(batch.column("text")).fill_null(0).to_pylist()):
            if size and size + length > most_chars:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as a table in the session's shared checkpoint folder and read again:
    later steps start from files that outlive any executor."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

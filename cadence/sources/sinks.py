"""Writing results: ordered text folders and keyed Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(*cols: Column) -> Column:
    """Render columns as one ``(a,b,...)`` line; arrays of structs nest as
    ``[(x,y),(x,y)]``."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(c.cast("string"), F.lit("null")))
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def pairs_text(c: Column) -> Column:
    """Render an array of two-field structs as ``[(a,b),(a,b)]``."""
    items = F.transform(
        c, lambda p: F.concat(F.lit("("), p.getField("hr").cast("string"), F.lit(","),
                              p.getField("cnt").cast("string"), F.lit(")"))
    )
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def write_ordered_text(df: DataFrame, path: str, line: Column, order: list[Column]) -> None:
    """Write one text line per row to the new folder ``path``, globally ordered by ``order``.

    ``orderBy`` range-partitions the rows, so each output file holds one
    contiguous slice of the order and files read in name order give the whole
    order; no single task sorts everything.
    """
    df.orderBy(*order).select(line.alias("value")).write.text(path)


def write_keyed_table(
    df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None
) -> None:
    """Write a table to the new folder ``path``, clustered by its key: rows are hash-partitioned on the key and
    sorted within files, so later key lookups and merges read few row groups."""
    writer = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""A stored word index of the corpus that finds phrases without reading the texts again, and word pairs.

The index numbers the words of the whole corpus, document by document and line by line. It has two
tables: ``words`` holds each word's places within a document and block of ``BLOCK`` places, as the gaps
between them, in folders by a hash of the word; ``lines`` holds the place of each line's first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.text import plain_words
from cadence.session import scratch_path

#: Places in a block: what one group of a search holds at most.
BLOCK = 1 << 16
#: Folders that the words are dealt to.
FOLDERS = 64


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(lines: DataFrame, path: str) -> None:
    """Store the index of ``lines`` (``doc_id, line_id, text``) in a new folder.

    Lines are sorted in ranges, so a document of any length is shared among tasks. Running sums within
    ranges and a small table of range totals give every line the place of its first word.
    """
    spark = lines.sparkSession
    ordered = lines.select(F.col("doc_id").cast("long"), "line_id", plain_words(F.col("text")).alias("words"))
    ordered = ordered.repartitionByRange("doc_id", "line_id").withColumn("range", F.spark_partition_id())
    ordered.write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered")
    size = F.size("words").cast("long")
    totals = ordered.groupBy("range").agg(F.sum(size).alias("n"))
    # one row for each range
    before = totals.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    within = F.sum(size).over(Window.partitionBy("range").orderBy("doc_id", "line_id")) - size
    placed = ordered.withColumn("within", within).join(F.broadcast(before), "range")
    placed = placed.where(size > 0).select("doc_id", "line_id", (F.col("before") + F.col("within")).alias("first"), "words")
    placed.select("doc_id", "line_id", "first", F.size("words").alias("n")).write.parquet(f"{path}/lines")
    found = placed.select("doc_id", "first", F.posexplode("words").alias("word_no", "word"))
    place = F.col("first") + F.col("word_no")
    block = F.floor(place / BLOCK).alias("block")
    lists = found.groupBy(F.col("word"), "doc_id", block).agg(F.sort_array(F.collect_list((place % BLOCK).cast("int"))).alias("at"))
    gaps = F.transform("at", lambda x, i: x - F.coalesce(F.get("at", i - 1), F.lit(0)))
    stored = lists.select("word", "doc_id", "block", gaps.alias("gaps"), _folder(F.col("word")).alias("folder"))
    stored.repartition("folder", F.pmod(F.xxhash64("doc_id", "block"), F.lit(16))).sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(f"{path}/words")


def _places(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, doc_id, block, at)`` from the stored lists, with gaps added up to places."""
    for batch in source:
        gaps = batch.column("gaps")
        ends = gaps.offsets.to_numpy() - gaps.offsets[0].as_py()
        total = np.append(0, np.cumsum(gaps.flatten().to_numpy(), dtype=np.int64))
        at = total[1:] - np.repeat(total[ends[:-1]], np.diff(ends))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("word", "doc_id", "block")), lists], ["word", "doc_id", "block", "at"])


def find_phrases(spark: SparkSession, path: str, phrases: list[str]) -> DataFrame:
    """Return ``(phrase, doc_id, line_id, word_no)`` for each place where a phrase occurs, from the index at ``path``.

    A phrase occurs where its words follow one another in a document, over line ends and lines without words too. Only the folders of
    its words are read. Each word's places, less the word's own place in the phrase, are possible starts; a start
    that all words agree on is an occurrence. Blocks that lack one of the words drop out before their places are compared.
    """
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", plain_words(F.col("phrase")).alias("words"))
    parts = asked.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("part", "word")).withColumn("folder", _folder(F.col("word")))
    known = parts.select("word", "folder").distinct().collect()
    stored = spark.read.schema("word string, doc_id long, block long, gaps array<int>, folder int").parquet(f"{path}/words")
    stored = stored.where(F.col("folder").isin([row.folder for row in known]) & F.col("word").isin([row.word for row in known]))
    starts = F.transform("at", lambda x: x - F.col("part"))
    places = stored.select("word", "doc_id", "block", "gaps").mapInArrow(_places, "word string, doc_id long, block long, at array<int>")
    # the words asked for, as few as the caller's phrases have
    rows = places.join(F.broadcast(parts.drop("folder")), "word")
    rows = rows.select("phrase", "length", "part", "doc_id", "block", starts.alias("starts"))
    # starts before the block belong to the one before it
    own = F.struct(F.col("block"), F.filter("starts", lambda x: x >= 0).alias("starts"))
    spill = F.struct((F.col("block") - 1).alias("block"), F.transform(F.filter("starts", lambda x: x < 0), lambda x: x + BLOCK).alias("starts"))
    rows = rows.select("phrase", "length", "part", "doc_id", F.inline(F.array(own, spill))).where(F.size("starts") > 0)
    both = rows.groupBy("phrase", "length", "doc_id", "block").agg(F.count_distinct("part").alias("parts"), F.collect_list("starts").alias("starts"))
    ordered = both.where(F.col("parts") == F.col("length")).withColumn("starts", F.sort_array(F.flatten("starts")))
    # each word gives a start at most once, so an agreed start stands there as often as the phrase has words
    agreed = F.filter("starts", lambda x, i: F.get("starts", i + F.col("length") - 1) == x)
    hits = ordered.select("phrase", "doc_id", F.explode(F.transform(agreed, lambda x: x + F.col("block") * BLOCK)).alias("place"))
    return _lines_of(hits, spark.read.parquet(f"{path}/lines"))


def _lines_of(hits: DataFrame, lines: DataFrame) -> DataFrame:
    """The line that holds each place, and the word's number there: one ordered pass over the lines and hits of each block."""
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor((F.col("first") + F.col("n") - 1) / BLOCK))
    lines = lines.select(F.explode(blocks).alias("block"), F.col("first").alias("place"), "line_id")
    hits = hits.withColumn("block", F.floor(F.col("place") / BLOCK))
    lines = lines.join(hits.select("block").distinct(), "block", "left_semi")
    every = hits.unionByName(lines, allowMissingColumns=True)
    order = Window.partitionBy("block").orderBy("place", F.col("line_id").isNull())
    line = F.last(F.when(F.col("line_id").isNotNull(), F.struct("line_id", "place")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = every.withColumn("line", line).where("phrase is not null")
    return found.select("phrase", "doc_id", "line.line_id", (F.col("place") - F.col("line.place")).cast("int").alias("word_no"))


def phrase_search(lines: DataFrame, phrases: list[str]) -> DataFrame:
    """Index ``lines`` in the checkpoint folder and find the phrases there."""
    path = scratch_path(lines.sparkSession, "word-index")
    write_index(lines, path)
    return find_phrases(lines.sparkSession, path, phrases)


def word_pairs(lines: DataFrame, least_count: int = 2, least_score: float = 10.83) -> DataFrame:
    """Return ``(word, next_word, count, score)``: neighbouring words of a line that stand together more often than chance would put them.

    ``score`` is the log-likelihood ratio of the pair against independent words; 10.83 is reached by chance in one of 1,000 cases. Pairs are
    counted before they are shuffled. The totals of first and second words come from those counts, not from the texts.
    """
    spark = lines.sparkSession
    found = plain_words(F.col("text"))
    pairs = F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("word"), b.alias("next_word")))
    path = scratch_path(spark, "word-pairs")
    lines.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count("*").alias("count")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = float(counts.agg(F.sum("count")).first()[0] or 0)
    firsts = counts.groupBy("word").agg(F.sum("count").cast("double").alias("a"))
    seconds = counts.groupBy("next_word").agg(F.sum("count").cast("double").alias("b"))
    rows = counts.where(F.col("count") >= least_count).join(firsts, "word").join(seconds, "next_word")
    n, a, b = F.col("count").cast("double"), F.col("a"), F.col("b")
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    score = 2 * reduce(Column.__add__, [F.when(seen > 0, seen * F.log(seen * total / product)).otherwise(0.0) for seen, product in cells])
    return rows.where(n * total > a * b).select("word", "next_word", "count", score.alias("score")).where(F.col("score") >= least_score)

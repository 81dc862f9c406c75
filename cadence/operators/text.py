"""Word statistics over a corpus of text lines ``(line_id, doc_id, line_no, text)``.

Reading order is ``line_id`` ascending, then tokens left to right.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from cadence.functions.text import plain_words, trim_controls, word_tokens


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per kept token occurrence: ``word`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(word_tokens(F.col("text"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every word, most frequent first, then by word."""
    counts = words(lines).groupBy("word").agg(F.count("*").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def top_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words after trimming each token's edges.

    Counting is a partial-then-final aggregation; the top ``k`` comes from a
    per-partition top-k, and ranking runs over at most ``k`` rows.
    """
    trimmed = words(lines).select(trim_controls(F.col("word")).alias("word"))
    counts = trimmed.groupBy("word").agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def word_count_by_doc(lines: DataFrame) -> DataFrame:
    """Occurrences of each word within each document."""
    return words(lines, "doc_id").groupBy("doc_id", "word").agg(F.count("*").alias("count"))


def _line_blocks(lines: DataFrame, blocks: int) -> DataFrame:
    """Assign each line to one of about ``blocks`` contiguous ranges of ``line_id``.

    Range boundaries are approximate quantiles of ``line_id``, so blocks hold
    similar numbers of lines whatever the spacing of the ids. The mapping from
    id to block is monotone, which is all that numbering needs.
    """
    if blocks <= 1:
        return lines.withColumn("block", F.lit(0.0))
    probs = [i / blocks for i in range(1, blocks)]
    bounds = lines.agg(F.percentile_approx(F.col("line_id").cast("double"), probs, 10000)).first()[0]
    if not bounds:
        return lines.withColumn("block", F.lit(0.0))
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    with_id = lines.withColumn("_id_d", F.col("line_id").cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_id_d", outputCol="block").transform(with_id)
    return bucketed.drop("_id_d")


def token_positions(lines: DataFrame, blocks: int | None = None) -> DataFrame:
    """Number every kept token with its 0-based position in reading order.

    A global running count over one ordered window would pull every line through
    one task. Instead lines are cut into ranges of ``line_id`` (blocks): each
    block's token total is summed (one row per block), the few block totals are
    turned into block offsets, and each line's offset inside its block comes from
    a running sum partitioned by block. ``posexplode`` then adds the index within
    the line. The result does not depend on the input's partitioning.
    """
    spark = lines.sparkSession
    if blocks is None:
        # several for each task, so that hashing them to tasks evens out
        blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    toks = lines.select("line_id", word_tokens(F.col("text")).alias("tokens"))
    toks = toks.withColumn("n", F.size("tokens").cast("long"))
    toks = _line_blocks(toks, blocks)
    block_totals = toks.groupBy("block").agg(F.sum("n").alias("block_n"))
    # At most `blocks` rows: a single ordered window over them is cheap.
    block_offsets = block_totals.select(
        "block",
        (F.sum("block_n").over(Window.orderBy("block")) - F.col("block_n")).alias("block_offset"),
    )
    within = Window.partitionBy("block").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines_off = toks.withColumn("line_offset", F.sum("n").over(within) - F.col("n"))
    placed = lines_off.join(F.broadcast(block_offsets), "block")
    return placed.select(
        "line_id",
        "block_offset",
        "line_offset",
        F.posexplode("tokens").alias("pos", "word"),
    ).select(
        (F.col("block_offset") + F.col("line_offset") + F.col("pos")).cast("long").alias("position"),
        "word",
        "line_id",
    )


def last_word_position(positions: DataFrame) -> DataFrame:
    """The largest position of each word."""
    return positions.groupBy("word").agg(F.max("position").alias("last_position"))


def corpus_size(lines: DataFrame) -> dict:
    """Lines, documents, kept tokens and distinct words, as driver scalars."""
    row = lines.agg(
        F.count("*").alias("lines"),
        F.count_distinct("doc_id").alias("docs"),
        F.sum(F.size(word_tokens(F.col("text")))).alias("tokens"),
    ).first()
    distinct_words = words(lines).select("word").distinct().count()
    return {
        "lines": int(row["lines"]),
        "docs": int(row["docs"]),
        "tokens": int(row["tokens"] or 0),
        "distinct_words": int(distinct_words),
    }


def vocabulary_size(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    s = corpus_size(lines)
    return spark.createDataFrame(
        [(s["lines"], s["docs"], s["tokens"], s["distinct_words"])],
        "lines bigint, docs bigint, tokens bigint, distinct_words bigint",
    )


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct words estimated with HyperLogLog++ (relative error ``rsd``), and
    the exact number of kept tokens, in one aggregation pass."""
    return words(lines).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words_estimate"),
        F.count("*").alias("tokens"),
    )


def approx_top_words(lines: DataFrame, support: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Words that make up at least ``support`` of all kept tokens, with approximate counts.

    Every task keeps a frequent-items sketch of about ``tracked`` words, which Spark merges. Estimates
    are off by at most 3.5 / ``tracked`` of all tokens and never too low, so no
    frequent word is missed, whatever the number of different words.
    """
    top = words(lines).agg(F.expr(f"approx_top_k(word, {int(1 / support) + 1}, {tracked})").alias("top"), F.count("*").alias("tokens"))
    found = top.select("tokens", F.inline("top").alias("word", "count_estimate"))
    return found.where(F.col("count_estimate") >= support * F.col("tokens")).select("word", "count_estimate")


def doc_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each document apart: those frequent in it and rare elsewhere.

    Words are runs of letters, marks and numbers of the lower-cased lines. A word scores its count times the
    natural logarithm of all documents over those with the word. Document counts are
    joined back by word, so a word that every document has never gathers in one task.
    """
    documents = lines.select("doc_id").distinct().count()
    counts = lines.select("doc_id", F.explode(plain_words(F.col("text"))).alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("count"))
    spread = counts.groupBy("word").agg(F.count("*").alias("documents"))
    score = F.round(F.col("count") * F.log(F.lit(float(documents)) / F.col("documents")), 6)
    rows = counts.join(spread, "word").withColumn("score", score).where("score > 0")
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("doc_id", "rank", "word", "count", "score")

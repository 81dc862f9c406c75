"""Mix sources to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.text import saved, words

#: Hash bits that one histogram resolves.
BITS = 12
LEVELS = 5
#: A document is repeated at most so many times.
MOST_REPEATS = 3


def targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix wants of each source.

    Sources in code point order, null last, weigh ``weights``, repeating. They share the size of all
    sources by weight, but none gets over ``most`` times its own size; what that leaves is shared
    again by weight among the others until none is above. With sources ordered by size per weight
    that end state is a running sum: those before some point are full, the rest share what is left.
    This works on one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = rows.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
    rows = rows.withColumn("full", F.col("source_size") * float(most))
    later = everything.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = later.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("full").over(before), F.lit(0.0)).alias("given"),
        F.sum("weight").over(later.rowsBetween(0, Window.unboundedFollowing)).alias("left"),
    ).withColumn("share", (F.col("total") - F.col("given")) / F.col("left"))
    # the share of one unit of weight, at the first source that it doesn't fill
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("full"), F.struct("given", "share"))).over(everything)["share"]
    return rows.select("source", "source_size", F.least("full", F.col("weight") * level).alias("target"))


def hash_part(level: int) -> Column:
    """The bits of a document's hash that the histogram of this level counts by."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``size`` is the number of words, 0 for a null
    text. ``taken`` is how many words the mix takes of the document, repeats counted: every document
    of a source as many whole times as the target holds the source, and once more those whose hash
    lies below the source's threshold. As thresholds only rise with the budget, a smaller mix lies within a larger one.

    Thresholds come from histograms: sizes summed by source and leading hash bits show the bucket in
    which the budget ends, then only that bucket is counted by its next bits. Documents are
    never sorted. The last bucket, in practice one document, is taken if that comes nearer to the
    target. The hash depends on ``doc_id`` alone, or on the text of rows without one, so reruns agree; rows with equal
    ids are taken together.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size"), document_hash().alias("hash")), "document-sizes")
    ends, level = thresholds(sized, weights, most)
    taken = F.col("size") * times(level, F.col("hash"))
    return sized.select("*", source_key()).join(ends, "key").select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def word_count() -> Column:
    return F.size(words(F.col("text"))).cast("long")


def document_hash() -> Column:
    """A hash of the document's id, or of its text if it has none."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))


def source_key() -> Column:
    """The source in a form that joins null to null."""
    return F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("key")


def times(level: int, hashed: Column) -> Column:
    """How often a document with this hash is taken whole, by its source's threshold."""
    own = F.shiftrightunsigned(hashed, 64 - BITS * (level + 1))
    below = (own < F.col("prefix")) | ((own == F.col("prefix")) & F.col("last"))
    return F.col("whole") + below.cast("long")


def thresholds(sized: DataFrame, weights: tuple[int, ...], most: int) -> tuple[DataFrame, int]:
    """A row for each source with its threshold, and the histogram level that the thresholds reach.

    ``sized`` is a written table of ``source``, ``size`` and ``hash``.
    """
    goals = saved(targets(sized, weights, most), "source-targets")
    whole = F.coalesce(F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most)).cast("long"), F.lit(0))
    ends = goals.select(
        source_key(),
        "source_size",
        "target",
        whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("prefix"),
        F.lit(None).cast("boolean").alias("last"),
    )
    rows = sized.select("*", source_key())
    for level in range(LEVELS):
        ends = saved(_refined(rows, ends, level), "thresholds")
        if ends.where("documents > 1").isEmpty() or level == LEVELS - 1:
            break
        ends = ends.drop("documents")
    return ends, level


def _refined(rows: DataFrame, ends: DataFrame, level: int) -> DataFrame:
    """Each source's threshold with the next bits of the hash: the bucket in which its budget ends.

    ``budget`` becomes what is left for that bucket, ``last`` whether all of it comes nearer to the
    budget than none of it, ``documents`` how many it holds.
    """
    inside = rows.join(ends.select("key", "prefix"), "key")
    if level:
        inside = inside.where(F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("prefix"))
    counts = inside.groupBy("key", hash_part(level).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    running = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
    counts = counts.withColumn("upto", running).join(ends.select("key", "budget"), "key")
    # the first bucket that reaches the budget; rounding can leave the last one just short of it
    found = counts.groupBy("key").agg(
        F.coalesce(
            F.min(F.when(F.col("upto") >= F.col("budget"), F.struct("bucket", "upto", "words", "n"))),
            F.max(F.struct("bucket", "upto", "words", "n")),
        ).alias("end")
    )
    left = F.col("budget") - (F.col("end.upto") - F.col("end.words"))
    return ends.join(found, "key").select(
        "key",
        "source_size",
        "target",
        "whole",
        left.alias("budget"),
        (F.shiftleft("prefix", BITS) + F.col("end.bucket")).alias("prefix"),
        (2 * left > F.col("end.words")).alias("last"),
        F.col("end.n").alias("documents"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it. Documents without words are never taken.

    Only the thresholds, one row for each source, are joined to the texts, which stay where they were
    read as long as Spark finds that table small enough to send around.
    """
    sized = saved(docs.select("source", word_count().alias("size"), document_hash().alias("hash")), "document-sizes")
    ends, level = thresholds(sized, weights, most)
    # packed into one column, so that names can't clash
    rows = docs.select(F.struct(*docs.columns).alias("row"), source_key(), document_hash().alias("hash"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    taken = rows.where("worded").join(ends, "key").select("row", times(level, F.col("hash")).alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources with weights 1, 2, 3, repeating, takes."""
    return mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Word counts kept in a stored table while documents come and go.

Each change carries the lines of one document and adds its words or takes them away. Counts are sums of
signed rows, so changes may arrive in any order, even a withdrawal before its addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import word_tokens
from cadence.streaming.keyed_table import BATCH, KeyedTable

ADDED, WITHDRAWN = "added", "withdrawn"


class WordTotals:
    """The table below ``path``: counts by word, and the changes that they contain."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.applied = KeyedTable(spark, f"{self.path}/applied", ["doc_id", "change"])
        self.counts = KeyedTable(spark, f"{self.path}/counts", ["word"])

    def apply(self, changes: DataFrame) -> None:
        """Apply changes ``(doc_id, change, line_id, text)``, a row for each line; those that were applied before are ignored.

        Only the documents that change are counted. The batch counts once its changes are recorded; one that failed
        before that never does, as its number isn't used again.
        """
        changes = changes.dropDuplicates(["doc_id", "change", "line_id"])
        before = self.applied.stored()
        if before is not None:
            changes = changes.join(before.select("doc_id", "change"), ["doc_id", "change"], "left_anti")
        batch = max([*self.applied.batches(), *self.counts.batches()], default=-1) + 1
        sign = F.when(F.col("change") == ADDED, 1).otherwise(-1)
        words = changes.select(sign.alias("sign"), F.explode(word_tokens(F.col("text"))).alias("word"))
        counts = words.groupBy("word").agg(F.sum("sign").alias("count")).where("count != 0")
        self.counts.write_batch(counts, batch)
        self.applied.write_batch(changes.select("doc_id", "change").distinct(), batch)

    def current(self) -> DataFrame:
        """``(word, count)`` of every word that still occurs."""
        return self._sums().where("count > 0")

    def compact(self) -> None:
        """Keep the sums in place of the batches, one row for each word.

        Words whose additions are still to come keep their negative counts.
        """
        last = max(self.applied.batches(), default=None)
        if last is not None:
            self.counts.replace(self._sums().withColumn(BATCH, F.lit(last).cast("long")))

    def _sums(self) -> DataFrame:
        counts, applied = self.counts.stored(), self.applied.stored()
        if counts is None or applied is None:
            return self.spark.createDataFrame([], "word string, count bigint")
        counts = counts.join(applied.select(BATCH).distinct(), BATCH, "left_semi")
        return counts.groupBy("word").agg(F.sum("count").alias("count")).where("count != 0")

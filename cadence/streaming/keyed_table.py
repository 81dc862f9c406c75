"""A keyed table updated in batches, readable as one current row per key.

Each batch is written to its own partition folder (``batch=<id>``). Writing a
batch again replaces exactly that folder (dynamic partition overwrite), so a
replayed batch changes nothing; a failed write commits nothing. Reading merges
the batches: per key, the row with the largest version column wins (for
upserts, ``loaded_at``), then the later batch. With this merge-on-read layout
a batch costs only its own size. :meth:`KeyedTable.compact` merges the batches
into one row per key when they have become many.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], version_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.version_col = version_col

    @property
    def data_path(self) -> str:
        """The folder of the batches written since the last compaction."""
        made = read_if_there(self.spark, f"{self.path}/compactions")
        return f"{self.path}/data" if made is None else f"{self.path}/{made.agg(F.max_by('folder', 'number')).first()[0]}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as batch ``batch_id`` (replacing an earlier attempt)."""
        (
            rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.data_path)
        )

    def stored(self) -> DataFrame | None:
        """All rows that count, each with its batch."""
        path = self.data_path
        batches, merged = read_if_there(self.spark, path), read_if_there(self.spark, f"{path}-merged")
        return merged.unionByName(batches) if merged is not None and batches is not None else batches if merged is None else merged

    def current(self) -> DataFrame | None:
        """One row per key: the highest version, then the latest batch."""
        rows = self._latest()
        return None if rows is None else rows.drop(BATCH)

    def compact(self, more_than: int = 0) -> None:
        """Merge the batches into one row per key, if more than ``more_than`` were written since the last time.

        Rows keep the number of their batch, so one that is applied again later still changes nothing. Only
        call this while nobody writes. The old folders are no longer read and may be deleted.
        """
        written = read_if_there(self.spark, self.data_path)
        if written is not None and written.select(BATCH).distinct().count() > more_than:
            self.replace(self._latest())

    def replace(self, rows: DataFrame) -> None:
        """Let ``rows``, each with its batch, take the place of all that is stored.

        They count once their folder is recorded; after a failure before that the old ones do.
        """
        made = read_if_there(self.spark, f"{self.path}/compactions")
        number = 1 if made is None else made.agg(F.max("number")).first()[0] + 1
        folder = f"data-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}-merged")
        record = self.spark.createDataFrame([(number, folder)], "number int, folder string")
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/compactions")

    def _latest(self) -> DataFrame | None:
        rows = self.stored()
        if rows is None:
            return None
        order = [F.col(self.version_col).desc()] if self.version_col else []
        order.append(F.col(BATCH).desc())
        w = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")

    def batches(self) -> list[int]:
        rows = self.stored()
        if rows is None:
            return []
        return sorted(r[0] for r in rows.select(BATCH).distinct().collect())


class Progress:
    """The applied batches of a job, kept as an append-only table of batch ids
    next to its output so that a restarted job knows where to go on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self) -> int | None:
        stored = read_if_there(self.spark, self.path)
        v = None if stored is None else stored.agg(F.max("batch")).first()[0]
        return None if v is None else int(v)

    def record(self, batch_ids: list[int]) -> None:
        rows = self.spark.createDataFrame([(int(i),) for i in batch_ids], "batch long")
        rows.coalesce(1).write.mode("append").parquet(self.path)

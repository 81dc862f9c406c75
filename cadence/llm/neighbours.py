"""Approximate nearest neighbours: pruned graphs over shards of the vectors, searched by beams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors in a shard, about; a task holds one shard and its graph.
SHARD_ROWS = 10_000
DEGREE = 32
BEAM = 64
#: How much nearer to a kept neighbour than to the vector itself a candidate must be to be dropped, less one.
SLACK = 1.2
#: Vectors inserted or queries searched together.
BLOCK = 512


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``a`` and its own rows of ``b``."""
    gap = b - a[:, None]
    return np.einsum("ijk,ijk->ij", gap, gap)


class Graph:
    """A directed graph over vectors that leads a greedy search to the nearest of them.

    Vectors are inserted in random order, a block at a time. A beam search from the middle proposes
    neighbours for each; pruning keeps the nearest and drops those that a kept one already covers, with
    some slack, so that edges point in all directions and some reach far. Edges are then led back,
    and vectors with too many are pruned again. A second pass with the whole graph mends early choices.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK):
        self.vectors, self.degree, self.beam, self.slack = vectors, degree, beam, slack
        count = len(vectors)
        self.edges = np.full((count, degree), -1)
        self.entry = int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))
        order = np.random.default_rng(0).permutation(count)
        for _ in range(2):
            start = 0
            while start < count:
                # the first blocks are small, as they find few vectors in the graph
                block = order[start : start + min(BLOCK, max(8, start))]
                self._insert(block)
                start += len(block)

    def _insert(self, block: np.ndarray) -> None:
        found, _ = self.search(self.vectors[block], self.beam)
        peers = np.broadcast_to(block[:8], (len(block), min(8, len(block))))
        self.edges[block] = self._pruned(block, np.concatenate([found, self.edges[block], peers], axis=1))
        to, source = self.edges[block].ravel(), np.repeat(block, self.degree)
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        heads, first, sizes = np.unique(to, return_index=True, return_counts=True)
        for begin in range(0, len(heads), BLOCK):
            part = slice(begin, begin + BLOCK)
            more = np.full((len(heads[part]), sizes[part].max()), -1)
            row = np.repeat(np.arange(len(heads[part])), sizes[part])
            column = np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
            more[row, column] = source[first[part][0] : first[part][0] + len(row)]
            self.edges[heads[part]] = self._pruned(heads[part], np.concatenate([self.edges[heads[part]], more], axis=1))

    def _pruned(self, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
        """At most ``degree`` of each node's options: always the nearest left, less those it covers."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        options[options == nodes[:, None]] = -1
        points = self.vectors[options]
        away = np.where(options < 0, np.inf, squares(self.vectors[nodes], points))
        kept = np.full((len(nodes), self.degree), -1)
        rows = np.arange(len(nodes))
        for k in range(self.degree):
            best = away.argmin(axis=1)
            left = np.isfinite(away[rows, best])
            if not left.any():
                break
            kept[left, k] = options[left, best[left]]
            covered = self.slack**2 * squares(points[rows, best], points) <= away
            away[covered] = np.inf
            away[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` vectors nearest to each query that a greedy search meets, nearest first, -1 for none,
        and their squared distances."""
        count = len(queries)
        rows = np.arange(count)
        nodes = np.full((count, beam), -1)
        away = np.full((count, beam), np.inf)
        done = np.ones((count, beam), bool)
        nodes[:, 0], done[:, 0] = self.entry, False
        away[:, 0] = squares(queries, np.broadcast_to(self.vectors[self.entry], (count, 1, queries.shape[1])))[:, 0]
        while True:
            active = rows[~done.all(axis=1)]
            if not len(active):
                return nodes, away
            turn = np.argmin(np.where(done[active], np.inf, away[active]), axis=1)
            done[active, turn] = True
            new = self.edges[nodes[active, turn]]
            known = (new < 0) | (new[:, :, None] == nodes[active][:, None, :]).any(axis=2)
            distance = np.where(known, np.inf, squares(queries[active], self.vectors[new]))
            all_nodes = np.concatenate([nodes[active], new], axis=1)
            all_away = np.concatenate([away[active], distance], axis=1)
            all_done = np.concatenate([done[active], known], axis=1)
            order = np.argsort(all_away, axis=1, kind="stable")[:, :beam]
            nodes[active], away[active], done[active] = (np.take_along_axis(x, order, axis=1) for x in (all_nodes, all_away, all_done))
            done[active] |= np.isinf(away[active])


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)``: for each query the ``k`` nearest vectors found but its own row.

    Both tables need ``vec_id`` and ``embedding``, an array of floats or doubles. ``score`` is the Euclidean distance in double
    precision, ``rank`` counts from 1, ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; vectors of different lengths are never compared.

    Equal vectors are one point of the graph, with the ``k + 1`` smallest ids, of which no query
    can return more. Points are dealt at random into shards of about ``shard_rows``. A task builds the graph of
    a shard and then searches it for all queries, which reach it in blocks; the best of all shards are the result.
    """
    vectors, queries = (
        x.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        for x in (vectors, queries)
    )
    shards = max(1, round(vectors.count() / shard_rows))
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    points = points.select(shard.alias("shard"), F.size("embedding").alias("length"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = queries.distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("embedding").alias("length"), F.lit(True).alias("query"), "vec_id", "embedding"
    )
    rows = points.union(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "length", "query", "embedding", "vec_id")

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index = None, [], None
        for batch in source:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            cuts = np.flatnonzero((np.diff(keys, axis=0, prepend=keys[:1] - 1) != 0).any(axis=1))
            for begin, end in zip(cuts, [*cuts[1:], len(keys)]):
                shard, length, query = keys[begin].tolist()
                if current != (shard, length):
                    current, parts, index = (shard, length), [], None
                ids = batch.column(3)[begin:end].to_numpy(zero_copy_only=False)
                points = batch.column(4)[begin:end].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                if not query:
                    parts.append((ids, points))
                elif parts or index:
                    index = index or Index(*map(np.concatenate, zip(*parts)))
                    parts = []
                    for start in range(0, len(ids), BLOCK):
                        yield index.answers(ids[start : start + BLOCK], points[start : start + BLOCK], k, beam)

    kind = vectors.schema["vec_id"].dataType
    schema = T.StructType().add("query_id", kind).add("vec_id", kind).add("score", "double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = rows.mapInArrow(searched, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


class Index:
    """A graph over the distinct vectors of a shard, and the ids of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """Equal vectors must be neighbours, in the order of their ids."""
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.ids, self.vectors = ids, vectors[new]
        self.first = np.append(np.flatnonzero(new), len(ids))
        self.graph = Graph(self.vectors.astype(np.float32))

    def answers(self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pa.RecordBatch:
        """The ``k`` nearest other ids of each query, by exact distances to all vectors that the search met."""
        nodes, _ = self.graph.search(queries.astype(np.float32), max(beam, 2 * k))
        away = np.where(nodes < 0, np.inf, np.sqrt(squares(queries, self.vectors[nodes])))
        found: list[tuple] = []
        for query, near, gaps in zip(ids.tolist(), nodes, away):
            options = []
            for node in np.argsort(gaps, kind="stable")[: 2 * k]:
                if gaps[node] < np.inf:
                    options += [(gaps[node], x) for x in self.ids[self.first[near[node]] : self.first[near[node] + 1]].tolist() if x != query]
            found += [(query, x, gap) for gap, x in sorted(options)[:k]]
        columns = list(zip(*found)) or [(), (), ()]
        kind = pa.from_numpy_dtype(ids.dtype)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (kind, kind, pa.float64()))], ["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

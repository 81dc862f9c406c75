"""A Merkle manifest of a dataset: one digest that fixes every document, and short proofs for each of them.

Each source is a tree over its documents, and those trees' tops are the leaves of one more. A parent is the digest of up
to three consecutive children. Trees are built in aligned blocks of leaves, each by a task that appends nodes to a log as
they are completed. Children come before their parents there, so a node's place follows from the sizes
of the subtrees before it, and proofs are read from the log without any index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.text import saved

#: Children of a node, at most.
ARITY = 3
#: Levels that one task builds above the leaves of a block.
LEVELS = 7
#: Characters of a digest in hexadecimal.
WIDTH = 64
#: What a document's leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """The digest of a document's fields: each ``-`` if null, else its length in bytes, ``:`` and its text."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def parent_digest(children: list[bytes]) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def completion_log(leaves: list[bytes], height: int) -> bytes:
    """All nodes of the tree over ``leaves`` in the order in which they are completed, digests in hexadecimal."""
    log: list[bytes] = []
    open_nodes: list[list[bytes]] = [[] for _ in range(height + 1)]

    def complete(level: int, node: bytes) -> None:
        log.append(node)
        open_nodes[level].append(node)
        if level < height and len(open_nodes[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children, open_nodes[level] = open_nodes[level], []
        complete(level + 1, parent_digest(children))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if open_nodes[level]:
            close(level)
    return b"".join(log)


def log_places(level: int, leaves: int) -> np.ndarray:
    """Where in the log of a tree over ``leaves`` leaves the nodes of a level are, from left to right.

    Before a node stand all nodes of the full subtrees to its left, and those below it.
    """
    span = ARITY**level
    left = np.arange(0, leaves, span)
    own = np.minimum(span, leaves - left)
    before, powers = np.zeros_like(left), ARITY ** np.arange(40, dtype=np.int64)
    for power in powers[powers <= leaves]:
        before += left // power
    return before + sum(-(-own // power) for power in powers[: level + 1]) - 1


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while ARITY**height < leaves:
        height += 1
    return height


def siblings(log: bytes, leaves: int, height: int) -> tuple[list[list[str]], list[list[str]]]:
    """For each leaf the digests beside its path to the top, level by level: those to the left, joined, and those to the right."""
    before: list[list[str]] = [[]]
    after: list[list[str]] = [[]]
    text = log.decode()
    for level in reversed(range(height)):
        nodes = [text[WIDTH * k : WIDTH * (k + 1)] for k in log_places(level, leaves).tolist()]
        runs = [nodes[k : k + ARITY] for k in range(0, len(nodes), ARITY)]
        before = [["".join(run[:k]), *before[parent]] for parent, run in enumerate(runs) for k in range(len(run))]
        after = [["".join(run[k + 1 :]), *after[parent]] for parent, run in enumerate(runs) for k in range(len(run))]
    return before, after


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The top that a leaf leads to with these siblings."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda node, near: F.sha2(F.concat(near["before"], node, near["after"]), 256))


# Trees over tables


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with the 0-based ``place`` of each in its ``tree``, by ``order``, and the tree's ``total`` rows.

    Rows are sorted by ranges, which split large trees; a small table of range sizes turns places
    in a range into places in the tree. Equal rows are told apart by a number, so they split too.
    """
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    keys = ["tree", *order, "number"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = saved(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("range", F.shiftright("number", 33))
    ranges = ordered.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    upto = "sum(rows) over (partition by tree order by range)"
    ranges = saved(ranges.selectExpr("tree", "range", f"{upto} - rows - first shift", "sum(rows) over (partition by tree) total"), "ranges")
    return ordered.join(ranges, ["tree", "range"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "range", "shift")


def grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The trees over ``nodes`` (``tree, place, total, digest`` and any more columns), built in blocks.

    Returns tables of blocks, ``(tree, block, parent, total, top, log, members)``: first those over the nodes
    themselves, then those over the tops of these, until every tree ends in one block, whose ``parent`` is -1.
    """
    size = ARITY**levels
    stages = []
    while True:
        kept = [field for field in nodes.schema.fields if field.name not in ("tree", "total", "digest")]

        def build(group: pa.Table) -> pa.Table:
            group = group.sort_by("place").combine_chunks()
            total = group["total"][0].as_py()
            height = height_of(total) if total <= size else levels
            log = completion_log([digest.encode() for digest in group["digest"].to_pylist()], height)
            block = group["place"][0].as_py() // size
            members = pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), group.select([field.name for field in kept]).to_struct_array().combine_chunks())
            return pa.table({
                "tree": group["tree"].slice(0, 1),
                "block": pa.array([block], pa.int64()),
                "parent": pa.array([-1 if total <= size else block], pa.int64()),
                "total": pa.array([total], pa.int64()),
                "top": pa.array([log[-WIDTH:].decode()]),
                "log": pa.array([log], pa.binary()),
                "members": members,
            })

        schema = T.StructType().add("tree", "string").add("block", "long").add("parent", "long").add("total", "long")
        schema = schema.add("top", "string").add("log", "binary").add("members", T.ArrayType(T.StructType(kept)))
        blocks = nodes.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block").applyInArrow(build, schema)
        stages.append(saved(blocks, "manifest-log"))
        nodes = stages[-1].where("parent >= 0").select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest")
        )
        if nodes.isEmpty():
            return stages


def tops(stages: list[DataFrame]) -> DataFrame:
    """``(tree, top)`` of every tree."""
    return reduce(DataFrame.union, [blocks.where("parent < 0").select("tree", "top") for blocks in stages])


def opened(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Every leaf's columns with ``tree``, ``digest`` and its siblings ``before`` and ``after`` on every level up to the root.

    ``above`` has the same two columns for the top of each ``tree``.
    """
    paths = ends = above.select("tree", F.lit(-1).cast("long").alias("parent"), "before", "after")
    for blocks in reversed(stages):
        members = blocks.schema["members"].dataType.elementType

        def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                for row in range(len(batch)):
                    tree, total, log, before, after = (batch.column(name)[row].as_py() for name in ("tree", "total", "log", "before", "after"))
                    inside = batch.column("members").slice(row, 1).flatten()
                    height = height_of(total) if total <= ARITY**levels else levels
                    left, right = siblings(log, len(inside), height)
                    leaves = [log[WIDTH * k : WIDTH * (k + 1)].decode() for k in log_places(0, len(inside)).tolist()]
                    columns = [pa.array([tree] * len(inside), pa.string()), *inside.flatten(), pa.array(leaves, pa.string())]
                    columns += [pa.array([[*own, *more] for own in near], pa.list_(pa.string())) for near, more in ((left, before), (right, after))]
                    yield pa.RecordBatch.from_arrays(columns, names)

        schema = T.StructType([T.StructField("tree", T.StringType()), *members.fields]).add("digest", "string")
        schema = schema.add("before", T.ArrayType(T.StringType())).add("after", T.ArrayType(T.StringType()))
        names = schema.names
        leaves = blocks.select("tree", "parent", "total", "log", "members").join(paths, ["tree", "parent"]).mapInArrow(read, schema)
        paths = leaves.select("tree", F.col("place").alias("parent"), "before", "after").union(ends)
    return leaves


def proofs(docs: DataFrame, levels: int = LEVELS, **more: Column) -> DataFrame:
    """Return ``(doc_id, leaf, subroot, root, before, after)`` and the columns ``more``, a row for each row of ``docs``.

    ``docs`` needs the columns in ``FIELDS``; ``more`` are expressions over it, and ``levels`` sets how many levels one task builds. ``leaf`` is the document's digest, ``subroot``
    its source's and ``root`` that of the whole table. ``before`` and ``after`` hold, for each level up to the root, the digests of
    the siblings to the left and to the right, joined; see ``folded``.

    The leaves of a source stand in the order of their ids, nulls first, equal ids by digest; sources stand in the order of their bytes, a null
    source first. Texts are read once, to be hashed; only digests move after that.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    extra = F.struct(*(value.alias(name) for name, value in more.items())) if more else F.struct(F.lit(0).alias("none"))
    leaves = saved(docs.select(tree.alias("tree"), "doc_id", leaf_digest(*map(F.col, FIELDS)).alias("digest"), extra.alias("more")), "leaves")
    sources = grown(placed(leaves, "doc_id", "digest"), levels)
    subroots = saved(tops(sources), "subroots")
    every = grown(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest")), "source"), levels)
    none = F.array().cast("array<string>")
    above = opened(every, tops(every).select("tree", none.alias("before"), none.alias("after")), levels)
    above = above.join(tops(every), "tree")
    above = saved(above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), "before", "after"), "source-paths")
    rows = opened(sources, above, levels).join(above.select("tree", "subroot", "root"), "tree")
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "before", "after", *(F.col("more")[name].alias(name) for name in more))


def verified(docs: DataFrame, received: Column, levels: int = LEVELS) -> DataFrame:
    """Return ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: whether each document's text arrived as it was listed.

    ``received`` is the text that arrived, an expression over ``docs``. Its digest is led up to a root with the siblings from the
    manifest; any change to the document leads to another root than the manifest's. ``proof_sha256`` is the digest of all siblings, from
    the leaf up and from left to right. An empty table has no rows.
    """
    changed = ~received.eqNullSafe(F.col("text"))
    fields = [received if name == "text" else F.col(name) for name in FIELDS]
    rows = proofs(docs, levels, arrived=F.when(changed, leaf_digest(*fields)))
    proof = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda near: F.concat(near["before"], near["after"])), "")
    found = folded(F.coalesce("arrived", "leaf"), F.col("before"), F.col("after"))
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), found.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the manifest after a transfer that lost the line ends of about half the texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return verified(docs, F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))

"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from cadence.llm.components import components
from cadence.llm.text import batches, saved, texts

#: Fingerprints compared at a time on either side.
TILE = 1024
#: The fingerprint's four 16-bit parts, each with a population count of its own.
PARTS = 4


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = words[start : start + (1 << 16) + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every document, the fingerprint as a signed 64-bit number."""

    def hashed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            bits = np.array([fingerprint(text, shingle_words) for text in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType
    return docs.select("doc_id", "text").mapInArrow(hashed, T.StructType().add("doc_id", kind).add("bits", "long"))


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``bits`` within ``radius`` differing bits of each other.

    Every pair within the radius is compared exactly, tile by tile, with exclusive-or and bit
    counts. Tiles hold fingerprints with equal population counts of their four 16-bit parts,
    and two tiles meet only if those counts differ by no more than the radius in total, which no
    pair within the radius exceeds. From each pair of tiles come the links of a spanning forest, never
    more than it has fingerprints; so thousands of close variants don't yield all their pairs.
    """
    parts = [F.bit_count(F.shiftrightunsigned("bits", 16 * k).bitwiseAND(0xFFFF)) for k in range(PARTS)]
    cell = sum((part * 17**k for k, part in enumerate(parts)), F.lit(0))
    cells = prints.select("bits").distinct().select("bits", F.array(*parts).alias("counts"), cell.cast("int").alias("cell"))
    # at most 17 ** 4 rows, whatever the input
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (
        cells.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("bits"), "tiles").cast("int").alias("tile"))
        .agg(F.first("counts").alias("counts"), F.collect_list("bits").alias("members"))
    )
    steps = [step for step in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, step)) <= radius and step >= (0,) * PARTS]
    shifts = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    near = tiles.select("tile", "members", "counts", F.explode(shifts).alias("step"))
    sums = [F.col("counts")[k] + F.col("step")[k] for k in range(PARTS)]
    inside = F.lit(True)
    for total in sums:
        inside &= total.between(0, 16)
    near = near.where(inside).select(
        sum((total * 17**k for k, total in enumerate(sums)), F.lit(0)).cast("int").alias("cell"),
        F.col("tile").alias("other"),
        F.col("members").alias("others"),
        F.forall("step", lambda x: x == 0).alias("same"),
    )
    pairs = tiles.join(near, "cell").where("not same or other <= tile").select("members", "others")

    def linked(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [x for a, b in zip(_arrays(batch.column(0)), _arrays(batch.column(1))) if len(x := forest(a, b, radius))]
            if found:
                a, b = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(linked, "a long, b long")


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[i:j] for i, j in zip(ends[:-1], ends[1:])]


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Rows (a, b) that connect all that pairs of ``left`` and ``right`` within the radius connect."""
    # unsigned, as the bit count of a negative number is that of its absolute value
    near = np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    if not near.any():
        return np.empty((0, 2), np.int64)
    i, j = np.nonzero(near)
    nodes, ends = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    i, j = ends.reshape(2, -1)
    own = np.arange(len(nodes))
    label = own
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return np.stack([nodes, nodes[label]], axis=1)[label != own]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``fingerprint`` is 16
    hexadecimal digits. ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints that differ in at most ``radius`` bits, the document's own included. Texts that
    are null or have no words share fingerprint zero. Rows without an id join a component but never name
    it; a component of such rows alone has a null id. Repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    roots = components(near_links(prints, radius)).toDF("bits", "root")
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).join(roots, "bits", "left")
    firsts = firsts.select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(lowest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` less all but one document, that of the smallest id, of each component.

    Of rows that share that id one stays; rows without an id can't be told apart and all stay.
    """
    groups = saved(near_duplicates(docs, shingle_words, radius), "near-duplicates")
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    if groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return left
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(left.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to: three-word shingles, three bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

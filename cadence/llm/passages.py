"""Remove passages that other documents, or the same one, had before."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from cadence.llm.text import batches, saved, texts

WINDOW = 20
#: Words whose hashes stand for a window in the sketch.
ANCHOR = 10
#: Rows of the sketch, and the bits of a cell's place in one of its blocks.
ROWS = 2
BLOCK = 16
#: A sketch with up to this many cells in each row is sent to the tasks, as a bit for each. A larger one stays a table.
MOST_CELLS = 1 << 29
#: Text hashed at a time.
BATCH_BYTES = 6_000_000
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every word of a column of texts, and where each text's words end."""
    split = pc.ascii_split_whitespace(column.fill_null(""))
    words, ends = split.flatten().cast(pa.binary()), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    coded = words.dictionary_encode()
    kinds = np.frombuffer(b"".join(map(xxh3_128_digest, coded.dictionary.to_pylist())), "<u8").reshape(-1, 2)
    places = coded.indices.to_numpy()[real]
    return kinds[places].T, np.concatenate([[0], np.cumsum(real)])[ends]


def rolled(hashes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total *= np.uint64(multiplier)
        total += hashes[k : k + count]
    total ^= total >> np.uint64(32)
    return total * np.uint64(MULTIPLIERS[0])


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window the place of its anchor: the run of words in it that has the smallest hash, the first of equal ones.

    Equal windows have their anchors at equal distances, so a window can't occur more often than its
    anchor's words are an anchor. Neighbouring windows mostly share theirs, which leaves the sketch
    a sixth of the windows to count.
    """
    width = min(ANCHOR, window)
    runs = rolled(hashes, width, MULTIPLIERS[1])
    ordered = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
    reach = window - width + 1
    lowest, span = ordered, 1
    while span < reach:
        step = min(span, reach - span)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        span += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), runs


def windows(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """The windows of a column of texts that lie within one text: their hashes (two arrays), the
    hashes and places of their anchors, the text each is in, and its first word there."""
    hashes, ends = word_hashes(column)
    count = max(0, hashes.shape[1] - window + 1)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:count]
    start = np.arange(count)
    inside = start + window <= ends[row + 1]
    if not count or not inside.any():
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none.view(np.uint64), none, none, none
    place, runs = anchors(hashes[0], window)
    first, second = (rolled(x, window, MULTIPLIERS[1]) for x in hashes)
    return tuple(x[inside] for x in (first, second, runs[place], place, row, start - ends[row]))


def cells(anchor: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each hash in a row of the sketch."""
    mixed = anchor * np.uint64(MULTIPLIERS[1]) if row else anchor
    return mixed >> np.uint64(64 - bits)


def repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged count-min sketch of all documents, as a bit for each cell that counted two or more.

    Every task counts the anchors of its own documents and passes on the cells that it hit, by blocks; the
    blocks of all tasks are added up in as many tasks.
    """

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, BATCH_BYTES):
            _, _, anchor, at, _, _ = windows(batch.column(0), window)
            anchor = anchor[np.flatnonzero(np.diff(at, prepend=-1))]
            for row in range(ROWS):
                cell, count = np.unique(cells(anchor, row, bits), return_counts=True)
                block = (cell >> np.uint64(BLOCK)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(block, prepend=-1))
                hits = [x.tobytes() for x in np.split(cell.astype(np.uint16), cuts[1:])] if len(cuts) else []
                more = [x.tobytes() for x in np.split(cell[count > 1].astype(np.uint16), np.searchsorted(block[count > 1], block[cuts[1:]]))] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([pa.array(block[cuts] + (row << (bits - BLOCK)), pa.int32()), pa.array(hits, pa.binary()), pa.array(more, pa.binary())], ["block", "hits", "more"])

    def merged(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in source:
            for block, hits, more in zip(*(column.to_pylist() for column in batch.columns)):
                if block not in once:
                    once[block], twice[block] = np.zeros((2, 1 << BLOCK), bool)
                hit = np.frombuffer(hits, np.uint16)
                twice[block][hit[once[block][hit]]] = True
                once[block][hit] = True
                twice[block][np.frombuffer(more, np.uint16)] = True
        full = [(block, np.packbits(bits, bitorder="little").tobytes()) for block, bits in twice.items() if bits.any()]
        if full:
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in full], pa.int32()), pa.array([x for _, x in full], pa.binary())], ["block", "bits"])

    parts = docs.select("text").mapInArrow(counted, "block int, hits binary, more binary")
    sketch = np.zeros((ROWS << (bits - BLOCK), 1 << (BLOCK - 3)), np.uint8)
    for row in parts.repartition("block").mapInArrow(merged, "block int, bits binary").toLocalIterator():
        sketch[row.block] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(ROWS, -1)


def earlier_copies(documents: np.ndarray, start: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over windows: those to look for elsewhere, one for each hash, and those that occur earlier in this batch."""
    order = np.lexsort((start, documents, second, first))
    documents, start, first, second = documents[order], start[order], first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    lead, known = np.zeros((2, len(order)), bool)
    lead[order] = new
    known[order] = (documents != documents[head]) | (start != start[head])
    return lead, known


def removals(docs: DataFrame, window: int = WINDOW, most_cells: int = MOST_CELLS) -> DataFrame:
    """``(doc_id, version, starts, counts)``: where a document has runs of windows whose words occur earlier, in a
    document of a smaller id or before in the same one. Documents without any have no row.

    The first pass over the texts fills a count-min sketch, which never counts too little. The second looks
    every window up there and passes on those that may be repeated, to be grouped exactly by 128-bit
    hashes. Of equal windows in a batch only the earliest is passed on, the others are known to be
    repeats; so a passage that many documents share makes no large group.

    A sketch has a cell for every 6 to 12 bytes of text, three or more for each anchor, so few windows that
    don't repeat get through. Up to ``most_cells`` it is sent to the tasks; a larger one stays a table and is joined. Either
    way the texts are searched in two passes, however many there are.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max((size // 12).bit_length(), BLOCK)
    rows = docs.select(F.col("doc_id").cast("long"), "text", version().alias("version")).where("doc_id is not null")
    found = candidates(rows, window, bits) if 1 << bits <= most_cells else joined_candidates(rows, window)
    rank = F.rank().over(Window.partitionBy("h1", "h2").orderBy("doc_id", "version", "start"))
    repeats = found.withColumn("place", rank).where("place > 1 or count > 0")
    return repeats.groupBy("doc_id", "version").agg(
        F.collect_list(F.col("start").cast("int")).alias("starts"), F.collect_list(F.greatest("count", F.lit(1)).cast("int")).alias("counts")
    )


def version() -> Column:
    """Tells apart texts that share an id."""
    return F.hash("text").cast("long").alias("version")


#: Windows that may be repeated, with ``count`` 0, and runs of ``count`` windows that are known to be.
CANDIDATES = ["doc_id", "version", "start", "count", "h1", "h2"]
CANDIDATE_TYPES = ", ".join(f"{name} long" for name in CANDIDATES)


def candidates(rows: DataFrame, window: int, bits: int) -> DataFrame:
    """The ``CANDIDATES`` among all windows by a sketch that every task holds."""
    sketch = rows.sparkSession.sparkContext.broadcast(repeated_cells(rows, window, bits))

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sketch.value
        for batch in batches(source, BATCH_BYTES):
            first, second, anchor, _, row, start = windows(batch.column("text"), window)
            found = np.ones(len(anchor), bool)
            for k in range(ROWS):
                cell = cells(anchor, k, bits)
                found &= (seen[k][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield from passed_on(batch, *(x[found] for x in (first, second, row, start)))

    return rows.mapInArrow(searched, CANDIDATE_TYPES)


def joined_candidates(rows: DataFrame, window: int) -> DataFrame:
    """The ``CANDIDATES`` among all windows by a sketch too large for a task.

    It is a table with one row of cells, as wide as the hash, of which only those that were hit are kept. Adding up the
    tasks' counts merges their sketches. The anchors are joined to the cells that counted two or more, and
    each text to the places of its anchors that are left.
    """

    def listed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, BATCH_BYTES):
            _, _, anchor, at, row, start = windows(batch.column("text"), window)
            cut = np.flatnonzero(np.diff(at, prepend=-1))
            ids, versions = (batch.column(name).to_numpy(zero_copy_only=False)[row[cut]] for name in ("doc_id", "version"))
            count = np.diff(np.append(cut, len(at)))
            parts = [ids, versions, anchor[cut].view(np.int64), start[cut].astype(np.int32), count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, parts)], ["doc_id", "version", "cell", "start", "count"])

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, BATCH_BYTES):
            first, second, _, _, row, start = windows(batch.column("text"), window)
            starts, counts = batch.column("starts"), batch.column("counts")
            # windows are in order of text and start, so each anchor's lie side by side
            run = (pc.list_parent_indices(starts).to_numpy().astype(np.int64) << 32) + starts.flatten().to_numpy()
            at = np.searchsorted((row << 32) + start, run)
            change = np.zeros(len(row) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + counts.flatten().to_numpy(), -1)
            found = np.cumsum(change[:-1]) > 0
            yield from passed_on(batch, *(x[found] for x in (first, second, row, start)))

    places = saved(rows.mapInArrow(listed, "doc_id long, version long, cell long, start int, count int"), "passage-anchors")
    repeated = places.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    left = places.join(repeated, "cell", "left_semi").groupBy("doc_id", "version")
    left = left.agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    return rows.join(left, ["doc_id", "version"]).mapInArrow(searched, CANDIDATE_TYPES)


def passed_on(batch: pa.RecordBatch, first: np.ndarray, second: np.ndarray, row: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The ``CANDIDATES`` for windows of a batch that may be repeated."""
    first, second = first.view(np.int64), second.view(np.int64)
    ids, versions = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "version"))
    lead, known = earlier_copies(document_order(ids, versions)[row], start, first, second)
    at = row[lead]
    yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[at], versions[at], start[lead], np.zeros(len(at), int), first[lead], second[lead]))], CANDIDATES)
    # those known to be repeats, as runs of neighbours; keys of their own keep them apart
    order = np.lexsort((start[known], row[known]))
    row, start, first, second = (x[known][order] for x in (row, start, first, second))
    cut = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
    count, at = np.diff(np.append(cut, len(row))), row[cut]
    yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[at], versions[at], start[cut], count, ~first[cut] ^ ids[at], second[cut] ^ start[cut]))], CANDIDATES)


def document_order(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """The place of each row's document among those of its batch, by id and version; equal rows share it."""
    order = np.lexsort((versions, ids))
    new = (np.diff(ids[order], prepend=ids[order][:1]) != 0) | (np.diff(versions[order], prepend=versions[order][:1]) != 0)
    places = np.empty(len(ids), np.int64)
    places[order] = np.cumsum(new)
    return places


def without_repeats(docs: DataFrame, window: int = WINDOW, most_cells: int = MOST_CELLS) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, text)``: each document's words, less those in any ``window``
    consecutive words that occur earlier, joined by single spaces.

    ``docs`` needs ``doc_id``, an integer, and ``text``. Earlier means in a document of a smaller id, or before in the
    same one, as the texts were given. A null text has no words. Exact copies of a row, id included, don't count as
    repeats of each other. Texts that share an id are documents of their own, in the order of a hash. Documents without an id
    are left whole and serve as nobody's earlier copy.
    """

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            n_words, n_removed, left = [], [], []
            for text, starts, counts in zip(texts(batch.column("text")), batch.column("starts"), batch.column("counts")):
                words = text.encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    starts = starts.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + counts.values.to_numpy() + window - 1, -1)
                    words = list(compress(words, (np.cumsum(change) == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    kind = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n_words", "long").add("n_removed", "long").add("text", "string")
    found = saved(removals(docs, window, most_cells), "repeated-passages")
    return docs.select("doc_id", "text", version()).join(found, ["doc_id", "version"], "left").mapInArrow(cut, kind)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words and more that occurred before."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

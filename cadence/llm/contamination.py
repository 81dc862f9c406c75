"""Benchmark items that occur in training documents, found by fingerprints that both sides choose alike (winnowing)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.passages import BATCH_BYTES, MULTIPLIERS, word_hashes
from cadence.llm.text import batches, saved

#: Consecutive words of an item that a document must share.
WINDOW = 10
#: Words of a fingerprint. A window of 10 words has 6 such runs; the one with the smallest hash is kept.
GRAM = 5
#: Bits for each fingerprint of the items in the filter that all tasks get, and its size at most, as powers of two.
SPARE_BITS, MOST_BITS = 5, 30

#: Letters in lower case and digits stay, with all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(column: pa.Array) -> pa.Array:
    """The texts with their words in lower case and everything between them as spaces, byte for byte."""
    column = column.fill_null("").cast(pa.string())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    mapped = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(WORD_BYTES) if data is not None else b""
    return pa.StringArray.from_buffers(len(column), pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(mapped))


def run_hashes(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of all runs of 1, 2, 3 and so on words, up to a window; each is rolled on from the one before."""
    total = hashes
    yield total
    for width in range(2, WINDOW + 1):
        total = total[:-1] * np.uint64(MULTIPLIERS[1]) + hashes[width - 1 :]
        yield total


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads sums over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MULTIPLIERS[0])
    return hashes ^ (hashes >> np.uint64(29))


def windows(column: pa.Array, widths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each width: the width, two hashes of each run of so many words within a text, the run's fingerprint and its first word.

    The fingerprint of a full window is the smallest hash of its runs of ``GRAM`` words, so neighbouring windows mostly
    share it, and equal windows always do. A shorter run, which only short items have, is its own fingerprint.
    """
    hashes, ends = word_hashes(plain_words(column))
    # words from each word to the end of its text
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(hashes.shape[1])
    lowest = None
    for width, (first, second) in enumerate(zip(*map(run_hashes, hashes)), 1):
        if width == GRAM:
            lowest = mixed(first)
            for step in (1, 2, 2):
                lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        if width in widths:
            at = np.flatnonzero(left[: len(first)] >= width)
            yield width, first[at], second[at], lowest[at] if width == WINDOW else mixed(first[at]), at


def item_windows(items: DataFrame) -> DataFrame:
    """``(width, h1, h2, fingerprint, item_id)``: every window of every item. An item of fewer words than a window is one of its own width."""

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, BATCH_BYTES):
            _, ends = word_hashes(plain_words(batch.column("text")))
            sizes = np.diff(ends)
            for width, first, second, fingerprint, at in windows(batch.column("text"), [*range(1, WINDOW + 1)]):
                row = np.searchsorted(ends, at, "right") - 1
                own = np.minimum(sizes[row], WINDOW) == width
                numbers = [np.full(own.sum(), width), *(x[own].view(np.int64) for x in (first, second, fingerprint))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), batch.column("item_id").take(pa.array(row[own]))], schema.names)

    schema = T.StructType()
    for name in ("width", "h1", "h2", "fingerprint"):
        schema = schema.add(name, "long")
    schema = schema.add("item_id", items.schema["item_id"].dataType)
    return items.select("item_id", "text").mapInArrow(cut, schema)


def fingerprint_filter(known: DataFrame) -> np.ndarray:
    """A bitmap of the items' fingerprints, by their leading bits. Its size is bounded; with very many items it only lets more through."""
    count = known.select("fingerprint").distinct().count()
    bits = min(max(count.bit_length() + SPARE_BITS, 16), MOST_BITS)
    cell = F.shiftrightunsigned("fingerprint", 64 - bits) + 1
    parts = known.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    filled = np.zeros((1 << max(0, bits - 15), 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        filled[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return filled.ravel()


def suspects(docs: DataFrame, filled: np.ndarray, widths: list[int]) -> DataFrame:
    """``(doc_id, n_words, found)``, a row for each row of ``docs``: its runs of words whose fingerprint an item may share, as
    ``(width, h1, h2, start)``."""
    bits = len(filled).bit_length() + 2
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches(source, BATCH_BYTES):
            _, ends = word_hashes(plain_words(batch.column("text")))
            parts = [np.empty((5, 0), np.int64)]
            for width, first, second, fingerprint, at in windows(batch.column("text"), widths):
                # neighbours share fingerprints, so each is looked up once
                heads = np.flatnonzero(np.diff(fingerprint, prepend=~fingerprint[:1]))
                cell = fingerprint[heads] >> np.uint64(64 - bits)
                hit = (known[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                hit = np.repeat(hit, np.diff(np.append(heads, len(fingerprint))))
                at = at[hit]
                row = np.searchsorted(ends, at, "right") - 1
                parts.append(np.stack([row, np.full(len(at), width), first[hit].view(np.int64), second[hit].view(np.int64), at - ends[row]]))
            row, *columns = (found := np.concatenate(parts, axis=1))[:, np.argsort(found[0], kind="stable")]
            cuts = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([*map(pa.array, columns)], ["width", "h1", "h2", "start"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), found], ["doc_id", "n_words", "found"])

    run = T.StructType()
    for name in ("width", "h1", "h2", "start"):
        run = run.add(name, "long")
    schema = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n_words", "long").add("found", T.ArrayType(run))
    return docs.select("doc_id", "text").mapInArrow(searched, schema)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. ``n_hit`` counts the words that lie in any ``WINDOW``
    consecutive words of an item, or in a whole shorter item; ``n_items`` the items found so, and ``items_sha256`` is the checksum of their
    ids, sorted as strings and comma-joined. Words are runs of ASCII letters, digits and all other characters beyond ASCII, in lower case. Null texts have
    none. Items that share an id count as one; those without an id mark words but aren't listed.

    Both sides keep the smallest hash of five words in every window, so whatever ten words they share, they share a kept hash. Documents
    are read once and checked against a small filter of the items' hashes. Only what passes is joined to the items, as exact
    windows, which extend a hit to all words around it. Windows that the same items share stand for one list of items, so a passage
    in many documents and many items never yields all their pairs.
    """
    known = saved(item_windows(items), "item-windows")
    widths = [row.width for row in known.select("width").distinct().collect()]
    rows = saved(suspects(docs, fingerprint_filter(known), widths), "suspect-windows").withColumn("number", F.monotonically_increasing_id())
    lists = known.groupBy("width", "h1", "h2").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lists = saved(lists.withColumn("list", F.xxhash64("items")), "item-lists")
    runs = rows.select("number", F.inline("found")).join(lists.drop("items"), ["width", "h1", "h2"])
    hits = runs.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("start", "width"))).alias("runs"), F.sort_array(F.collect_set("list")).alias("lists"))
    hits = saved(hits.select("number", covered("runs").alias("n_hit"), "lists"), "contaminated-documents")
    # each combination of lists is spelt out once, however many documents have it
    named = hits.select("lists").distinct().select("lists", F.explode("lists").alias("list")).join(lists.select("list", "items").distinct(), "list")
    named = named.select("lists", F.explode_outer("items").alias("item")).groupBy("lists").agg(F.sort_array(F.collect_set("item")).alias("items"))
    named = named.select("lists", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    found = rows.select("doc_id", "n_words", "number").join(hits.join(named, "lists").drop("lists"), "number", "left")
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def covered(runs: str):
    """How many words lie in runs ``(start, width)``, given in order."""
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def more(total, run):
        end = F.greatest(total["end"], run["start"] + run["width"])
        return F.struct(end.alias("end"), (total["words"] + end - F.greatest(total["end"], F.least(run["start"], end))).alias("words"))

    return F.aggregate(runs, none, more, lambda total: total["words"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from how many."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, items)

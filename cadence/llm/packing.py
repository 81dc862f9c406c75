"""Pack tokenised documents into training sequences with little padding."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cadence.llm.text import batches, saved, texts

LENGTH = 1024
#: Pieces that one task packs together, about.
GROUP_PIECES = 50_000
#: Sequences of one full piece are numbered from here on, above those of all groups.
FULL_SEQUENCES = 1 << 62

#: Blanks in a row that only the tokenizer itself encodes.
LONG_BLANK = 10_000

#: How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, as the byte-level BPE tokenizer in this JSON text gives them.

    Such a vocabulary numbers its tokens in the order of the merges, which is all that tiktoken
    needs to give the same ids in a fraction of the time. Texts that hold one of the
    tokenizer's special strings go through the tokenizer itself, and so do those with a long run of
    blanks, on which tiktoken's search goes back step by step until its stack overflows.
    """
    library = Tokenizer.from_str(tokenizer)
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    special = [token.content for token in library.get_added_tokens_decoder().values()]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = dict(zip(map(chr, plain), plain)) | dict(zip(map(chr, range(256, 324)), sorted({*range(256)} - {*plain})))
    ranks = {bytes(map(shown.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = re.compile("|".join([*map(re.escape, special), rf"\s{{{LONG_BLANK}}}"])).search

    def ids(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids if found(text) else fast.encode_ordinary(text), "<u4")

    return ids


_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Cut every document's ids, ended by id 0, into pieces of ``length`` ids and a shorter last one:
    ``(doc_id, start, length, ids_crc32, doc_tokens)``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(shared.value) or _encoders.setdefault(shared.value, encoder(shared.value))
        for batch in batches(source):
            rows, cuts = [], []
            for row, text in enumerate(texts(batch.column(1))):
                ids = np.append(encode(text), np.uint32(0))
                for start in range(0, len(ids), length):
                    part = ids[start : start + length]
                    rows.append(row)
                    cuts.append((start, len(part), crc32(part), len(ids)))
            numbers = np.array(cuts, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, numbers)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    kind = T.StructType().add("doc_id", docs.schema["doc_id"].dataType)
    for name in names[1:]:
        kind = kind.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(cut, kind)


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """The bin and the offset there of each length, in the given order, each in the first bin with room.

    A tournament tree over the bins holds in every node the most room below it, so the first bin
    that fits is found, and its path mended, in as many steps as the tree is high.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    most = [room] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - most[node])
        most[node] -= length
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
    return bins, offsets


def packed(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, a row for each piece of a document:
    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    ``docs`` needs ``doc_id`` and ``text``. A document is its ids and a final id 0, so a null or
    empty text is that id alone; ``start`` is the piece's place in the document, ``offset`` that in its sequence,
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit numbers. Repeated rows are packed
    as often as they come.

    A full piece is a sequence of its own. All others are dealt at random into groups
    of about ``group_pieces``, by a hash of their number in the table of pieces, so copies of a row spread too; each
    group is packed by first-fit decreasing. With so many pieces the small ones fill the gaps that the large ones leave.
    """
    cuts = saved(pieces(docs, tokenizer_file, length), "pieces").withColumn("number", F.monotonically_increasing_id())
    full, rest = cuts.where(F.col("length") == length), cuts.where(F.col("length") < length)
    groups = max(1, round(rest.count() / group_pieces))

    def fitted(group: pa.Table) -> pa.Table:
        number = group["group"][0].as_py()
        group = group.sort_by([("length", "descending"), ("number", "ascending")]).drop(["group", "number"])
        bins, offsets = first_fit(group["length"].to_pylist(), length)
        return group.append_column("sequence_id", pa.array(np.array(bins, np.int64) + (number << 32))).append_column("offset", pa.array(offsets, pa.int64()))

    kind = T.StructType(cuts.schema.fields[:-1]).add("sequence_id", "long").add("offset", "long")
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    alone = full.select(*kind.names[:-2], (F.col("number") + FULL_SEQUENCES).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.union(dealt.groupBy("group").applyInArrow(fitted, kind))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

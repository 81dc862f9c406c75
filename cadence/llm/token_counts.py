"""Exact token counts without running the tokenizer over every text."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cadence.llm.text import batches, texts

#: Words whose token counts are sent to all tasks, at most.
FREQUENT_WORDS = 50_000
#: Rows, and leading characters of each, from which the frequent words are taken. They decide only
#: which words are looked up faster, never a count.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 4000
#: Words that a worker remembers beside those, and the longest of them in bytes.
REMEMBERED_WORDS = 700_000
LONGEST_REMEMBERED = 40


class WordLengths(dict):
    """Token counts by word, in UTF-8; a word that isn't there is encoded and remembered."""

    def __init__(self, tokenizer: str):
        self.encode = Tokenizer.from_str(tokenizer).encode

    def __missing__(self, word: bytes) -> int:
        count = len(self.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


#: One cache for each tokenizer; a Python worker keeps it from task to task.
_remembered: dict[str, WordLengths] = {}


def word_lengths(tokenizer: str) -> WordLengths:
    """This worker's cache for the tokenizer."""
    if tokenizer not in _remembered:
        _remembered[tokenizer] = WordLengths(tokenizer)
    return _remembered[tokenizer]


def frequent_words(docs: DataFrame, tokenizer: str) -> dict[bytes, int]:
    """The most frequent words of a few texts with their token counts, ``FREQUENT_WORDS`` at most."""
    counts: Counter[bytes] = Counter()
    for row in docs.select(F.left(F.coalesce("text", F.lit("")), F.lit(SAMPLE_CHARS))).limit(SAMPLE_ROWS).collect():
        counts.update(row[0].encode().split())
    lengths = WordLengths(tokenizer)
    return {word: lengths[word] for word, n in counts.most_common(FREQUENT_WORDS) if n > 1 and len(word) <= LONGEST_REMEMBERED}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, with no tokens. The
    tokenizer file is read here once, not by the tasks.

    The tokenizer must be one that drops white space and never joins text across it, so that a text's
    count is the sum of its words' counts. Those are looked up in two tiers, inside the task that read the text: a small
    table of frequent words that every task gets, then the worker's own memory of words it
    has encoded before. Neither texts nor words are shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent_words(docs, tokenizer)))

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frequent = shared.value
        rest = word_lengths(tokenizer)
        for batch in batches(source):
            n_bytes, n_tokens = [], []
            for text in texts(batch.column(1)):
                data = text.encode()
                found = list(map(frequent.get, words := data.split()))
                n_bytes.append(len(data))
                n_tokens.append(sum(rest[word] if n is None else n for word, n in zip(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n_bytes", "long").add("n_tokens", "long")
    return docs.select("doc_id", "text").mapInArrow(counted, kind).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

"""How far sources of one language differ in their words, and which words set each of them apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.text import batches, saved, texts

#: Documents of a language that a term must occur in to be compared.
LEAST_DOCUMENTS = 10
#: Terms that a task gathers before it passes their counts on.
GATHERED_TERMS = 500_000
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000

#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)``: how often each term occurs in each source of a language, and in how many documents.

    Tasks add up the counts of their own documents first. Every source has a row with a null term besides.
    """

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, name), (total, documents) in groups.items():
                size = len(total) + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]).take(pa.array(np.zeros(size, np.int32))),
                    pa.array([name]).take(pa.array(np.zeros(size, np.int32))),
                    pa.array([*total, None], pa.binary()).cast(pa.string()),
                    pa.array([*total.values(), 0], pa.int64()),
                    pa.array([*map(documents.__getitem__, total), 0], pa.int64()),
                ], ["lang", "source", "term", "count", "documents"])
            groups.clear()

        for batch in batches(source):
            for text, lang, name in zip(*map(texts, batch.columns)):
                total, documents = groups[lang, name]
                own = Counter(text.encode().translate(TERM_BYTES).split())
                documents.update(own.keys())
                for term, count in own.items():
                    total[term] += count
            if sum(len(total) for total, _ in groups.values()) > GATHERED_TERMS:
                yield from rows()
        yield from rows()

    found = docs.select("text", "lang", "source").mapInArrow(counted, "lang string, source string, term string, count long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``words`` occurrences among ``terms`` terms, in whole billionths from 1."""
    exact = [x.cast("decimal(20,0)") for x in (count, words, terms)]
    return 1 + _div((exact[0] + 2) * F.lit(UNIT).cast("decimal(10,0)"), exact[1] + 2 * exact[2])


def gap(p: Column, q: Column) -> Column:
    """How far two shares lie apart, as a whole number."""
    return _div((p - q) * (p - q), p + q)


def _div(a: Column, b: Column) -> Column:
    """Whole division without rounding on the way."""
    return F.call_function("div", a, b)


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = 10) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)``: for each source of a language the other ones by distance (part ``pair``), and
    up to ``most_terms`` terms that it uses more than the language as a whole (part ``term``).

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty. Terms are runs of ASCII letters and all characters beyond
    ASCII, in lower case; only those in ``least_documents`` documents of the language are compared. A source without any still has its
    pairs. Distances are sums over all terms of the language, with smoothed shares, in exact whole numbers. ``rank`` counts from 1, ties in the order of bytes.

    Texts are read once, and only counts move. Terms that a source lacks all have the same share there, so tables stay sparse. As
    each source is compared with each other one, a task keeps a table of a language's sources by its sources.
    """
    counts = saved(term_counts(docs), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"))
    kept = saved(kept.where(F.col("documents") >= least_documents).select("lang", "term", "total"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    used = saved(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "total"), "source-terms")
    words = used.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    zero = F.lit(0).cast("long")
    groups = counts.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", *(F.coalesce(name, zero).alias(name) for name in ("words", "terms", "lang_words")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(groups.withColumn("place", place), "sources")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", share(F.col("count"), F.col("words"), F.col("terms")).alias("p"), share(F.col("total"), F.col("lang_words"), F.col("terms")).alias("q")
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms)
    pairs = distances(shares, groups).withColumn("rank", F.row_number().over(best))
    return terms.union(pairs.select(*terms.columns))


def distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value)``: the distance of each source of a language to each other one."""
    # the share of a term that a source lacks, by language; the result has a row for each pair of these sources
    absent: dict[str, list[int]] = defaultdict(list)
    for row in groups.orderBy("lang", "place").select("lang", share(F.lit(0), F.col("words"), F.greatest("terms", F.lit(1))).alias("p")).toLocalIterator():
        absent[row.lang].append(row.p)
    shared = groups.sparkSession.sparkContext.broadcast({lang: np.array(p, np.int64) for lang, p in absent.items()})

    def summed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in source:
            lang, found = batch.column("lang"), batch.column("found")
            for name in lang.unique().to_pylist():
                own = found.filter(pa.compute.equal(lang, name))
                none = shared.value[name]
                place, p = (x.to_numpy(zero_copy_only=False) for x in own.flatten().flatten())
                row = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
                total = totals.setdefault(name, np.zeros((len(none), len(none)), np.int64))
                for start in range(0, len(own), 1024):
                    here = slice(*np.searchsorted(row, [start, start + 1024]))
                    table = np.tile(none, (min(1024, len(own) - start), 1))
                    table[row[here] - start, place[here]] = p[here]
                    for k in range(len(none)):
                        total[k] += ((table - table[:, k : k + 1]) ** 2 // (table + table[:, k : k + 1])).sum(axis=0)
        for name, total in totals.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])], ["lang", "a", "b", "value"])

    rows = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("found")).select("lang", "found")
    sums = rows.mapInArrow(summed, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one = groups.select("lang", F.col("place").alias("a"), "source")
    other = groups.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    pairs = one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distances between all sources of each language, and the words that set each source apart."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))

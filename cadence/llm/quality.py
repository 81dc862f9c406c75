"""Quality rules over whole texts, run as a cascade that tries the most worthwhile rule first."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.text import BLANKS, saved, words

#: Rows, drawn from the whole table, on which the rules' costs and selectivities are estimated. The estimate decides the
#: order of the rules, never a verdict.
SAMPLE_ROWS = 2000
#: Words in the windows that count as repeated passages of a text.
WINDOW = 5

Measures = Mapping[str, Column]

#: What makes a document fail, in terms of its measures.
RULES: dict[str, Callable[[Measures], Column]] = {
    "too short": lambda m: m["n_words"] < 10,
    "repeats itself": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "full of symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "odd word lengths": lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}
BASE = ("too short", "repeats itself")
#: Measures that every document gets, whatever rejects it.
RETURNED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur more than once in the text.

    Window hashes are sorted with their positions, equal neighbours are repeats, and each repeated
    position covers ``width`` words or as many as there are up to the next one.
    """

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - x, F.lit(width))))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def starts(windows: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(windows, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, same), lambda x: x["at"]))

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            once(ordered, lambda windows: once(starts(windows), covered))
        )

    def windows(hashes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(firsts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    hashed = once(F.transform(tokens, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(tokens) <= width, 0).otherwise(once(hashed, repeated))


def measures(text: Column, tokens: Column) -> dict[str, Column]:
    """All that the rules look at, as expressions over a text that isn't null and its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0)
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def cascade(order: list[str], values: Measures) -> Column:
    """True if no rule rejects the document; rules after the first that does aren't evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(RULES[name](values), False)
    return verdict.otherwise(True)


def tokenized(docs: DataFrame, *kept: str) -> DataFrame:
    """The kept columns, the text (empty for null) and its words."""
    return docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"), words(F.col("text")).alias("words"))


def ranked_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second on a sample of about ``sample_rows`` rows, highest first.

    Ties and rules that reject nothing keep the order of ``RULES``, cheaper ones first.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = saved(docs.select("text").sample(share, seed=1), "quality-sample")

    def run(rule: Callable[[Measures], Column]) -> tuple[float, int]:
        rows = tokenized(sample)
        began = time.perf_counter()
        rejected = rows.agg(F.count_if(rule(measures(rows["text"], rows["words"])))).first()[0]
        return time.perf_counter() - began, rejected

    run(RULES["too short"])
    idle = run(lambda m: F.lit(False))[0]
    worth = {}
    for name, rule in RULES.items():
        seconds, rejected = run(rule)
        cost = max(seconds - idle, 1e-3)
        worth[name] = (-rejected / cost, cost)
    return sorted(RULES, key=worth.get)


def measured(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each document's measures and verdict: ``(doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept)``, the counts as longs.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text has no words and fails. Repeated
    rows get a row each.
    """
    order = [name for name in ranked_rules(docs, sample_rows) if name not in BASE]
    rows = tokenized(docs, "doc_id")
    known = measures(rows["text"], rows["words"])
    rows = rows.select("doc_id", "text", *(known[name].alias(name) for name in RETURNED))
    # the other measures stay expressions inside the cascade, so only texts that reach their rules pay for them
    values = known | {name: F.col(name) for name in RETURNED}
    failed = RULES[BASE[0]](values) | RULES[BASE[1]](values)
    kept = F.when(failed, False).otherwise(cascade(order, values))
    return rows.select("doc_id", *RETURNED, failed.alias("base_failed"), kept.alias("kept"))


def good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns. Null and empty texts are too short and go;
    repeated rows are judged alike.

    Each measure is computed only for documents that got past the rules before it.
    """
    text = F.coalesce("text", F.lit(""))
    passes = once(words(F.col("text")), lambda tokens: cascade(ranked_rules(docs, sample_rows), measures(text, tokens)))
    return docs.where(passes)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is fit for training."""
    return measured(spark.read.parquet(f"{data_dir}/documents.parquet"))

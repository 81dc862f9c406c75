"""Jobs over the text corpus: word frequencies, positions and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import phrases, text
from cadence.sources import tables
from cadence.sources.sinks import tuple_text, write_ordered_text

# Kept tokens of every line, in DuckDB: lower-case, split at U+0020, blanks dropped.
TOKENS_CTE = r"""
tokens AS (
    SELECT line_id, doc_id, t.tok AS word, t.idx AS idx
    FROM text_lines,
         LATERAL (SELECT unnest(string_split(lower(text), ' ')) AS tok,
                         generate_subscripts(string_split(lower(text), ' '), 1) AS idx) t
    WHERE regexp_matches(t.tok, '[^\x00-\x20]')
)"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word, most frequent first."""
    return text.word_count(tables.text_lines(spark, data_dir))


def write_word_count_text(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the ordered word list, one ``(word,count)`` per line."""
    counts = text.word_count(tables.text_lines(spark, data_dir))
    write_ordered_text(
        counts, out_path, tuple_text(F.col("word"), F.col("count")),
        [F.col("count").desc(), F.col("word").asc()],
    )


WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent trimmed words."""
    return text.top_words(tables.text_lines(spark, data_dir), 5)


TOP_WORDS_SQL = rf"""
WITH {TOKENS_CTE},
trimmed AS (SELECT regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM tokens),
counts AS (SELECT word, count(*)::BIGINT AS count FROM trimmed GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 5
"""


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept token with its 0-based position in reading order."""
    return text.token_positions(tables.text_lines(spark, data_dir))


TOKEN_POSITIONS_SQL = f"""
WITH {TOKENS_CTE}
SELECT (row_number() OVER (ORDER BY line_id, idx) - 1)::BIGINT AS position, word, line_id FROM tokens
"""


def last_word_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position of each word's last occurrence."""
    return text.last_word_position(text.token_positions(tables.text_lines(spark, data_dir)))


LAST_WORD_POSITION_SQL = f"""
WITH positions AS ({TOKEN_POSITIONS_SQL})
SELECT word, max(position)::BIGINT AS last_position FROM positions GROUP BY word
"""


def word_count_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per document."""
    return text.word_count_by_doc(tables.text_lines(spark, data_dir))


WORD_COUNT_BY_DOC_SQL = f"""
WITH {TOKENS_CTE}
SELECT doc_id, word, count(*)::BIGINT AS count FROM tokens GROUP BY doc_id, word
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, documents, kept tokens and distinct words of the corpus."""
    return text.vocabulary_size(tables.text_lines(spark, data_dir))


VOCABULARY_SIZE_SQL = f"""
WITH {TOKENS_CTE}
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS lines,
       (SELECT count(DISTINCT doc_id) FROM text_lines)::BIGINT AS docs,
       (SELECT count(*) FROM tokens)::BIGINT AS tokens,
       (SELECT count(DISTINCT word) FROM tokens)::BIGINT AS distinct_words
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++) and exact kept tokens."""
    return text.approx_vocabulary_size(tables.text_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words (share of at least 0.5 %) with approximate counts."""
    return text.approx_top_words(tables.text_lines(spark, data_dir))


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each document apart from the rest of the corpus."""
    return text.doc_keywords(tables.text_lines(spark, data_dir))


DOC_KEYWORDS_SQL = r"""
WITH counts AS (
    SELECT doc_id, word, count(*) AS count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS word FROM text_lines)
    GROUP BY ALL
), scored AS (
    SELECT *, round(count * ln((SELECT count(DISTINCT doc_id) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INT AS rank, word, count, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


#: Phrases that the search job looks for unless it is given others.
PHRASES = ["of the", "the people", "of the people", "we cannot", "the great", "far above", "that that", "it is for us"]


def phrase_search(spark: SparkSession, data_dir: str, wanted: list[str] = PHRASES) -> DataFrame:
    """Every place where the wanted phrases occur, from a stored word index."""
    return phrases.phrase_search(tables.text_lines(spark, data_dir), wanted)


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that stand together far more often than chance would put them."""
    return phrases.word_pairs(tables.text_lines(spark, data_dir))


WORD_PAIRS_SQL = r"""
WITH words AS (SELECT regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM text_lines),
pairs AS (SELECT w[i] AS word, w[i + 1] AS next_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words)),
counts AS (SELECT word, next_word, count(*) AS n FROM pairs GROUP BY ALL),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY word)::DOUBLE AS a, sum(n) OVER (PARTITION BY next_word)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t FROM counts
), scored AS (
    SELECT word, next_word, n::BIGINT AS count, a * b < n * t AS together, 2 * (n * ln(n * t / (a * b))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score
    FROM sums
)
SELECT word, next_word, count, score FROM scored WHERE count >= 2 AND together AND score >= 10.83
"""

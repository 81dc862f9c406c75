import pytest
from pyspark.sql import functions as F

from cadence.operators import text
from cadence.plans import text as plans
from tests.helpers import assert_matches_sql, sf_dir

SQL_CASES = [
    (plans.word_count, plans.WORD_COUNT_SQL),
    (plans.top_words, plans.TOP_WORDS_SQL),
    (plans.token_positions, plans.TOKEN_POSITIONS_SQL),
    (plans.last_word_position, plans.LAST_WORD_POSITION_SQL),
    (plans.word_count_by_doc, plans.WORD_COUNT_BY_DOC_SQL),
    (plans.vocabulary_size, plans.VOCABULARY_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _lines(spark, texts):
    return spark.createDataFrame(
        [(i, 1, i + 1, t) for i, t in enumerate(texts)], "line_id long, doc_id long, line_no long, text string"
    )


def test_small_corpus(spark):
    lines = _lines(spark, ["Red  fish red", "", "fish, \t red\t"])
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert counts == {"red": 2, "fish": 1, "fish,": 1, "red\t": 1}
    top = {r.word: r["count"] for r in text.top_words(lines, 5).collect()}
    assert top == {"red": 3, "fish": 1, "fish,": 1}
    last = {r.word: r.last_position for r in text.last_word_position(text.token_positions(lines)).collect()}
    assert last == {"red": 2, "fish": 1, "fish,": 3, "red\t": 4}


def test_positions_do_not_depend_on_partitioning(spark):
    lines = spark.read.parquet(f"{sf_dir('sf0.01')}/text_lines.parquet")
    base = sorted(text.token_positions(lines, blocks=1).collect())
    shuffled = lines.repartition(7, "doc_id")
    assert sorted(text.token_positions(shuffled, blocks=13).collect()) == base
    positions = [r.position for r in base]
    assert positions == list(range(len(positions)))


def test_approximations_meet_their_bounds(spark):
    lines = spark.read.parquet(f"{sf_dir('sf0.01')}/text_lines.parquet")
    exact = {r.word: r["count"] for r in text.word_count(lines).collect()}
    n = sum(exact.values())
    est = text.approx_vocabulary_size(lines).first()
    assert est.tokens == n
    assert abs(est.distinct_words_estimate - len(exact)) <= 0.05 * len(exact)
    hitters = {r.word: r.count_estimate for r in text.approx_top_words(lines).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in hitters
    for w, c in hitters.items():
        assert exact[w] >= 0.0025 * n
        assert abs(exact[w] - c) <= 0.0005 * n


def test_heavy_hitters_with_few_tracked_words_against_exact(spark):
    # A made-up skewed corpus: one word is a third of all tokens.
    texts = ["hot " * 50 + " ".join(f"w{i % 97} x{i}" for i in range(100)) for _ in range(40)]
    lines = _lines(spark, texts).repartition(5)
    exact = {r.word: r["count"] for r in text.word_count(lines).collect()}
    n = sum(exact.values())
    hitters = {r.word: r.count_estimate for r in text.approx_top_words(lines, support=0.05, tracked=350).collect()}
    assert {w for w, c in exact.items() if c >= 0.05 * n} <= set(hitters)
    for w, c in hitters.items():
        assert exact[w] <= c <= exact[w] + n / 100


def test_words_do_not_depend_on_the_locale(spark):
    """Under a Turkish locale a plain lower-case mapping turns I into a dotless i wherever a line isn't ASCII."""
    lines = _lines(spark, ["TITLE ÉTÉ", "İstanbul IN TITLE", "title"])
    jobs = [text.word_count, text.top_words, text.token_positions, text.doc_keywords]
    locale = spark._jvm.java.util.Locale
    usual = locale.getDefault()
    before = [job(lines).collect() for job in jobs]
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert [job(lines).collect() for job in jobs] == before
    finally:
        locale.setDefault(usual)
    assert {row.word: row["count"] for row in before[0]}["title"] == 3
    assert text.word_count(lines).schema["word"].dataType.simpleString() == "string"


def test_empty_corpus(spark):
    lines = _lines(spark, ["x"]).limit(0)
    assert text.token_positions(lines).collect() == text.approx_top_words(lines).collect() == []

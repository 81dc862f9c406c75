"""Phrase search, word pairs and changing word counts against plain versions."""

import re
from collections import Counter

import numpy as np
import pytest

from cadence.operators import phrases
from cadence.plans import loads
from cadence.plans import text as plans
from cadence.streaming.word_totals import ADDED, WITHDRAWN, WordTotals
from tests.helpers import assert_matches_sql, sf_dir

CASES = [(plans.word_pairs, plans.WORD_PAIRS_SQL), (loads.word_count_withdrawals, loads.WORD_COUNT_WITHDRAWALS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, sf_dir("odd")), sql, sf_dir("odd"))


def plain_search(lines, wanted):
    documents, found = {}, set()
    for line_id, doc_id, line in sorted(lines):
        documents.setdefault(doc_id, []).extend((word, line_id, k) for k, word in enumerate(re.findall(r"\w+", line.lower())))
    for phrase in wanted:
        words = re.findall(r"\w+", phrase.lower())
        for doc_id, have in documents.items():
            for k in range(len(have) - len(words) + 1 if words else 0):
                if [word for word, _, _ in have[k : k + len(words)]] == words:
                    found.add((phrase, doc_id, *have[k][1:]))
    return found


@pytest.mark.parametrize("block", [8, 1 << 16])
def test_phrases_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    draw = np.random.default_rng(2)
    some = np.array(["that", "That,", "of", "the", "people", "É", "...", "\t"])
    # documents lie mixed among each other, one holds a third of all lines, and some lines are empty
    lines = [(int(k), int(draw.choice([1, 1, 1, 2, 3, 4, 5, 6])), " ".join(draw.choice(some, draw.integers(0, 9)))) for k in draw.permutation(400)]
    lines += [(1000, 7, "that " * 50)]
    table = spark.createDataFrame(lines, "line_id long, doc_id long, text string").repartition(4)
    wanted = ["that that", "of the people", "THE é!", "that", "unseen words", "of unseen", "...", "people of the that", "that that that that"]
    found = phrases.phrase_search(table, wanted).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_search(lines, wanted)
    assert phrases.phrase_search(table.limit(0), wanted).count() == 0


def test_search_does_not_read_the_texts(spark, tmp_dir):
    lines = spark.createDataFrame([(1, 1, "of the"), (2, 1, "people")], "line_id long, doc_id long, text string")
    phrases.write_index(lines, f"{tmp_dir}/index")
    found = phrases.find_phrases(spark, f"{tmp_dir}/index", ["the people"])
    assert [tuple(row) for row in found.collect()] == [("the people", 1, 1, 1)]
    assert all("/index/words/" in file or "/index/lines/" in file for file in found.inputFiles())


def test_counts_follow_changes_in_any_order(spark, tmp_dir):
    texts = {1: ["a b a", "c"], 2: ["a"], 3: ["b  d", "b"], 4: ["e e"]}
    changes = [(k, ADDED) for k in texts] + [(k, WITHDRAWN) for k in (1, 3)]
    totals = WordTotals(spark, f"{tmp_dir}/totals")
    assert totals.current().count() == 0

    def rows(parts):
        lines = [(k, change, 10 * k + n, line) for k, change in parts for n, line in enumerate(texts[k])]
        return spark.createDataFrame(lines, "doc_id long, change string, line_id long, text string")

    # a withdrawal comes first, some changes come twice, in one batch or in two
    for k, batch in enumerate([[changes[4], changes[1]], [changes[0], changes[0], changes[4]], [changes[5]], changes]):
        totals.apply(rows(batch))
        assert all(row["count"] > 0 for row in totals.current().collect())
        if k < 2:
            totals.compact()
    expected = Counter(word for k in (2, 4) for line in texts[k] for word in line.split())
    assert {row.word: row["count"] for row in totals.current().collect()} == expected
    # a batch that was written but not recorded never counts
    number = max(totals.applied.batches()) + 1
    totals.counts.write_batch(spark.createDataFrame([("lost", 5)], "word string, count long"), number)
    assert {row.word: row["count"] for row in totals.current().collect()} == expected
    totals.apply(rows([(2, WITHDRAWN)]))
    totals.compact()
    assert {row.word: row["count"] for row in totals.current().collect()} == {"e": 2}

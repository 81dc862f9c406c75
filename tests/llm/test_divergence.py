"""Distances between sources against plain counting with whole numbers of any size."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least=10, most=10):
    groups, documents = {}, {}
    for text, lang, source in rows:
        terms = TERM.findall("".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or ""))
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))

    def shares(counts, kept):
        total = sum(counts[x] for x in kept)
        return {x: 1 + 10**9 * (counts[x] + 2) // (total + 2 * len(kept)) for x in kept}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    found = []
    for lang, seen in documents.items():
        kept = [x for x, n in seen.items() if n >= least]
        own = {source: shares(counts, kept) for (x, source), counts in groups.items() if x == lang}
        whole = shares(sum((counts for (x, _), counts in groups.items() if x == lang), Counter()), kept)
        for source, p in own.items():
            pairs = [(other, sum(gap(p[x], q[x]) for x in kept)) for other, q in own.items() if other != source]
            terms = [(x, gap(p[x], whole[x])) for x in kept if groups[lang, source][x] and p[x] > whole[x]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                found += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return found


def test_divergence_equals_plain_counts(spark):
    draw = np.random.default_rng(6)
    some = np.array(["the", "The", "of", "é", "Äb", "it's", "中文", "x1y", "rare", "\U0001f600", "￮"])
    rows = []
    for k in range(400):
        source = ["a", "b", "B", None, "", "hot", "hot", "hot"][k % 8]
        chance = draw.dirichlet(np.full(len(some), 0.3))
        rows.append(("-\n".join(draw.choice(some, draw.integers(0, 30), p=chance)), ["en", "de", None, "en"][k % 4], source))
    rows += [(None, "en", "no terms"), ("12 34", "en", "no terms"), ("a few words", "xx", "one"), ("a few words", "xx", "two"), ("alone", "yy", "one")]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "text string, lang string, source string, count int, term string").repartition(3)
    assert sorted(map(tuple, divergence.divergence(docs).collect())) == sorted(plain_divergence(rows))
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    count, words, terms = 9 * 10**15 + 7, 9 * 10**16 + 1, 10**9 + 7
    row = spark.range(1).select(divergence.share(*map(F.lit, (count, words, terms))).alias("p")).first()
    assert row.p == 1 + 10**9 * (count + 2) // (words + 2 * terms)

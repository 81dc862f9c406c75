"""Jobs on whole texts, each against a plain version of the same rule."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cadence.llm import packing, passages, quality, simhash, token_counts
from cadence.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = " ".join(f"shared{k}" for k in range(45))
TEXTS = {
    1: "The cat sat on the mat and the cat sat on the mat again.\nthe end\nthe end\n\n \nthe end",
    2: None,
    3: "",
    4: " \t\n ",
    5: "one",
    6: "Ein  schöner Tag und 中文 text, don't <|endoftext|> stop\x1c now\n\n  x",
    7: SHARED + " own words here",
    8: "before it " + SHARED + " after it",
    9: SHARED + " own words here",
    10: "again and " * 60,
    11: "x" * 30_000 + " " + "long text of many words " * 3000,
    12: " ".join(f"w{k % 50}" for k in range(200)),
    13: SHARED.upper() + " OWN words here",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash", 1) for k, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, size int").repartition(3)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_equal_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = by_id(token_counts.token_counts(docs, path, limit=100))
    for k, text in TEXTS.items():
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[k]) == (k, len((text or "").encode()), tokens, tokens > 100)
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_packing_holds_each_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed(docs, path, length=64, group_pieces=100).collect()
    sequences = {}
    for k, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((row for row in rows if row.doc_id == k), key=lambda row: row.start)
        assert [row.start for row in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        for row in pieces:
            part = np.array(ids[row.start : row.start + row.length], "<u4")
            assert (row.ids_crc32, row.doc_tokens, len(part)) == (packing.crc32(part.tobytes()), len(ids), row.length)
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert sum(row.length for row in pieces) == len(ids)
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert packing.packed(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t\u3000"])
def test_long_blank_runs_are_encoded(blank):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encode, library = packing.encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for count in (packing.LONG_BLANK - 1, 2_000_000):
        text = "a word" + (blank * count)[:count] + "and more"
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_copies_of_a_row_spread_over_groups(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "the same few words")] * 400, "doc_id long, text string")
    rows = packing.packed(docs, path, length=64, group_pieces=40).collect()
    assert len(rows) == 400 and len({row.sequence_id >> 32 for row in rows}) > 5


def test_first_fit_takes_the_first_bin_with_room():
    lengths = sorted(np.random.default_rng(3).integers(1, 100, 500).tolist(), reverse=True)
    room, expected = [], []
    for length in lengths:
        place = next((k for k, left in enumerate(room) if left >= length), len(room))
        if place == len(room):
            room.append(100)
        expected.append((place, 100 - room[place]))
        room[place] -= length
    assert list(zip(*packing.first_fit(lengths, 100))) == expected
    assert packing.first_fit([], 100) == ([], [])


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs):
    more = spark.createDataFrame([(100 + k, f"{SHARED} {SHARED} {SHARED} tail {k}") for k in range(40)], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(more)
    texts = {row.doc_id: row.text for row in every.collect()}
    prints = {k: plain_fingerprint(text) for k, text in texts.items()}
    lowest = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    lowest[a] = min(lowest[a], lowest[b])
    found = by_id(simhash.near_duplicates(every))
    assert {k: (row.fingerprint, row.component_id) for k, row in found.items()} == {k: (f"{prints[k]:016x}", lowest[k]) for k in prints}
    assert len(set(lowest.values())) < len(lowest) - 20


def test_links_of_random_fingerprints(spark):
    draw = np.random.default_rng(5)
    bits = draw.integers(-(2**63), 2**63, 300)
    for _ in range(4):
        bits = np.append(bits, bits[draw.integers(0, len(bits), 150)] ^ (np.int64(1) << draw.integers(0, 64, 150)))
    # neighbours of one fingerprint in each of the 64 bits, its complement, and one two bits away
    more = [0x0123456789ABCDEF ^ (1 << bit) for bit in range(64)] + [0xFEDCBA9876543210, 0x0123456789ABCDEF ^ (1 << 63) ^ 1]
    bits = np.unique(np.append(bits, np.array(more, np.uint64).view(np.int64)))
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in bits], "bits long"))
    found = {row.node: row.root for row in components(links).collect()}
    near = np.array([[((a ^ b) & (2**64 - 1)).bit_count() <= 3 for b in bits.tolist()] for a in bits.tolist()])
    label = np.arange(len(bits))
    while (new := np.where(near, label, len(bits)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [found.get(int(x), int(x)) for x in bits] == bits[label].tolist()


def test_filter_keeps_one_of_each_group(spark):
    rows = [(1, "a b c d", "x"), (2, "A b c d", "y"), (3, "something else", "x"), (1, "a b c d", "x"), (None, None, "x"), (None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.component_id) for row in kept.collect()) == [(0, "x"), (0, "y"), (1, "x"), (3, "x")]


@pytest.mark.parametrize("shape", ["path", "star", "ring"])
def test_components_of_any_shape(spark, shape):
    n = 60
    links = {"path": [(k, k + 1) for k in range(n)], "star": [(n, k) for k in range(n)], "ring": [(k, (k + 7) % (n + 1)) for k in range(n + 1)]}[shape]
    more = [(1000, 1001), (1001, 1000), (2000, 2000), (3000, None)]
    found = components(spark.createDataFrame(links + more, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(k, 0) for k in range(1, n + 1)} | {(1001, 1000)} and len(found) == n + 1


def plain_removal(texts, window):
    words = {k: WORD.findall(text or "") for k, text in texts.items()}
    seen, removed = set(), {k: set() for k in texts}
    for k in sorted(words):
        for start in range(len(words[k]) - window + 1):
            key = tuple(words[k][start : start + window])
            if key in seen:
                removed[k].update(range(start, start + window))
            seen.add(key)
    return {k: (len(w), len(removed[k]), " ".join(x for i, x in enumerate(w) if i not in removed[k])) for k, w in words.items()}


@pytest.mark.parametrize("window,most_cells", [(20, passages.MOST_CELLS), (5, passages.MOST_CELLS), (20, 1 << 14)])
def test_repeated_passages_equal_plain_search(docs, window, most_cells):
    found = by_id(passages.without_repeats(docs, window, most_cells))
    assert {k: tuple(row)[1:] for k, row in found.items()} == plain_removal(TEXTS, window)


def test_repeated_passages_of_odd_tables(spark, docs):
    rows = [(5, SHARED), (5, SHARED), (None, SHARED), (6, SHARED)]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 0), (5, 0), (5, 0), (6, 45)]
    assert passages.without_repeats(docs.limit(0)).count() == 0
    rows = [(5, SHARED), (5, "short"), (5, SHARED + " more"), (4, "x " + SHARED)]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.n_words, row.n_removed) for row in found) == [(4, 46, 0), (5, 1, 0), (5, 45, 45), (5, 46, 45)]


def test_few_unrepeated_windows_pass_the_sketch(spark):
    """Sent to the tasks or joined as a table, the sketch rules out most windows that don't repeat and none that do."""
    words = [" ".join(f"w{k}x{i}" for i in range(2000)) for k in range(20)] + [SHARED, SHARED]
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(words)], "doc_id long, text string, version long")
    for found in (passages.candidates(docs, 20, 16), passages.joined_candidates(docs, 20)):
        found = found.collect()
        assert {(row.doc_id, row.start) for row in found if row.doc_id >= 20 and not row["count"]} >= {(20, k) for k in range(26)}
        assert sum(row.doc_id < 20 for row in found) < 0.1 * 2000 * 20


def plain_quality(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k + i for k, window in enumerate(windows) if counts[window] > 1 for i in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counts(docs):
    found = by_id(quality.measured(docs))
    for k, text in TEXTS.items():
        assert tuple(found[k])[1:6] == plain_quality(text), k
        n_words, *_, n_repeat = plain_quality(text)
        assert found[k].base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)
        assert not (found[k].kept and found[k].base_failed)
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {k for k, row in found.items() if row.kept}
    assert quality.measured(docs.limit(0)).count() == 0


def test_order_of_rules_changes_no_verdict(docs):
    rows = quality.tokenized(docs, "doc_id")
    values = quality.measures(rows["text"], rows["words"])
    orders = [list(quality.RULES), list(quality.RULES)[::-1]]
    assert rows.where(quality.cascade(orders[0], values) != quality.cascade(orders[1], values)).count() == 0

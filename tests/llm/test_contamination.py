"""Benchmark passages in documents against a plain search for every window."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa

from cadence.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or ""))


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        width = min(10, len(other))
        runs = {tuple(other[k : k + width]) for k in range(len(other) - width + 1)} if width else set()
        for k in range(len(words) - width + 1):
            if tuple(words[k : k + width]) in runs:
                hit.update(range(k, k + width))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_equal_plain_search(spark):
    draw = np.random.default_rng(8)
    some = np.array(["the", "The", "of", "é", "ÄB", "x1", "中文", "wörd", "a", "b"])

    def text(count, joints=(" ", ", ", "\n", "-", "\x1c", " ")):
        return "".join(f"{word}{joints[k]}" for word, k in zip(draw.choice(some, count), draw.integers(0, len(joints), count)))

    items = [(k, text(draw.integers(8, 40))) for k in range(25)]
    items += [(100, "of é"), (101, "unseen"), (102, ""), (103, None), (None, items[3][1]), (7, items[4][1]), (104, items[5][1]), (105, "A b\n(the) OF é äb x1 wörd a")]
    rows = [(k, text(draw.integers(0, 60)) + items[k % 25][1][: draw.integers(0, 120)] + " " + text(5)) for k in range(80)]
    rows += [(200, None), (200, ""), (201, items[5][1]), (201, items[5][1]), (None, items[6][1].upper()), (202, "one " * 70_000 + items[7][1])]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "doc_id long, text string, width int, items string").repartition(3)
    table = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, list int").repartition(2)
    found = contamination.contaminated(docs, table).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((k, *plain_hits(x, items)) for k, x in rows), key=str)
    assert contamination.contaminated(docs.limit(0), table).count() == 0
    assert contamination.contaminated(docs, table.limit(0)).where("contaminated or n_hit > 0 or n_items > 0").count() == 0


def test_every_shared_window_shares_a_fingerprint():
    text = " ".join(f"w{k % 37}" for k in range(400))
    inside = " ".join(text.split()[123:133])
    ((_, first, _, kept, _),) = contamination.windows(pa.array([inside]), [10])
    ((_, all_first, _, all_kept, at),) = contamination.windows(pa.array(["x y", text, None]), [10])
    assert first[0] == all_first[123] and kept[0] == all_kept[123] and at[0] == 2
    assert len(set(all_kept.tolist())) < 20

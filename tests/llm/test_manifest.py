"""The manifest of a table against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and each leaf's siblings, as (left, right) for each level."""
    paths, members = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(leaves[x] for x in run if x < k), "".join(leaves[x] for x in run if x > k)))
        leaves, members = [digest(*(leaves[k] for k in run)) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return leaves[0], paths


def plain_leaf(row, text):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (*row[:4], text)))


def plain_manifest(rows, received):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for name in names:
        own = sorted(sources[name], key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row, row[4])))
        trees[name] = own, *plain_tree([plain_leaf(row, row[4]) for row in own])
    root, above = plain_tree([trees[name][1] for name in names])
    found = []
    for name, more in zip(names, above):
        for row, path in zip(trees[name][0], trees[name][2]):
            node = plain_leaf(row, received(row))
            for left, right in path + more:
                node = digest(left, node, right)
            proof = digest(*(x for near in path + more for x in near))
            found.append((row[0], plain_leaf(row, row[4]), trees[name][1], root, proof, node, node == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_tree(spark, levels):
    sources = [None, "", "a", "B", "é", "big", "big", "big", "\U0001f600", "￮"]
    rows = [(k, sources[k * k % 10], "en" if k % 3 else None, k if k % 7 else None, f"text {k}\nof\n" if k % 5 else None) for k in range(-3, 130)]
    rows += [(None, "big", None, None, "no id")] * 2 + [(500, "alone", "de", 1, "ä\n")]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], FIELDS).repartition(5)
    found = manifest.verified(table, F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")), levels)
    expected = plain_manifest(rows, lambda row: row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else row[4])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_places_in_the_log():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 28, 80):
        height = manifest.height_of(leaves)
        nodes = [f"{k:064x}".encode() for k in range(leaves)]
        log = manifest.completion_log(nodes, height)
        for level in range(height + 1):
            assert [log[64 * k : 64 * (k + 1)] for k in manifest.log_places(level, leaves)] == nodes
            nodes = [manifest.parent_digest(nodes[k : k + 3]) for k in range(0, len(nodes), 3)]


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, None, None, None, "x", 1)], FIELDS)
    row = manifest.verified(one, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1", "-" * 4) and row.proof_sha256 == digest("")
    assert manifest.verified(one.limit(0), F.col("text")).count() == 0

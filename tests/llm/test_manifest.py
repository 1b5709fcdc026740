"""Merkle manifest against a plain-Python tree over the same rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from labelkit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and every leaf's siblings, left and right, level by level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            start = k // 8 * 8
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + 8])))
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], paths


def brute_force(rows) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: grow([leaf_of(row) for row in groups[name]]) for name in names}
    root, tops = grow([trees[name][0] for name in names])
    return {row[0]: (leaf_of(row), trees[name][0], root, path + top)
            for name, top in zip(names, tops) for row, path in zip(groups[name], trees[name][1])}


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(8)
    near = [*range(-3, 700), 2 ** 16, 2 ** 22 - 1, 2 ** 22, 2 ** 40, 2 ** 63 - 1, -2 ** 63]
    names = ["en"] * 9 + ["de", None, "", "-", "é", "zh", "fr"]
    rows = [(k, chance.choice(["a", None, "é"]), chance.choice(names), chance.choice([None, k % 7]),
             chance.choice([None, "", "Aé漢 😀" * 5, f"text {k}"]), "x", 1) for k in near]
    return rows + [(10 ** 6 + k, None, f"l{k}", 1, "lone", None, None) for k in range(70)]


def test_manifest_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.verify(docs, manifest.build(docs)).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    for row in found:
        path = [tuple(run) for run in row.siblings]
        assert (row.leaf, row.subroot, row.root, path) == expected[row.doc_id], row.doc_id
        assert row.verified and row.folded_root == row.root


def test_changes_are_found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build(docs)
    # Deliberately altered: one text, one language, one id that is new, one row without an id.
    altered = docs.withColumn("text", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text"))).withColumn(
        "lang", F.when(F.col("doc_id") == 6, "other").otherwise(F.col("lang"))).unionByName(
        spark.createDataFrame([(2 ** 30, None, "en", 1, "new", None, None), (None, None, "en", 1, "new", None, None)], SCHEMA))
    wrong = {row.doc_id: row for row in manifest.verify(altered, built).where("NOT verified").collect()}
    assert set(wrong) == {5, 6, 2 ** 30, None}
    assert wrong[5].folded_root != wrong[5].root and wrong[5].leaf == brute_force(rows)[5][0]
    assert wrong[6].root is None and wrong[2 ** 30].leaf is None


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", None, None), (1, "a", "en", 1, "x", None, None),
                                  (1, "b", "en", 1, "y", None, None), (2, "a", "en", 1, "x", None, None)], SCHEMA)
    built = manifest.build(docs)
    assert [row.verified for row in manifest.verify(docs.orderBy("text"), built).collect()] == [True, True]
    assert {row.doc_id: row.verified for row in manifest.verify(docs.distinct(), built).collect()} == {1: False, 2: True}
    nothing = docs.where("doc_id > 5")
    assert manifest.verify(nothing, manifest.build(nothing)).count() == 0
    assert manifest.verify(docs, manifest.build(nothing)).where("verified").count() == 0

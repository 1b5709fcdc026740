"""Splits over many labels: every share is held, whatever the partitioning."""

from __future__ import annotations

import ast
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_root
from labelkit.operators import balance, split
from labelkit.plans import descriptors

SHARES = {"train": 0.85, "val": 0.10, "tst": 0.05}


def off_shares(rows: list[tuple], shares=SHARES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows per label, the largest difference of any split from its share, and the same for all rows."""
    codes = sorted({code for held, _ in rows for code in held})
    at, names = {code: k for k, code in enumerate(codes)}, list(shares)
    counts, total = np.zeros((len(codes), len(names))), np.zeros(len(names))
    for held, name in rows:
        total[names.index(name)] += 1
        for code in set(held):
            counts[at[code], names.index(name)] += 1
    parts = np.array(list(shares.values()))
    sizes = counts.sum(axis=1)
    return sizes, np.abs(counts - sizes[:, None] * parts).max(axis=1), np.abs(total - total.sum() * parts)


def assert_balanced(rows: list[tuple], usual: float = 0.9) -> None:
    sizes, off, total = off_shares(rows)
    assert (total <= 2 + 0.01 * len(rows)).all()
    assert (off <= 3 + 0.05 * sizes).all()
    assert (off <= 2 + 0.01 * sizes).mean() >= usual


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up rows over 900 labels of very different frequency, one of them on nearly all rows."""
    chance = np.random.default_rng(6)
    weights = 1 / np.arange(1, 901) ** 0.8
    rows = [(k, sorted({0, *map(int, chance.choice(900, chance.integers(1, 12), p=weights / weights.sum()))}))
            for k in range(6000)]
    return spark.createDataFrame([*rows, (6000, []), (6001, None), (6002, [5, 5])], "id long, codes array<int>")


def test_shares_hold_for_every_label(labelled, monkeypatch):
    done = balance.balanced_split(labelled.repartition(7), "id", "codes", SHARES, 42).join(labelled, "id").collect()
    assert len(done) == 6003
    assert_balanced([(row.codes or [], row.split) for row in done])
    again = balance.balanced_split(labelled.repartition(3), "id", "codes", SHARES, 42).collect()
    assert {row.id: row.split for row in again} == {row.id: row.split for row in done}
    other = balance.balanced_split(labelled, "id", "codes", SHARES, 43).collect()
    assert {row.id: row.split for row in other} != {row.id: row.split for row in done}


def test_shares_hold_across_blocks(labelled, monkeypatch):
    monkeypatch.setattr(balance, "BLOCK_ROWS", 1500)
    done = balance.balanced_split(labelled, "id", "codes", SHARES, 42).join(labelled, "id").collect()
    assert_balanced([(row.codes or [], row.split) for row in done], usual=0.85)


def test_wrong_shares(labelled):
    with pytest.raises(ValueError):
        balance.balanced_split(labelled, "id", "codes", {"a": Fraction(1, 2), "b": Fraction(1, 3)}, 1)


def test_label_vectors_beyond_the_guard(spark, labelled, monkeypatch):
    vectors = labelled.select("id", F.transform(F.sequence(F.lit(0), F.lit(39)), lambda k: F.coalesce(
        F.array_contains("codes", k).cast("int"), F.lit(0))).alias("labels")).persist()
    monkeypatch.setattr(split, "MAX_LABEL_SETS", 100)
    rows = split.three_way_split(vectors, "id", "labels", 0.10, 0.05, 1).collect()
    assert_balanced([([k for k, bit in enumerate(row.labels) if bit], row.split) for row in rows], usual=1.0)
    held = split.stratified_holdout(vectors, "id", "labels", 0.15, 1)
    assert held.columns == ["id", "labels", "holdout"] and abs(held.where("holdout").count() - 900) <= 62


def test_descriptor_dataset(spark, tmp_path):
    folder, out = os.path.join(data_root(), "sf0.01"), str(tmp_path / "out")
    rows = descriptors.prepare_descriptor_dataset(spark, folder, out).collect()
    names = {row["index"]: row["name"] for row in spark.read.parquet(f"{out}/vocabulary").collect()}
    assert [names[k] for k in range(len(names))] == sorted(names.values())
    texts = spark.read.parquet(f"{folder}/abstracts.parquet").toPandas()
    kept = texts.sort_values("row_id").drop_duplicates("abstractText").set_index("row_id")["meshMajor"]
    assert {row.row_id for row in rows} | {r.row_id for r in spark.read.parquet(f"{out}/quarantine").collect()} == set(kept.index)
    for row in rows:
        assert [names[k] for k in row.descriptors] == sorted(set(ast.literal_eval(kept[row.row_id].strip())))
    assert_balanced([(row.descriptors, row.split) for row in rows])
    assert {row.asDict()["split"] for row in spark.read.parquet(f"{out}/splits").select("split").distinct().collect()} == set(SHARES)

"""The dense head: gradient against finite differences, and a minimum that holds."""

from __future__ import annotations

import os

import numpy as np

from frames import data_root
from labelkit.operators import dense_head
from labelkit.plans import embeddings


def whole_loss(rows: np.ndarray, hits: np.ndarray, head: np.ndarray) -> np.ndarray:
    return dense_head.objective(rows, hits, head)[0] + 0.5 * (head[:, :-1] ** 2).sum(axis=1)


def test_gradient_and_curvature_agree_with_differences():
    chance = np.random.default_rng(1)
    rows, head = np.c_[chance.normal(size=(40, 5)), np.ones(40)], chance.normal(size=(3, 6))
    hits = chance.integers(0, 4, 40)[:, None] == np.arange(3)
    _, slope, curvature = dense_head.objective(rows, hits, head)
    for k in range(6):
        move = np.zeros(6)
        move[k] = 1e-5
        (up, up_slope, _), (down, down_slope, _) = (dense_head.objective(rows, hits, head + sign * move) for sign in (1, -1))
        assert np.allclose((up - down) / 2e-5, slope[:, k], atol=1e-5)
        assert np.allclose((up_slope - down_slope) / 2e-5, curvature[:, k], atol=1e-5)


def test_classifier_reaches_the_minimum(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    found = sorted(embeddings.train_embedding_classifier(spark, folder, str(tmp_path / "out")).collect())
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("label IS NOT NULL").toPandas()
    rows = np.c_[np.stack(table["embedding"]).astype(float), np.ones(len(table))]
    labels = np.array([row.label for row in found])
    assert labels.tolist() == sorted(set(table["label"]))
    hits, head = table["label"].to_numpy()[:, None] == labels, np.array([[*row.weights, row.bias] for row in found])
    assert [row.positives for row in found] == hits.sum(axis=0).tolist()
    losses = whole_loss(rows, hits, head) / len(rows)
    assert np.allclose(losses, [row.loss for row in found])
    # The penalty bounds how far the minimum can lie below a point with a small slope.
    slope = dense_head.objective(rows, hits, head)[1] + head * np.r_[np.ones(64), 0]
    assert ((slope[:, :-1] ** 2).sum(axis=1) / 2 / len(rows) < 1e-5).all() and (np.abs(slope[:, -1]) < 1e-2 * len(rows)).all()
    majority = hits.mean(axis=0)
    assert (losses < -(majority * np.log(majority) + (1 - majority) * np.log(1 - majority))).all()


def test_unusable_rows_and_a_single_label(spark, tmp_path):
    good = [float(k) for k in range(3)]
    rows = [(1, good, 7), (2, good, 7), (3, good, None), (4, good[:2], 7), (5, [1.0, None, 2.0], 7),
            (6, [1.0, float("nan"), 2.0], 7), (7, [1.0, float("inf"), 2.0], 7), (8, None, 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    (row,) = embeddings.train_embedding_classifier(spark, str(tmp_path), str(tmp_path / "out"), dim=3).collect()
    assert (row.label, row.positives) == (7, 2) and row.loss < 1e-4

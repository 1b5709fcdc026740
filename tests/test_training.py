"""The trainer learns, saves every epoch, and a saved epoch rescored gives its history row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import data_root


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    from labelkit.plans import training
    out = str(tmp_path_factory.mktemp("train"))
    history = training.train_classifier(spark, os.path.join(data_root(), "sf0.01"), out_dir=out, epochs=3)
    return out, {r.epoch: r for r in history.collect()}


def test_history_laws(trained):
    _, history = trained
    assert sorted(history) == [1, 2, 3]
    for row in history.values():
        assert 0 < row.train_loss < 10 and 0 < row.val_loss < 10
        assert 0 <= row.val_precision <= 1 and 0 <= row.val_recall <= 1 and 0 <= row.val_f1 <= 1
    assert history[3].train_loss < history[1].train_loss


def test_beats_majority_baseline(spark, trained):
    out, history = trained
    from labelkit.operators import metrics as M
    rows = spark.read.parquet(f"{out}/splits")
    train = rows.where(F.col("split") == "train")
    val = rows.where(F.col("split") == "val")
    majority = [1 if v > 0.5 else -1 for v in
                train.agg(*[F.avg(F.element_at("labels", i + 1)) for i in range(15)]).first()]
    scored = val.select(F.lit(0).alias("g"), "labels",
                        F.array(*[F.lit(float(m)) for m in majority]).alias("logits"))
    baseline = M.macro(M.confusion(scored, ["g"]), ["g"]).first().f1
    assert max(r.val_f1 for r in history.values()) > baseline


def test_rescoring_a_saved_epoch_reproduces_history(spark, trained):
    out, history = trained
    from labelkit.plans import training
    again = training.rescore_epoch(spark, out, 2).first()
    assert again.loss == pytest.approx(history[2].val_loss, abs=1e-9)
    assert again.f1 == pytest.approx(history[2].val_f1, abs=1e-9)
    codes = [r.code for r in spark.read.parquet(f"{out}/checkpoint/labels").orderBy("label_idx").collect()]
    assert codes[10] == "K" and len(codes) == 15


def test_api_history_of_saved_heads_matches(spark, trained):
    out, history = trained
    from labelkit import api
    val = spark.read.parquet(f"{out}/splits").where(F.col("split") == "val")
    heads = spark.read.parquet(f"{out}/checkpoint/weights")
    rows = {r.epoch: r for r in api.epoch_history(val, heads, "row_id", "abstractText", pooling="mean").collect()}
    for epoch, row in history.items():
        assert rows[epoch].loss == pytest.approx(row.val_loss, abs=1e-9)
        assert rows[epoch].f1 == pytest.approx(row.val_f1, abs=1e-9)


def test_from_the_export_to_test_metrics(spark, tmp_path):
    from labelkit.plans import training
    folder, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "whole")
    rows = {r.split: r for r in training.train_and_test(spark, folder, 0.2, 0.1, epochs=2, out_dir=out).collect()}
    history = spark.read.parquet(f"{out}/model/history").collect()
    best = max(history, key=lambda r: (r.val_f1, -r.epoch))
    assert set(rows) == {"train", "val", "tst"} and {r.epoch for r in rows.values()} == {best.epoch}
    assert rows["val"].f1 == pytest.approx(best.val_f1) and rows["val"].loss == pytest.approx(best.val_loss)
    n = sum(r.n_rows for r in rows.values())
    assert n == spark.read.parquet(f"{out}/prepared/splits").count()
    assert abs(rows["val"].n_rows - 0.2 * n) <= 2 + 0.01 * n and abs(rows["tst"].n_rows - 0.1 * n) <= 2 + 0.01 * n
    with pytest.raises(ValueError):
        training.train_and_test(spark, folder, 0.6, 0.4, out_dir=str(tmp_path / "none"))


def test_batches_of_a_chosen_size_equal_plain_adamw(spark):
    import numpy as np

    from labelkit.operators import training as TR
    texts = ["a b", "b c", "a a c", "d", "", "c d d", "a d"]
    labels = np.array([[1, 0], [0, 1], [1, 1], [0, 0], [1, 0], [0, 1], [1, 0]])
    rows = spark.createDataFrame([(k, t, y.tolist()) for k, (t, y) in enumerate(zip(texts, labels))],
                                 "row_id long, text string, labels array<int>")
    words = [t.split() for t in texts]
    idf = {w: np.log(8 / (sum(w in have for have in words) + 1)) for w in "abcd"}
    x = np.array([[have.count(w) * idf[w] / max(len(have), 1) for w in "abcd"] + [1.0] for have in words])
    theta, m, v, step = np.zeros((5, 2)), 0, 0, 0
    theta[-1] = np.log(labels.mean(0) / (1 - labels.mean(0)))
    trained = TR.train(rows, "row_id", "text", epochs=2, k=2, seed=3, batch_size=3)
    for epoch, head, _, _ in trained:
        batches = {r.row_id: r.batch for r in TR.numbered_batches(rows.select("row_id"), "row_id", epoch, 3, 3).collect()}
        for b, size in enumerate((3, 3, 1)):
            chosen = [k for k in range(7) if batches[k] == b]
            assert len(chosen) == size
            step += 1
            g = x[chosen].T @ (1 / (1 + np.exp(-x[chosen] @ theta)) - labels[chosen]) / size
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            theta = theta * (1 - 0.3 * 0.01) - 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        found = {(r.term, r.label_idx): r.weight for r in head.collect()}
        for i, word in enumerate(["a", "b", "c", "d", ""]):
            assert [found[word, k] for k in range(2)] == pytest.approx(theta[i] * idf.get(word, 1), abs=1e-6)


def test_a_long_text_stays_one_row_and_scores_like_its_words(spark):
    from labelkit.operators import linear as LN
    from labelkit.operators.word_blocks import WordBlocks
    texts = [(1, "a b " * 3000), (2, ""), (3, None), (4, "b unseen b"), (5, "12 %")]
    rows = spark.createDataFrame(texts, "row_id long, text string").repartition(3)
    head = spark.createDataFrame([("", [0.5, -1.0]), ("a", [2.0, 0.0]), ("b", [3.0, 6.0])], "term string, w array<double>")
    blocks = WordBlocks(rows, "text", ["row_id"])
    assert blocks.texts.count() == len(texts)
    assert blocks.texts.selectExpr("max(size(at))").first()[0] == 2
    found = {r.row_id: r.logits for r in blocks.logits(head, 2).collect()}
    assert found == {k: pytest.approx(z) for k, z in {
        1: [3.0, 2.0], 2: [0.5, -1.0], 3: [0.5, -1.0], 4: [2.5, 3.0], 5: [0.5, -1.0]}.items()}
    wide = head.selectExpr("term", "w[0] w0", "w[1] w1")
    for row in LN.score(rows, "row_id", "text", wide, 2, pooling="mean").collect():
        assert found[row.row_id] == pytest.approx(row.logits)

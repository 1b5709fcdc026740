"""Jobs on thresholds, checkpoint changes, leakage and TF-IDF against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import write_corpus
from frames import data_root
from labelkit.operators import curves, split
from labelkit.plans import evaluation, lengths, linear, splits


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param}")


def test_metrics_over_thresholds(spark, folder):
    rows = [r for r in evaluation.scored_rows(spark, folder).collect()]
    found = {r.epoch: r for r in evaluation.extended_epoch_metrics(spark, folder).collect()}
    assert set(found) == {r.epoch for r in rows}
    for epoch, result in found.items():
        mine = [r for r in rows if r.epoch == epoch]
        areas, wrong, exact = [], 0, 0
        for r in mine:
            misses = sum((z > 0) != (y == 1) for z, y in zip(r.logits, r.labels))
            wrong, exact = wrong + misses, exact + (misses == 0)
        for k in range(15):
            up = [r.logits[k] for r in mine if r.labels[k]]
            down = [r.logits[k] for r in mine if not r.labels[k]]
            if up and down:
                areas.append(sum((a > b) + (a == b) / 2 for a in up for b in down) / len(up) / len(down))
        tp = sum(z > 0 and y == 1 for r in mine for z, y in zip(r.logits, r.labels))
        assert result.n_rows == len(mine)
        assert result.exact_match == pytest.approx(exact / len(mine))
        assert result.hamming_loss == pytest.approx(wrong / len(mine) / 15)
        assert result.micro_f1 == pytest.approx(2 * tp / (2 * tp + wrong) if tp + wrong else 0)
        assert result.macro_auroc == pytest.approx(sum(areas) / len(areas))


def test_best_threshold_of_every_label(spark, folder):
    rows = evaluation.scored_rows(spark, folder, 5).collect()
    found = evaluation.tune_label_thresholds(spark, folder).collect()
    assert len(found) == 15
    for k, result in enumerate(sorted(found, key=lambda r: r.code)):
        pairs = [(float(r.logits[k]), r.labels[k]) for r in rows]
        positives = sum(y for _, y in pairs)
        assert result.positives == positives and result.best_f1 >= result.default_f1
        if not positives:
            assert result.threshold is None
            continue
        best = max((2 * sum(y for z, y in pairs if z >= t) / (positives + sum(z >= t for z, _ in pairs)), t)
                   for t in {z for z, _ in pairs})
        assert (result.best_f1, result.threshold) == pytest.approx(best)


def test_ties_and_extreme_logits(spark):
    rows = [([z], [y]) for z, y in [(1e300, 1), (-1e300, 0), (0.0, 1), (-0.0, 0), (2.0, 0), (2.0, 1)]]
    counts = curves.threshold_counts(spark.createDataFrame(rows, "logits array<double>, labels array<int>"), [], codes=["A"])
    at = {r.logit: (r.tp, r.fp) for r in counts.collect()}
    assert at == {1e300: (1, 0), 2.0: (2, 1), 0.0: (3, 2), -1e300: (3, 3)}
    # 9 pairs: 1e300 beats 3; 2.0 beats 2 and ties 1; 0.0 beats 1 and ties 1
    assert curves.auroc(counts, []).first().macro_auroc == pytest.approx(7 / 9)


def test_tfidf_vectors(spark, folder):
    from labelkit.plans.common import kept_texts
    texts = {r.row_id: r.abstractText for r in kept_texts(spark, folder).collect()}
    import regex
    words = {i: Counter(regex.findall(r"\p{L}+", t)) for i, t in texts.items()}
    df = Counter(w for c in words.values() for w in c)
    found = {r.row_id: r for r in lengths.tfidf_vectors(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, counts in words.items():
        assert found[i].terms == sorted(counts)
        assert found[i].weights == pytest.approx(
            [counts[w] * math.log((len(texts) + 1) / (df[w] + 1)) for w in sorted(counts)])


def test_changes_between_checkpoints(spark, folder):
    rows = linear.checkpoint_change_report(spark, folder).collect()
    for epoch, column in ((4, "n_old"), (5, "n_new")):
        said = Counter(c for r in linear.serve_predictions(spark, folder, epoch).where("status = 'ok'").collect()
                       for c in r.prediction.split(",") if c)
        assert {r.code: r[column] for r in rows} == {r.code: said[r.code] for r in rows}
    assert len(rows) == 15 and all(r.n_new == r.n_old + r.n_gained - r.n_lost for r in rows)
    same = linear.checkpoint_change_report(spark, folder, 5, 5).collect()
    assert all(r.n_gained == r.n_lost == 0 for r in same)


def test_daily_shares_add_up_to_the_predictions(spark, folder):
    rows = linear.label_drift_report(spark, folder).collect()
    said = linear.serve_predictions(spark, folder).where("status = 'ok'").collect()
    for code in ("A", "Z"):
        mine = [r for r in rows if r.code == code]
        assert sum(r.n_requests for r in mine) == len(said)
        assert sum(r.n_requests * r.predicted_share for r in mine) == pytest.approx(
            sum(code in r.prediction.split(",") for r in said))
        assert len({r.corpus_share for r in mine}) == 1


def test_saved_epoch_on_a_held_out_split(spark, folder):
    sizes = Counter(r.split for r in splits.train_val_test_split(spark, folder).collect())
    for name in ("tst", "val"):
        assert linear.evaluate_test_split(spark, folder, name).first().n_rows == sizes[name]
    with pytest.raises(ValueError):
        linear.evaluate_test_split(spark, folder, "train")
    with pytest.raises(ValueError):
        linear.evaluate_test_split(spark, folder, epoch=99)


def test_metrics_of_a_held_out_split(spark, folder):
    rows = splits.split_rows(spark, folder).where("split = 'tst'").select("row_id", "labels")
    # A null text has no score of its own; the biases decide.
    bias = linear.epoch_weights(spark, folder, 5).where("term = ''").select(F.array(*(f"w{k}" for k in range(15))).alias("bias"))
    scored = rows.join(linear.score_abstracts_linear(spark, folder, epoch=5), "row_id", "left").crossJoin(bias).select(
        "labels", F.coalesce("logits", "bias").alias("logits")).collect()
    per_label = []
    for k in range(15):
        right, said, true = (sum(found) for found in zip(*(
            ((r.logits[k] > 0) * r.labels[k], r.logits[k] > 0, r.labels[k]) for r in scored)))
        per_label.append((right / said if said else 0, right / true if true else 0, 2 * right / (said + true) if said + true else 0))
    found = linear.evaluate_test_split(spark, folder, "tst").first()
    expected = [sum(values) / 15 for values in zip(*per_label)]
    assert [found.precision, found.recall, found.f1] == pytest.approx(expected) and 0 < found.f1 < 1


def test_leaked_texts(spark, tmp_path):
    # Made-up texts: twenty pairs that differ in case and spacing only.
    rows = [(i, f"Text  {i // 2} " if i % 2 else f"text {i // 2}", "['Anatomy [A]']") for i in range(40)]
    folder = write_corpus(spark, str(tmp_path / "leaks"), rows)
    of = {r.row_id: r.split for r in splits.train_val_test_split(spark, folder).collect()}
    wanted = {(i, s, i ^ 1, 1) for i, s in of.items() if s != "train" and of[i ^ 1] == "train"}
    assert {tuple(r) for r in splits.split_leakage_check(spark, folder).collect()} == wanted and wanted


def test_splits_do_not_shuffle_texts(spark, tmp_path):
    rows = spark.range(200).select(F.col("id"), F.array((F.col("id") % 2).cast("int")).alias("labels"),
                                   F.repeat(F.lit("x"), 50).alias("body"))
    rows.write.parquet(str(tmp_path / "rows"))
    done = split.three_way_split(spark.read.parquet(str(tmp_path / "rows")), "id", "labels", 0.2, 0.1, 1)
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if re.search(r"Exchange hashpartitioning.*body", x)]
    assert plan.count("body") and plan.count("ReadSchema: struct<id:bigint,labels:array<int>,body:string>") == 1
    counts = Counter((r.split, r.labels[0]) for r in done.collect())
    assert counts == {(s, y): n for s, n in (("train", 70), ("val", 20), ("tst", 10)) for y in (0, 1)}

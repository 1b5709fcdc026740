"""The operator API works on any DataFrame with the named columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import data_root, rows_of_spark
from fixtures import write_corpus
from labelkit import api
from labelkit.sources import tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = write_corpus(spark, str(tmp_path_factory.mktemp("api")))
    return tables.corpus(spark, folder)


def test_label_steps(spark, small):
    kept = api.dedup_keep_first(small, "abstractText", "row_id")
    assert kept.count() == 6
    assert api.check_unique(kept, "abstractText", strict=True).first().surplus_rows == 0
    parsed = api.label_codes(api.parse_label_list(kept, "meshroot"))
    assert {r.row_id: r.codes for r in parsed.collect()}[6] == ["Z", "B"]
    encoded = api.multi_hot(kept, "meshroot")
    assert {r.row_id: (r.A, r.B, r.K, r.Z) for r in encoded.collect()}[0] == (1, 1, 0, 0)
    packed = api.pack_labels(encoded)
    dist = {r.code: r.positives for r in api.label_distribution(packed).collect()}
    assert dist == {"A": 3, "B": 3, "K": 1, "Z": 1}
    vocab = [r.code for r in api.label_vocabulary(kept, "meshroot").orderBy("label_idx").collect()]
    assert vocab == ["A", "B", "K", "Z"]
    assert [r.row_id for r in api.filter_by_label(kept, "meshroot", "Humanities [K]").collect()] == [1]


def test_parse_label_list_raises_on_malformed(spark):
    df = spark.createDataFrame([("['a']",), ("('a',)",)], "m string")  # made-up cells
    with pytest.raises(Exception):
        api.parse_label_list(df, "m").collect()
    assert api.parse_label_list(df, "m", on_error="null").where("label_names is null").count() == 1


def test_metrics_and_threshold(spark):
    # Made-up scored rows.
    df = spark.createDataFrame([([2.0, -1.0], [1, 0]), ([0.1, 0.2], [0, 1])], "logits array<double>, labels array<int>")
    preds = [r.prediction for r in api.threshold_labels(df, codes=["A", "B"]).collect()]
    assert preds == ["A", "A,B"]
    strict = [r.prediction for r in api.threshold_labels(df, codes=["A", "B"], threshold=0.6).collect()]
    assert strict == ["A", ""]
    macro = api.multilabel_metrics(df, codes=["A", "B"]).first()
    assert macro.recall == pytest.approx(1.0)
    assert api.bce_loss(df, k=2).first().loss > 0


def test_batches_and_splits(spark):
    used = (tables.corpus(spark, os.path.join(data_root(), "sf0.01"))
            .select("row_id", F.array(*[F.col(c) for c in ["A", "B", "C"]]).alias("labels")))
    ordered = api.assign_batches(used, "row_id", 4, shuffle=False).orderBy("row_id").collect()
    assert [r.batch_id for r in ordered[:5]] == [0, 0, 0, 0, 1]
    a = rows_of_spark(api.assign_batches(used, "row_id", 4, epoch=1).select("row_id", "batch_id"))
    b = rows_of_spark(api.assign_batches(used, "row_id", 4, epoch=2).select("row_id", "batch_id"))
    assert a != b
    parts = api.train_val_test_split(used).groupBy("split").count().collect()
    assert {r.split for r in parts} == {"train", "val", "tst"}


def test_write_and_read_splits(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", [0, 1], "train"), (2, "c", [1, 1], "val")],
                               "row_id long, abstractText string, labels array<int>, split string")
    api.write_splits(df, str(tmp_path / "pq"))
    assert api.read_split(spark, str(tmp_path / "pq"), "val").first().row_id == 2
    api.write_splits(df, str(tmp_path / "csv"), fmt="csv")
    back = api.read_split(spark, str(tmp_path / "csv"), "train", fmt="csv", n_labels=2).first()
    assert (back.row_id, back.labels) == (1, [0, 1])


def test_history_and_best_epoch(spark):
    d = os.path.join(data_root(), "sf0.001")
    heads = tables.head_weights(spark, d)
    val = (api.multi_hot(tables.corpus(spark, d).where("abstractText is not null"), "meshroot")
           .select("row_id", "abstractText", F.array(*[F.col(c) for c in
                                                        "A B C D E F G H I J K L M N Z".split()]).alias("labels")))
    history = api.epoch_history(val, heads, "row_id", "abstractText").withColumnRenamed("f1", "val_f1")
    assert history.count() == 5
    best = api.best_epoch(history).first()
    assert best.val_f1 == max(r.val_f1 for r in history.collect())

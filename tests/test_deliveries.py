"""Deliveries added to stored splits: same rows as one preparation, fixed splits, no effect when repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import data_root
from labelkit.constants import CODES
from labelkit.plans import dataset, deliveries
from labelkit.sources import tables


def as_map(store) -> dict:
    return {r.row_id: (r.delivery, r.labels, r.split) for r in store.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_keep_what_is_stored(spark, tmp_path, folder):
    data, store = os.path.join(data_root(), folder), str(tmp_path / "store")
    corpus = tables.corpus(spark, data)
    cut = corpus.selectExpr("percentile(row_id, 0.8)").first()[0]
    early, late = corpus.where(F.col("row_id") < cut), corpus.where(F.col("row_id") >= cut)

    assert deliveries.add_delivery(early, store, 1) > 0
    first = as_map(deliveries.prepared_rows(spark, store))
    assert deliveries.add_delivery(late, store, 2) > 0
    both = as_map(deliveries.prepared_rows(spark, store))
    assert {k: v for k, v in both.items() if v[0] == 1} == first
    assert deliveries.add_delivery(late, store, 3) == deliveries.add_delivery(early, store, 3) == 0
    assert as_map(deliveries.prepared_rows(spark, store)) == both

    whole = dataset.prepare_dataset(spark, data, str(tmp_path / "whole"))
    assert {k: v[1] for k, v in both.items()} == {r.row_id: r.labels for r in whole.select("row_id", "labels").collect()}
    held_back = deliveries.read_store(spark, store).where("split = 'quarantine'").select("row_id", "reason")
    expected = spark.read.parquet(str(tmp_path / "whole/quarantine")).select("row_id", "reason")
    assert sorted(held_back.collect()) == sorted(expected.collect())

    for delivery in (1, 2):
        rows = [(labels, split) for number, labels, split in both.values() if number == delivery]
        for name, share in (("train", 0.85), ("val", 0.10), ("tst", 0.05)):
            mine = [labels for labels, split in rows if split == name]
            assert abs(len(mine) - share * len(rows)) <= 2 + 0.01 * len(rows)
            for k in range(len(CODES)):
                positives = sum(labels[k] for labels, _ in rows)
                assert abs(sum(labels[k] for labels in mine) - share * positives) <= 2 + 0.01 * positives


def test_copies_of_quarantined_and_null_texts_stay_out(spark, tmp_path):
    store = str(tmp_path / "store")
    empty = spark.createDataFrame([], tables.CORPUS_SCHEMA)

    def delivery(*rows):
        frame = spark.createDataFrame(rows, "row_id long, abstractText string, meshroot string")
        return empty.unionByName(frame, allowMissingColumns=True)

    assert deliveries.add_delivery(empty, store, 1) == 0
    assert deliveries.add_delivery(delivery((1, "a", "no list"), (2, None, "['x [A]']"), (3, None, "['x [B]']")), store, 1) == 2
    assert deliveries.add_delivery(delivery((4, "a", "['x [A]']"), (5, None, "['x [A]']"), (6, "", "['x [A]']")), store, 2) == 1
    assert {k: v[0] for k, v in as_map(deliveries.prepared_rows(spark, store)).items()} == {2: 1, 6: 2}
    with pytest.raises(ValueError):
        deliveries.add_delivery(empty, store, 3, val_pct=0.6, tst_pct=0.4)

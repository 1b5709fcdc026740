"""Summaries of deliveries: merged sketches stay within their error, and a repeated delivery changes nothing."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from frames import data_root
from labelkit.plans import summaries
from labelkit.sources import tables


def test_reports_cover_all_deliveries_so_far(spark, tmp_path):
    store = str(tmp_path / "store")
    corpus = tables.corpus(spark, os.path.join(data_root(), "sf0.01")).select("row_id", "abstractText")
    parts = {k: corpus.where(F.pmod("row_id", F.lit(3)) == k - 1) for k in (1, 2, 3)}
    for number, rows in parts.items():
        assert summaries.add_summary(rows, store, number)
    report = summaries.delivery_report(spark, store).orderBy("delivery").collect()
    assert not summaries.add_summary(parts[2], store, 2)
    assert summaries.delivery_report(spark, store).orderBy("delivery").collect() == report

    texts, total = [], 0
    for row in report:
        new = [r.abstractText for r in parts[row.delivery].collect()]
        total += len(new)
        texts += [text for text in new if text is not None]
        assert (row.n_rows, row.total_rows) == (len(new), total)
        assert abs(row.n_texts - len(set(texts))) <= 0.05 * len(set(texts))
        lengths = np.sort([len(text) for text in texts])
        for share, found in ((0.5, row.p50_chars), (0.95, row.p95_chars)):
            low, high = np.searchsorted(lengths, found, "left") + 1, np.searchsorted(lengths, found, "right")
            assert low <= high  # the length occurs
            assert low - 1 - 0.01 * len(texts) <= share * len(texts) <= high + 1 + 0.01 * len(texts)


def test_deliveries_without_texts(spark, tmp_path):
    store = str(tmp_path / "store")
    assert summaries.delivery_report(spark, store).count() == 0
    rows = [[], [(None,)], [("",), ("",), (None,), ("é" * 7,)]]
    for number, texts in enumerate(rows, start=1):
        summaries.add_summary(spark.createDataFrame(texts, "abstractText string"), store, number)
    found = [tuple(row) for row in summaries.delivery_report(spark, store).orderBy("delivery").collect()]
    assert found == [(1, 0, 0, 0, None, None), (2, 1, 1, 0, None, None), (3, 4, 5, 2, 0, 7)]

"""Rows that arrive late, do not fit a schema or have no text are not lost without notice."""

from __future__ import annotations

import datetime

import pytest
from labelkit.plans import dataset
from labelkit.sources import csv as CSV
from labelkit.sources.tables import REQUEST_SCHEMA
from labelkit.streaming import requests


def _request(number: int, hour: int):
    at = datetime.datetime(2026, 6, 1, hour)
    return (number, at, None, None, f"text {number}")


def test_request_that_lands_hours_late_is_kept_once(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    for rows in ([_request(1, 12), _request(2, 13)], [_request(3, 9), _request(1, 12)]):
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        requests.ingest_requests(spark, landing, table, str(tmp_path / "progress"))
    assert sorted(r.request_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_record_that_does_not_fit_fails_the_read(spark, tmp_path):
    # Made up: the second record has a word where a number belongs.
    path = tmp_path / "split.csv"
    path.write_text("row_id,abstractText,labels\n1,fine,[0 1]\nabc,broken,[1 0]\n")
    with pytest.raises(Exception, match="does not fit"):
        dataset.read_split(spark, str(path), n_labels=2).collect()


def test_split_is_read_by_column_names(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1, "a\nb", "[0 1]", 5)], "Title string, row_id long, abstractText string, labels string, extra long")
    CSV.write_csv(rows, str(tmp_path / "train.csv"))
    read = dataset.read_split(spark, str(tmp_path / "train.csv"), n_labels=2)
    assert [tuple(r) for r in read.collect()] == [(1, "a\nb", [0, 1])]

"""Streaming jobs resume after a stop without losing or repeating requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labelkit.operators import linear as LN
from labelkit.plans.linear import predict_requests
from labelkit.sources.tables import REQUEST_SCHEMA
from labelkit.streaming import requests as RS


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_stream_restart_equals_batch(spark, tmp_path):
    t0 = dt.datetime(2026, 6, 1, 0, 0, 0)
    # Made-up request log: a redelivered copy in a later file, empty and null texts, a late sender.
    first = [(1, t0, t0, 7, "Sample text."), (2, t0 + dt.timedelta(seconds=1), None, 8, ""),
             (3, t0 + dt.timedelta(seconds=2), t0 - dt.timedelta(hours=5), 7, "alpha beta")]
    second = [(3, t0 + dt.timedelta(seconds=2), t0 - dt.timedelta(hours=5), 7, "alpha beta"),
              (4, t0 + dt.timedelta(seconds=9), t0, None, None), (5, t0 + dt.timedelta(seconds=10), t0, 9, " ")]
    weights = spark.createDataFrame([(1, "", i, -0.5) for i in range(15)] + [(1, "Sample", 0, 1.0),
                                                                          (1, "alpha", 1, 2.0)],
                                    "epoch int, term string, label_idx int, weight double")
    wide = LN.wide_weights(weights)
    root = str(tmp_path)
    landing = f"{root}/landing"
    _requests(spark, first).coalesce(1).write.mode("append").parquet(landing)
    RS.ingest_requests(spark, landing, f"{root}/ingest", f"{root}/ck_ingest")
    RS.serve_requests(spark, landing, wide, f"{root}/serve", f"{root}/ck_serve")
    RS.count_statuses(spark, landing, f"{root}/status", f"{root}/ck_status")
    RS.count_predicted_labels(spark, landing, wide, f"{root}/labels", f"{root}/ck_labels")
    _requests(spark, second).coalesce(1).write.mode("append").parquet(landing)
    RS.ingest_requests(spark, landing, f"{root}/ingest", f"{root}/ck_ingest")
    RS.serve_requests(spark, landing, wide, f"{root}/serve", f"{root}/ck_serve")
    RS.count_statuses(spark, landing, f"{root}/status", f"{root}/ck_status")
    RS.count_predicted_labels(spark, landing, wide, f"{root}/labels", f"{root}/ck_labels")

    ingested = spark.read.parquet(f"{root}/ingest")
    assert sorted(r.request_id for r in ingested.collect()) == [1, 2, 3, 4, 5]
    served = {r.request_id: (r.status, r.prediction) for r in RS.read_predictions(spark, f"{root}/serve").collect()}
    batch = {r.request_id: (r.status, r.prediction)
             for r in predict_requests(_requests(spark, first + second), wide).collect()}
    assert served == batch
    assert served[1] == ("ok", "A") and served[3] == ("ok", "B") and served[5] == ("ok", "")
    statuses = {r.status: r.n_requests for r in RS.read_status_counts(spark, f"{root}/status").collect()}
    assert statuses == {"ok": 3, "empty_input": 2}
    counts = {r.code: (r.n_predicted, r.n_requests) for r in RS.read_label_counts(spark, f"{root}/labels").collect()}
    assert counts["A"] == (1, 3) and counts["B"] == (1, 3) and counts["C"] == (0, 3)


def test_replayed_and_unfinished_batches_leave_no_copies(spark, tmp_path):
    table = str(tmp_path / "table")
    first, second = (spark.createDataFrame([(k, "ok", text)], RS.PREDICTIONS_SCHEMA) for k, text in ((1, "A"), (2, "B")))
    write = RS._write_once(table, lambda batch: batch)
    write(first, 0)
    write(first, 0)
    # Made up: an attempt at batch 1 that stored its rows and then failed.
    second.selectExpr("*", "1L AS batch_id", "'lost' AS attempt").write.mode("append").parquet(f"{table}/rows")
    assert [r.request_id for r in RS.read_predictions(spark, table).collect()] == [1]
    write(second, 1)
    assert sorted(r.request_id for r in RS.read_predictions(spark, table).collect()) == [1, 2]
    assert [r.request_id for r in RS.read_results(spark, table, RS.PREDICTIONS_SCHEMA, latest=True).collect()] == [2]


def test_head_too_large_to_broadcast(spark, sf0001):
    from labelkit.plans.linear import epoch_weights
    from labelkit.sources import tables

    requests, wide = tables.requests(spark, sf0001), epoch_weights(spark, sf0001, 5)
    expected = sorted(predict_requests(requests, wide).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = predict_requests(requests, wide)
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_long_running_query_picks_up_new_files(spark, tmp_path):
    import datetime as dt

    from labelkit.streaming import requests as RS
    t0 = dt.datetime(2026, 6, 2, 0, 0, 0)
    # Made-up requests landing in two files while the query runs.
    landing = str(tmp_path / "landing")
    _requests(spark, [(10, t0, t0, 1, "a"), (11, t0, None, 2, "")]).coalesce(1).write.parquet(landing)
    query = RS.count_statuses(spark, landing, str(tmp_path / "status"), str(tmp_path / "ck"),
                              processing_time="1 second")
    try:
        query.processAllAvailable()
        _requests(spark, [(12, t0 + dt.timedelta(seconds=5), t0, 1, "b")]).coalesce(1).write.mode("append").parquet(
            landing)
        query.processAllAvailable()
    finally:
        query.stop()
    counts = {r.status: r.n_requests for r in RS.read_status_counts(spark, str(tmp_path / "status")).collect()}
    assert counts == {"ok": 2, "empty_input": 1}

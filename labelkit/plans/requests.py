"""Request-log health: who sends what, how often it is redelivered, how late it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.operators import linear as LN
from labelkit.session import checkpoint_root
from labelkit.sources import tables


def request_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client (null for requests without one): distinct requests, redelivered copies,
    rejected inputs, requests without a send time, mean and max delay from send to arrival in
    seconds, and the client's share of all distinct requests.

    Copies are folded per request id first (one row per id, map-side partial
    aggregation), then grouped per client; a client sending a large share of
    the log is folded to one row per partition before the second shuffle.
    """
    checkpoint_root(spark)
    log = tables.requests(spark, data_dir).withColumn("status", LN.status("texts"))
    per_request = log.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("client_id").alias("client_id"),
        F.first("status").alias("status"), F.first("sent_at").alias("sent_at"),
        F.first("received_at").alias("received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    per_client = per_request.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("_copies") - 1).alias("n_redelivered"),
        F.count_if(F.col("status") == "empty_input").alias("n_empty_input"),
        F.count_if(F.col("sent_at").isNull()).alias("n_without_sent_at"),
        (F.avg(delay) / 1e6).alias("mean_delay_sec"),
        (F.max(delay) / 1e6).alias("max_delay_sec")).checkpoint()
    total = per_client.select(F.sum("n_requests")).scalar()
    return per_client.select(
        "client_id", F.col("n_requests").cast("bigint"), F.col("n_redelivered").cast("bigint"),
        F.col("n_empty_input").cast("bigint"), F.col("n_without_sent_at").cast("bigint"),
        "mean_delay_sec", "max_delay_sec", (F.col("n_requests") / total).alias("share"))


REQUEST_LOG_REPORT_SQL = """
WITH r AS (SELECT request_id, count(*) AS copies, any_value(client_id) AS client_id, any_value(texts) AS texts,
                  any_value(sent_at) AS sent_at, any_value(received_at) AS received_at
           FROM predict_requests GROUP BY request_id),
d AS (SELECT *, epoch_us(received_at) - epoch_us(sent_at) AS delay FROM r)
SELECT client_id, CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
       CAST(count(*) FILTER (WHERE texts IS NULL OR texts = '') AS BIGINT) AS n_empty_input,
       CAST(count(*) FILTER (WHERE sent_at IS NULL) AS BIGINT) AS n_without_sent_at,
       avg(delay) / 1e6 AS mean_delay_sec, max(delay) / 1e6 AS max_delay_sec,
       count(*) / (SELECT count(*) FROM r) AS share
FROM d GROUP BY client_id
"""

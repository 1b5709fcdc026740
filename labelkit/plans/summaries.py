"""Running reports over deliveries of the export, from one stored summary per delivery.

A summary is a row of a few kilobytes: the number of rows, a HyperLogLog
sketch of the texts and a KLL sketch of their lengths. Sketches of several
deliveries merge into the sketch of all their rows, so a report never reads
earlier deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.constants import TEXT_COL
from labelkit.sources import tables

SUMMARY_SCHEMA = "delivery int, n_rows bigint, texts binary, lengths binary"
TEXTS_LOG_SIZE = 14  # 2^14 registers: a standard error of 0.8 percent
LENGTHS_SIZE = 1024  # ranks are off by less than half a percent


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summary of every delivery so far; empty before the first."""
    return tables.read_or_empty(spark, path, SUMMARY_SCHEMA)


def add_summary(rows: DataFrame, path: str, delivery: int) -> bool:
    """Stores the summary of a delivery; False, and nothing changes, if its number is stored already.

    Null texts count as rows only. The summary is a single row in a single
    file, so a job that fails leaves no part of one.
    """
    if not read_summaries(rows.sparkSession, path).where(F.col("delivery") == delivery).isEmpty():
        return False
    # Texts enter the sketch as hashes: it would leave out an empty string.
    text = F.when(F.col(TEXT_COL).isNotNull(), F.xxhash64(TEXT_COL))
    summary = rows.agg(F.count("*").alias("n_rows"), F.hll_sketch_agg(text, TEXTS_LOG_SIZE).alias("texts"),
                       F.kll_sketch_agg_bigint(F.length(TEXT_COL).cast("bigint"), LENGTHS_SIZE).alias("lengths"))
    summary.select(F.lit(delivery).alias("delivery"), "n_rows", "texts", "lengths").write.mode("append").parquet(path)
    return True


def delivery_report(spark: SparkSession, path: str) -> DataFrame:
    """Per delivery, in order of number: its rows, and size, distinct texts and text lengths of all up to it.

    ``n_texts`` is an estimate; ``p50_chars`` and ``p95_chars`` are lengths
    that occur, null as long as no text has come in.
    """
    so_far = Window.orderBy("delivery")
    merged = read_summaries(spark, path).dropDuplicates(["delivery"]).select(
        "delivery", "n_rows", F.sum("n_rows").over(so_far).alias("total_rows"),
        F.hll_union_agg("texts").over(so_far).alias("texts"), F.kll_merge_agg_bigint("lengths").over(so_far).alias("lengths"))

    def percentile(rank: float):
        return F.when(F.kll_sketch_get_n_bigint("lengths") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(rank)))

    return merged.select("delivery", "n_rows", "total_rows", F.hll_sketch_estimate("texts").alias("n_texts"),
                         percentile(0.50).alias("p50_chars"), percentile(0.95).alias("p95_chars"))

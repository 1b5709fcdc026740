"""Results stay exact when one key holds a third of the rows (made-up data)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelkit.operators import dedup, ranking
from labelkit.operators import split as SP

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the rows share one text; the rest are unique or in pairs.
    ids = spark.range(N).withColumnRenamed("id", "row_id")
    text = (F.when(F.col("row_id") % 3 == 0, F.lit("the same monitoring text"))
            .otherwise(F.concat(F.lit("text "), (F.col("row_id") / 2).cast("long").cast("string"))))
    labels = F.when(F.col("row_id") % 3 == 0, F.array(*[F.lit(v) for v in [0, 1, 0, 1]])).otherwise(
        F.array(*[(F.xxhash64("row_id", F.lit(j)) % 2 == 0).cast("int") for j in range(4)]))
    return ids.select("row_id", text.alias("t"), labels.alias("labels")).repartition(16).cache()


def test_dedup_with_a_hot_text(spark, skewed):
    kept = dedup.keep_first(skewed, "t", "row_id")
    rows = {r.t: r.row_id for r in kept.collect()}
    assert rows["the same monitoring text"] == 0
    assert len(rows) == skewed.select("t").distinct().count()
    flags = dedup.flag_duplicates(skewed, "t", "row_id")
    assert flags.count() == N - len(rows)
    assert flags.where(F.col("first_row_id") == 0).count() == N // 3 - 1


def test_positions_inside_a_dominant_group(spark, skewed):
    grouped = skewed.withColumn("g", (F.col("row_id") % 3 == 0).cast("int"))
    placed = ranking.seeded_positions(grouped, "row_id", 42, ["g"])
    per_group = placed.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"),
                                        F.max("position").alias("hi"),
                                        F.count_distinct("position").alias("d")).collect()
    for r in per_group:
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)


def test_split_with_a_dominant_label_set(spark, skewed):
    out = SP.three_way_split(skewed, "row_id", "labels", 0.10, 0.05, 42)
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    for name, share in (("train", 0.85), ("val", 0.10), ("tst", 0.05)):
        assert abs(sizes[name] - share * N) <= 2 + 0.01 * N
    hot = out.where(F.col("row_id") % 3 == 0).groupBy("split").count().collect()
    for r in hot:
        share = {"train": 0.85, "val": 0.10, "tst": 0.05}[r.split]
        assert abs(r["count"] - share * N / 3) <= 2 + 0.01 * N / 3

"""Ranks and percentiles keep their tasks even with sparse ids and far-off values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from labelkit.operators import ranking, stats


def test_one_extreme_value_leaves_ranges_even(spark):
    values = spark.range(50000).select((F.col("id") % 20000).cast("double").alias("v")).unionByName(
        spark.createDataFrame([(1e15,), (None,)], "v double"))
    distinct = values.distinct().where("v IS NOT NULL")
    limits = distinct.agg(stats.range_limits("v").alias("limits"))
    sizes = distinct.crossJoin(limits).groupBy(stats.range_number(F.col("v"), F.col("limits")).alias("range")).count()
    counts = [row["count"] for row in sizes.collect()]
    assert len(counts) > 1000 and max(counts) <= 3 * 20001 / 1024
    found = {r.percentile: r.value for r in stats.exact_percentiles(values, "v", [0.0, 25.0, 50.0, 99.0, 100.0]).collect()}
    plain = np.r_[np.arange(50000) % 20000, 1e15]
    assert found == {p: np.percentile(plain, p) for p in found} and len(found) == 5


def test_sparse_ids_are_ranked_in_small_ranges(spark):
    ids = sorted({int(x) for x in np.random.default_rng(3).integers(-2 ** 62, 2 ** 62, 3000)} | {-2 ** 63, 2 ** 63 - 1, 0, 1})
    rows = spark.createDataFrame([(i, k % 3) for k, i in enumerate(ids)], "id long, part int")
    placed = ranking.positions_by_id(rows, "id", total_name="n").collect()
    assert [row.position for row in sorted(placed)] == list(range(len(ids))) and {row.n for row in placed} == {len(ids)}
    grouped = ranking.positions_by_id(rows, "id", ["part"]).collect()
    assert {row.id: row.position for row in grouped} == {i: k // 3 for k, i in enumerate(ids)}
    # No range of ranges holds more than 2 ** 16 buckets, however many there are.
    buckets = rows.select(ranking.id_bucket("id").alias("b")).distinct()
    assert buckets.count() > 2990 and buckets.groupBy(F.shiftright("b", 16)).count().agg(F.max("count")).first()[0] < 10

"""Dense positions and seeded orders without a global sort.

A global ``row_number()`` moves every row into one task. Instead, rows are cut
into ordered buckets of the sort key, bucket sizes are counted, and each
bucket's running offset is added to a ``row_number()`` taken inside the
bucket. The bucket-count table is small (buckets x groups); the join of the
rows with it and the window inside each bucket share one hash partitioning,
so the rows are shuffled once, and AQE may turn the join into a broadcast
when the count table proves small at run time.

Bucket keys:

* for a seeded random order, the top bits of a 64-bit hash of the seed and
  the row id, which spreads rows evenly however skewed the data is;
* for row-id order, ``row_id`` shifted right, which holds a fixed id range.
  Sparse ids can fill about as many ranges as there are rows, so the ranges'
  offsets are added up over ranges of ranges, at most 65,536 in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16
ID_BUCKET_SHIFT = 16


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible 64-bit pseudo-random key from a seed and row columns."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Ordered bucket of a signed 64-bit hash: equal to its top ``bits`` bits, shifted to be >= 0."""
    return F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))


def id_bucket(c: str | Column, shift: int = ID_BUCKET_SHIFT) -> Column:
    return F.shiftright(F.col(c) if isinstance(c, str) else c, shift)


def bucket_offsets(counts: DataFrame, group_cols: list[str], levels: int = 0) -> DataFrame:
    """``_offset`` (rows in earlier buckets) and ``_total`` (rows in the group) from ``_bucket`` and ``_n``.

    With ``levels`` 0 one task adds up a group's buckets. Each further level
    first adds up ranges of 65,536 neighbouring bucket numbers.
    """
    parent = F.shiftright("_bucket", ID_BUCKET_SHIFT) if levels else F.lit(0)
    placed = counts.withColumn("_parent", parent)
    keys = [*group_cols, "_parent"]
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if not levels:
        return placed.withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys))).drop("_parent", "_n")
    ranges = counts.groupBy(*group_cols, parent.alias("_bucket")).agg(F.sum("_n").alias("_n"))
    above = bucket_offsets(ranges, group_cols, levels - 1).withColumnsRenamed({"_bucket": "_parent", "_offset": "_start"})
    return placed.join(above, keys).select(
        *group_cols, "_bucket", (F.col("_start") + F.col("_offset")).alias("_offset"), "_total")


def positions(df: DataFrame, order: list[str | Column], bucket: Column,
              group_cols: list[str] | None = None, name: str = "position",
              total_name: str | None = None, levels: int = 0) -> DataFrame:
    """Add ``name``: the 0-based rank of each row by ``order`` within ``group_cols``.

    ``bucket`` must be monotone in ``order`` (a row with a smaller key never has
    a larger bucket) and ``order`` must be a total order of the rows. With
    ``total_name`` the group's row count is added too (from the bucket counts).
    ``levels`` is for buckets that are numbers without a small bound, see
    :func:`bucket_offsets`.
    """
    group_cols = list(group_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = bucket_offsets(counts, group_cols, levels)
    joined = b.join(offsets, group_cols + ["_bucket"], "inner")
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    out = joined.withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_bucket", "_offset", "_total")


def positions_by_id(df: DataFrame, id_col: str, group_cols: list[str] | None = None,
                    name: str = "position", total_name: str | None = None) -> DataFrame:
    """0-based rank of each row in ascending ``id_col`` (unique within a group)."""
    return positions(df, [F.col(id_col)], id_bucket(id_col), group_cols, name, total_name, levels=2)


def seeded_positions(df: DataFrame, id_col: str, seed: int, group_cols: list[str] | None = None,
                     salt_cols: list[str] | None = None, name: str = "position") -> DataFrame:
    """A seeded random permutation 0..n-1 of the rows of each group.

    The order is a hash of the seed, ``salt_cols`` (for example an epoch) and
    the id, ties broken by the id, so it does not depend on partitioning.
    """
    h = seeded_hash(seed, *(salt_cols or []), id_col)
    keyed = df.withColumn("_h", h)
    out = positions(keyed, [F.col("_h"), F.col(id_col)], hash_bucket(F.col("_h")), group_cols, name)
    return out.drop("_h")

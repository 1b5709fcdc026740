"""Distributions of numeric measures: exact percentiles, histograms, approximations.

Inputs are long tables ``(group, value)`` so that several measures (for
example characters and words) are summarised in one pass.

Exact percentiles interpolate linearly between order statistics at position
``p * (n - 1)`` (NumPy's default). They are computed from the histogram of
distinct values: a grouped count with map-side partial aggregation (a value
held by a third of the rows costs one row per partition), then running counts
over value ranges. A quantile sketch of the distinct values sets the limits of
the ranges, so each holds about as many of them, also if a few values lie far
off; no task holds more than one range and nothing is collected to the driver.

The value-count table is materialized once (``checkpoint`` into the
session's checkpoint folder) because every later step reads it several
times; the large input is therefore scanned once, and the table it leaves
is as small as the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILE_BUCKETS = 1024


def _grouped(df: DataFrame, group_col: str | None) -> tuple[DataFrame, str]:
    """Use a constant group when none is given, so every join below is an equi-join."""
    if group_col:
        return df, group_col
    return df.withColumn("_grp", F.lit(0)), "_grp"


def _ungroup(df: DataFrame, group_col: str | None) -> DataFrame:
    return df if group_col else df.drop("_grp")


def value_counts(df: DataFrame, value_col: str, group_col: str | None = None) -> DataFrame:
    """Materialized ``(group, _v, _c)``: rows per distinct non-null value."""
    from labelkit.session import checkpoint_root

    df, key = _grouped(df, group_col)
    vals = df.select(key, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    checkpoint_root(df.sparkSession)
    return vals.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()


def range_limits(value_col: str) -> Column:
    """Aggregate: ascending limits that cut the values into ranges of about equal row counts."""
    return F.percentile_approx(value_col, [k / PERCENTILE_BUCKETS for k in range(1, PERCENTILE_BUCKETS)], 10 * PERCENTILE_BUCKETS)


def range_number(value: Column, limits: Column) -> Column:
    """How many limits lie below a value, by binary search."""
    def further(below: Column, step: Column) -> Column:
        return F.when(F.get(limits, below + step - 1) < value, below + step).otherwise(below)

    steps = [PERCENTILE_BUCKETS >> k for k in range(1, PERCENTILE_BUCKETS.bit_length())]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def exact_percentiles(df: DataFrame, value_col: str, percentiles: list[float],
                      group_col: str | None = None, scale: float = 100.0) -> DataFrame:
    """Per group and percentile ``p`` (in units of ``scale``): the interpolated value.

    Returns ``(group?, percentile, value)``; a group without values gives no rows.
    """
    key = group_col or "_grp"
    g = [key]
    hist = value_counts(df, value_col, group_col)
    stats = hist.groupBy(*g).agg(range_limits("_v").alias("_limits"), F.sum("_c").alias("_n"))
    # Stats hold one row per group, a size fixed by the caller's measures.
    with_range = hist.join(F.broadcast(stats), g, "inner")
    with_bucket = with_range.withColumn("_b", range_number(F.col("_v"), F.col("_limits"))).drop("_limits")
    totals = with_bucket.groupBy(*g, "_b").agg(F.sum("_c").alias("_bn"))
    before = (Window.partitionBy(*g).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*g, "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inside = (Window.partitionBy(*g, "_b").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (with_bucket.join(offsets, g + ["_b"], "inner")
              .select(*g, "_v", "_c", "_n",
                      (F.col("_off") + F.coalesce(F.sum("_c").over(inside), F.lit(0))).alias("_start")))
    targets = stats.select(*g, "_n", F.explode(F.array(*[F.lit(float(p)) for p in percentiles])).alias("_p"))
    targets = targets.select(*g, "_p", (F.col("_p") / scale * (F.col("_n") - 1)).alias("_pos"))
    targets = targets.select(*g, "_p", "_pos", F.floor("_pos").alias("_r0"), F.ceil("_pos").alias("_r1"))
    # Targets hold groups x percentiles rows: a bound fixed by the arguments.
    hit0 = (F.col("_start") <= F.col("_r0")) & (F.col("_r0") < F.col("_start") + F.col("_c"))
    hit1 = (F.col("_start") <= F.col("_r1")) & (F.col("_r1") < F.col("_start") + F.col("_c"))
    t = targets.alias("t")
    r = ranked.alias("r")
    joined = r.join(F.broadcast(t), [F.col(f"r.{c}") == F.col(f"t.{c}") for c in g], "inner")
    joined = joined.where(hit0 | hit1)
    out = joined.groupBy(*[F.col(f"t.{c}").alias(c) for c in g], F.col("t._p").alias("_p")).agg(
        F.max(F.when(hit0, F.col("r._v"))).alias("_v0"),
        F.max(F.when(hit1, F.col("r._v"))).alias("_v1"),
        F.first(F.col("t._pos")).alias("_pos"), F.first(F.col("t._r0")).alias("_r0"))
    value = (F.col("_v0").cast("double")
             + (F.col("_pos") - F.col("_r0")) * (F.col("_v1").cast("double") - F.col("_v0").cast("double")))
    return _ungroup(out.select(*g, F.col("_p").alias("percentile"), value.alias("value")), group_col)


def histogram(df: DataFrame, value_col: str, bins_by_group: dict[str, int] | int,
              group_col: str | None = None) -> DataFrame:
    """Equal-width histogram of integer values, empty bins included.

    With ``lo`` and ``hi`` the group's min and max (``lo - 0.5`` and ``hi + 0.5``
    when equal), bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with
    ``w = (hi - lo) / bins``, and the last bin also holds ``hi``. Integer
    values are binned with exact integer arithmetic.
    Returns ``(group?, bin, lower, upper, n_rows)``.
    """
    key = group_col or "_grp"
    g = [key]
    vals = value_counts(df.withColumn("_long", F.col(value_col).cast("long")), "_long", group_col)
    stats = vals.groupBy(*g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    if isinstance(bins_by_group, int):
        bins_col = F.lit(bins_by_group)
    else:
        bins_col = F.lit(None).cast("int")
        for name, bins in bins_by_group.items():
            bins_col = F.when(F.col(group_col) == name, F.lit(bins)).otherwise(bins_col)
    stats = stats.withColumn("_bins", bins_col)
    # Stats hold one row per measure: a bound fixed by the caller.
    joined = vals.join(F.broadcast(stats), g, "inner")
    bin_idx = F.when(
        F.col("_hi") > F.col("_lo"),
        F.least(F.expr("(_v - _lo) * _bins div (_hi - _lo)"), F.col("_bins") - 1),
    ).otherwise(F.floor(F.col("_bins") * F.lit(0.5)))
    counts = (joined.withColumn("_bin", bin_idx.cast("int"))
              .groupBy(*g, "_bin").agg(F.sum("_c").alias("n_rows")))
    lo = F.when(F.col("_hi") > F.col("_lo"), F.col("_lo").cast("double")).otherwise(F.col("_lo") - 0.5)
    hi = F.when(F.col("_hi") > F.col("_lo"), F.col("_hi").cast("double")).otherwise(F.col("_hi") + 0.5)
    frame = stats.select(*g, lo.alias("_l"), hi.alias("_h"), "_bins",
                         F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    width = (F.col("_h") - F.col("_l")) / F.col("_bins")
    frame = frame.select(*g, F.col("bin").cast("int").alias("bin"),
                         (F.col("_l") + F.col("bin") * width).alias("lower"),
                         (F.col("_l") + (F.col("bin") + 1) * width).alias("upper"))
    out = frame.join(counts.withColumnRenamed("_bin", "bin"), g + ["bin"], "left")
    out = out.select(*g, "bin", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    return _ungroup(out, group_col)


def approx_percentiles(df: DataFrame, value_col: str, percentiles: list[int],
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with Spark's mergeable quantile sketch (rank error 1/accuracy).

    The 100th percentile is the exact maximum.
    """
    vals = df.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    ps = [p for p in percentiles if p < 100]
    agg = vals.agg(F.percentile_approx("_v", [p / 100.0 for p in ps], accuracy).alias("_q"),
                   F.max("_v").alias("_max"))
    rows = [F.struct(F.lit(p).alias("percentile"), F.element_at("_q", i + 1).cast("double").alias("value"))
            for i, p in enumerate(ps)]
    if 100 in percentiles:
        rows.append(F.struct(F.lit(100).alias("percentile"), F.col("_max").cast("double").alias("value")))
    return agg.where(F.col("_max").isNotNull()).select(F.inline(F.array(*rows)))

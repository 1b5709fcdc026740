"""Corpus profiling: previews, per-column counts, numeric summaries, distinct counts.

Every summary is one global aggregate (per-partition partial results and one
small merge) reshaped to one row per column with ``inline``; nothing is
collected to the driver except the schema, which Spark already holds there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.operators import stats as S
from labelkit.operators.dedup import digest


def preview(df: DataFrame, id_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest id (a per-partition top-n, then one merge)."""
    return df.orderBy(F.col(id_col).asc()).limit(n)


def lookup(df: DataFrame, id_col: str, ids: list[int]) -> DataFrame:
    """Rows whose id is listed; the filter reaches the Parquet scan."""
    return df.where(F.col(id_col).isin(sorted(set(int(i) for i in ids))))


def id_at_position(df: DataFrame, id_col: str, position: int):
    """Scalar column: the id at a 0-based position in ascending id order (null if absent)."""
    top = df.select(id_col).orderBy(F.col(id_col).asc()).limit(position + 1)
    return top.agg(F.when(F.count(F.lit(1)) > position, F.max(id_col))).scalar()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type, rows, non-null and null counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                                              for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("_n").alias("n_rows"), F.col(f"_c{i}").alias("non_null"),
                              (F.col("_n") - F.col(f"_c{i}")).alias("nulls"))
                     for i, f in enumerate(fields)])
    return wide.select(F.inline(rows))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column."""
    moments = df.agg(*[agg for c in columns for agg in (
        F.count(F.col(c)).alias(f"n_{c}"), F.avg(F.col(c).cast("double")).alias(f"mean_{c}"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"std_{c}"),
        F.min(F.col(c).cast("double")).alias(f"min_{c}"), F.max(F.col(c).cast("double")).alias(f"max_{c}"))])
    per_col = moments.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("count"),
                 F.col(f"mean_{c}").alias("mean"), F.col(f"std_{c}").alias("std"),
                 F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"))
        for c in columns])))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).select("x.column_name", "x.v")
    quartiles = S.exact_percentiles(long, "v", [25.0, 50.0, 75.0], group_col="column_name")
    wide_q = quartiles.groupBy("column_name").pivot("percentile", [25.0, 50.0, 75.0]).agg(F.first("value"))
    wide_q = wide_q.toDF("column_name", "p25", "p50", "p75")
    joined = per_col.join(wide_q, "column_name", "left")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return joined.select("column_name", F.col("count").cast("bigint").alias("count"), "mean",
                         std.alias("std"), "min", "p25", "p50", "p75", "max")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column."""
    wide = df.agg(*[F.count_distinct(digest(c)).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "n_distinct").select(
        "column_name", F.col("n_distinct").cast("bigint"))


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates, capped by the non-null count."""
    aggs = []
    for c in columns:
        aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"a_{c}"), F.count(F.col(c)).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.least(F.col(f"a_{c}"), F.col(f"n_{c}")).cast("bigint").alias("approx_distinct"))
                     for c in columns])
    return wide.select(F.inline(rows))


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """The columns to ``keep``, or all but those to ``drop``, in the table's order.

    Exactly one of the two is given. A name that the table lacks is an error.
    """
    if (keep is None) == (drop is None):
        raise ValueError("give either keep or drop")
    unknown = [name for name in keep or drop or [] if name not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return df.select(*[c for c in df.columns if (c in keep if keep is not None else c not in drop)])

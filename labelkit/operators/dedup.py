"""Exact-duplicate detection and removal.

Equality is exact: case, white space and Unicode form all matter, and a null
key equals another null key unless an operator says otherwise. "First" means
the smallest value of an explicit order column, never the physical order of
rows, so results do not depend on partitioning.

Rows are grouped by the SHA-256 digest of the key, never by the key itself, so
texts stay where they are read unless the result holds them. Map-side partial
aggregation folds a very common key (one text holding a large share of the
rows) to one row per input partition before the shuffle. Joins back to the
rows have one row per digest on the build side, which AQE's skew-join handling
can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(key: str | Column) -> Column:
    """32 bytes that stand for a value of any length; null stays null."""
    return F.unhex(F.sha2((F.col(key) if isinstance(key, str) else key).cast("string"), 256))


def keep_first(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` (nulls are one value): the row with the smallest ``order``.

    ``columns`` limits the columns carried through the shuffle; by default all
    are kept, in their original order.
    """
    columns = list(df.columns) if columns is None else list(columns)
    carried = list(dict.fromkeys([*columns, order]))
    first = df.groupBy(digest(key).alias("_digest")).agg(F.min_by(F.struct(*carried), F.col(order)).alias("_first"))
    return first.select(*(F.col(f"_first.{c}").alias(c) for c in columns))


def _groups(df: DataFrame, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Rows as ``_digest`` and ``order``, and the digests held by two or more rows with their first row and size."""
    rows = df.select(digest(key).alias("_digest"), order)
    groups = rows.groupBy("_digest").agg(F.min(order).alias("first_row_id"), F.count(F.lit(1)).alias("group_size"))
    return rows, groups.where(F.col("group_size") > 1)


def flag_duplicates(df: DataFrame, key: str, order: str) -> DataFrame:
    """Every row whose key occurred at a smaller ``order``, with that first row's id."""
    rows, groups = _groups(df, key, order)
    joined = rows.join(groups, rows["_digest"].eqNullSafe(groups["_digest"]), "inner")
    return joined.where(F.col(order) != F.col("first_row_id")).select(F.col(order), F.col("first_row_id"))


def duplicate_groups(df: DataFrame, key: str, order: str) -> DataFrame:
    """All members, the first included, of groups of two or more rows with an equal non-null key."""
    rows, groups = _groups(df.where(F.col(key).isNotNull()), key, order)
    return rows.join(groups, "_digest").select(
        F.col(order), "first_row_id", "group_size",
        (F.col(order) == F.col("first_row_id")).alias("is_first"))


def distinct_with_null(key: str):
    """Distinct values of ``key`` with null counting as one value."""
    return (F.count_distinct(digest(key))
            + F.max(F.col(key).isNull().cast("int"))).cast("bigint")


def surplus_rows(df: DataFrame, key: str, stage: str) -> DataFrame:
    """One row: rows and rows beyond one per distinct key (nulls are one key)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  distinct_with_null(key).alias("_distinct")).select(
        F.lit(stage).alias("stage"), "n_rows",
        (F.col("n_rows") - F.coalesce(F.col("_distinct"), F.lit(0))).alias("surplus_rows"))


def check_unique(df: DataFrame, key: str, stage: str, strict: bool = False) -> DataFrame:
    """Like :func:`surplus_rows`; in strict mode the job fails when any surplus remains."""
    out = surplus_rows(df, key, stage)
    if strict:
        out = out.withColumn(
            "surplus_rows",
            F.when(F.col("surplus_rows") > 0,
                   F.raise_error(F.concat(F.lit(f"duplicate {key} values remain at stage {stage}: "),
                                          F.col("surplus_rows").cast("string"))))
            .otherwise(F.col("surplus_rows")).cast("bigint"))
    return out


def label_conflicts(df: DataFrame, key: str, order: str, label_col: str) -> DataFrame:
    """Groups with an equal non-null key whose label strings differ (null is a value)."""
    rows = df.where(F.col(key).isNotNull()).select(digest(key).alias("_digest"), order, label_col)
    groups = rows.groupBy("_digest").agg(
        F.min(order).alias("first_row_id"),
        F.count(F.lit(1)).alias("group_size"),
        distinct_with_null(label_col).alias("n_meshroot_values"),
        F.min_by(F.col(label_col), F.col(order)).alias("kept_meshroot"))
    return (groups.where(F.col("n_meshroot_values") > 1)
            .select("first_row_id", "group_size", "n_meshroot_values", "kept_meshroot"))


def near_duplicate_groups(df: DataFrame, key: str, order: str, normalized: Column) -> DataFrame:
    """Members of groups of rows whose ``normalized`` key is equal while their exact keys differ.

    Rows are assumed to have distinct exact keys already (for example kept
    rows after exact deduplication). One row per member: id, the group's
    smallest id, group size and the normalized key's 64-bit hash.
    """
    rows = df.where(F.col(key).isNotNull()).select(order, normalized.alias("_norm"))
    rows = rows.select(order, digest("_norm").alias("_digest"), F.xxhash64("_norm").alias("norm_hash"))
    groups = (rows.groupBy("_digest").agg(F.min(order).alias("first_row_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return rows.join(groups, "_digest").select(order, "first_row_id", "group_size", "norm_hash")

"""Stratified holdouts for multi-label rows.

Multi-label stratification (Sechidis, Tsoumakas and Vlahavas, ECML PKDD
2011) walks labels from the rarest upward and places their rows so each
fold receives its share of every label. Here the same idea runs on counts,
not rows:

1. Count rows per distinct label vector (a grouped count on Spark; there
   are at most 2**K vectors, 32,768 for 15 labels, so the count table has a
   proven bound and is the only thing brought to the driver).
2. Take the label with the fewest positives in vectors not yet given a
   quota (ties by index). Its quota is ``fraction * positives`` less the
   positives already held out by earlier vectors, rounded half up and
   clamped to the rows available; it is spread over its vectors in sorted
   order as differences of ``floor(running_count * quota / available)``.
3. Repeat for every label; vectors with no label fill the overall size.
4. Within each vector, the rows with the lowest seeded hash are held out,
   using bucketed ranking (no global sort, and a vector holding a third of
   the rows is spread over hash buckets).

A second split of the holdout reuses the first split's quotas as its counts
and the same ranking, so one pass over the rows assigns three splits.

Where labels are so many that distinct vectors exceed the guard on the count
table, :mod:`labelkit.operators.balance` splits the rows instead.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.operators import balance, ranking

MAX_LABEL_SETS = 1 << 20


def as_fraction(x: float | str | Fraction) -> Fraction:
    """Exact fraction of a decimal parameter (0.1 + 0.05 is 3/20, not 0.15000000000000002)."""
    return x if isinstance(x, Fraction) else Fraction(str(x))


def check_fractions(*fractions: Fraction) -> None:
    for f in fractions:
        if not 0 < f < 1:
            raise ValueError(f"split fractions must lie in (0, 1), got {float(f)}")
    if sum(fractions) >= 1:
        raise ValueError(f"split fractions must sum below 1, got {float(sum(fractions))}")


def labelset_counts(df: DataFrame, labels_col: str = "labels") -> dict[tuple[int, ...], int] | None:
    """Rows per distinct label vector, brought to the driver; None if there are too many vectors for that."""
    counts = df.groupBy(labels_col).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.limit(MAX_LABEL_SETS + 1).collect()
    if len(rows) > MAX_LABEL_SETS:
        return None
    return {tuple(int(v) for v in r[labels_col]): int(r["n"]) for r in rows}


def _spread(members: list[tuple[int, ...]], sets: dict, quota: int, available: int, out: dict) -> None:
    running, previous = 0, 0
    for s in members:
        running += sets[s]
        current = (running * quota) // available if available else 0
        out[s] = current - previous
        previous = current


def holdout_quotas(sets: dict[tuple[int, ...], int], fraction: Fraction, total: int) -> dict[tuple[int, ...], int]:
    """Rows to hold out per label vector so each label keeps ``fraction`` of its positives."""
    if not sets:
        return {}
    k = len(next(iter(sets)))
    positives = [sum(n for s, n in sets.items() if s[j]) for j in range(k)]
    quotas: dict[tuple[int, ...], int] = {}
    pending = {j for j in range(k) if positives[j] > 0}
    while pending:
        free = {j: sum(n for s, n in sets.items() if s[j] and s not in quotas) for j in pending}
        pending = {j for j in pending if free[j] > 0}
        if not pending:
            break
        j = min(pending, key=lambda i: (free[i], i))
        available = free[j]
        held = sum(q for s, q in quotas.items() if s[j])
        quota = math.floor(fraction * positives[j] - held + Fraction(1, 2))
        quota = min(max(quota, 0), available)
        members = sorted(s for s in sets if s[j] and s not in quotas)
        _spread(members, sets, quota, available, quotas)
        pending.discard(j)
    rest = sorted(s for s in sets if s not in quotas)
    available = sum(sets[s] for s in rest)
    quota = min(max(total - sum(quotas.values()), 0), available)
    _spread(rest, sets, quota, available, quotas)
    return quotas


def assign_by_quota(df: DataFrame, id_col: str, labels_col: str, seed: int,
                    tiers: list[tuple[str, dict[tuple[int, ...], int]]], default: str) -> DataFrame:
    """Add ``split``: within each label vector, rank rows by seeded hash and cut at cumulative quotas.

    ``tiers`` lists ``(name, quotas)`` from the first cut to the last; quotas are
    cumulative (each includes the earlier tiers' rows). Only ids and label
    vectors are ranked: the last row before each cut becomes a small table that
    every row is compared with, so other columns such as texts are not moved.
    """
    spark = df.sparkSession
    keys = sorted(set().union(*[q.keys() for _, q in tiers])) if tiers else []
    schema = f"{labels_col} array<int>, " + ", ".join(f"_q{i} bigint" for i in range(len(tiers)))
    table = spark.createDataFrame(
        [(list(s), *[int(q.get(s, 0)) for _, q in tiers]) for s in keys], schema)
    key = F.struct(ranking.seeded_hash(seed, id_col).alias("hash"), F.col(id_col).alias("id"))
    ranked = ranking.seeded_positions(df.select(id_col, labels_col), id_col, seed, [labels_col], name="_rank")
    # Both small tables have at most one row per label vector (bounded above).
    cuts = ranked.join(F.broadcast(table), labels_col).groupBy(labels_col).agg(
        *[F.max(F.when(F.col("_rank") < F.col(f"_q{i}"), key)).alias(f"_cut{i}") for i in range(len(tiers))])
    joined = df.join(F.broadcast(cuts), labels_col, "left")
    split = F.lit(default)
    for i in reversed(range(len(tiers))):
        split = F.when(key <= F.col(f"_cut{i}"), F.lit(tiers[i][0])).otherwise(split)
    return joined.select(*df.columns, split.alias("split"))


def split_balanced(df: DataFrame, id_col: str, labels_col: str, shares: dict[str, Fraction], seed: int) -> DataFrame:
    """Add ``split``, each holding its share of the rows and of every label, without a count per label vector."""
    codes = F.filter(F.sequence(F.lit(0), F.size(labels_col) - 1), lambda k: F.get(labels_col, k) == 1)
    rows = df.select(id_col, F.when(F.size(labels_col) > 0, codes).alias("codes"))
    return df.join(balance.balanced_split(rows, id_col, "codes", shares, seed), id_col).select(*df.columns, "split")


def stratified_holdout(df: DataFrame, id_col: str, labels_col: str, test_size, seed: int) -> DataFrame:
    """Add boolean ``holdout``: about ``ceil(test_size * n)`` rows, each label's share kept."""
    f = as_fraction(test_size)
    check_fractions(f)
    sets = labelset_counts(df, labels_col)
    if sets is None:
        out = split_balanced(df, id_col, labels_col, {"kept": 1 - f, "holdout": f}, seed)
        return out.withColumn("holdout", F.col("split") == "holdout").drop("split")
    n = sum(sets.values())
    quotas = holdout_quotas(sets, f, math.ceil(f * n))
    out = assign_by_quota(df, id_col, labels_col, seed, [("holdout", quotas)], "kept")
    return out.withColumn("holdout", F.col("split") == "holdout").drop("split")


def three_way_split(df: DataFrame, id_col: str, labels_col: str, val_pct, tst_pct, seed: int) -> DataFrame:
    """Add ``split`` in train / val / tst: hold out ``val + tst``, then give ``tst / (val + tst)`` of it to tst."""
    val, tst = as_fraction(val_pct), as_fraction(tst_pct)
    check_fractions(val, tst, val + tst)
    sets = labelset_counts(df, labels_col)
    if sets is None:
        return split_balanced(df, id_col, labels_col, {"train": 1 - val - tst, "val": val, "tst": tst}, seed)
    n = sum(sets.values())
    held = holdout_quotas(sets, val + tst, math.ceil((val + tst) * n))
    share = tst / (val + tst)
    inner = {s: q for s, q in held.items() if q > 0}
    tst_quotas = holdout_quotas(inner, share, math.ceil(share * sum(inner.values())))
    return assign_by_quota(df, id_col, labels_col, seed, [("tst", tst_quotas), ("val", held)], "train")

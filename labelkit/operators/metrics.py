"""Multi-label evaluation: thresholding, binary cross-entropy and macro metrics.

Rows carry ``logits`` (K raw scores) and ``labels`` (K 0/1 truths). Per-label
expressions are unrolled over the K positions with ``element_at`` so that they
compile into whole-stage generated code; every metric is one grouped
aggregate with K confusion counts, reshaped to one row per label afterwards.

A label is predicted positive when its logit is above 0 (probability above
0.5; a logit of exactly 0 is negative). Precision, recall and F1 are 0 when
their denominator is 0, and macro values average over all K labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.constants import CODES
from labelkit.operators import ranking


def _z(logits: str, i: int) -> Column:
    return F.element_at(F.col(logits), i + 1).cast("double")


def _y(labels: str, i: int) -> Column:
    return F.element_at(F.col(labels), i + 1).cast("double")


def bce(z: Column, y: Column) -> Column:
    """Binary cross-entropy of one logit, stable for large magnitudes."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def row_loss(logits: str, labels: str, k: int = len(CODES)) -> Column:
    """Mean binary cross-entropy of one row over its K labels."""
    total = bce(_z(logits, 0), _y(labels, 0))
    for i in range(1, k):
        total = total + bce(_z(logits, i), _y(labels, i))
    return total / k


def most_doubted(df: DataFrame, group_cols: list[str], logits: str = "logits", labels: str = "labels",
                 codes: list[str] = CODES) -> DataFrame:
    """Per group: rows ``n``, ``mean_loss``, and the code with the highest mean loss (ties: the earlier one).

    ``given`` tells whether that code is among the labels, which are the same
    in all rows of a group; ``code_loss`` is its mean loss.
    """
    means = df.groupBy(*group_cols).agg(
        F.count("*").cast("int").alias("n"), F.first(labels).alias("_labels"),
        *(F.avg(bce(_z(logits, i), _y(labels, i))).alias(f"_loss{i}") for i in range(len(codes))))
    worst = F.greatest(*(F.struct(F.col(f"_loss{i}").alias("loss"), F.lit(-i).alias("place")) for i in range(len(codes))))
    total = sum((F.col(f"_loss{i}") for i in range(1, len(codes))), F.col("_loss0"))
    at = 1 - F.col("_worst.place")
    return means.select(*group_cols, "n", "_labels", (total / len(codes)).alias("mean_loss"), worst.alias("_worst")).select(
        *group_cols, "n", "mean_loss", F.element_at(F.array(*map(F.lit, codes)), at).alias("code"),
        (F.element_at("_labels", at) == 1).alias("given"), F.col("_worst.loss").alias("code_loss"))


def predicted_vector(logits: str, k: int = len(CODES)) -> Column:
    return F.array(*[(_z(logits, i) > 0).cast("int") for i in range(k)])


def prediction_text(logits: str, codes: list[str] = CODES) -> Column:
    """Codes with a positive logit, in code order, joined by commas; '' when none."""
    picked = F.array(*[F.when(_z(logits, i) > 0, F.lit(c)) for i, c in enumerate(codes)])
    return F.array_join(picked, ",")


def well_formed(logits: str, k: int = len(CODES)) -> Column:
    return F.col(logits).isNotNull() & (F.size(F.col(logits)) == k)


def confusion(df: DataFrame, group_cols: list[str], logits: str = "logits", labels: str = "labels",
              codes: list[str] = CODES) -> DataFrame:
    """Per group and code: tp, fp, fn, tn, precision, recall, f1."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, _ in enumerate(codes):
        pos = _z(logits, i) > 0
        truth = _y(labels, i) == 1
        aggs += [F.count_if(pos & truth).alias(f"tp{i}"), F.count_if(pos & ~truth).alias(f"fp{i}"),
                 F.count_if(~pos & truth).alias(f"fn{i}")]
    return _per_label(df.groupBy(*group_cols).agg(*aggs), group_cols, codes)


def _per_label(wide: DataFrame, group_cols: list[str], codes: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("code"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
                              (F.col("_n") - F.col(f"tp{i}") - F.col(f"fp{i}") - F.col(f"fn{i}")).alias("tn"))
                     for i, c in enumerate(codes)])
    long = wide.select(*group_cols, F.inline(rows))
    return long.select(*group_cols, "code", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                       _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                       _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def macro(per_label: DataFrame, group_cols: list[str]) -> DataFrame:
    """Means of per-label precision, recall and F1 (labels without positives included)."""
    return per_label.groupBy(*group_cols).agg(F.avg("precision").alias("precision"),
                                              F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))


def mean_loss(df: DataFrame, group_cols: list[str], logits: str = "logits", labels: str = "labels",
              k: int = len(CODES)) -> DataFrame:
    """Per group: rows and mean binary cross-entropy over rows and labels."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.avg(row_loss(logits, labels, k)).alias("loss"))


def batch_mean_loss(df: DataFrame, group_cols: list[str], id_col: str, batch_size: int,
                    logits: str = "logits", labels: str = "labels", k: int = len(CODES)) -> DataFrame:
    """Per group: the mean over consecutive batches (in id order) of each batch's mean loss.

    This is how a training loop reports an epoch's loss; it overweights a short
    last batch. Positions come from bucketed ranking, not a global sort.
    """
    scored = df.select(*group_cols, id_col, row_loss(logits, labels, k).alias("_loss"))
    placed = ranking.positions_by_id(scored, id_col, group_cols, "_pos")
    batches = (placed.groupBy(*group_cols, F.floor(F.col("_pos") / batch_size).alias("_batch"))
               .agg(F.avg("_loss").alias("_bl")))
    return batches.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_batches"), F.avg("_bl").alias("loss"))


def best_row(history: DataFrame, metric: str, order_col: str) -> DataFrame:
    """The row with the highest ``metric``, ties to the smallest ``order_col``."""
    return history.orderBy(F.col(metric).desc(), F.col(order_col).asc()).limit(1)


def summary(df: DataFrame, group_cols: list[str], logits: str = "logits", labels: str = "labels",
            k: int = len(CODES)) -> DataFrame:
    """Per group, in one aggregate: rows, mean loss, and macro precision, recall and F1."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.avg(row_loss(logits, labels, k)).alias("loss")]
    for i in range(k):
        pos = _z(logits, i) > 0
        truth = _y(labels, i) == 1
        aggs += [F.count_if(pos & truth).alias(f"tp{i}"), F.count_if(pos & ~truth).alias(f"fp{i}"),
                 F.count_if(~pos & truth).alias(f"fn{i}")]
    wide = df.groupBy(*group_cols).agg(*aggs)

    def mean_of(parts):
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return total / k

    tp = [F.col(f"tp{i}") for i in range(k)]
    fp = [F.col(f"fp{i}") for i in range(k)]
    fn = [F.col(f"fn{i}") for i in range(k)]
    return wide.select(
        *group_cols, F.col("n_rows").cast("bigint"), "loss",
        mean_of([_ratio(tp[i], tp[i] + fp[i]) for i in range(k)]).alias("precision"),
        mean_of([_ratio(tp[i], tp[i] + fn[i]) for i in range(k)]).alias("recall"),
        mean_of([_ratio(2 * tp[i], 2 * tp[i] + fp[i] + fn[i]) for i in range(k)]).alias("f1"))


def packed_rows(df: DataFrame, keep: list[str], logits: str = "logits", labels: str = "labels",
                k: int = len(CODES)) -> DataFrame:
    """``keep`` columns plus each row's mean loss and predicted and true labels packed in ints.

    A compact form (about 16 bytes per row) to materialize when several
    aggregates read the same scored rows.
    """
    pred = F.lit(0)
    truth = F.lit(0)
    for i in range(k):
        pred = pred + (_z(logits, i) > 0).cast("int") * F.lit(1 << i)
        truth = truth + F.element_at(F.col(labels), i + 1).cast("int") * F.lit(1 << i)
    return df.select(*keep, row_loss(logits, labels, k).alias("loss"), pred.cast("int").alias("pred_mask"),
                     truth.cast("int").alias("truth_mask"))


def confusion_packed(df: DataFrame, group_cols: list[str], codes: list[str] = CODES) -> DataFrame:
    """:func:`confusion` over :func:`packed_rows` output."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, _ in enumerate(codes):
        pos = F.shiftright("pred_mask", i).bitwiseAND(1) == 1
        truth = F.shiftright("truth_mask", i).bitwiseAND(1) == 1
        aggs += [F.count_if(pos & truth).alias(f"tp{i}"), F.count_if(pos & ~truth).alias(f"fp{i}"),
                 F.count_if(~pos & truth).alias(f"fn{i}")]
    return _per_label(df.groupBy(*group_cols).agg(*aggs), group_cols, codes)


def batch_mean_of_losses(df: DataFrame, group_cols: list[str], id_col: str, batch_size: int,
                         loss_col: str = "loss") -> DataFrame:
    """:func:`batch_mean_loss` over rows that already carry their mean loss."""
    placed = ranking.positions_by_id(df.select(*group_cols, id_col, loss_col), id_col, group_cols, "_pos")
    batches = (placed.groupBy(*group_cols, F.floor(F.col("_pos") / batch_size).alias("_batch"))
               .agg(F.avg(loss_col).alias("_bl")))
    return batches.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_batches"), F.avg("_bl").alias("loss"))

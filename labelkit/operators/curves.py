"""Metrics over all thresholds of a label: ranking quality and the best cut.

Both follow from running counts over a label's logits in falling order. Equal
logits are counted together first. The order is then cut into buckets on a
logarithmic scale, whose totals give each bucket its starting count, so that no
task sorts all logits of a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.constants import CODES

BUCKETS_PER_UNIT = 1024


def threshold_counts(df: DataFrame, group_cols: list[str], logits: str = "logits", labels: str = "labels",
                     codes: list[str] = CODES) -> DataFrame:
    """Per group, code and distinct logit: rows at it and rows at or above it.

    ``pos`` and ``neg`` count rows with exactly this logit, ``tp`` and ``fp``
    those at or above it, ``positives`` and ``negatives`` all of the label.
    """
    each = df.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(c).alias("code"), F.element_at(logits, i + 1).cast("double").alias("logit"),
                 F.element_at(labels, i + 1).cast("int").alias("y")) for i, c in enumerate(codes)])))
    keys = [*group_cols, "code"]
    values = each.groupBy(*keys, "logit").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    size = F.signum("logit") * F.log1p(F.abs("logit"))
    values = values.withColumn("bucket", F.floor(size * BUCKETS_PER_UNIT))

    label = Window.partitionBy(*keys)
    above = label.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy(*keys, "bucket").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        *keys, "bucket", F.coalesce(F.sum("p").over(above), F.lit(0)).alias("p_above"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.sum("p").over(label).alias("positives"), F.sum("n").over(label).alias("negatives"))
    inside = Window.partitionBy(*keys, "bucket").orderBy(F.col("logit").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return values.join(starts, [*keys, "bucket"]).select(
        *keys, "logit", "pos", "neg", (F.col("p_above") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("n_above") + F.sum("neg").over(inside)).alias("fp"), "positives", "negatives")


def auroc(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the mean area under the ROC curve of labels with both kinds of rows.

    The area is the share of (positive, negative) pairs that the logits order
    rightly, equal logits counting half.
    """
    higher = F.col("tp") - F.col("pos") / 2
    areas = counts.where("positives > 0 AND negatives > 0").groupBy(*group_cols, "code").agg(
        (F.sum(F.col("neg") * higher) / F.first("positives") / F.first("negatives")).alias("area"))
    return areas.groupBy(*group_cols).agg(F.avg("area").alias("macro_auroc"))


def best_thresholds(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and code, the greatest logit that as a lower limit gives the best F1."""
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    best = counts.where("positives > 0").groupBy(*group_cols, "code").agg(
        F.max(F.struct(f1.alias("f1"), "logit")).alias("best"))
    return best.select(*group_cols, "code", F.col("best.logit").alias("threshold"), F.col("best.f1").alias("best_f1"))

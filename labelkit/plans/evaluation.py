"""Evaluation jobs over exported encoder logits (``encoder_scores``).

Scored rows are the encoder rows with 15 non-null logits, one copy of each
``(row_id, epoch)``, joined to the truth of their abstract; abstracts whose
label list is invalid are left out. The join runs first and the copies are
removed after it: the join already hash-partitions by ``row_id``, which
satisfies the ``(row_id, epoch)`` grouping, so removing copies adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, LABEL_LIST_COL
from labelkit.operators import curves
from labelkit.operators import labels as L
from labelkit.operators import metrics as M
from labelkit.plans.oracle_sql import KEPT_CTE, PARSED_CTE, USED_CTE
from labelkit.session import checkpoint_root
from labelkit.sources import tables


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_id, labels)`` of every abstract with a valid label list (no deduplication)."""
    corpus = tables.corpus(spark, data_dir).select(ID_COL, LABEL_LIST_COL)
    return L.with_codes(corpus, LABEL_LIST_COL, CODES).select(ID_COL, "labels")


def scored_rows(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    scores = tables.encoder_scores(spark, data_dir)
    if epoch is not None:
        scores = scores.where(F.col("epoch") == epoch)
    scores = scores.where(M.well_formed("logits"))
    joined = scores.join(truth(spark, data_dir), ID_COL, "inner")
    return joined.dropDuplicates([ID_COL, "epoch"])


def threshold_predictions(spark: SparkSession, data_dir: str, epoch: int = 5) -> DataFrame:
    """Predicted 0/1 vector and comma-joined codes at probability 0.5 for one epoch."""
    scores = (tables.encoder_scores(spark, data_dir)
              .where((F.col("epoch") == epoch) & M.well_formed("logits"))
              .dropDuplicates([ID_COL, "epoch"]))
    return scores.select(ID_COL, M.predicted_vector("logits").alias("predicted"),
                         M.prediction_text("logits").alias("prediction"))


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: rows used and mean binary cross-entropy over rows and labels."""
    return M.mean_loss(scored_rows(spark, data_dir), ["epoch"])


def batch_mean_loss(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    """Per epoch: the mean of per-batch mean losses over consecutive batches in row_id order."""
    checkpoint_root(spark)
    # Batches need the losses twice (counts, then positions); storing them joins the tables once.
    losses = scored_rows(spark, data_dir).select("epoch", ID_COL, M.row_loss("logits", "labels").alias("loss")).checkpoint()
    return M.batch_mean_of_losses(losses, ["epoch"], ID_COL, batch_size)


def per_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch and code: confusion counts, precision, recall and F1."""
    return M.confusion(scored_rows(spark, data_dir), ["epoch"])


def epoch_history(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    """Per epoch: rows, batch-mean validation loss and macro precision, recall and F1.

    The scored rows feed two aggregates, so they are materialized once in the
    checkpoint folder, packed to a loss and two label bitmasks per row,
    instead of joining the score and corpus tables twice.
    """
    checkpoint_root(spark)
    rows = M.packed_rows(scored_rows(spark, data_dir), ["epoch", ID_COL]).checkpoint()
    loss = M.batch_mean_of_losses(rows, ["epoch"], ID_COL, batch_size)
    per_label = M.confusion_packed(rows, ["epoch"])
    counts = per_label.groupBy("epoch").agg(F.max(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
                                            .alias("n_rows"))
    scores = M.macro(per_label, ["epoch"])
    out = counts.join(loss, "epoch").join(scores, "epoch")
    return out.select("epoch", F.col("n_rows").cast("bigint"), F.col("loss").alias("val_loss"),
                      F.col("precision").alias("val_precision"), F.col("recall").alias("val_recall"),
                      F.col("f1").alias("val_f1"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkpoint epoch with the highest validation macro F1, ties to the earlier epoch."""
    scores = M.macro(M.confusion(scored_rows(spark, data_dir), ["epoch"]), ["epoch"])
    return M.best_row(scores, "f1", "epoch").select("epoch", F.col("f1").alias("val_f1"))


def evaluate_checkpoint(spark: SparkSession, data_dir: str, epoch: int = 2) -> DataFrame:
    """Macro precision, recall and F1 of one checkpoint over every abstract it scored."""
    rows = scored_rows(spark, data_dir, epoch)
    per_label = M.confusion(rows, ["epoch"])
    counts = per_label.groupBy("epoch").agg(F.max(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
                                            .alias("n_rows"))
    scores = M.macro(per_label, ["epoch"])
    return counts.join(scores, "epoch").select("epoch", F.col("n_rows").cast("bigint"),
                                               "precision", "recall", "f1")


def extended_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: micro F1, share of rows with all labels right, share of wrong labels and mean AUROC."""
    checkpoint_root(spark)
    rows = scored_rows(spark, data_dir).select("epoch", "logits", "labels").checkpoint()
    k = len(CODES)
    wrong = F.size(F.filter(F.arrays_zip(M.predicted_vector("logits").alias("p"), F.col("labels").alias("y")),
                            lambda x: x["p"] != x["y"]))
    exact = rows.select("epoch", wrong.alias("wrong")).groupBy("epoch").agg(
        F.count("*").alias("n_rows"), F.avg((F.col("wrong") == 0).cast("int")).alias("exact_match"),
        (F.sum("wrong") / (F.count("*") * k)).alias("hamming_loss"))
    tp, missed = F.sum("tp"), F.sum(F.col("fp") + F.col("fn"))
    micro = M.confusion(rows, ["epoch"]).groupBy("epoch").agg(
        F.coalesce(F.try_divide(2.0 * tp, 2.0 * tp + missed), F.lit(0.0)).alias("micro_f1"))
    ranked = curves.auroc(curves.threshold_counts(rows, ["epoch"]), ["epoch"])
    return exact.join(micro, "epoch").join(ranked, "epoch", "left").select(
        "epoch", "n_rows", "micro_f1", "exact_match", "hamming_loss", "macro_auroc")


def tune_label_thresholds(spark: SparkSession, data_dir: str, epoch: int = 5) -> DataFrame:
    """Per code, the logit threshold with the best F1 at one epoch, beside the F1 of threshold 0."""
    checkpoint_root(spark)
    rows = scored_rows(spark, data_dir, epoch).select("logits", "labels").checkpoint()
    best = curves.best_thresholds(curves.threshold_counts(rows, []), [])
    default = M.confusion(rows, []).select("code", (F.col("tp") + F.col("fn")).alias("positives"), "f1")
    return default.join(best, "code", "left").select(
        "code", "positives", "threshold", F.coalesce("best_f1", F.lit(0.0)).alias("best_f1"),
        F.col("f1").alias("default_f1"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per abstract, its mean loss over all epochs and the label that the encoder contradicts most."""
    return M.most_doubted(scored_rows(spark, data_dir), [ID_COL]).withColumnRenamed("n", "n_epochs")


_SCORED_SQL = r"""
WITH """ + KEPT_CTE.replace(
    "QUALIFY row_number() OVER (PARTITION BY abstractText ORDER BY row_id) = 1", "") + "," + PARSED_CTE + "," \
    + USED_CTE + r"""
, s AS (SELECT DISTINCT row_id, epoch, logits FROM encoder_scores WHERE logits IS NOT NULL AND len(logits) = 15)
, scored AS (SELECT s.row_id, s.epoch, s.logits, u.labels FROM s JOIN used u USING (row_id))
, el AS (SELECT row_id, epoch, unnest(range(15)) AS k, unnest(logits) AS z, unnest(labels) AS y FROM scored)
, pl AS (SELECT epoch, k,
           count(*) FILTER (WHERE z > 0 AND y = 1) AS tp, count(*) FILTER (WHERE z > 0 AND y = 0) AS fp,
           count(*) FILTER (WHERE z <= 0 AND y = 1) AS fn, count(*) FILTER (WHERE z <= 0 AND y = 0) AS tn
         FROM el GROUP BY epoch, k)
, pm AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
                   CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
                   CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM pl)
, rl AS (SELECT row_id, epoch, avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss FROM el GROUP BY ALL)
, bl AS (SELECT epoch, (row_number() OVER (PARTITION BY epoch ORDER BY row_id) - 1) // 2 AS batch, loss FROM rl)
, bm AS (SELECT epoch, count(*) AS n_batches, avg(bloss) AS loss
         FROM (SELECT epoch, batch, avg(loss) AS bloss FROM bl GROUP BY ALL) GROUP BY epoch)
, macro AS (SELECT epoch, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1 FROM pm GROUP BY epoch)
, n AS (SELECT epoch, CAST(count(*) AS BIGINT) AS n_rows, avg(loss) AS loss FROM rl GROUP BY epoch)
"""

BCE_LOSS_SQL = _SCORED_SQL + "SELECT epoch, n_rows, loss FROM n"

BATCH_MEAN_LOSS_SQL = _SCORED_SQL + "SELECT epoch, CAST(n_batches AS BIGINT) AS n_batches, loss FROM bm"

PER_LABEL_CONFUSION_SQL = _SCORED_SQL + """
SELECT epoch, ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'][k + 1] AS code,
  CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1
FROM pm
"""

EPOCH_HISTORY_SQL = _SCORED_SQL + """
SELECT n.epoch, n.n_rows, bm.loss AS val_loss, macro.precision AS val_precision, macro.recall AS val_recall,
       macro.f1 AS val_f1
FROM n JOIN bm USING (epoch) JOIN macro USING (epoch)
"""

BEST_EPOCH_SQL = _SCORED_SQL + "SELECT epoch, f1 AS val_f1 FROM macro ORDER BY f1 DESC, epoch LIMIT 1"

EVALUATE_CHECKPOINT_SQL = _SCORED_SQL + """
SELECT n.epoch, n.n_rows, macro.precision, macro.recall, macro.f1 FROM n JOIN macro USING (epoch)
WHERE n.epoch = 2
"""

THRESHOLD_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT row_id, epoch, logits FROM encoder_scores
           WHERE epoch = 5 AND logits IS NOT NULL AND len(logits) = 15)
SELECT row_id, list_transform(logits, lambda z: CASE WHEN z > 0 THEN 1 ELSE 0 END) AS predicted,
  array_to_string(list_filter(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'],
                              lambda c, i: logits[i] > 0), ',') AS prediction
FROM s
"""

SUSPECT_LABELS_SQL = _SCORED_SQL + """
, kl AS (SELECT row_id, k, y, count(*) AS n,
                avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss FROM el GROUP BY ALL)
SELECT row_id, CAST(any_value(n) AS INTEGER) AS n_epochs, avg(loss) AS mean_loss,
  ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'][arg_max(k, (loss, -k)) + 1] AS code,
  arg_max(y, (loss, -k)) = 1 AS given, max(loss) AS code_loss
FROM kl GROUP BY row_id
"""

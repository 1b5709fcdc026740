"""Jobs that use the linear bag-of-words head (``head_weights``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, TEXT_COL
from labelkit.operators import linear as LN
from labelkit.operators import metrics as M
from labelkit.plans.common import kept_texts, used_rows
from labelkit.plans.oracle_sql import USED_ROWS
from labelkit.plans.splits import split_rows
from labelkit.session import scratch_path
from labelkit.sources import checkpoints, tables


def epoch_weights(spark: SparkSession, data_dir: str, epoch: int) -> DataFrame:
    """Wide weights of one epoch of ``head_weights``."""
    weights = tables.head_weights(spark, data_dir).where(F.col("epoch") == epoch)
    return LN.wide_weights(weights)


def score_abstracts_linear(spark: SparkSession, data_dir: str, epoch: int = 5) -> DataFrame:
    """15 logits for every kept abstract with a non-null text."""
    texts = kept_texts(spark, data_dir)
    return LN.score(texts, ID_COL, TEXT_COL, epoch_weights(spark, data_dir, epoch))


def predict_requests(requests: DataFrame, weights_wide: DataFrame) -> DataFrame:
    """Classify request rows: one result per distinct ``request_id``.

    Redelivered copies are identical, so one copy per id is kept first; that
    grouping already hash-partitions by ``request_id``, which the per-request
    sums of the scorer reuse without another shuffle. Rejected requests go
    through the same single plan (their logits are ignored), so the log is
    read and shuffled once.
    """
    distinct = (requests.select("request_id", "texts").dropDuplicates(["request_id"])
                .select("request_id", "texts", LN.status("texts").alias("status")))
    scored = LN.score(distinct, "request_id", "texts", weights_wide, carry=["status"])
    prediction = F.when(F.col("status") == "ok", M.prediction_text("logits"))
    return scored.select("request_id", "status", prediction.alias("prediction"))


def serve_predictions(spark: SparkSession, data_dir: str, epoch: int = 5) -> DataFrame:
    """Status and comma-joined predicted codes of every logged request."""
    return predict_requests(tables.requests(spark, data_dir), epoch_weights(spark, data_dir, epoch))


def linear_head_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and macro precision, recall and F1 of every saved epoch over the labelled corpus."""
    used = used_rows(spark, data_dir, [ID_COL, TEXT_COL]).where(F.col(TEXT_COL).isNotNull())
    wide = LN.wide_weights(tables.head_weights(spark, data_dir), with_epoch=True)
    return M.summary(LN.score(used, ID_COL, TEXT_COL, wide, with_epoch=True, carry=["labels"]), ["epoch"])


def evaluate_test_split(spark: SparkSession, data_dir: str, split: str = "tst", epoch: int = 5) -> DataFrame:
    """Macro precision, recall and F1 of a saved epoch on the test or the validation split."""
    if split not in ("tst", "val"):
        raise ValueError(f"split must be tst or val, not {split!r}")
    if tables.head_weights(spark, data_dir).where(F.col("epoch") == epoch).isEmpty():
        raise ValueError(f"no weights saved for epoch {epoch}")
    rows = split_rows(spark, data_dir, columns=[ID_COL, TEXT_COL]).where(F.col("split") == split)
    scored = LN.score(rows, ID_COL, TEXT_COL, epoch_weights(spark, data_dir, epoch), carry=["labels"])
    return M.summary(scored, []).select(F.lit(split).alias("split"), F.lit(epoch).alias("epoch"),
                                        "n_rows", "precision", "recall", "f1")


def _answerable(requests: DataFrame) -> DataFrame:
    """One copy of every request that has a text."""
    return requests.where(LN.status("texts") == "ok").dropDuplicates(["request_id"])


def checkpoint_change_report(spark: SparkSession, data_dir: str, old_epoch: int = 4, new_epoch: int = 5) -> DataFrame:
    """Per code, how many logged requests would gain or lose it when the service changes checkpoints.

    The weights of both epochs stand side by side, as twice as many labels, so
    the requests are read and scored once.
    """
    k = len(CODES)
    heads = tables.head_weights(spark, data_dir)
    new = heads.where(F.col("epoch") == new_epoch).withColumn("label_idx", F.col("label_idx") + k)
    both = LN.wide_weights(heads.where(F.col("epoch") == old_epoch).unionByName(new), 2 * k)
    scored = LN.score(_answerable(tables.requests(spark, data_dir)), "request_id", "texts", both, 2 * k)
    counts = [F.count("*").alias("n")]
    for i in range(k):
        before, after = F.element_at("logits", i + 1) > 0, F.element_at("logits", i + k + 1) > 0
        counts += [F.count_if(before).alias(f"old{i}"), F.count_if(after).alias(f"new{i}"),
                   F.count_if(after & ~before).alias(f"gained{i}"), F.count_if(before & ~after).alias(f"lost{i}")]
    return scored.agg(*counts).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("code"), F.col("n").alias("n_requests"),
                 *[F.col(f"{name}{i}").alias(f"n_{name}") for name in ("old", "new", "gained", "lost")])
        for i, c in enumerate(CODES)])))


def label_drift_report(spark: SparkSession, data_dir: str, epoch: int = 5) -> DataFrame:
    """Per UTC day and code: the share of requests predicted it against its share in the labelled corpus."""
    corpus = used_rows(spark, data_dir).agg(*[
        F.coalesce(F.avg(F.element_at("labels", i + 1)), F.lit(0.0)) for i in range(len(CODES))]).first()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    requests = _answerable(tables.requests(spark, data_dir)).withColumn("day", day)
    scored = LN.score(requests, "request_id", "texts", epoch_weights(spark, data_dir, epoch), carry=["day"])
    daily = scored.groupBy("day").agg(F.count("*").alias("n_requests"), *[
        F.avg((F.element_at("logits", i + 1) > 0).cast("int")).alias(f"p{i}") for i in range(len(CODES))])
    return daily.select("day", "n_requests", F.inline(F.array(*[
        F.struct(F.lit(c).alias("code"), F.col(f"p{i}").alias("predicted_share"), F.lit(corpus[i]).alias("corpus_share"))
        for i, c in enumerate(CODES)]))).select(
        "day", "code", "n_requests", "predicted_share", "corpus_share",
        (F.col("predicted_share") - F.col("corpus_share")).alias("drift"))


def checkpoint_roundtrip(spark: SparkSession, data_dir: str, epoch: int = 5,
                         path: str | None = None) -> DataFrame:
    """Save ``head_weights`` as per-epoch checkpoints with the label order, then load one epoch."""
    path = path or scratch_path(spark, "head_checkpoints")
    checkpoints.save_head(tables.head_weights(spark, data_dir), path, CODES,
                          {"features": "letter words, raw counts", "bias_term": ""})
    return checkpoints.load_head(spark, path, epoch)


CHECKPOINT_ROUNDTRIP_SQL = """
SELECT term, label_idx,
  ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'][label_idx + 1] AS code, weight
FROM head_weights WHERE epoch = 5
"""

LINEAR_SCORE_SQL_PARTS = r"""
, w AS (SELECT term, label_idx, weight FROM head_weights WHERE epoch = {epoch})
, words AS (SELECT {id}, unnest(list_concat([''], regexp_extract_all({text}, '(\p{{L}}+)', 1))) AS term FROM src)
, sums AS (SELECT words.{id}, w.label_idx, sum(w.weight) AS s FROM words JOIN w USING (term) GROUP BY ALL)
, grid AS (SELECT src.{id}, t.k FROM src CROSS JOIN range(15) t(k))
, logits AS (SELECT g.{id}, list(coalesce(s.s, 0.0) ORDER BY g.k) AS logits
             FROM grid g LEFT JOIN sums s ON s.{id} = g.{id} AND s.label_idx = g.k GROUP BY g.{id})
"""

SCORE_ABSTRACTS_LINEAR_SQL = r"""
WITH kept AS (SELECT * FROM abstracts
              QUALIFY row_number() OVER (PARTITION BY abstractText ORDER BY row_id) = 1),
src AS (SELECT row_id, abstractText FROM kept WHERE abstractText IS NOT NULL)
""" + LINEAR_SCORE_SQL_PARTS.format(epoch=5, id="row_id", text="abstractText") + "SELECT row_id, logits FROM logits"

SERVE_PREDICTIONS_SQL = r"""
WITH req AS (SELECT DISTINCT request_id, texts FROM predict_requests),
src AS (SELECT request_id, texts FROM req WHERE texts IS NOT NULL AND texts <> '')
""" + LINEAR_SCORE_SQL_PARTS.format(epoch=5, id="request_id", text="texts") + r"""
SELECT request_id, 'ok' AS status,
  array_to_string(list_filter(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'],
                              lambda c, i: logits[i] > 0), ',') AS prediction
FROM logits
UNION ALL
SELECT request_id, 'empty_input', NULL FROM req WHERE texts IS NULL OR texts = ''
"""

LINEAR_HEAD_EPOCH_METRICS_SQL = USED_ROWS + r"""
, src AS (SELECT row_id, abstractText, labels FROM used WHERE abstractText IS NOT NULL)
, words AS (SELECT row_id, unnest(list_concat([''], regexp_extract_all(abstractText, '(\p{L}+)', 1))) AS term
            FROM src)
, sums AS (SELECT w.epoch, words.row_id, w.label_idx, sum(w.weight) AS z
           FROM words JOIN head_weights w USING (term) GROUP BY ALL)
, el AS (SELECT s.epoch, s.row_id, s.label_idx, s.z, src.labels[s.label_idx + 1] AS y
         FROM sums s JOIN src USING (row_id))
, pl AS (SELECT epoch, label_idx,
           count(*) FILTER (WHERE z > 0 AND y = 1) AS tp, count(*) FILTER (WHERE z > 0 AND y = 0) AS fp,
           count(*) FILTER (WHERE z <= 0 AND y = 1) AS fn FROM el GROUP BY ALL)
, macro AS (SELECT epoch,
    avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) AS precision,
    avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END) AS recall,
    avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END) AS f1 FROM pl GROUP BY epoch)
, loss AS (SELECT epoch, CAST(count(DISTINCT row_id) AS BIGINT) AS n_rows,
                  avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss FROM el GROUP BY epoch)
SELECT epoch, n_rows, loss, precision, recall, f1 FROM loss JOIN macro USING (epoch)
"""

"""Shuffling, batching and stratified splitting of the deduplicated labelled abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, TEXT_COL
from labelkit.functions import text as TF
from labelkit.operators import ranking
from labelkit.operators import split as SP
from labelkit.plans.common import used_rows
from labelkit.plans.oracle_sql import USED_ROWS

SPLITS = ["train", "val", "tst"]


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible random permutation: each used row gets a position 0..n-1."""
    return ranking.seeded_positions(used_rows(spark, data_dir), ID_COL, seed).select(ID_COL, "position")


def assign_training_batches(spark: SparkSession, data_dir: str, batch_size: int = 2, epochs: int = 5,
                            seed: int = 1) -> DataFrame:
    """Mini-batches reshuffled every epoch; the last batch of an epoch may be short."""
    used = used_rows(spark, data_dir).select(ID_COL)
    per_epoch = used.select(ID_COL, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    placed = ranking.seeded_positions(per_epoch, ID_COL, seed, ["epoch"], salt_cols=["epoch"])
    return placed.select(ID_COL, F.col("epoch").cast("int"), "position",
                         F.floor(F.col("position") / batch_size).cast("bigint").alias("batch_id"))


def assign_eval_batches(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    """Mini-batches in file order; the last batch may be short."""
    used = used_rows(spark, data_dir).select(ID_COL)
    placed = ranking.positions_by_id(used, ID_COL, total_name="_n")
    n = F.col("_n")
    batch = F.floor(F.col("position") / batch_size).cast("bigint")
    last = F.floor((n - 1) / batch_size)
    rows = F.when(batch == last, n - last * batch_size).otherwise(F.lit(batch_size))
    return placed.select(ID_COL, "position", batch.alias("batch_id"), rows.cast("int").alias("batch_rows"))


ASSIGN_EVAL_BATCHES_SQL = USED_ROWS + """
, p AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM used)
SELECT row_id, CAST(position AS BIGINT) AS position, CAST(position // 2 AS BIGINT) AS batch_id,
  CAST(CASE WHEN position // 2 = ((SELECT count(*) FROM used) - 1) // 2
            THEN (SELECT count(*) FROM used) - 2 * (position // 2) ELSE 2 END AS INTEGER) AS batch_rows
FROM p
"""


def _materialized_used(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Used rows written once to the checkpoint folder: splitting reads them twice
    (label-set counts, then assignment), and this keeps it to one deduplication."""
    from labelkit.session import checkpoint_root

    checkpoint_root(spark)
    return used_rows(spark, data_dir, columns).drop("codes").checkpoint()


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.15, seed: int = 42) -> DataFrame:
    """Hold out a share of the used rows while keeping each label's prevalence."""
    used = _materialized_used(spark, data_dir)
    return SP.stratified_holdout(used, ID_COL, "labels", test_size, seed).select(ID_COL, "holdout")


def split_rows(spark: SparkSession, data_dir: str, val_pct: float = 0.10, tst_pct: float = 0.05,
               seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Used rows with their ``labels`` and ``split`` (train, val or tst)."""
    used = _materialized_used(spark, data_dir, columns)
    return SP.three_way_split(used, ID_COL, "labels", val_pct, tst_pct, seed)


def train_val_test_split(spark: SparkSession, data_dir: str, val_pct: float = 0.10, tst_pct: float = 0.05,
                         seed: int = 42) -> DataFrame:
    """Train, validation and test sets that keep each label's prevalence."""
    return split_rows(spark, data_dir, val_pct, tst_pct, seed).select(ID_COL, "split")


def split_label_balance(spark: SparkSession, data_dir: str, val_pct: float = 0.10, tst_pct: float = 0.05,
                        seed: int = 42) -> DataFrame:
    """Rows and positives of every label in each split."""
    rows = split_rows(spark, data_dir, val_pct, tst_pct, seed)
    sums = [F.sum(F.element_at("labels", i + 1)).alias(f"p{i}") for i in range(len(CODES))]
    wide = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    frame = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    wide = frame.join(wide, "split", "left")
    long = wide.select("split", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("code"), F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("positives"))
        for i, c in enumerate(CODES)])))
    return long.select("split", "code", F.col("n_rows").cast("bigint"), F.col("positives").cast("bigint"),
                       F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("n_rows").cast("double")),
                                  F.lit(0.0)).alias("prevalence"))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test rows whose text also stands in the train split but for case or white space.

    Texts meet by the digest of their normalised form, so they are not shuffled.
    """
    rows = split_rows(spark, data_dir, columns=[ID_COL, TEXT_COL]).where(F.col(TEXT_COL).isNotNull()).select(
        ID_COL, "split", F.sha2(TF.loose_form(TEXT_COL), 256).alias("form"))
    train = rows.where("split = 'train'").groupBy("form").agg(
        F.min(ID_COL).alias("train_row_id"), F.count("*").alias("n_train"))
    return rows.where("split <> 'train'").join(train, "form").select(ID_COL, "split", "train_row_id", "n_train")

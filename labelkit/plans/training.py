"""Training job: fit the linear head on the train split, keep every epoch, report validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, TEXT_COL
from labelkit.operators import metrics as M
from labelkit.operators import training as TR
from labelkit.plans import dataset
from labelkit.plans.splits import SPLITS, split_rows
from labelkit.session import scratch_path
from labelkit.sources import checkpoints


def evaluate_head(rows: DataFrame, head: DataFrame) -> DataFrame:
    """One row: rows, mean loss and macro precision, recall and F1 of a saved head."""
    scored = TR.score_head(rows, ID_COL, TEXT_COL, head, carry=["labels"]).withColumn("_g", F.lit(0))
    return M.summary(scored, ["_g"]).drop("_g")


def train_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 5,
                     steps_per_epoch: int = 2, lr: float = 0.3, seed: int = 1) -> DataFrame:
    """Fit a 15-label head on the train split; save every epoch; return the history table."""
    out_dir = out_dir or scratch_path(spark, "train_classifier")
    # A null text has no words: like an empty one, it is scored by the bias alone.
    rows = split_rows(spark, data_dir, columns=[ID_COL, TEXT_COL]).withColumn(
        TEXT_COL, F.coalesce(TEXT_COL, F.lit("")))
    return fit_splits(rows, out_dir, epochs, steps_per_epoch, lr, seed)


def fit_splits(rows: DataFrame, out_dir: str, epochs: int = 5, steps_per_epoch: int = 2, lr: float = 0.3,
               seed: int = 1) -> DataFrame:
    """Fit a head on the rows whose ``split`` is train; store rows, every epoch and the history in ``out_dir``."""
    spark = rows.sparkSession
    rows.write.partitionBy("split").parquet(f"{out_dir}/splits")
    rows = spark.read.parquet(f"{out_dir}/splits")
    train = rows.where(F.col("split") == "train")
    val = rows.where(F.col("split") == "val")
    settings = {"features": "letter-word tf-idf, idf fitted on train, mean pooling over words",
                "pooling": "mean", "epochs": str(epochs), "steps_per_epoch": str(steps_per_epoch),
                "lr": str(lr), "seed": str(seed), "optimizer": "AdamW(0.9, 0.999, 1e-8, wd 0.01)"}
    history = []
    trainer = TR.train(train, ID_COL, TEXT_COL, "labels", epochs, steps_per_epoch, lr, seed, val_rows=val)
    for epoch, head, tr, va in trainer:
        head.write.mode("append").partitionBy("epoch").parquet(f"{out_dir}/checkpoint/weights")
        history.append((epoch, float(tr["loss"]), float(va["loss"]), float(va["precision"]),
                        float(va["recall"]), float(va["f1"])))
    labels = spark.createDataFrame([(i, c) for i, c in enumerate(CODES)], "label_idx int, code string")
    labels.coalesce(1).write.parquet(f"{out_dir}/checkpoint/labels")
    spark.createDataFrame(sorted(settings.items()), "key string, value string").coalesce(1).write.parquet(
        f"{out_dir}/checkpoint/settings")
    table = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_precision double, "
                                           "val_recall double, val_f1 double")
    table.coalesce(1).write.parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def train_and_test(spark: SparkSession, data_dir: str, val_pct: float = 0.10, tst_pct: float = 0.05, seed: int = 42,
                   epochs: int = 5, out_dir: str | None = None) -> DataFrame:
    """From the raw export to metrics of the best epoch on train, validation and test rows.

    Training reads the prepared split files, not the raw table. The epoch with
    the highest macro F1 on the validation rows is chosen, the first of equals.
    """
    out_dir = out_dir or scratch_path(spark, "train_and_test")
    dataset.prepare_dataset(spark, data_dir, f"{out_dir}/prepared", val_pct=val_pct, tst_pct=tst_pct, seed=seed)
    parts = [dataset.read_split(spark, f"{out_dir}/prepared/{name}.csv").withColumn("split", F.lit(name))
             for name in SPLITS]
    rows = reduce(DataFrame.unionByName, parts).withColumn(TEXT_COL, F.coalesce(TEXT_COL, F.lit("")))
    history = fit_splits(rows, f"{out_dir}/model", epochs)
    epoch = M.best_row(history, "val_f1", "epoch").first()["epoch"]
    head = checkpoints.load_head(spark, f"{out_dir}/model/checkpoint", epoch).select("term", "label_idx", "weight")
    scored = TR.score_head(spark.read.parquet(f"{out_dir}/model/splits"), ID_COL, TEXT_COL, head,
                           carry=["labels", "split"])
    return M.summary(scored, ["split"]).select("split", F.lit(epoch).alias("epoch"), "n_rows", "loss",
                                               "precision", "recall", "f1")


def rescore_epoch(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    """Validation loss and macro metrics of a saved epoch (reproduces its history row)."""
    rows = spark.read.parquet(f"{out_dir}/splits").where(F.col("split") == "val")
    head = checkpoints.load_head(spark, f"{out_dir}/checkpoint", epoch).select("term", "label_idx", "weight")
    return evaluate_head(rows, head)

"""Model checkpoints as tables.

A checkpoint folder holds:

* ``weights/epoch=<n>/``  the head's rows ``(term, label_idx, weight)`` per epoch,
* ``labels/``             the label order ``(label_idx, code)``,
* ``settings/``           feature settings ``(key, value)``.

Parquet keeps doubles bit for bit, so loading a saved epoch returns exactly
the weights that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES


def save_head(weights: DataFrame, path: str, codes: list[str] = CODES,
              settings: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write one checkpoint per epoch with the label order and feature settings."""
    spark = weights.sparkSession
    (weights.select("epoch", "term", "label_idx", "weight")
     .write.mode(mode).partitionBy("epoch").parquet(f"{path}/weights"))
    labels = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "label_idx int, code string")
    labels.coalesce(1).write.mode(mode).parquet(f"{path}/labels")
    pairs = sorted((settings or {}).items())
    spark.createDataFrame(pairs, "key string, value string").coalesce(1).write.mode(mode).parquet(
        f"{path}/settings")


def saved_epochs(spark: SparkSession, path: str) -> list[int]:
    """Epochs present in a checkpoint folder (read from partition folder names)."""
    weights = spark.read.parquet(f"{path}/weights")
    return sorted(r[0] for r in weights.select("epoch").distinct().collect())


def load_head(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """``(term, label_idx, code, weight)`` of one saved epoch; fails when it was not saved."""
    try:
        weights = spark.read.parquet(f"{path}/weights/epoch={int(epoch)}")
    except Exception as err:
        raise FileNotFoundError(f"no checkpoint for epoch {epoch} under {path}") from err
    labels = spark.read.parquet(f"{path}/labels")
    # The label table has one row per label.
    return weights.join(F.broadcast(labels), "label_idx", "left").select("term", "label_idx", "code", "weight")


def load_settings(spark: SparkSession, path: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.read.parquet(f"{path}/settings").collect()}


def load_codes(spark: SparkSession, path: str) -> list[str]:
    return [r["code"] for r in spark.read.parquet(f"{path}/labels").orderBy("label_idx").collect()]

"""A classifier head over embeddings that an encoder has already computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.operators import dense_head
from labelkit.session import scratch_path
from labelkit.sources import tables

HEAD_SCHEMA = "label int, positives bigint, loss double, weights array<double>, bias double"


def train_embedding_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, dim: int = 64) -> DataFrame:
    """One linear classifier per label of ``embeddings``: its rows, mean loss, weights and bias.

    Rows without a label or with an unusable vector are left out. Writes under
    ``out_dir`` the ``rows`` that were used and the ``head``, whose
    ``label_idx`` gives the order of the labels.
    """
    out_dir = out_dir or scratch_path(spark, "embedding-classifier")
    used = tables.read_table(spark, data_dir, "embeddings").where(
        F.col("label").isNotNull() & dense_head.is_usable("embedding", dim))
    used.select(F.col("label").cast("int").alias("label"), F.col("embedding").alias("vector")).write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    positives = {row.label: row.n for row in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    labels, n_rows = sorted(positives), sum(positives.values())
    found = []
    for start in range(0, len(labels), dense_head.LABELS_AT_ONCE):
        some = labels[start:start + dense_head.LABELS_AT_ONCE]
        heads, losses = dense_head.fit(rows, some, dim, n_rows)
        found += [(start + k, label, positives[label], float(losses[k]) / n_rows, heads[k, :-1].tolist(), float(heads[k, -1]))
                  for k, label in enumerate(some)]
    head = spark.createDataFrame(found, f"label_idx int, {HEAD_SCHEMA}")
    head.coalesce(1).write.parquet(f"{out_dir}/head")
    return spark.read.parquet(f"{out_dir}/head").drop("label_idx")

"""A bounded, repeatable sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and ``text`` of at most ``rows`` labelled documents.

    The rows with the smallest hash of ``doc_id`` are taken, so the sample does
    not depend on how the tables are partitioned. Rows without an id or with
    another label are left out; a null text counts as empty.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most `rows` rows of two numbers are sent to every executor.
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")

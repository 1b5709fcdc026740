"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelkit.session import checkpoint_root, scratch_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """Writes a table and reads it back.

    Later steps start from the files, also after executors are lost, and Spark
    knows the size when it picks a join.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def checkpointed(table: DataFrame) -> DataFrame:
    """Computes a table once and cuts its lineage; Spark removes the files with the table."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()

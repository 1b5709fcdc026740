"""Readers for the tables the jobs consume.

Every table is a Parquet dataset named ``<name>.parquet`` inside a folder that
the caller passes in. Reads are lazy, so column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()),
     T.StructField("Title", T.StringType()),
     T.StructField("abstractText", T.StringType()),
     T.StructField("meshMajor", T.StringType()),
     T.StructField("pmid", T.LongType()),
     T.StructField("meshid", T.StringType()),
     T.StructField("meshroot", T.StringType())]
    + [T.StructField(c, T.IntegerType())
       for c in ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "L", "M", "N", "Z"]]
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("texts", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that a job adds to; empty before the first rows are written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstracts")


def encoder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoder_scores")


def head_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "head_weights")


def wordpiece_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wordpiece_vocab")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")

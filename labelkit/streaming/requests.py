"""Structured Streaming jobs over the prediction request log.

Requests land as files in a folder, in arrival (``received_at``) order. Every
job reads them with a declared schema, keeps its progress in a checkpoint
folder (so a stopped query resumes where it left off, with no loss and no
repeats) and removes redelivered copies of a request.

A request counts once however late it or a copy of it lands, so the ids seen so
far stay in the query's state. Keep that state in RocksDB (see
``labelkit.session``), which holds it on disk instead of in executor memory.

By default jobs run with ``availableNow``: each run processes everything that
has landed and stops; running again later continues from the checkpoint.
With ``processing_time`` (for example ``"1 minute"``) a job starts a
long-running query that picks up new files on that schedule and returns it
running; stop it with ``query.stop()`` and start it again to resume.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelkit.constants import CODES
from labelkit.operators import linear as LN
from labelkit.plans.linear import predict_requests
from labelkit.sources import tables
from labelkit.sources.tables import REQUEST_SCHEMA

STATUSES = ["ok", "empty_input"]
BATCHES_SCHEMA = "batch_id long, attempt string"
PREDICTIONS_SCHEMA = "request_id long, status string, prediction string"
LABEL_COUNTS_SCHEMA = "code string, n_predicted long, n_requests long"


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def distinct_requests(stream: DataFrame) -> DataFrame:
    """One row per request id across micro-batches and restarts."""
    return stream.dropDuplicates(["request_id"])


def _start(writer, processing_time: str | None) -> StreamingQuery:
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_requests(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Land the request log in a Parquet table, each request id once (file sink, exactly once)."""
    rows = distinct_requests(request_stream(spark, landing, files_per_batch))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _start(writer, processing_time)


def _write_once(table: str, results: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Stores ``results`` of each micro-batch once, however often Spark hands the batch over.

    Rows are written under a fresh attempt id, then one row in ``batches``
    declares the attempt finished. Rows of attempts that failed half-way are
    never read, and a batch that has a finished attempt is not written again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        finished = tables.read_or_empty(spark, f"{table}/batches", BATCHES_SCHEMA)
        if not finished.where(F.col("batch_id") == batch_id).isEmpty():
            return
        marked = results(batch).select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
        marked.write.mode("append").parquet(f"{table}/rows")
        spark.createDataFrame([(batch_id, attempt)], BATCHES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/batches")
    return write_batch


def read_results(spark: SparkSession, table: str, schema: str, latest: bool = False) -> DataFrame:
    """Rows of all finished micro-batches, or of the latest one."""
    batches = tables.read_or_empty(spark, f"{table}/batches", BATCHES_SCHEMA)
    if latest:
        batches = batches.orderBy(F.desc("batch_id")).limit(1)
    rows = tables.read_or_empty(spark, f"{table}/rows", f"{schema}, {BATCHES_SCHEMA}")
    return rows.join(batches, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def serve_requests(spark: SparkSession, landing: str, weights_wide: DataFrame, table: str, checkpoint: str,
                   files_per_batch: int | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Classify each request once and store the result; read it with :func:`read_predictions`.

    Every micro-batch is scored by the plan that the batch job uses, a join of
    words and weights, so the head may be of any size.
    """
    weights = weights_wide.persist()
    rows = distinct_requests(request_stream(spark, landing, files_per_batch))
    writer = (rows.writeStream.foreachBatch(_write_once(table, lambda batch: predict_requests(batch, weights)))
              .option("checkpointLocation", checkpoint))
    return _start(writer, processing_time)


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    return read_results(spark, table, PREDICTIONS_SCHEMA)


def _append_snapshot(table: str):
    """Append each micro-batch's complete result tagged with its batch id.

    Nothing is overwritten: a micro-batch replayed after a failure appends the
    same rows again under the same id, and readers take the rows of the
    highest batch id once each.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)
    return write_batch


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    snapshots = spark.read.parquet(table)
    last = snapshots.select(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).drop("batch_id").distinct()


def count_statuses(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Running count of classified and rejected requests, kept in the query's state store."""
    rows = distinct_requests(request_stream(spark, landing, files_per_batch))
    counts = rows.select(LN.status("texts").alias("status")).groupBy("status").agg(
        F.count(F.lit(1)).alias("n_requests"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_append_snapshot(table))
              .option("checkpointLocation", checkpoint))
    return _start(writer, processing_time)


def count_predicted_labels(spark: SparkSession, landing: str, weights_wide: DataFrame, table: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Running count, per label, of requests predicted to carry it.

    Each micro-batch adds its counts to those stored with the batch before, so
    a restarted query goes on from there.
    """
    weights = weights_wide.persist()

    def running(batch: DataFrame) -> DataFrame:
        scored = LN.score(batch.where(LN.status("texts") == "ok"), "request_id", "texts", weights)
        flags = scored.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("code"), (F.element_at("logits", i + 1) > 0).cast("long").alias("n_predicted"),
                     F.lit(1).cast("long").alias("n_requests")) for i, c in enumerate(CODES)])))
        counts = flags.unionByName(read_results(spark, table, LABEL_COUNTS_SCHEMA, latest=True))
        return counts.groupBy("code").agg(F.sum("n_predicted").alias("n_predicted"), F.sum("n_requests").alias("n_requests"))

    rows = distinct_requests(request_stream(spark, landing, files_per_batch))
    writer = rows.writeStream.foreachBatch(_write_once(table, running)).option("checkpointLocation", checkpoint)
    return _start(writer, processing_time)


def read_status_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest running counts, with a zero row for a status never seen."""
    frame = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = latest_snapshot(spark, table)
    return frame.join(counts, "status", "left").select(
        "status", F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"))


def read_label_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest running counts, with zeros for a label never predicted."""
    frame = spark.createDataFrame([(c,) for c in CODES], "code string")
    counts = read_results(spark, table, LABEL_COUNTS_SCHEMA, latest=True)
    return frame.join(counts, "code", "left").select(
        "code", F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"))

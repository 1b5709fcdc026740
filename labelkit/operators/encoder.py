"""Scoring texts with a user's exported transformer encoder (ONNX).

The model file must take ``input_ids`` and ``attention_mask`` (int64,
``[batch, max_length]``) and return K logits per text as its first output.
Texts are encoded with the WordPiece operator (ids and mask built on the
JVM), then a map-only Arrow UDF runs the model with ONNX Runtime, on a few
texts at once: attention takes memory for every pair of tokens of every text of
a run. The model is given as the content of its file, which travels with
the tasks, or as a path that every executor can read (shared storage). Each task
loads it once and runs it single-threaded because Spark already runs one task
per core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.operators.tokens import WordPiece

TEXTS_PER_RUN = 32


def _session(model: str | bytes):
    import onnxruntime as ort

    options = ort.SessionOptions()
    options.intra_op_num_threads = 1
    options.inter_op_num_threads = 1
    return ort.InferenceSession(model, sess_options=options, providers=["CPUExecutionProvider"])


def _run_in_parts(run: Callable[[np.ndarray, np.ndarray], np.ndarray], ids: pa.ListArray,
                  mask: pa.ListArray) -> pa.ListArray:
    """Logits of all texts of a batch; ``run`` takes ids and mask of ``TEXTS_PER_RUN`` texts at most."""
    ids, mask = (column.flatten().to_numpy().reshape(len(column), -1) for column in (ids, mask))
    logits = np.concatenate([
        run(ids[start:start + TEXTS_PER_RUN].astype(np.int64), mask[start:start + TEXTS_PER_RUN].astype(np.int64))
        for start in range(0, len(ids), TEXTS_PER_RUN)]).astype(np.float64)
    cuts = np.arange(len(logits) + 1, dtype=np.int32) * logits.shape[1]
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(logits.ravel()))


def encoder_logits(df: DataFrame, id_col: str, text_col: str, vocab_table: DataFrame, model: str | bytes,
                   max_length: int = 100) -> DataFrame:
    """``(id, logits)``: the encoder's logits for every row with a text."""
    wp = WordPiece(vocab_table)
    ids = df.where(F.col(text_col).isNotNull()).select(id_col, wp.first_ids(text_col, max_length - 2).alias("_ids"))
    input_ids, mask = wp.frame(F.col("_ids"), max_length)
    encoded = ids.select(id_col, input_ids.alias("input_ids"), mask.alias("attention_mask"))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        session = _session(model)
        first_output = session.get_outputs()[0].name
        for id_batch, mask_batch in batches:
            yield _run_in_parts(lambda ids, mask: session.run(
                [first_output], {"input_ids": ids, "attention_mask": mask})[0], id_batch, mask_batch)

    return encoded.select(id_col, run("input_ids", "attention_mask").alias("logits"))

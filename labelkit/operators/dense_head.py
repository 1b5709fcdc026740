"""One logistic classifier per label over dense vectors of any encoder.

Weights minimise half their squared length plus the sum of the log losses; the
bias carries no penalty. Newton's method needs a handful of passes. In each,
tasks add up loss, gradient and curvature of their rows in Arrow batches, the
sums are merged in two steps so that no task meets those of all others, and
only the merged sums, of a fixed size per label, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS_AT_ONCE = 128
BRANCHES = 64
MAX_PASSES = 60
TOLERANCE = 1e-7  # of the mean loss per row, far below what training data can tell


def is_usable(vector: str, dim: int) -> Column:
    """Whether a vector has ``dim`` values, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dim) & finite, F.lit(False))


def objective(rows: np.ndarray, hits: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed log loss, gradient and curvature per label, without the penalty.

    ``rows`` end in a 1 for the bias, ``hits`` is 0 or 1 per row and label,
    and ``head`` has a line of weights and bias per label.
    """
    z = rows @ head.T
    loss = (np.maximum(z, 0) - z * hits + np.log1p(np.exp(-np.abs(z)))).sum(axis=0)
    chance = 0.5 * (1 + np.tanh(z / 2))
    spread = chance * (1 - chance)
    curvature = np.stack([(rows * spread[:, k:k + 1]).T @ rows for k in range(len(head))])
    return loss, (chance - hits).T @ rows, curvature


def _sums(rows: DataFrame, labels: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count, width = head.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((count, 1 + width + width * width)), 0
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width - 1)
            hits = batch.column("label").to_numpy(zero_copy_only=False)[:, None] == labels
            parts = objective(np.c_[vectors.astype(float), np.ones(len(batch))], hits, head)
            total += np.concatenate([part.reshape(count, -1) for part in parts], axis=1)
            seen += len(batch)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                             names=["at", "sums"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": group["at"].iloc[:1], "sums": [np.sum(np.stack(group["sums"].to_numpy()), axis=0)]})

    schema = "at int, sums array<double>"
    parts = rows.mapInArrow(add_up, schema).withColumn("branch", F.spark_partition_id() % BRANCHES)
    merged = parts.groupBy("at", "branch").applyInPandas(merge, schema).groupBy("at").applyInPandas(merge, schema).collect()
    sums = np.stack([row.sums for row in sorted(merged)])
    return sums[:, 0], sums[:, 1:1 + width], sums[:, 1 + width:].reshape(count, width, width)


def fit(rows: DataFrame, labels: list[int], dim: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights with bias, and the minimised loss, of each of ``labels``.

    ``rows`` has ``label`` and ``vector`` and is read once per pass, so it
    should be stored. Order and partitioning of the rows don't matter.
    """
    penalty = np.r_[np.ones(dim), 0.0]
    head = np.zeros((len(labels), dim + 1))
    best, reached, step = head.copy(), np.full(len(labels), np.inf), np.zeros_like(head)
    for _ in range(MAX_PASSES):
        loss, slope, curvature = _sums(rows, np.asarray(labels), head)
        loss = loss + 0.5 * (head ** 2 @ penalty)
        better = loss <= reached * (1 + 1e-10)  # sums may differ in their last digits
        # A step that went too far is halved; the next pass tries again from the best weights.
        step[~better] /= 2
        best[better], reached[better] = head[better], loss[better]
        slope, gain = slope + head * penalty, np.zeros(len(labels))
        for k in np.flatnonzero(better):
            full = curvature[k] + np.diag(penalty + 1e-9)
            step[k] = -np.linalg.solve(full, slope[k])
            gain[k] = -slope[k] @ step[k] / 2
        gain[~better] = np.inf
        if (gain <= TOLERANCE * n_rows).all():
            break
        head = best + step
    return best, reached

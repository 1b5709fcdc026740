"""Training a linear multi-label head with AdamW, one distributed gradient sum per step.

Features are length-normalised TF-IDF weights of letter words:
``x[d, w] = count(w in d) * idf(w) / words(d)`` with ``idf = ln((n + 1) / (df + 1))``
fitted on the training rows only. The model has K independent logits,
``z[d, k] = b[k] + sum_w x[d, w] * theta[w, k]``, trained under binary
cross-entropy.

Every step is a Spark job over the texts' word counts, kept in blocks (see
:mod:`labelkit.operators.word_blocks`):

1. each block receives the current weights of its own terms;
2. logits, residuals ``sigmoid(z) - y`` and the block's gradient are added up
   in one task, and the blocks' gradients are summed per term;
3. AdamW update of every term's weights and moments (a join on the term).

The bias is the weight of the empty term, a feature equal to 1 on every row, so
its gradient comes out of the same sums. The parameter table is written to the
session's checkpoint folder after each step, which cuts the lineage of the loop.

Checkpoints fold the IDF into the weights, so a saved epoch is a head table
``(epoch, term, label_idx, weight)`` with the empty term as the bias, scored
with mean pooling over the row's words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.constants import CODES
from labelkit.operators import linear as LN
from labelkit.operators import metrics as M
from labelkit.operators import ranking
from labelkit.operators.word_blocks import WordBlocks
from labelkit.session import checkpoint_root


def _zeros(k: int):
    return F.array(*[F.lit(0.0)] * k)


def start_params(blocks: WordBlocks, n: int, bias: list[float]) -> DataFrame:
    """``(term, idf, w, m, v)`` of every term of ``n`` training rows: word weights start at 0.

    ``idf`` is ``ln((n + 1) / (df + 1))``, and 1 for the bias.
    """
    is_bias, zeros = F.col("term") == "", _zeros(len(bias))
    return blocks.vocabulary.groupBy("term").agg(F.sum("found").alias("df")).select(
        "term", F.when(is_bias, F.lit(1.0)).otherwise(F.log((n + 1) / (F.col("df") + 1))).alias("idf"),
        F.when(is_bias, F.array(*[F.lit(b) for b in bias])).otherwise(zeros).alias("w"), zeros.alias("m"), zeros.alias("v"))


def folded(params: DataFrame) -> DataFrame:
    """``(term, w)`` with the IDF folded into the weights."""
    return params.select("term", F.transform("w", lambda t: t * F.col("idf")).alias("w"))


def head_rows(params: DataFrame, epoch: int) -> DataFrame:
    """The model as head rows ``(epoch, term, label_idx, weight)``, IDF folded in."""
    rows = folded(params).select("term", F.posexplode("w").alias("label_idx", "weight"))
    return rows.select(F.lit(epoch).alias("epoch"), "term", F.col("label_idx").cast("int"), "weight")


def train(train_rows: DataFrame, id_col: str, text_col: str, labels_col: str = "labels",
          epochs: int = 5, steps_per_epoch: int = 2, lr: float = 0.3, seed: int = 1,
          betas: tuple[float, float] = (0.9, 0.999), eps: float = 1e-8, weight_decay: float = 0.01,
          k: int = len(CODES), broadcast_limit: int = LN.BROADCAST_LIMIT, val_rows: DataFrame | None = None,
          batch_size: int | None = None):
    """Yield ``(epoch, head_rows, train_summary, val_summary)`` after every epoch.

    The summaries (rows, mean loss, macro precision, recall and F1 at the
    epoch's weights) are computed from the stored word counts, which gives the
    same logits as scoring texts with the saved head; ``val_summary`` is None
    without ``val_rows``.

    An epoch has ``steps_per_epoch`` mini-batches of about equal size or, with
    ``batch_size``, shuffled ones of exactly so many rows, of which the last
    may be short. Each step reads the word counts once, so batches should hold a
    fair share of a large corpus.

    Words are counted once and kept by block (memory and disk). A mini-batch is
    a filter on a seeded hash of the row, so a step moves only weights and
    gradients, per block and term; batches of an exact size are shuffled to
    their blocks. Parameters are checkpointed every step, which cuts the
    lineage of the loop.
    """
    checkpoint_root(train_rows.sparkSession)
    keep = [id_col, labels_col]
    held = [WordBlocks(rows, text_col, keep).persist() for rows in (train_rows, val_rows) if rows is not None]
    try:
        for epoch, params, weights in _steps(held[0], id_col, labels_col, epochs, steps_per_epoch, lr, seed, betas, eps,
                                             weight_decay, k, broadcast_limit, batch_size):
            summaries = [block_summary(blocks, weights, labels_col, k) for blocks in held]
            yield epoch, head_rows(params, epoch), summaries[0], summaries[1] if val_rows is not None else None
    finally:
        for blocks in held:
            blocks.unpersist()


def block_summary(blocks: WordBlocks, weights: DataFrame, labels_col: str, k: int = len(CODES)):
    """Rows, mean loss and macro metrics of the weighted words (bias included) against the labels."""
    scored = blocks.logits(weights, k).withColumn("_g", F.lit(0))
    return M.summary(scored, ["_g"], labels=labels_col, k=k).drop("_g").first()


def numbered_batches(rows: DataFrame, id_col: str, epoch: int, batch_size: int, seed: int) -> DataFrame:
    """``id_col`` and ``batch``: the rows shuffled for an epoch and cut into batches."""
    placed = ranking.seeded_positions(rows.withColumn("epoch", F.lit(epoch)), id_col, seed, salt_cols=["epoch"])
    return placed.select(id_col, F.floor(F.col("position") / batch_size).alias("batch"))


def _steps(blocks, id_col, labels_col, epochs, steps_per_epoch, lr, seed, betas, eps, weight_decay, k,
           broadcast_limit, batch_size):
    """Yield ``(epoch, params, weights)``; every step is one Spark job that writes the new parameters."""
    rows = blocks.texts
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(F.element_at(labels_col, i + 1)).alias(f"p{i}") for i in range(k)]).first()
    n, start = totals["n"], []
    for i in range(k):
        p = min(max(float(totals[f"p{i}"] or 0.0), 1.0 / (n + 2)), 1 - 1.0 / (n + 2))
        start.append(math.log(p / (1 - p)))
    # Biases start at the log-odds of each label's prevalence.
    params = start_params(blocks, n, start).checkpoint()
    n_terms = params.count()
    b1, b2 = betas

    def weights_of(params):
        # The parameter table has one row per training term; broadcast it only below the limit.
        return F.broadcast(folded(params)) if n_terms <= broadcast_limit else folded(params)

    def mini_batches(epoch):
        """Texts and number of texts of each batch of an epoch."""
        if batch_size is None:
            number = F.pmod(ranking.seeded_hash(seed, F.lit(epoch), id_col), F.lit(steps_per_epoch))
            sizes = dict(rows.groupBy(number.alias("batch")).count().collect())
            for b in sorted(sizes):
                yield rows.where(number == b), sizes[b]
            return
        placed = numbered_batches(rows.select(id_col), id_col, epoch, batch_size, seed).checkpoint()
        for b in range(math.ceil(n / batch_size)):
            chosen = placed.where(F.col("batch") == b).select(id_col)
            yield rows.join(chosen, id_col, "left_semi"), min(batch_size, n - b * batch_size)

    step = 0
    for epoch in range(1, epochs + 1):
        for batch, n_b in mini_batches(epoch):
            step += 1
            grads = blocks.gradient(weights_of(params), labels_col, k, batch)
            c1, c2 = 1 - b1 ** step, 1 - b2 ** step
            updated = params.join(grads, "term", "left").select(
                "term", "idf", F.transform(F.coalesce("g", _zeros(k)), lambda g: g * F.col("idf") / n_b).alias("g"),
                "w", "m", "v")
            updated = updated.select(
                "term", "idf", "w",
                F.zip_with("m", "g", lambda m, g: b1 * m + (1 - b1) * g).alias("m"),
                F.zip_with("v", "g", lambda v, g: b2 * v + (1 - b2) * g * g).alias("v"))
            params = updated.select(
                "term", "idf",
                F.zip_with(F.zip_with("w", "m", lambda w, m: F.struct(w.alias("w"), m.alias("m"))), "v",
                           lambda wm, v: wm["w"] * (1 - lr * weight_decay)
                           - lr * (wm["m"] / c1) / (F.sqrt(v / c2) + eps)).alias("w"),
                "m", "v").checkpoint()
        yield epoch, params, weights_of(params)


def score_head(rows: DataFrame, id_col: str, text_col: str, head: DataFrame, k: int = len(CODES),
               carry: list[str] | None = None) -> DataFrame:
    """``(id, logits)`` and the ``carry`` columns, by a saved head of this trainer (mean pooling over words)."""
    carry = list(carry or [])
    weights = LN.wide_weights(head, k).select("term", F.array(*[
        F.coalesce(F.col(f"w{i}"), F.lit(0.0)) for i in range(k)]).alias("w"))
    return WordBlocks(rows, text_col, [id_col, *carry]).logits(weights, k).select(id_col, "logits", *carry)

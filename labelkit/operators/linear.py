"""A linear bag-of-words multi-label head: weights in wide form and scoring.

Weights are rows ``(epoch, term, label_idx, weight)``; the empty term is the
bias. The logit of label ``k`` for a text is the bias plus, for every
occurrence of a letter word, that word's weight (0 for unknown words).

Scoring adds the empty term once to every row's word list, explodes the words
and joins them to the weight table in wide form ``(term, w0..wK-1)``, then sums
per row. Spark decides by the table's size how to join: a small table is
broadcast, and explode, join and the partial per-row sums run in one
generated-code stage with one row per text leaving it; a large one is
shuffled, with AQE splitting partitions of very common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.constants import CODES
from labelkit.functions import text as TF

BROADCAST_LIMIT = 1_000_000


def wide_weights(weights: DataFrame, k: int = len(CODES), with_epoch: bool = False) -> DataFrame:
    """``(epoch?, term, w0..wK-1)`` from long weight rows."""
    keys = (["epoch"] if with_epoch else []) + ["term"]
    return weights.groupBy(*keys).agg(
        *[F.max(F.when(F.col("label_idx") == i, F.col("weight"))).alias(f"w{i}") for i in range(k)])


def score(texts: DataFrame, id_col: str, text_col: str, weights_wide: DataFrame,
          k: int = len(CODES), with_epoch: bool = False, pooling: str = "sum",
          carry: list[str] | None = None) -> DataFrame:
    """``(id, epoch?, logits)``: K logits per row of ``texts`` (``id_col`` must be unique).

    Rows with a null text are scored as the empty text (biases only). With
    ``pooling="mean"`` the word weights are averaged over the row's words
    instead of summed (the bias is added once either way). ``carry`` columns
    (constant per row, for example its true labels) are passed through.
    """
    carry = list(carry or [])
    if pooling == "mean":
        return _score_mean(texts, id_col, text_col, weights_wide, k, carry, with_epoch)
    terms = F.concat(F.array(F.lit("")), F.coalesce(TF.letter_words(text_col), F.array().cast("array<string>")))
    words = texts.select(id_col, *carry, F.explode(terms).alias("term"))
    # Carried columns are constant per row, so grouping by them changes nothing
    # and keeps the hash aggregate (first() of a string or array would not).
    keys = [id_col] + (["epoch"] if with_epoch else []) + carry
    # Every row holds the empty term, so a left join keeps rows whose words all
    # miss the table; per epoch the bias rows play that part.
    how = "inner" if with_epoch else "left"
    sums = words.join(weights_wide, "term", how).groupBy(*keys).agg(*[F.sum(f"w{i}").alias(f"s{i}") for i in range(k)])
    logits = F.array(*[F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i in range(k)])
    return sums.select(*[c for c in keys if c not in carry], logits.alias("logits"), *carry)


def _score_mean(texts: DataFrame, id_col: str, text_col: str, weights_wide: DataFrame, k: int,
                carry: list[str], with_epoch: bool = False) -> DataFrame:
    terms = F.concat(F.array(F.lit("")), F.coalesce(TF.letter_words(text_col), F.array().cast("array<string>")))
    words = texts.select(id_col, *carry, F.explode(terms).alias("term"))
    if with_epoch:
        # Word counts per row do not depend on the epoch; take them before the join.
        counted = words.groupBy(id_col, *carry).agg(F.count_if(F.col("term") != "").alias("_words"))
        joined = words.join(weights_wide, "term", "inner")
        sums = joined.groupBy(id_col, "epoch", *carry).agg(
            *[F.sum(F.when(F.col("term") != "", F.col(f"w{i}"))).alias(f"s{i}") for i in range(k)],
            *[F.max(F.when(F.col("term") == "", F.col(f"w{i}"))).alias(f"b{i}") for i in range(k)])
        sums = sums.join(counted, [id_col, *carry])
        logits = F.array(*[F.coalesce(F.col(f"b{i}"), F.lit(0.0))
                           + F.coalesce(F.try_divide(F.col(f"s{i}"), F.col("_words").cast("double")), F.lit(0.0))
                           for i in range(k)])
        return sums.select(id_col, "epoch", logits.alias("logits"), *carry)
    joined = words.join(weights_wide, "term", "left")
    is_word = F.col("term") != ""
    sums = joined.groupBy(id_col, *carry).agg(
        F.count_if(is_word).alias("_n"),
        *[F.sum(F.when(is_word, F.col(f"w{i}"))).alias(f"s{i}") for i in range(k)],
        *[F.max(F.when(~is_word, F.col(f"w{i}"))).alias(f"b{i}") for i in range(k)])
    logits = F.array(*[F.coalesce(F.col(f"b{i}"), F.lit(0.0))
                       + F.coalesce(F.try_divide(F.col(f"s{i}"), F.col("_n").cast("double")), F.lit(0.0))
                       for i in range(k)])
    return sums.select(id_col, logits.alias("logits"), *carry)


def status(text_col: str) -> Column:
    """``empty_input`` for a null or empty text, else ``ok`` (a lone space is ok)."""
    return F.when(F.col(text_col).isNull() | (F.col(text_col) == ""), F.lit("empty_input")).otherwise(F.lit("ok"))

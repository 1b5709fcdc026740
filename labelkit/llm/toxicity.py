"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary documents each have a discounted word model. What the
discount sets free is spread by backoff counts that both share: the number of
documents, labelled or not, that hold a word. A word therefore needs evidence
of its own before the two models disagree about it, and rare ones are judged
alike.

A document is scored by comparing the log-likelihoods of all its distinct words
under both models, each divided by their number. Most words of a toxic document
are ordinary ones, so there the toxic model is interpolated with the ordinary
one. Without that, the small differences of common words, which come from
chance, language or topic, would add up to more than a few toxic words do.

The word tables are Spark tables that grow with the corpus; only the commonest
words travel to the tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.storage import stored
from labelkit.llm.words import TextBlock, blocks, byte_set

DISCOUNT = 2.0  # documents taken off a word's count: one or two that share a rare word do so by chance
TOXIC_SHARE = 0.01  # of a toxic document's words that the toxic model speaks for
COMMON_WORDS = 1 << 20  # sent to every task, 16 MB
FOLDS = 1 << 20
SMALL_LABELS = 5_000_000  # labels sent to every executor, about 200 MB; with more, texts are shuffled to them

_GAPS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class ToxicityModel:
    """By how many nats each word is likelier in toxic than in ordinary text.

    ``common`` holds the hashes of the commonest words, ascending, and
    ``gains`` their values. Of the others, those in labelled documents stand in
    the table ``rare`` (``word``, ``gain``) and all the rest have the value
    ``unseen``. ``weights`` turn a document's evidence into log odds.
    """

    common: np.ndarray
    gains: np.ndarray
    rare: DataFrame
    unseen: float
    weights: np.ndarray


def _distinct_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and hash of each distinct word of each text, by row, and the number of texts."""
    block = TextBlock(text, fold_case=True)
    starts, ends = block.words(_GAPS)
    codes, hashes = pd.factorize(block.hashes(starts, ends))
    pairs = np.unique(block.row_of(starts) * max(len(hashes), 1) + codes)
    return pairs // max(len(hashes), 1), hashes[pairs % max(len(hashes), 1)], block.rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        rows, words, _ = _distinct_words(batch.column("text"))
        label = batch.column("label").fill_null(-1).to_numpy()[rows]
        codes, distinct = pd.factorize(words)
        counts = [np.bincount(codes[chosen], minlength=len(distinct))
                  for chosen in (slice(None), label == 1, label == 0)]
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)],
                                         names=["word", "docs", "toxic", "ordinary"])


def _word_gains(counts: DataFrame) -> tuple[DataFrame, float]:
    """``word``, ``docs``, ``labelled`` and ``gain`` of every word, and the gain of words without a labelled document."""
    classes = ("toxic", "ordinary")
    total = counts.agg(F.sum("docs").alias("docs"), *(F.sum(c).alias(c) for c in classes),
                       *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in classes)).first()
    freed = {c: total[f"{c}_freed"] / total[c] if total[c] else 1.0 for c in classes}

    def chance(name: str) -> Column:
        kept = F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / max(total[name] or 0, 1)
        return kept + freed[name] * F.col("docs") / (total["docs"] or 1)

    gain = F.log(1 - TOXIC_SHARE + TOXIC_SHARE * chance("toxic") / chance("ordinary"))
    unseen = float(np.log(1 - TOXIC_SHARE + TOXIC_SHARE * freed["toxic"] / freed["ordinary"]))
    return counts.select("word", "docs", (F.col("toxic") + F.col("ordinary") > 0).alias("labelled"), gain.alias("gain")), unseen


def _common_from(words: DataFrame) -> int:
    """The smallest number of documents that at most ``COMMON_WORDS`` words reach."""
    # One row per number of documents: few, as large numbers belong to few words.
    sizes = words.groupBy("docs").count().toPandas().sort_values("docs", ascending=False)
    fitting = sizes["docs"][sizes["count"].cumsum() <= COMMON_WORDS]
    return int(fitting.min()) if len(fitting) else int(sizes["docs"].max() + 1) if len(sizes) else 1


def _look_up(shared: Broadcast, unseen: float):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, gains = shared.value
        for batch in blocks(batches):
            rows, words, n = _distinct_words(batch.column("text"))
            words = words.view(np.int64)
            at = np.searchsorted(common, words)
            hit = np.zeros(len(words), dtype=bool)
            inside = at < len(common)
            hit[inside] = common[at[inside]] == words[inside]
            gain = np.full(len(words), unseen)
            gain[hit] = gains[at[hit]]
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows[~hit], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(rows, minlength=n)),
                 pa.array(np.bincount(rows, weights=gain, minlength=n).astype(np.float64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(words[~hit]))],
                names=["doc_id", "n_words", "gain", "others"])

    return found


def _evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``evidence`` of each row.

    That is the toxic log-likelihood of its distinct words less the ordinary one,
    in nats per hundred words; 0 without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.common, model.gains))
    # Row numbers stay as they are once the table is written.
    seen = stored(docs.select("doc_id", "text").mapInArrow(
        _look_up(shared, model.unseen), "doc_id long, n_words long, gain double, others array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "toxicity-words")
    # Words outside the common ones were taken for unseen; the table of rare words corrects that.
    more = (seen.select("row", F.explode("others").alias("word"))
            .join(model.rare.select("word", (F.col("gain") - model.unseen).alias("more")), "word")
            .groupBy("row").agg(F.sum("more").alias("more")))
    total = F.round(F.col("gain") + F.coalesce("more", F.lit(0.0)), 6)
    return seen.select("row", "doc_id", "n_words", "gain").join(more, "row", "left").select(
        "doc_id", (100 * total / F.greatest("n_words", F.lit(1))).alias("evidence"))


def _logistic(values: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(values.shape[1])
    ridge = penalty * np.eye(values.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (labels - chance) - ridge @ weights
        curve = (values * (chance * (1 - chance))[:, None]).T @ values + ridge
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20000) -> ToxicityModel:
    """Counts the words of all documents and fits the odds of a document's evidence.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; others are ignored, the
    larger of several counts). About ``sample_rows`` labelled documents, but no
    more than a quarter, are left out of the classes' counts and set the odds.
    Without documents of both classes, every score is below one half.
    """
    known = stored(labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
                   .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")), "toxicity-labels")
    n_known = known.count()
    share = min(0.25, sample_rows / max(n_known, 1))
    left_out = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)) < int(share * FOLDS)
    texts, counted = docs.select("doc_id", "text"), known.where(~left_out)
    counts = stored(texts.join(F.broadcast(counted) if n_known <= SMALL_LABELS else counted, "doc_id", "left").select("label", "text")
                    .mapInArrow(_count, "word long, docs long, toxic long, ordinary long")
                    .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("docs", "toxic", "ordinary"))), "toxicity-counts")
    words, unseen = _word_gains(counts)
    least = _common_from(words)
    common = words.where(F.col("docs") >= least).select("word", "gain").toArrow().sort_by("word")
    rare = stored(words.where((F.col("docs") < least) & F.col("labelled")).select("word", "gain"), "toxicity-model")
    model = ToxicityModel(common.column("word").to_numpy(), common.column("gain").to_numpy(), rare, unseen,
                          np.array([0.0, -1.0]))
    sample = known.where(left_out)  # about sample_rows rows of two numbers
    seen = _evidence(texts.join(F.broadcast(sample), "doc_id", "left_semi"), model).join(sample, "doc_id").select(
        "label", "evidence").toPandas()
    if seen["label"].nunique() == 2 and seen["evidence"].any():
        values = np.stack([seen["evidence"], np.ones(len(seen))], axis=1)
        return replace(model, weights=_logistic(values, seen["label"].to_numpy(dtype=float)))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (score of at least 0.5).

    Whole texts are scored; a null or empty text has no evidence for either
    side. Repeated rows are scored one by one and other columns are
    ignored.
    """
    slope, offset = map(float, model.weights)
    chance = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return _evidence(docs, model).select("doc_id", chance.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

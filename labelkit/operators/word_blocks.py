"""Texts as word counts in blocks, for linear models that read every word many times.

Each text is one row: its distinct words, as positions in the vocabulary of its
block, and how often it has each. A block is the texts of one Arrow batch, so
its size is bounded. A pass over all texts sends each block the weights of its
own vocabulary, and a task then adds up logits, or a gradient, with numpy. So
Spark moves rows per block and term, not per text and word, and no task needs
the whole vocabulary.

The empty term stands at position 0 of every vocabulary. It is the bias: no text
counts it, and its weight is added to each text's logits once. The other weights
are averaged over the text's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.functions import text as TF
from labelkit.session import scratch_path


def _lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        if not len(batch):
            continue
        words = batch.column("words")
        coded = words.flatten().dictionary_encode()
        terms = pa.concat_arrays([pa.array([""], coded.dictionary.type), coded.dictionary])
        text = np.repeat(np.arange(len(batch)), pc.list_value_length(words).to_numpy())
        pairs, counts = np.unique(text * len(terms) + coded.indices.to_numpy() + 1, return_counts=True)
        text, at = np.divmod(pairs, len(terms))
        found = np.bincount(at, minlength=len(terms))
        found[0] = len(batch)
        per_text = np.bincount(text, minlength=len(batch))
        whole = np.zeros(len(batch), int)
        whole[0] = len(terms)  # the block's first row also lists its vocabulary
        made = {"block": pa.array(np.full(len(batch), first + number)), "at": _lists(pa.array(at, pa.int32()), per_text),
                "n": _lists(pa.array(counts, pa.int32()), per_text), "terms": _lists(terms, whole),
                "found": _lists(pa.array(found, pa.int64()), whole)}
        kept = {name: batch.column(name) for name in batch.schema.names if name != "words"}
        yield pa.RecordBatch.from_pydict(kept | made)


class WordBlocks:
    """The counted words of ``rows``, with the columns ``keep``; stored once under the checkpoint folder.

    ``texts`` has one row per text, ``vocabulary`` one per block and term, with the
    number of the block's texts that have the term. A null text has no words.
    """

    def __init__(self, rows: DataFrame, text_col: str, keep: list[str]):
        spark = rows.sparkSession
        words = F.coalesce(TF.letter_words(text_col), F.array().cast("array<string>"))
        source = rows.select(*keep, words.alias("words"))
        self.kept = [field for field in source.schema.fields if field.name != "words"]
        schema = T.StructType([*self.kept, *T.StructType.fromDDL(
            "block long, at array<int>, n array<int>, terms array<string>, found array<long>").fields])
        path = scratch_path(spark, "word_blocks")
        source.mapInArrow(_count_words, schema).write.parquet(path)
        self.texts = spark.read.parquet(path).drop("terms", "found")
        self.vocabulary = spark.read.parquet(path).select("block", F.posexplode(F.arrays_zip("terms", "found")).alias("at", "_t")).select(
            "block", "at", F.col("_t.terms").alias("term"), F.col("_t.found").alias("found"))

    def persist(self) -> WordBlocks:
        """Keep the texts in memory and on disk, by block, so that passes over them don't move them."""
        parts = int(self.texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.texts = self.texts.repartition(parts, "block").sortWithinPartitions("block").persist(
            StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.texts.unpersist()

    def _with_weights(self, texts: DataFrame, weights: DataFrame, k: int):
        """Each block's texts beside the weights of its vocabulary (0 for terms without any)."""
        known = self.vocabulary.join(weights, "term", "left").select(
            "block", "at", "term", F.coalesce("w", F.array(*[F.lit(0.0)] * k)).alias("w"))
        return texts.groupBy("block").cogroup(known.groupBy("block"))

    def logits(self, weights: DataFrame, k: int) -> DataFrame:
        """The kept columns and ``logits`` of every text, given ``weights`` as ``(term, w array<double>)``."""
        names = [field.name for field in self.kept]

        def score(texts: pa.Table, known: pa.Table) -> pa.Table:
            z = _logits(_Counts(texts), _matrix(known, k))
            return texts.select(names).append_column("logits", _lists(pa.array(z.ravel()), np.full(len(z), k)))

        schema = T.StructType([*self.kept, T.StructField("logits", T.ArrayType(T.DoubleType()))])
        return self._with_weights(self.texts, weights, k).applyInArrow(score, schema)

    def gradient(self, weights: DataFrame, labels_col: str, k: int, texts: DataFrame) -> DataFrame:
        """``(term, g array<double>)``: the cross-entropy's gradient, summed over some of the ``texts``."""

        def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
            if not len(texts):  # none of the block's texts was chosen
                return pa.table({"term": pa.array([], pa.string()), "g": pa.array([], pa.list_(pa.float64()))})
            counts, terms = _Counts(texts), known.sort_by("at")["term"]
            z = _logits(counts, _matrix(known, k))
            missed = 0.5 * (1 + np.tanh(z / 2)) - _flat(texts[labels_col]).reshape(-1, k)
            sums = np.zeros((len(terms), k))
            for i in range(k):
                sums[:, i] = np.bincount(counts.at, counts.share * missed[counts.text, i], minlength=len(terms))
            sums[0] = missed.sum(axis=0)
            return pa.table({"term": terms, "g": _lists(pa.array(sums.ravel()), np.full(len(terms), k))})

        parts = self._with_weights(texts, weights, k).applyInArrow(add_up, "term string, g array<double>")
        return parts.groupBy("term").agg(F.array(*[F.sum(F.element_at("g", i + 1)) for i in range(k)]).alias("g"))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class _Counts:
    """For every distinct word of every text: position in the vocabulary, share of the text's words, and text."""

    def __init__(self, texts: pa.Table):
        self.n_texts, self.at, counts = len(texts), _flat(texts["at"]), _flat(texts["n"])
        self.text = np.repeat(np.arange(len(texts)), pc.list_value_length(texts["at"]).to_numpy())
        self.share = counts / np.bincount(self.text, counts, minlength=len(texts))[self.text]


def _matrix(known: pa.Table, k: int) -> np.ndarray:
    """A line of weights per label, in the order of the vocabulary."""
    return np.ascontiguousarray(_flat(known.sort_by("at")["w"]).reshape(-1, k).T)


def _logits(counts: _Counts, head: np.ndarray) -> np.ndarray:
    return np.stack([line[0] + np.bincount(counts.text, counts.share * line[counts.at], minlength=counts.n_texts)
                     for line in head], axis=1)

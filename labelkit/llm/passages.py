"""Passages that documents share, by a sparse suffix array.

Only suffixes that begin at a minimiser are kept: the smallest of any 26
consecutive eight-word hashes. Every passage of 50 words holds one with at
least 25 words after it, its head. Where several documents share a head but
not the words around it, the suffix is replaced by the windows of 50 words
that it stands for. Equal keys are sorted by document, each is matched with
those of the documents next to it, matches on one diagonal are joined, and each is extended word by word to the
left and right.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import stored
from labelkit.llm.words import TextBlock, blocks, mix, run_hashes

MIN_WORDS = 50
GRAM = 8
SPAN = 26  # grams of which the smallest is kept
HEAD = MIN_WORDS - SPAN + 1  # words that surely follow it within a shared passage
REST = MIN_WORDS - HEAD  # words of a passage that can lie before the head, or after it
REACH = SPAN + HEAD  # a match that went on further would hold another minimiser

ORDER = ["key", "doc_id", "word"]


def _rolling(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` consecutive values, doubling the width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def minimisers(grams: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Positions of grams that are smallest in some window of ``SPAN`` grams of one text.

    ``inside`` tells for each gram whether its window lies within the text.
    """
    if len(grams) < SPAN:
        return np.zeros(0, dtype=np.int64)
    lowest = np.where(inside[:len(grams) - SPAN + 1], _rolling(grams, SPAN, np.minimum), np.uint64(0))
    edge = np.zeros(SPAN - 1, dtype=np.uint64)
    return np.flatnonzero(grams == _rolling(np.concatenate([edge, lowest, edge]), SPAN, np.maximum))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        starts, ends = block.words()
        words, rows = block.hashes(starts, ends), block.row_of(starts)
        first = np.searchsorted(rows, np.arange(block.rows + 1))
        place, stop = np.arange(len(words)), first[rows + 1]
        grams = run_hashes(words, place, np.minimum(place + GRAM, stop))
        chosen = minimisers(grams, place + SPAN + GRAM - 1 <= stop)
        chosen = chosen[chosen + HEAD <= stop[chosen]]
        row = rows[chosen]
        left, right = np.maximum(chosen - REST, first[row]), np.minimum(chosen + HEAD + REST, first[row + 1])
        around = mix(run_hashes(words, left, right) + (chosen - left).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(run_hashes(words, chosen, chosen + HEAD).view(np.int64)), pa.array(around.view(np.int64)),
             batch.column("doc_id").take(pa.array(row)), pa.array((chosen - first[row]).astype(np.int32))],
            names=["key", "around", "doc_id", "word"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each window of ``MIN_WORDS`` words whose smallest gram is at a wanted word."""
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        starts, ends = block.words()
        words, rows = block.hashes(starts, ends), block.row_of(starts)
        first = np.searchsorted(rows, np.arange(block.rows + 1))
        place = np.arange(len(words))
        grams = run_hashes(words, place, np.minimum(place + GRAM, len(words)))
        lowest = _rolling(grams, SPAN, np.minimum)
        wanted = batch.column("wanted")
        row = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
        chosen = first[row] + wanted.flatten().to_numpy()
        for before in range(REST + 1):
            start = chosen - before
            inside = np.flatnonzero((start >= first[row]) & (start + MIN_WORDS <= first[row + 1]))
            inside = inside[lowest[start[inside]] == grams[chosen[inside]]]
            keys = mix(run_hashes(words, start[inside], start[inside] + MIN_WORDS) + np.uint64(before))
            # Windows around the same gram sort close together, so that equal matches meet early.
            keys = keys >> np.uint64(16) | grams[chosen[inside]] & np.uint64(0xFFFF << 48)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(row[inside])),
                 pa.array((chosen - first[row])[inside].astype(np.int32))], names=ORDER)


_KEYS = "key long, doc_id long, word int"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs each row with the nearest ones of other documents that have the same key.

    Rows of one key and document form a run, which no partition boundary cuts.
    The first and last run of the partition come back without partners, to be
    compared with those of the partitions next to it.
    """
    names = [*ORDER, "other_id", "other_word"]
    held, opened = None, False

    def alone(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*rows.columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int32())], names=names)

    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            held = batch if held is None else pa.concat_batches([held, batch])
        elif batch is not None or held is None:
            continue
        key, doc = (held.column(name).to_numpy() for name in ("key", "doc_id"))
        begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))
        ends = np.append(begins[1:], len(key))
        if batch is not None:  # the last run may go on in the next batch
            begins, ends = begins[:-1], ends[:-1]
        if not len(begins):
            continue
        if not opened:
            yield alone(held.slice(0, ends[0]))
            opened = True
        met = np.flatnonzero(key[begins[1:]] == key[begins[:-1]])
        before, after = ends[met] - begins[met], ends[met + 1] - begins[met + 1] - 1
        # Every row of a run with the first of the next run, and the other rows of that one with the last of this.
        one = np.concatenate([_ranges(begins[met], before), np.repeat(ends[met] - 1, after)])
        other = np.concatenate([np.repeat(begins[met + 1], before), _ranges(begins[met + 1] + 1, after)])
        one, other = held.take(pa.array(one)), held.take(pa.array(other))
        pairs = pa.Table.from_arrays([*one.columns[1:], other.column("doc_id"), other.column("word")], names=names[1:])
        pairs = pairs.group_by(names[1:], use_threads=False).aggregate([]).select(names[1:])
        yield from pairs.add_column(0, "key", pa.nulls(len(pairs), pa.int64())).to_batches()
        if batch is None:
            yield alone(held.slice(begins[-1]))
        else:
            held = held.slice(begins[-1])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _compared(keys: DataFrame) -> DataFrame:
    return keys.sortWithinPartitions(*ORDER).mapInArrow(_neighbours, f"{_KEYS}, other_id long, other_word int")


def _keys(texts: DataFrame) -> DataFrame:
    """Rows of ``key``, ``doc_id`` and ``word``, such that documents with a passage in common share a key in it."""
    suffixes = stored(texts.mapInArrow(_suffixes, "key long, around long, doc_id long, word int"), "suffixes")
    repeated = suffixes.groupBy("key").count().where("count > 1")
    shared = stored(suffixes.join(repeated, "key", "left_semi"), "shared")
    # Two suffixes can only match each other. Of more, those with the same words around them match
    # throughout, and one of them stands for all when the others are compared window by window.
    place = F.struct("doc_id", "word")
    groups = stored(shared.groupBy("key", "around").agg(
        F.count("*").alias("rows"), F.min(place).alias("low"), F.max(place).alias("high")), "groups")
    kinds = groups.groupBy("key").agg(
        F.sum("rows").alias("all_rows"), F.count("*").alias("kinds"), F.min("low.doc_id").alias("least"),
        F.max("high.doc_id").alias("most")).where("least < most")
    groups = groups.join(kinds, "key").select(
        "key", "around", "low", (F.col("all_rows") == 2).alias("pair"), (F.col("kinds") > 1).alias("several"),
        (F.col("low.doc_id") < F.col("high.doc_id")).alias("alike"))
    shared = stored(shared.join(groups, ["key", "around"]).select(
        F.when(F.col("pair"), F.col("key")).otherwise(F.xxhash64("key", "around")).alias("key"), "doc_id", "word",
        (F.col("pair") | F.col("alike")).alias("alike"),
        (~F.col("pair") & F.col("several") & (~F.col("alike") | (F.col("low") == place))).alias("mixed")), "kinds")
    wanted = stored(shared.where("mixed").groupBy("doc_id").agg(F.collect_set("word").alias("wanted")), "mixed")
    windows = texts.join(wanted, "doc_id").mapInArrow(_windows, _KEYS)
    return stored(shared.where("alike").select(*ORDER).unionByName(windows), "keys")


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes next to the ends of matches, nearest word first."""
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        starts, ends = block.words()
        words = (block.hashes(starts, ends) >> np.uint64(33)).astype(np.int32)
        first = np.searchsorted(block.row_of(starts), np.arange(block.rows + 1))
        matches, sides, left, right = [], [], [], []
        for row, wanted in enumerate(batch.column("wanted").to_pylist()):
            own = words[first[row]:first[row + 1]]
            for ask in wanted:
                matches.append(ask["match"])
                sides.append(ask["side"])
                left.append(own[max(ask["start"] - REACH, 0):ask["start"]][::-1])
                right.append(own[ask["stop"]:ask["stop"] + REACH])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(matches, pa.int64()), pa.array(sides, pa.int32()), pa.array(left, kind), pa.array(right, kind)],
            names=["match", "side", "left", "right"])


def _common(one: str, other: str):
    """How many leading values two arrays share."""
    differs = F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b))
    return F.when(F.array_position(differs, True) > 0, F.array_position(differs, True) - 1).otherwise(
        F.size(differs)).cast("int")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that two documents share word for word.

    Returns ``doc_id``, ``start_word``, ``n_words``, ``other_id`` and
    ``other_start``. A passage held by many documents links each to its
    neighbours in order of ``doc_id``, not to all others; each place where a document
    holds it has a row. A match is extended by up to
    51 words on either side; a part beyond that has a row of its own. Words are
    split at ASCII white space. Null and short texts, rows without ``doc_id`` and repeats
    within one document give no rows; rows with the same ``doc_id`` count as
    one document. Other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = stored(_compared(_keys(texts).repartitionByRange("key", "doc_id")), "neighbours")
    # Two runs per partition: neighbours that a partition boundary parted.
    parted = _compared(found.where("other_id IS NULL").select(*ORDER).repartition(1))
    pairs = found.unionByName(parted).where("other_id IS NOT NULL")
    swap = F.col("doc_id") > F.col("other_id")
    pairs = pairs.select(
        F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b"),
        F.when(swap, F.col("other_word")).otherwise(F.col("word")).alias("word"),
        F.when(swap, F.col("word") - F.col("other_word")).otherwise(F.col("other_word") - F.col("word")).alias("shift")
    ).distinct()

    along = Window.partitionBy("a", "b", "shift").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(along) > HEAD, F.lit(True))
    runs = pairs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    matches = stored(runs.groupBy("a", "b", "shift", "run").agg(
        F.min("word").alias("start"), (F.max("word") + HEAD).alias("stop")).withColumn(
        "match", F.xxhash64("a", "b", "shift", "start")), "matches")

    def asked(doc: str, side: int, shift) -> DataFrame:
        return matches.select(F.col(doc).alias("doc_id"), F.struct(
            "match", F.lit(side).alias("side"), (F.col("start") + shift).alias("start"),
            (F.col("stop") + shift).alias("stop")).alias("ask"))

    wanted = asked("a", 0, F.lit(0)).unionByName(asked("b", 1, F.col("shift"))).groupBy("doc_id").agg(
        F.collect_list("ask").alias("wanted"))
    around = stored(texts.join(stored(wanted, "wanted"), "doc_id").select("text", "wanted").mapInArrow(
        _around, "match long, side int, left array<int>, right array<int>"), "around")
    one = around.where("side = 0").select("match", F.col("left").alias("l0"), F.col("right").alias("r0"))
    other = around.where("side = 1").select("match", F.col("left").alias("l1"), F.col("right").alias("r1"))
    extended = (matches.join(one, "match").join(other, "match")
                .withColumn("more_left", _common("l0", "l1")).withColumn("more_right", _common("r0", "r1")))
    start = F.col("start") - F.col("more_left")
    return extended.select(
        F.col("a").alias("doc_id"), start.alias("start_word"),
        (F.col("stop") + F.col("more_right") - start).alias("n_words"),
        F.col("b").alias("other_id"), (start + F.col("shift")).alias("other_start")
    ).where(F.col("n_words") >= MIN_WORDS).distinct()

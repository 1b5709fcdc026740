"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, into chunks of about two kilobytes.
Each distinct chunk gets a short identifier, checked against a digest of its
bytes, and a text becomes the ordered list of its chunks' identifiers. Texts
are equal if these lists are equal; long documents are read once and never
move between executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import checkpointed, stored
from labelkit.llm.words import TextBlock, blocks

WINDOW = 32
MEAN_BYTES, MIN_BYTES, MAX_BYTES = 2048, 512, 16384


def chunk_ends(block: TextBlock) -> list[list[int]]:
    """End bytes of the chunks of every row; they depend on the row's bytes alone."""
    ends = np.arange(WINDOW, len(block.data) + 1)
    hashes = block.hashes(ends - WINDOW, ends)
    places = ends[hashes < np.uint64((1 << 64) // MEAN_BYTES)]
    found = []
    for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        first, last = np.searchsorted(places, [start + WINDOW, end])
        cuts = []
        for place in [*places[first:last].tolist(), end]:
            while place - start > MAX_BYTES:
                start += MAX_BYTES
                cuts.append(start)
            if place - start >= MIN_BYTES or (place == end and place > start):
                cuts.append(place)
                start = place
        found.append(cuts)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        data = memoryview(block.data)
        texts, recipes = [], []
        for start, end, cuts in zip(block.offsets[:-1], block.offsets[1:], chunk_ends(block)):
            texts.append(hashlib.sha256(data[start:end]).digest())
            recipes.append([hashlib.sha256(data[a:b]).digest()[:20] for a, b in zip([start, *cuts], cuts)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(recipes, pa.list_(pa.binary()))],
            names=["doc_id", "text_digest", "chunks"])


def find_copies(docs: DataFrame) -> DataFrame:
    """Groups documents with identical texts.

    Returns for every row ``doc_id``, ``keep_id`` (the largest ``doc_id`` with
    that text), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256``. A null text equals an empty one. Rows that repeat a
    ``doc_id`` get the same verdict; a null ``doc_id`` is kept only if no other
    row has the text. Other columns are ignored.
    """
    cut = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _cut, "doc_id long, text_digest binary, chunks array<binary>"))
    rows = cut.groupBy("doc_id", "text_digest").agg(F.first("chunks").alias("chunks"), F.count("*").alias("rows"))

    # Eight bytes name a chunk; should two chunks share them, a number tells them apart.
    short = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    chunks = cut.select(F.explode("chunks").alias("digest")).distinct().withColumn("short", short)
    named = chunks.select("digest", F.struct("short", F.row_number().over(
        Window.partitionBy("short").orderBy("digest")).alias("number")).alias("chunk"))

    placed = rows.select("doc_id", "text_digest", "rows", F.posexplode_outer("chunks").alias("place", "digest"))
    recipes = stored(
        placed.join(named, "digest", "left").groupBy("doc_id", "text_digest", "rows").agg(
            F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "chunk")))).alias("recipe"))
        .withColumn("recipe", F.transform("recipe", lambda x: x["chunk"])), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"),
                    F.lower(F.hex("text_digest")).alias("text_sha256"),
                    F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_row")).drop("_row"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each distinct text, the one with the largest ``doc_id``, with all its columns."""
    chosen = find_copies(docs).where("kept").select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).distinct()
    # The row travels as one value, so its columns may have any names.
    marked = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_digest") == F.col("digest"))
    return marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_digest"]).select("row.*")

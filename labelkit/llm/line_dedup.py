"""Removing lines that several documents share, with DataFrame functions only.

Lines are reduced to hashes, range-partitioned by hash and sorted by document
and position; the first document of every run keeps the line. Documents are
first spread over shards, so that a line held by a large share of all
documents is worked on in many partitions; the few winners meet afterwards.
What comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import stored

MIN_CHARS = 10
SHARDS = 256
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Two rows are the same document if both agree; the hash tells rows apart whose id is repeated or null.
DOCUMENT = ["doc_id", "text_hash"]


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _dropped_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.transform(split_lines(F.col("text")), line_key).alias("keys"))
    lines = keyed.select(*DOCUMENT, F.posexplode("keys").alias("line", "key"))
    # Stored, as range partitioning reads its input twice.
    hashed = stored(lines.where(F.length("key") >= MIN_CHARS).select(
        *DOCUMENT, "line", F.xxhash64("key").alias("high"), F.hash("key").alias("low"),
        F.pmod(F.hash("doc_id"), F.lit(SHARDS)).alias("shard")), "line-hashes")
    in_order = [F.col("doc_id").asc_nulls_last(), F.col("line")]
    first_in_shard = F.first("doc_id").over(Window.partitionBy("high", "low", "shard").orderBy(*in_order))
    sharded = hashed.repartitionByRange("high", "low", "shard").withColumn("first", first_in_shard)
    later = ~F.col("doc_id").eqNullSafe(F.col("first"))
    first_of_all = F.first("doc_id").over(Window.partitionBy("high", "low").orderBy(*in_order))
    winners = sharded.where(~later).withColumn("first", first_of_all)
    return sharded.where(later).unionByName(winners.where(later)).select(*DOCUMENT, "line")


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """Which lines of each document stay.

    Lines with the same key of at least ten characters that occur in two or
    more documents stay only in the document with the smallest ``doc_id`` (a
    null id counts as the largest); there all of them stay. Returns, for
    documents that lose lines, ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_dropped`` and ``keep``: a map from line number / 64 to 64 bits,
    lowest first, set for kept lines. Stretches that are kept whole have no
    entry. Rows with the same ``doc_id`` count as one document.
    """
    bit = F.expr("shiftleft(1L, line % 64)")
    rows = _dropped_lines(docs).distinct()
    words = rows.groupBy(*DOCUMENT, F.expr("line div 64").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"), F.count("*").alias("dropped"))
    return words.groupBy(*DOCUMENT).agg(
        F.sum("dropped").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit in ``keep`` is set; a null map keeps all."""
    def stretch(word: Column) -> Column:
        bits = F.coalesce(F.element_at(keep, word), F.lit(-1).cast("long"))
        return F.filter(F.slice(lines, word * 64 + 1, 64), lambda _, place: F.getbit(bits, place) == 1)

    words = F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int"))
    return F.when(keep.isNull(), lines).otherwise(F.flatten(F.transform(words, stretch)))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` before, ``n_dropped`` and the ``text`` that is left.

    Every row gives one row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    bitmaps = keep_bitmaps(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    texts = docs.select("doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    lines = texts.join(bitmaps, same, "left").select(
        "doc_id", split_lines(F.col("text")).alias("lines"), "n_dropped", "keep")
    return lines.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept_lines(F.col("lines"), F.col("keep")), "\n").alias("text"))

"""Merkle manifest of a document table: proves per document that nothing has changed.

Documents of a group (by default a language) are leaves in the order of their
ids. Every eight consecutive nodes are hashed into one until a single node is
left; the groups' nodes are then joined the same way into one root.

Leaves find their places without being sorted. The ids of a group form a
bitmap, kept as its non-empty 64-bit words, and a directory of running bit
counts over ever larger ranges says how many ids precede a word. An id's place
is that count plus the bits below its own. Nodes then meet in arrays of 64
slots, keyed by place, so that one shuffle reduces two levels.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import stored
from labelkit.operators.ranking import positions

FANOUT = 8
SLOTS = FANOUT * FANOUT
RANGE_BITS = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """``index``: tree, word, bits, before. ``blocks``: tree, block, levels, above, subroot, root."""

    index: DataFrame
    blocks: DataFrame


def field(value: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` for null; fields can be joined unambiguously."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _leaves(docs: DataFrame, fields: tuple[str, ...], group: str) -> DataFrame:
    """``tree``, ``doc_id`` and ``leaf``, one row per group and id."""
    rows = docs.select(field(F.col(group)).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.sha2(F.concat(*(field(F.col(name)) for name in fields)), 256).alias("leaf"))
    # Rows that share an id become one leaf by an order-free sum, so that no group of them has to be gathered.
    parts = [F.conv(F.substring("leaf", at, 16), 16, 10).cast("decimal(20,0)") for at in (1, 17, 33, 49)]
    merged = rows.groupBy("tree", "doc_id").agg(
        F.count("*").alias("rows"), F.max("leaf").alias("leaf"), *(F.sum(p).alias(f"part{k}") for k, p in enumerate(parts)))
    shared = F.sha2(F.concat_ws(":", "rows", *(f"part{k}" for k in range(len(parts)))), 256)
    return merged.select("tree", "doc_id", F.when(F.col("rows") == 1, F.col("leaf")).otherwise(shared).alias("leaf"))


def _bitmap_index(leaves: DataFrame) -> DataFrame:
    """Non-empty words of each tree's id bitmap, with the number of ids ``before`` them."""
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    words = stored(leaves.groupBy("tree", F.shiftright("doc_id", 6).alias("word")).agg(F.bit_or(bit).alias("bits")),
                   "manifest-words")
    ranges = [words.select("tree", F.col("word").alias("key"), "bits", F.bit_count("bits").cast("long").alias("ids"))]
    for _ in range(3):  # from 58 bits of a word number to 10
        ranges.append(ranges[-1].groupBy("tree", F.shiftright("key", RANGE_BITS).alias("key")).agg(F.sum("ids").alias("ids")))
    earlier = F.coalesce(F.sum("ids").over(
        Window.partitionBy("tree", "parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = ranges[-1].select("tree", F.lit(0).cast("long").alias("parent")).distinct().withColumn("start", F.lit(0))
    for level, keys in reversed(list(enumerate(ranges))):
        parent = F.lit(0).cast("long") if level == 3 else F.shiftright("key", RANGE_BITS)
        counted = keys.withColumn("parent", parent).withColumn("earlier", earlier).join(above, ["tree", "parent"])
        counted = counted.withColumn("before", F.col("start") + F.col("earlier"))
        above = counted.select("tree", F.col("key").alias("parent"), F.col("before").alias("start"))
    return stored(counted.select("tree", F.col("key").alias("word"), "bits", "before"), "manifest-index")


def _placed(leaves: DataFrame, index: DataFrame, how: str) -> DataFrame:
    """Leaves with their ``place`` in the tree, null for ids that the index does not have."""
    low = F.expr("cast(doc_id & 63 as int)")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))")
    place = F.when(F.getbit("bits", low) == 1, F.col("before") + below)
    return leaves.withColumn("word", F.shiftright("doc_id", 6)).join(index, ["tree", "word"], how).select(
        "tree", "doc_id", "leaf", place.alias("place"))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(nodes, k * FANOUT + 1, FANOUT), ""), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes in arrays of 64 slots, with up to two ``levels`` of parents above them.

    ``total`` is the number of nodes of the whole tree: a level with a single
    node is the tree's last.
    """
    slots = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda node: node["hash"])
    block = F.floor(F.col("place") / SLOTS).alias("block")
    first = nodes.groupBy("tree", block).agg(F.max("total").alias("total"), slots.alias("nodes"))
    second = first.withColumn("parents", _parents(F.col("nodes")))
    levels = (F.when(F.col("total") <= 1, F.array("nodes")).when(F.col("total") <= FANOUT, F.array("nodes", "parents"))
              .otherwise(F.array("nodes", "parents", _parents(F.col("parents")))))
    return stored(second.select("tree", "block", "total", levels.alias("levels")), "manifest-levels")


def siblings(levels: Column, slot: Column) -> Column:
    """What stands left and right of a slot's node in its run of eight, level by level."""
    def step(nodes: Column, level: Column) -> Column:
        node = F.floor(slot / F.pow(F.lit(FANOUT), level)).cast("int")
        at = node % FANOUT
        return F.struct(F.array_join(F.slice(nodes, node - at + 1, at), "").alias("left"),
                        F.array_join(F.slice(nodes, node + 2, FANOUT - 1 - at), "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _trees(nodes: DataFrame) -> DataFrame:
    """Reduces every tree to its ``top``; returns the lowest blocks with the siblings ``above`` them."""
    rounds = []
    while not rounds or (rounds[-1].agg(F.max("total")).first()[0] or 0) > SLOTS:
        rounds.append(_blocks(nodes))
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / SLOTS).alias("total"),
                                  F.expr("element_at(levels, -1)[0]").alias("hash"))
    nowhere = F.array().cast("array<struct<left string, right string>>")
    upper = rounds.pop().select("*", nowhere.alias("above"), F.expr("element_at(levels, -1)[0]").alias("top"))
    while rounds:
        parents = upper.select("tree", F.col("block").alias("parent"), F.col("levels").alias("upper"),
                               F.col("above").alias("higher"), "top")
        slot = F.col("block") % SLOTS
        upper = (rounds.pop().withColumn("parent", F.floor(F.col("block") / SLOTS)).join(parents, ["tree", "parent"])
                 .select("tree", "block", "total", "levels",
                         F.concat(siblings(F.col("upper"), slot), "higher").alias("above"), "top"))
    return upper


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang") -> Manifest:
    """The manifest of a table with ``doc_id``, the ``fields`` that are hashed, and a ``group`` column.

    Groups are joined in the order of their values, null first. Rows with the
    same id and group form one leaf. Rows without an id have no place in a
    tree and are left out. Other columns are ignored.
    """
    leaves = stored(_leaves(docs, fields, group).where("doc_id IS NOT NULL"), "manifest-leaves")
    index = _bitmap_index(leaves)
    totals = index.groupBy("tree").agg(F.sum(F.bit_count("bits")).alias("total"))
    blocks = stored(_trees(_placed(leaves, index, "inner").join(totals, "tree").withColumnRenamed("leaf", "hash")),
                    "manifest-blocks")

    value = F.expr("CASE WHEN tree <> '-' THEN substr(tree, instr(tree, ':') + 1) END")
    start = F.coalesce(F.concat(F.lit("+"), F.substring("value", 1, 2)), F.lit(""))
    groups = stored(positions(
        blocks.where("block = 0").select(F.col("tree").alias("name"), F.col("top").alias("hash"), value.alias("value")),
        ["value"], start, name="place", total_name="total").withColumn("tree", F.lit("")), "manifest-groups")
    forest = _trees(groups).select("block", F.col("levels").alias("upper"), F.col("above").alias("higher"),
                                   F.col("top").alias("root"))
    paths = groups.withColumn("block", F.floor(F.col("place") / SLOTS)).join(forest, "block").select(
        F.col("name").alias("tree"), "root", F.concat(siblings(F.col("upper"), F.col("place") % SLOTS), "higher").alias("higher"))
    return Manifest(index, stored(blocks.join(paths, "tree").select(
        "tree", "block", "levels", F.concat("above", "higher").alias("above"), F.col("top").alias("subroot"), "root"),
        "manifest"))


def verify(docs: DataFrame, manifest: Manifest, fields: tuple[str, ...] = FIELDS, group: str = "lang") -> DataFrame:
    """Holds documents against a manifest that was built from the same ``fields`` and ``group``.

    Per id and group: ``doc_id``, the ``leaf`` that the manifest recorded, the
    group's ``subroot``, the ``root``, ``siblings`` (texts ``left`` and
    ``right`` of the node on each level), ``folded_root``, which is the root
    that the document as it is now leads to, and ``verified``. Documents that
    the manifest does not know, or knows in another group, and rows without an
    id are not verified and have nulls elsewhere.
    """
    placed = _placed(_leaves(docs, fields, group), manifest.index, "left").withColumn("block", F.floor(F.col("place") / SLOTS))
    slot = F.col("place") % SLOTS
    proven = placed.join(manifest.blocks, ["tree", "block"], "left").select(
        "doc_id", F.col("leaf").alias("now"), F.get(F.get("levels", F.lit(0)), slot.cast("int")).alias("leaf"),
        "subroot", "root", F.concat(siblings(F.col("levels"), slot), "above").alias("siblings"))
    folded = F.aggregate("siblings", F.col("now"), lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))
    return proven.withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", "siblings", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)

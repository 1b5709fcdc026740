"""Fixity audit of archive replicas with Merkle trees.

Each replica of a web archive is reduced to a tree of digests: records first,
then ranges of 64 KB of an archive file, then ever wider ranges up to one root
per file. Two replicas compare roots and follow only branches that differ, so
intact files cost one comparison and damage is narrowed down to records.
Trees can be built where a replica lies and kept with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.storage import stored

RANGE_BYTES = 1 << 16
FAN_OUT = 16
LEVELS = 5  # ranges of 64 KB to 4 GB; the root covers the whole file


@dataclass(frozen=True)
class Replica:
    """``leaves``: archive, offset, length and digest of each record; ``nodes``: level, archive, node, digest."""

    leaves: DataFrame
    nodes: DataFrame


def _joined(parts: list[str]):
    """Digest of the rows of a group in a fixed order."""
    rows = F.array_sort(F.collect_list(F.struct(*parts)))
    return F.sha2(F.concat_ws("\n", F.transform(rows, lambda row: F.concat_ws(" ", *(row[p].cast("string") for p in parts)))), 256)


def build(records: DataFrame) -> Replica:
    """The digest tree of one replica.

    ``records`` has ``archive`` (file), ``place`` (order in the file) and
    ``record`` (its bytes or text). Offsets follow from the lengths in order
    of place; a null record has no bytes. Ties in ``place`` are ordered by
    digest. Rows without ``archive`` form one file; other columns are ignored.
    """
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    hashed = records.select(F.coalesce("archive", F.lit("")).alias("archive"), "place",
                            F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("place", "digest").rowsBetween(Window.unboundedPreceding, -1)
    leaves = stored(hashed.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                                  "length", "digest"), "fixity-leaves")
    ranges = leaves.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        _joined(["offset", "length", "digest"]).alias("digest"))
    levels = [ranges]
    for _ in range(1, LEVELS):
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
            _joined(["node", "digest"]).alias("digest")))
    levels.append(levels[-1].groupBy("archive").agg(_joined(["node", "digest"]).alias("digest"))
                  .select("archive", F.lit(0).cast("long").alias("node"), "digest"))
    nodes = levels[0].withColumn("level", F.lit(0))
    for level, table in enumerate(levels[1:], 1):
        nodes = nodes.unionByName(table.withColumn("level", F.lit(level)))
    return Replica(leaves, stored(nodes, "fixity-nodes"))


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    renamed = other.select(*keys, F.col("digest").alias("other"))
    return one.select(*keys, "digest").join(renamed, keys, "full").where(
        ~F.col("digest").eqNullSafe(F.col("other"))).select(*keys)


def audit(trusted: Replica, checked: Replica) -> DataFrame:
    """Records of ``checked`` that are not as in ``trusted``.

    Returns ``archive``, ``offset``, ``length``, ``status``, ``digest`` and
    ``found_digest``. The status is ``corrupt`` (other bytes at the same
    offset), ``missing``, ``extra``, or ``moved`` (the same bytes at another
    offset, as after a record of another length). Equal replicas give no rows.
    A record that is both moved and changed counts as missing. So does one that
    was lost while identical records stay.
    """
    suspect = stored(_differing(*(side.nodes.where(F.col("level") == LEVELS) for side in (trusted, checked)), ["archive"]),
                     "fixity-suspect")
    for level in range(LEVELS - 1, -1, -1):
        below = []
        for side in (trusted, checked):
            nodes = side.nodes.where(F.col("level") == level).withColumn("parent", F.floor(F.col("node") / FAN_OUT))
            keys = ["archive"] if level == LEVELS - 1 else ["archive", "parent"]
            below.append(nodes.join(suspect, keys, "left_semi"))
        suspect = stored(_differing(*below, ["archive", "node"]), "fixity-suspect")
        if level:
            suspect = suspect.withColumnRenamed("node", "parent")

    def within(side: Replica) -> DataFrame:
        placed = side.leaves.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
        return placed.join(suspect, ["archive", "node"], "left_semi").drop("node")

    found = within(checked).withColumnsRenamed({"length": "found_length", "digest": "found_digest"})
    compared = stored(within(trusted).join(found, ["archive", "offset"], "full").where(
        ~F.col("digest").eqNullSafe(F.col("found_digest"))), "fixity-compared")
    # Of identical records, only as many have moved as the other side has at other offsets.
    lost = compared.where("digest IS NOT NULL").groupBy("archive", F.col("digest").alias("found_digest")).agg(
        F.count("*").alias("n_lost"))
    came = compared.where("found_digest IS NOT NULL").groupBy("archive", F.col("found_digest").alias("digest")).agg(
        F.count("*").alias("n_came"))

    def nth(digest: str):
        return F.row_number().over(Window.partitionBy("archive", digest).orderBy("offset"))

    compared = (compared.withColumn("nth", nth("digest")).withColumn("found_nth", nth("found_digest"))
                .join(came, ["archive", "digest"], "left").join(lost, ["archive", "found_digest"], "left")
                .withColumn("elsewhere", F.coalesce(F.col("nth") <= F.col("n_came"), F.lit(False)))
                .withColumn("known", F.coalesce(F.col("found_nth") <= F.col("n_lost"), F.lit(False))))
    status = (F.when(F.col("digest").isNull(), F.when(F.col("known"), None).otherwise("extra"))
              .when(F.col("elsewhere"), "moved")
              .when(F.col("found_digest").isNull() | F.col("known"), "missing").otherwise("corrupt"))
    return (compared.withColumn("status", status).where("status IS NOT NULL")
            .select("archive", "offset", F.coalesce("length", "found_length").alias("length"), "status", "digest", "found_digest"))

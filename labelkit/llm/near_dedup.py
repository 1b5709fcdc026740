"""Near duplicates by b-bit MinHash.

A document is the set of its word shingles. Minima under 128 hash functions
give bands that lead to candidate pairs, and their low two bits, packed into
256, estimate how similar a pair is. Pairs that look similar enough are
confirmed on the full sets.

Groups of near copies can be large, so candidates are not paired all with all.
Equal sets count once. In every band bucket each set is first compared with
the member that shares most buckets, which for copies of one text is the text
itself. Only members that this leaves outside the leader's component are
compared with the rest of their bucket, so no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.components import connected
from labelkit.llm.storage import checkpointed, stored
from labelkit.llm.words import TextBlock, blocks, mix, windows

BANDS, ROWS = 32, 4  # misses a pair of similarity 0.8 once in twenty million
HASHES = BANDS * ROWS
BITS = 2
SIGNATURE = [f"sig{k}" for k in range(HASHES * BITS // 64)]
SLACK = 0.2  # five standard deviations of the estimate
CLASS_WIDTH = 1.04

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, sorted.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    starts, ends = block.words()
    words, rows = block.hashes(starts, ends), block.row_of(starts)
    at, hashes = windows(words, rows, size)
    found_rows, found = [rows[at]], [hashes]
    counts = np.bincount(rows, minlength=block.rows)
    for short in range(1, size):
        at, hashes = windows(words, rows, short)
        whole = counts[rows[at]] == short
        found_rows.append(rows[at][whole])
        found.append(mix(hashes[whole] + np.uint64(short)))
    rows, hashes = np.concatenate(found_rows), np.concatenate(found)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), _signed(values))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document the size and hash of its set, its band keys and its packed signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"), fold_case=True)
            rows, hashes = shingles(block, size)
            counts = np.bincount(rows, minlength=block.rows)
            filled = np.flatnonzero(counts)
            minima = np.zeros((block.rows, HASHES), dtype=np.uint64)
            whole = np.zeros((block.rows, 2), dtype=np.uint64)
            if len(filled):
                first = np.searchsorted(rows, filled)
                for k in range(HASHES):
                    minima[filled, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], first)
                whole[filled, 0] = np.add.reduceat(mix(hashes), first)
                whole[filled, 1] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(7)), first)
            keys = np.zeros((block.rows, BANDS), dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys + minima[:, k::ROWS])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            low = (mix(minima) & np.uint64(3)).reshape(block.rows, -1, 64 // BITS)
            packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), _signed(whole[:, 0]), _signed(whole[:, 1]),
                 _lists(keys.ravel(), np.arange(block.rows + 1) * BANDS),
                 *(_signed(packed[:, k]) for k in range(len(SIGNATURE)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *SIGNATURE])

    signature = ", ".join(f"{name} long" for name in SIGNATURE)
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, {signature}")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"), fold_case=True)
            rows, hashes = shingles(block, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(hashes, np.searchsorted(rows, np.arange(block.rows + 1)))],
                names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(listed, "id long, shingles array<long>")


def estimated(left: str, right: str) -> Column:
    """Similarity of two packed signatures, corrected for values that agree by chance."""
    odd = F.lit(0x5555555555555555)
    differing = []
    for name in SIGNATURE:
        bits = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        differing.append(F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(odd)))
    agreeing = 1 - reduce(lambda a, b: a + b, differing) / HASHES
    return (agreeing - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _sets_of(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents that ``ids`` lists in ``id``."""
    wanted = stored(ids.select(F.col("id").alias("doc_id")).distinct(), "near-wanted")
    return stored(_full_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), size)
                  .dropDuplicates(["id"]), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - F.col("shared")
    return both.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union).select("a", "b")


def _similar(left: str, right: str, percent: int) -> Column:
    sizes = [F.col(f"{side}.n_shingles") for side in (left, right)]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (estimated(left, right) >= percent / 100 - SLACK)


def _rare_shingles(region: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set of which a similar set must share one.

    Sets of a and b shingles that are similar enough have at least
    ``o = percent / (100 + percent) * (a + b)`` in common. With the shingles of
    both in one order, the first ``a - o + 1`` of the one and the first
    ``b - o + 1`` of the other therefore share one. The order is from rare to
    common within the region (``home``), so that what a text has changed comes
    first. As ``o`` depends on the other set's size, sizes are cut into classes
    and each set lists its shingles once for every class that it can be
    similar to. Shingles that no other set has are left out.
    """
    share = percent / 100
    limit = share / (1 + share)
    width = math.log(CLASS_WIDTH)

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / width).cast("int")

    n = F.col("n_shingles")
    listed = region.join(sets, "id").select("home", "id", "n_shingles", F.explode("shingles").alias("shingle"))
    holders = listed.groupBy("home", "shingle").agg(F.count("*").alias("holders"))
    ordered = listed.join(holders, ["home", "shingle"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("home", "id").orderBy("holders", "shingle")))

    def reaches(other: Column) -> Column:
        # A little less than the smallest size of the class, so that rounding never shortens a list.
        smallest = F.greatest(F.exp(other * width), n * share) * (1 - 1e-9)
        return F.col("place") <= n - F.ceil((n + smallest) * limit - 1e-6) + 1

    classes = F.sequence(size_class(n * share) - 1, size_class(n / share) + 1)
    rare = ordered.where("holders > 1").select(
        "home", "id", "shingle", size_class(n).alias("own_class"), F.explode(F.filter(classes, reaches)).alias("other_class"))
    return rare.join(region, ["home", "id"])


def _links_between(members: DataFrame, leaders: DataFrame, groups: DataFrame, signatures: DataFrame,
                   docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join components, found among bucket members outside their leader's component.

    In a large group of near copies, many members look similar and yet are
    not, each having changed in its own way. So only those are compared that
    share a rare shingle, see :func:`_rare_shingles`.
    """
    labelled = stored(members.where("members > 2").join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), "near-labelled")
    home = labelled.join(leaders, "band").where("id = leader").select("band", F.col("component").alias("home"))
    signed = labelled.join(home, "band").join(signatures, "id")
    alike = ((F.col("l.band") == F.col("r.band")) & (F.col("l.component") != F.col("r.component"))
             & _similar("l", "r", percent))
    outside = stored(signed.where("component <> home").alias("l").join(signed.alias("r"), alike, "left_semi"),
                     "near-outside")
    partners = stored(signed.alias("l").join(outside.alias("r"), alike, "left_semi"), "near-partners")

    region = stored(partners.unionByName(outside).select("home", "id", "component", "n_shingles", *SIGNATURE)
                    .dropDuplicates(["home", "id"]), "near-region")
    sets = _sets_of(region, docs, size)
    rare = stored(_rare_shingles(region, sets, percent), "near-rare")
    meet = ((F.col("l.home") == F.col("r.home")) & (F.col("l.shingle") == F.col("r.shingle"))
            & (F.col("l.own_class") == F.col("r.other_class")) & (F.col("l.other_class") == F.col("r.own_class")))
    pairs = (rare.where("component <> home").alias("l")
             .join(rare.alias("r"), meet & (F.col("l.component") != F.col("r.component")) & _similar("l", "r", percent))
             .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")))
    return stored(_confirmed(stored(pairs.distinct(), "near-pairs"), sets, percent), "near-links")


def find_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Two documents are linked if ``100 * intersection >= percent * union``.
    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself). Words ignore the case of A-Z. Documents without words,
    and rows without ``doc_id``, have no links; rows with the same ``doc_id``
    count as one document. Other columns are ignored.
    """
    sketches = checkpointed(_sketches(docs, size))
    key = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(usable.groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
        *(F.first(name).alias(name) for name in SIGNATURE)), "near-distinct")
    # A set of n shingles and a different one overlap by n / (n + 1) at most.
    linkable = sets.where(F.col("n_shingles") * 100 >= percent * (F.col("n_shingles") + 1))
    signatures = linkable.select("id", "n_shingles", *SIGNATURE)

    members = linkable.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(members.join(buckets, "band"), "near-members")
    shared = members.groupBy("id").agg(F.sum("members").alias("shared"))
    leaders = stored(members.join(shared, "id").groupBy("band").agg(
        F.max_by("id", F.struct("shared", -F.col("id"))).alias("leader")), "near-leaders")

    def close(pairs: DataFrame) -> DataFrame:
        left, right = signatures.alias("l"), signatures.alias("r")
        return (pairs.distinct().join(left, F.col("a") == F.col("l.id")).join(right, F.col("b") == F.col("r.id"))
                .where(_similar("l", "r", percent)).select("a", "b"))

    led = stored(close(members.join(leaders, "band").where("id <> leader").select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))), "near-pairs")
    led_sets = _sets_of(led.select(F.explode(F.array("a", "b")).alias("id")), docs, size)
    links = stored(_confirmed(led, led_sets, percent), "near-links")
    groups = stored(connected(links), "near-groups")
    more = _links_between(members, leaders, groups, signatures, docs, size, percent)
    if not more.isEmpty():
        groups = stored(connected(links.unionByName(more)), "near-groups")

    classes = sets.join(groups, F.col("id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "id").alias("component"))
    linked = usable.select("doc_id", *key).join(classes, key).select("doc_id", "n_shingles", "component")
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component"))
    return linked.unionByName(alone).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    dropped = stored(find_near_copies(docs, size, percent).where("NOT kept").select("doc_id").distinct(), "near-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

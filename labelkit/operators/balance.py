"""Splits that keep the share of any number of labels.

Rows hold their labels as arrays of codes, so nothing here depends on how many
labels or label combinations there are. Rows first fall into a split by a
seeded hash. For a common label that is close enough to its share; rare ones
are then corrected in a few rounds. Each round counts every label's rows per
split and sends the rows of labels that are off to blocks, one label's rows
meeting in one block. A block goes over its rows and puts each into the split
that its labels lack most. Only labels held by few rows can be that far off,
so blocks stay small however common a label is. Only totals per split reach
the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.operators.ranking import seeded_hash
from labelkit.session import checkpoint_root

ROUNDS = 3
BLOCK_ROWS = 65536
NEED = 0.4  # part of the allowed difference, 2 rows and 1 percent, from which on a label is corrected


def _first_split(hashes, shares: dict[str, Fraction]):
    """Split number by where an even 64-bit hash falls."""
    split, below = F.lit(len(shares) - 1), Fraction(1)
    for number, share in reversed(list(enumerate(shares.values()))):
        below -= share
        if number:
            split = F.when(hashes < int(below * 2 ** 64) - 2 ** 63, number - 1).otherwise(split)
    return split


def rebalance(rows: pd.DataFrame, surplus: np.ndarray) -> pd.DataFrame:
    """New splits for the rows of one block.

    ``rows`` has one line per row and label: ``id``, ``turn``, ``split``,
    ``code`` and ``over``, how many rows too many each split holds of the
    label (zeros where another block corrects it). ``surplus`` says the same
    of rows as such.
    """
    rows = rows.sort_values(["turn", "id", "code"], kind="stable")
    _, first, codes = np.unique(rows["code"].to_numpy(), return_index=True, return_inverse=True)
    over = np.vstack([surplus, np.stack(rows["over"].to_numpy()[first])]).astype(float)
    ids, splits = rows["id"].to_numpy(), rows["split"].to_numpy()
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    chosen = np.empty(len(starts), dtype=np.int32)
    for k, (start, end) in enumerate(zip(starts, np.r_[starts[1:], len(ids)])):
        held = np.r_[0, codes[start:end] + 1]
        without = over[held]
        without[:, splits[start]] -= 1
        chosen[k] = split = np.argmin(without.sum(axis=0))
        without[:, split] += 1
        over[held] = without
    return pd.DataFrame({"id": ids[starts], "new_split": chosen})


def balanced_split(df: DataFrame, id_col: str, labels_col: str, shares: dict[str, float | Fraction], seed: int) -> DataFrame:
    """``id_col`` and ``split`` of every row, each split holding its share of the rows and of each label.

    ``df`` has unique ids and arrays of label codes (empty or null: no labels);
    ``shares`` are positive and sum to 1. A label on p rows usually keeps its
    share within 2 rows and 1 percent of p. The same seed gives the same splits,
    whatever the partitioning.
    """
    shares = {name: share if isinstance(share, Fraction) else Fraction(str(share)) for name, share in shares.items()}
    if sum(shares.values()) != 1 or min(shares.values()) <= 0:
        raise ValueError("shares must be positive and sum to 1")
    parts = np.array([float(share) for share in shares.values()])
    checkpoint_root(df.sparkSession)
    # The order in which rows are gone over must not depend on the split they are in.
    state = df.select(F.col(id_col).alias("id"), F.array_distinct(labels_col).alias("codes"),
                      seeded_hash(seed, id_col, F.lit("turn")).alias("turn"),
                      _first_split(seeded_hash(seed, id_col), shares).alias("split")).checkpoint()
    in_split = [F.count_if(F.col("split") == number) for number in range(len(parts))]
    for _ in range(ROUNDS):
        counts = np.array(state.agg(*in_split).first(), dtype=float)
        blocks = max(1, math.ceil(counts.sum() / BLOCK_ROWS))
        surplus = (counts - counts.sum() * parts) / blocks
        labelled = state.select("id", "turn", "split", F.explode("codes").alias("code"))
        off = F.array(*(held - F.count("*") * float(part) for held, part in zip(in_split, parts)))
        labels = labelled.groupBy("code").agg(F.count("*").alias("rows"), off.alias("over")).select(
            "code", "over", F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("home"),
            (F.array_max(F.transform("over", F.abs)) / (2 + F.col("rows") / 100)).alias("need"))
        # A row goes to the block of the label that needs it most.
        held = labelled.join(labels, "code").groupBy("id", "turn", "split").agg(
            F.max(F.struct("need", "code", "home")).alias("most"), F.collect_list(F.struct("code", "home", "over")).alias("held"))
        placed = held.where(F.col("most.need") > NEED).select(
            "id", "turn", "split", F.col("most.home").alias("block"), F.inline("held"))
        nothing = F.array(*[F.lit(0.0)] * len(parts))
        placed = placed.select("id", "turn", "split", "block", "code",
                               F.when(F.col("home") == F.col("block"), F.col("over")).otherwise(nothing).alias("over"))
        moved = placed.groupBy("block").applyInPandas(
            lambda rows: rebalance(rows, surplus), f"id {dict(state.dtypes)['id']}, new_split int")
        state = state.join(moved, "id", "left").select(
            "id", "codes", "turn", F.coalesce("new_split", "split").alias("split")).checkpoint()
    names = F.array(*(F.lit(name) for name in shares))
    return state.select(F.col("id").alias(id_col), F.get(names, F.col("split")).alias("split"))

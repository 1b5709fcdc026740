"""The corpus prepared for predicting its fine-grained descriptors instead of the root labels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import ID_COL, TEXT_COL
from labelkit.functions import labels as LF
from labelkit.operators import balance, ranking
from labelkit.plans.common import kept_rows
from labelkit.session import scratch_path
from labelkit.sources import tables

DESCRIPTOR_COL = "meshMajor"


def name_index(names: DataFrame) -> DataFrame:
    """``index`` (0-based, in code point order) and ``name`` of distinct names, ranked without one global sort."""
    placed = ranking.positions(names.select("name"), ["name"], F.substring("name", 1, 2), name="index")
    return placed.select(F.col("index").cast("int").alias("index"), "name")


def prepare_descriptor_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, val_pct: float = 0.10,
                               tst_pct: float = 0.05, seed: int = 42) -> DataFrame:
    """Deduplicated abstracts with their descriptors as indices, in splits that keep each descriptor's share.

    Writes under ``out_dir`` the descriptor ``vocabulary`` (index, name), the
    ``splits`` with title and text, partitioned by split, and the rows whose
    descriptor list does not parse as ``quarantine``, with the reason.
    """
    out_dir = out_dir or scratch_path(spark, "descriptors")
    val, tst = Fraction(str(val_pct)), Fraction(str(tst_pct))
    kept = kept_rows(spark, data_dir, [ID_COL, DESCRIPTOR_COL]).select(
        ID_COL, DESCRIPTOR_COL, F.array_distinct(LF.parse_items(DESCRIPTOR_COL)).alias("names"))
    kept.write.parquet(f"{out_dir}/parsed")
    kept = spark.read.parquet(f"{out_dir}/parsed")
    reason = F.when(F.col(DESCRIPTOR_COL).isNull(), "null").otherwise("malformed")
    kept.where("names IS NULL").select(ID_COL, DESCRIPTOR_COL, reason.alias("reason")).write.parquet(f"{out_dir}/quarantine")

    used = kept.where("names IS NOT NULL")
    held = used.select(ID_COL, F.explode("names").alias("name"))
    name_index(held.select("name").distinct()).write.parquet(f"{out_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{out_dir}/vocabulary")
    indices = held.join(vocabulary, "name").groupBy(ID_COL).agg(F.sort_array(F.collect_list("index")).alias("descriptors"))
    coded = used.select(ID_COL).join(indices, ID_COL, "left").withColumn(
        "descriptors", F.coalesce("descriptors", F.array().cast("array<int>")))
    coded.write.parquet(f"{out_dir}/coded")
    coded = spark.read.parquet(f"{out_dir}/coded")
    split = balance.balanced_split(coded, ID_COL, "descriptors", {"train": 1 - val - tst, "val": val, "tst": tst}, seed)
    texts = tables.corpus(spark, data_dir).select(ID_COL, "Title", TEXT_COL)
    texts.join(coded.join(split, ID_COL), ID_COL).write.partitionBy("split").parquet(f"{out_dir}/splits")
    return spark.read.parquet(f"{out_dir}/splits").select(ID_COL, "descriptors", "split")

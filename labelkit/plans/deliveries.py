"""Prepared splits that grow with every delivery of the export.

The stored result is one Parquet table with a row for every distinct text that
has ever come in, partitioned by delivery and split. It holds the text's
digest, so a new delivery is compared with 32 bytes per earlier row and no
earlier text is read again. Rows whose label list is invalid are kept in it
under the split ``quarantine``, with the reason, and so keep later copies of
their text out. A delivery is added by a single write: a job that fails leaves
the table as it was, and one that is repeated finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.constants import CODES, ID_COL, LABEL_LIST_COL, TEXT_COL
from labelkit.functions import labels as LF
from labelkit.operators import dedup
from labelkit.operators import labels as L
from labelkit.operators import split as SP
from labelkit.plans.dataset import quarantine_reason
from labelkit.session import checkpoint_root
from labelkit.sources import tables

QUARANTINE = "quarantine"
CARRIED = [ID_COL, "Title", TEXT_COL, "meshMajor", "pmid", "meshid", LABEL_LIST_COL]
STORED_SCHEMA = T.StructType(
    [f for f in tables.CORPUS_SCHEMA.fields if f.name in CARRIED]
    + [T.StructField("text_digest", T.BinaryType()), T.StructField("labels", T.ArrayType(T.IntegerType())),
       T.StructField("reason", T.StringType()), T.StructField("delivery", T.IntegerType()), T.StructField("split", T.StringType())])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Everything stored so far; empty before the first delivery."""
    return tables.read_or_empty(spark, path, STORED_SCHEMA)


def prepared_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all splits, without those in quarantine."""
    return read_store(spark, path).where(F.col("split") != QUARANTINE)


def add_delivery(rows: DataFrame, path: str, delivery: int, val_pct: float = 0.10, tst_pct: float = 0.05,
                 seed: int = 42) -> int:
    """Adds the texts of a delivery that are not stored yet; returns how many there were.

    ``rows`` has the columns of the export. Of rows with the same text, null
    being one text, the one with the smallest ``row_id`` counts. New rows are
    split among themselves, so that each delivery keeps the shares of the
    splits and of every label, and no stored row ever changes its split.
    """
    spark = rows.sparkSession
    val, tst = SP.as_fraction(val_pct), SP.as_fraction(tst_pct)
    SP.check_fractions(val, tst, val + tst)
    known = read_store(spark, path).select("text_digest")
    # The smallest row of each new text is found from digests; only then are texts read, and they stay where they are.
    digest = F.coalesce(dedup.digest(TEXT_COL), F.lit(b""))
    firsts = rows.select(digest.alias("text_digest"), ID_COL).groupBy("text_digest").agg(F.min(ID_COL).alias(ID_COL))
    checkpoint_root(spark)
    new = firsts.join(known, "text_digest", "left_anti")
    listed = new.join(rows.select(ID_COL, LABEL_LIST_COL), ID_COL)
    parsed = L.with_codes(listed, LABEL_LIST_COL, CODES, valid_only=False, keep_items=True)
    judged = parsed.select(
        ID_COL, "text_digest", "labels", F.when(~LF.is_valid_label_list(F.col("label_names"), CODES),
                                                quarantine_reason(LABEL_LIST_COL, "label_names")).alias("reason")).checkpoint()
    n_new = judged.count()
    if not n_new:
        return 0
    shares = {"train": 1 - val - tst, "val": val, "tst": tst}
    split = SP.split_balanced(judged.where("reason IS NULL"), ID_COL, "labels", shares, seed)
    invalid = judged.where("reason IS NOT NULL").withColumn("labels", F.lit(None).cast("array<int>"))
    placed = split.unionByName(invalid.withColumn("split", F.lit(QUARANTINE))).withColumn("delivery", F.lit(delivery))
    (rows.select(*CARRIED).join(placed, ID_COL).select(*STORED_SCHEMA.names)
     .write.mode("append").partitionBy("delivery", "split").parquet(path))
    return n_new

"""Dataset preparation: deduplicate, encode labels, split, and write train / val / tst.

``prepare_dataset`` is the whole preparation as one job:

1. read the export with a declared schema (Parquet, or CSV with quoted
   multi-line text kept intact);
2. keep the first row of every exact text and fail if a duplicate remains;
3. parse the label lists; rows with an invalid list go to a quarantine table
   with the reason, instead of passing as rows without labels;
4. encode 15 indicator columns and the packed vector in code order;
5. split train / val / tst with multi-label stratification (seeded);
6. write the vocabulary, the splits as one table partitioned by ``split``,
   and ``train.csv``, ``val.csv`` and ``tst.csv`` with labels as ``[0 1 ...]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.constants import CODES, ID_COL, LABEL_LIST_COL, TEXT_COL
from labelkit.functions import labels as LF
from labelkit.functions import vectors as VF
from labelkit.operators import dedup
from labelkit.operators import labels as L
from labelkit.operators import split as SP
from labelkit.session import scratch_path
from labelkit.sources import csv as CSV
from labelkit.sources import tables

SPLIT_COLUMNS = ([ID_COL, "Title", TEXT_COL, "meshMajor", "pmid", "meshid", LABEL_LIST_COL, "meshroot_labels"]
                 + CODES + ["labels", "split"])


def read_export(spark: SparkSession, path: str, source_format: str = "parquet") -> DataFrame:
    """The raw export with the declared corpus schema."""
    if source_format == "csv":
        return CSV.read_strict(spark, path, tables.CORPUS_SCHEMA)
    data = spark.read.schema(tables.CORPUS_SCHEMA).parquet(path)
    return data.select(*[F.col(f.name) for f in tables.CORPUS_SCHEMA.fields])


def quarantine_reason(col: str, items_col: str) -> F.Column:
    """Why a label list is invalid, given the list column and its parsed items."""
    items = F.col(items_col)
    return (F.when(F.col(col).isNull(), F.lit("null"))
            .when(items.isNull(), F.lit("malformed"))
            .when(~F.forall(items, LF.item_has_code), F.lit("no_code"))
            .otherwise(F.lit("unknown_code")))


def prepare(corpus: DataFrame, out_dir: str, val_pct=0.10, tst_pct=0.05, seed: int = 42) -> DataFrame:
    """Write the prepared dataset under ``out_dir`` and return the split table."""
    spark = corpus.sparkSession
    val, tst = SP.as_fraction(val_pct), SP.as_fraction(tst_pct)
    SP.check_fractions(val, tst, val + tst)
    kept = dedup.keep_first(corpus, TEXT_COL, ID_COL)
    parsed = L.with_codes(kept, LABEL_LIST_COL, CODES, valid_only=False, keep_items=True)
    # Materialize the deduplicated rows once; every later step reads this table.
    parsed.write.parquet(f"{out_dir}/deduplicated")
    parsed = spark.read.parquet(f"{out_dir}/deduplicated")
    # Fails the job when any duplicate text survived deduplication.
    dedup.check_unique(parsed.select(TEXT_COL), TEXT_COL, "deduplicated", strict=True).collect()
    valid = LF.is_valid_label_list(F.col("label_names"), CODES)
    (parsed.where(~valid).select(ID_COL, LABEL_LIST_COL, quarantine_reason(LABEL_LIST_COL, "label_names").alias("reason"))
     .write.parquet(f"{out_dir}/quarantine"))
    used = parsed.where(valid).withColumnRenamed("label_names", "meshroot_labels")
    split = SP.three_way_split(used, ID_COL, "labels", val, tst, seed)
    encoded = split.select(*[c for c in SPLIT_COLUMNS if c not in CODES + ["labels", "split"]],
                           *[F.element_at("labels", i + 1).alias(c) for i, c in enumerate(CODES)],
                           "labels", "split")
    encoded.write.partitionBy("split").parquet(f"{out_dir}/splits")
    stored = spark.read.parquet(f"{out_dir}/splits")
    vocab = L.label_vocabulary(used.withColumnRenamed("meshroot_labels", "label_names"), CODES)
    vocab = vocab.select("label_idx", "code", "name")
    vocab.coalesce(1).write.parquet(f"{out_dir}/vocabulary")
    for name in ("train", "val", "tst"):
        part = stored.where(F.col("split") == name).drop("split")
        as_text = part.select(*[CSV.list_literal(c).alias(c) if c == "meshroot_labels"
                                else LF.vector_text(F.col(c)).alias(c) if c == "labels" else F.col(c)
                                for c in part.columns])
        CSV.write_csv(as_text, f"{out_dir}/{name}.csv")
    return stored.select(*SPLIT_COLUMNS)


def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    export_path: str | None = None, source_format: str = "parquet",
                    val_pct: float = 0.10, tst_pct: float = 0.05, seed: int = 42) -> DataFrame:
    """Deduplicated, label-encoded train / val / tst splits of ``abstracts``, written as tables.

    ``export_path`` and ``source_format`` read the corpus from another export
    (for example the CSV files of :func:`labelkit.sources.csv.write_csv`).
    """
    out_dir = out_dir or scratch_path(spark, "prepared")
    corpus = read_export(spark, export_path or tables.table_path(data_dir, "abstracts"), source_format)
    return prepare(corpus, out_dir, val_pct, tst_pct, seed)


def read_split(spark: SparkSession, path: str, n_labels: int = len(CODES), id_col: str = ID_COL,
               text_col: str = TEXT_COL, label_col: str = "labels") -> DataFrame:
    """A prepared split file as ``(row_id, abstractText, labels array<int>)``.

    Columns are found by the names in the header; others are not returned.
    The job fails on a record that does not fit or a malformed label vector.
    """
    header = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option(
        "escape", '"').csv(path).columns
    schema = T.StructType([T.StructField(name, T.LongType() if name == id_col else T.StringType()) for name in header])
    rows = CSV.read_strict(spark, path, schema)
    return rows.select(id_col, text_col, VF.parse_vector(label_col, n_labels).alias(label_col))

"""The operator API: DataFrame in, DataFrame out, column names as parameters.

Each function below is one step of a multi-label text workflow, expressed
over any DataFrame (not only the bundled table layout). They are thin
entry points over the operators in :mod:`labelkit.operators` and the
readers in :mod:`labelkit.sources`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.constants import CODES
from labelkit.functions import labels as LF
from labelkit.functions import text as TF
from labelkit.functions import vectors as VF
from labelkit.operators import dedup, linear, metrics, profile, ranking, split, stats, tokens
from labelkit.operators import labels as L
from labelkit.sources import checkpoints
from labelkit.sources import csv as CSV

# --- sources and sinks -------------------------------------------------------


def read_corpus(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet",
                id_col: str = "row_id") -> DataFrame:
    """Read an export with a declared schema; add ``id_col`` in file order when it has none."""
    if fmt == "csv":
        if schema is None:
            raise ValueError("a CSV export needs a declared schema")
        df = CSV.read_strict(spark, path, schema)
    else:
        df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    return df if id_col in df.columns else CSV.number_in_file_order(df, id_col)


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", split_col: str = "split") -> None:
    """Write one table partitioned by split; for CSV, one folder per split with arrays as text."""
    if fmt == "parquet":
        df.write.partitionBy(split_col).parquet(path)
        return
    text = df.select(*[LF.vector_text(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType, T.StringType)
                       else CSV.list_literal(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])
    for name in [r[0] for r in df.select(split_col).distinct().collect()]:
        CSV.write_csv(text.where(F.col(split_col) == name).drop(split_col), f"{path}/{name}.csv")


def read_split(spark: SparkSession, path: str, split_name: str | None = None, text_col: str = "abstractText",
               label_col: str = "labels", id_col: str = "row_id", fmt: str = "parquet",
               n_labels: int = len(CODES)) -> DataFrame:
    """``(id, text, labels)`` of one prepared split (partition-pruned for Parquet, parsed for CSV)."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if split_name is not None:
            df = df.where(F.col("split") == split_name)
        return df.select(id_col, text_col, label_col)
    from labelkit.plans.dataset import read_split as read_csv_split
    file = f"{path}/{split_name}.csv" if split_name else path
    return read_csv_split(spark, file, n_labels, id_col, text_col, label_col)


def save_model(weights: DataFrame, path: str, codes: list[str] = CODES, settings: dict | None = None) -> None:
    """Save head rows ``(epoch, term, label_idx, weight)`` per epoch with the label order."""
    checkpoints.save_head(weights, path, codes, settings)


def load_model(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    return checkpoints.load_head(spark, path, epoch)


# --- profiling ---------------------------------------------------------------


def preview(df: DataFrame, id_col: str = "row_id", n: int = 5, ids: list[int] | None = None) -> DataFrame:
    return profile.lookup(df, id_col, ids) if ids is not None else profile.preview(df, id_col, n)


profile_columns = profile.profile_columns
describe_numeric = profile.describe_numeric
distinct_counts = profile.distinct_counts
select_columns = profile.select_columns

# --- duplicates --------------------------------------------------------------

flag_duplicates = dedup.flag_duplicates
duplicate_groups = dedup.duplicate_groups


def dedup_keep_first(df: DataFrame, keys: str, order_col: str) -> DataFrame:
    return dedup.keep_first(df, keys, order_col)


def check_unique(df: DataFrame, keys: str, strict: bool = False) -> DataFrame:
    return dedup.check_unique(df, keys, "checked", strict)


# --- labels ------------------------------------------------------------------


def parse_label_list(df: DataFrame, col: str, on_error: str = "raise", out: str = "label_names") -> DataFrame:
    """Add ``out``: the parsed list. ``on_error='raise'`` fails on a cell that is not a list of strings."""
    items = LF.parse_items(col)
    if on_error == "raise":
        items = F.when(items.isNotNull(), items).otherwise(
            F.raise_error(F.concat(F.lit("not a list of strings: "), F.coalesce(F.col(col), F.lit("null")))))
    return df.withColumn(out, items)


def label_codes(df: DataFrame, col: str = "label_names", out: str = "codes") -> DataFrame:
    """Add ``out``: the bracketed code of each item, or null when an item has none."""
    return df.withColumn(out, LF.item_codes(F.col(col)))


def label_vocabulary(df: DataFrame, col: str, codes: list[str] = CODES) -> DataFrame:
    """``(label_idx, code, name, n_names, n_labels)`` of the valid label lists in ``col``."""
    return L.label_vocabulary(L.with_codes(df, col, codes, keep_items=True), codes)


def filter_by_label(df: DataFrame, col: str, label: str) -> DataFrame:
    return df.where(F.coalesce(F.array_contains(LF.parse_items(col), label), F.lit(False)))


def audit_label_columns(df: DataFrame, col: str, indicator_cols: list[str], codes: list[str] = CODES) -> DataFrame:
    return L.audit_indicator_columns(L.with_codes(df, col, codes), indicator_cols, codes)


def multi_hot(df: DataFrame, col: str, codes: list[str] = CODES) -> DataFrame:
    """Valid rows with one 0/1 column per code (existing columns of those names are replaced)."""
    encoded = L.with_codes(df, col, codes)
    return encoded.select(*[c for c in df.columns if c not in codes],
                          *[F.element_at("labels", i + 1).alias(c) for i, c in enumerate(codes)])


def pack_labels(df: DataFrame, codes: list[str] = CODES, out: str = "labels") -> DataFrame:
    """Add ``out`` (the indicator columns as one vector) and ``<out>_text`` (``[0 1 ...]``)."""
    vec = F.array(*[F.col(c).cast("int") for c in codes])
    return df.withColumn(out, vec).withColumn(f"{out}_text", LF.vector_text(F.col(out)))


def label_distribution(df: DataFrame, labels_col: str = "labels", codes: list[str] = CODES) -> DataFrame:
    return L.label_distribution(df.withColumnRenamed(labels_col, "labels"), codes)


def parse_label_vector(df: DataFrame, col: str, n_labels: int = len(CODES)) -> DataFrame:
    """Replace ``col`` (``[0 1 0]`` text) by its integer vector; malformed vectors fail the job."""
    return df.withColumn(col, VF.parse_vector(col, n_labels))


def labelset_frequencies(df: DataFrame, col: str = "labels") -> DataFrame:
    return L.labelset_frequencies(df.withColumnRenamed(col, "labels"))


def singleton_labelsets(df: DataFrame, col: str = "labels", id_col: str = "row_id") -> DataFrame:
    return L.singleton_labelsets(df.withColumnRenamed(col, "labels"), id_col)


# --- text --------------------------------------------------------------------


def text_lengths(df: DataFrame, col: str) -> DataFrame:
    """Add ``n_chars`` (code points) and ``n_words`` (runs of non-white-space)."""
    return df.withColumn("n_chars", TF.n_chars(col)).withColumn("n_words", TF.n_words(col))


def token_lengths(df: DataFrame, col: str, vocab_table: DataFrame) -> DataFrame:
    """Add ``n_tokens``: WordPiece tokens without special tokens or truncation."""
    return df.withColumn("n_tokens", tokens.WordPiece(vocab_table).n_tokens(col))


def length_percentiles(df: DataFrame, col: str, ps: tuple = (50, 75, 90, 95, 99, 100)) -> DataFrame:
    return stats.exact_percentiles(df, col, [float(p) for p in ps])


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    return stats.histogram(df, col, bins)


def recommend_max_length(df: DataFrame, col: str, p: float = 0.95, cap: int = 512) -> DataFrame:
    q = stats.exact_percentiles(df, col, [p], scale=1.0)
    need = F.ceil(F.col("value")).cast("int")
    return q.select(F.col("value").alias("p_tokens"), F.least(need, F.lit(cap)).alias("max_length"),
                    (need > cap).alias("capped"))


def encode_text(df: DataFrame, id_col: str, col: str, vocab_table: DataFrame, max_length: int = 100,
                padding: bool = True, truncation: bool = True) -> DataFrame:
    return tokens.encode_text(df, id_col, col, vocab_table, max_length, padding, truncation)


# --- ordering and splitting ----------------------------------------------------


def seeded_shuffle(df: DataFrame, id_col: str = "row_id", seed: int = 42) -> DataFrame:
    return ranking.seeded_positions(df, id_col, seed)


def stratified_split(df: DataFrame, id_col: str, labels_col: str, test_size: float, seed: int = 42) -> DataFrame:
    return split.stratified_holdout(df, id_col, labels_col, test_size, seed)


def train_val_test_split(df: DataFrame, id_col: str = "row_id", labels_col: str = "labels", val_pct: float = 0.10,
                         tst_pct: float = 0.05, seed: int = 42) -> DataFrame:
    return split.three_way_split(df, id_col, labels_col, val_pct, tst_pct, seed)


def assign_batches(df: DataFrame, id_col: str, batch_size: int, epoch: int = 1, shuffle: bool = True,
                   seed: int = 1) -> DataFrame:
    """Add ``position`` and ``batch_id``: reshuffled per epoch, or in id order without shuffling."""
    if shuffle:
        placed = ranking.seeded_positions(df.withColumn("_epoch", F.lit(epoch)), id_col, seed,
                                          salt_cols=["_epoch"]).drop("_epoch")
    else:
        placed = ranking.positions_by_id(df, id_col)
    return placed.withColumn("batch_id", F.floor(F.col("position") / batch_size).cast("bigint"))


# --- models --------------------------------------------------------------------


def fit_multilabel(train: DataFrame, id_col: str, text_col: str, labels_col: str = "labels", epochs: int = 5,
                   lr: float = 0.3, steps_per_epoch: int = 2, seed: int = 1):
    """Yield ``(epoch, head_rows, train_summary, None)`` per epoch (see :mod:`labelkit.operators.training`)."""
    from labelkit.operators import training
    return training.train(train, id_col, text_col, labels_col, epochs, steps_per_epoch, lr, seed)


def score_logits(df: DataFrame, id_col: str, text_col: str, head: DataFrame, pooling: str = "sum") -> DataFrame:
    """``(id, logits)`` of a linear head given as rows ``(term, label_idx, weight)``."""
    return linear.score(df, id_col, text_col, linear.wide_weights(head), pooling=pooling)


def threshold_labels(df: DataFrame, logits_col: str = "logits", codes: list[str] = CODES,
                     threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``: codes whose probability is above ``threshold``, joined by commas."""
    cut = math.log(threshold / (1 - threshold))
    picked = F.array(*[F.when(F.element_at(logits_col, i + 1) > cut, F.lit(c)) for i, c in enumerate(codes)])
    return df.withColumn("prediction", F.array_join(picked, ","))


def predict(df: DataFrame, head: DataFrame, id_col: str = "request_id", text_col: str = "texts") -> DataFrame:
    """Status and predicted codes per distinct id (the same plan on batch and streaming inputs)."""
    from labelkit.plans.linear import predict_requests
    renamed = df.withColumnRenamed(id_col, "request_id").withColumnRenamed(text_col, "texts")
    return predict_requests(renamed, linear.wide_weights(head)).withColumnRenamed("request_id", id_col)


def bce_loss(df: DataFrame, logits_col: str = "logits", labels_col: str = "labels", batch_col: str | None = None,
             group_cols: list[str] | None = None, k: int = len(CODES)) -> DataFrame:
    """Mean binary cross-entropy over rows and ``k`` labels; with ``batch_col`` the mean of per-batch means."""
    group_cols = list(group_cols or [])
    loss = df.select(*group_cols, *([batch_col] if batch_col else []),
                     metrics.row_loss(logits_col, labels_col, k).alias("_l"))
    if batch_col:
        loss = loss.groupBy(*group_cols, batch_col).agg(F.avg("_l").alias("_l"))
    return loss.groupBy(*group_cols).agg(F.avg("_l").alias("loss"))


def multilabel_metrics(df: DataFrame, logits_col: str = "logits", labels_col: str = "labels",
                       threshold: float = 0.5, by_label: bool = False, group_cols: list[str] | None = None,
                       codes: list[str] = CODES) -> DataFrame:
    """Confusion counts per label (``by_label``) or macro precision, recall and F1."""
    cut = math.log(threshold / (1 - threshold))
    shifted = df.withColumn("_z", F.transform(logits_col, lambda z: z - F.lit(cut)))
    per_label = metrics.confusion(shifted, list(group_cols or []), "_z", labels_col, codes)
    return per_label if by_label else metrics.macro(per_label, list(group_cols or []))


def epoch_history(val: DataFrame, heads: DataFrame, id_col: str, text_col: str, labels_col: str = "labels",
                  pooling: str = "sum") -> DataFrame:
    """Per epoch of ``heads`` (rows ``(epoch, term, label_idx, weight)``): loss and macro metrics on ``val``.

    ``pooling="mean"`` scores heads saved by the trainer (word weights averaged over the row's words).
    """
    wide = linear.wide_weights(heads, with_epoch=True)
    scored = linear.score(val, id_col, text_col, wide, with_epoch=True, carry=[labels_col], pooling=pooling)
    return metrics.summary(scored.withColumnRenamed(labels_col, "labels"), ["epoch"])


def best_epoch(history: DataFrame, metric: str = "val_f1", epoch_col: str = "epoch") -> DataFrame:
    return metrics.best_row(history, metric, epoch_col)

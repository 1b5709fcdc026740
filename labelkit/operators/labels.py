"""Label-list operators: parse, encode, count and audit.

Labels arrive as list-literal strings. Parsing and encoding are built-in
column expressions and need no shuffle. Counts over labels are a single
global aggregate with one sum per code, which Spark computes as
per-partition partial sums and one tiny final merge; pair counts are taken
from the label-set counts, a table of at most 2**K rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.constants import CODES
from labelkit.functions import labels as LF


def parse_label_list(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``labels`` (parsed items or null) and ``error``."""
    return df.select(*keep, LF.parse_items(col).alias("labels"), LF.parse_error(col).alias("error"))


def label_codes(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """Rows whose list parses: the code of each item in order, or null and ``no_code``."""
    parsed = df.select(*keep, LF.parse_items(col).alias("_items")).where(F.col("_items").isNotNull())
    codes = LF.item_codes(F.col("_items"))
    return parsed.select(*keep, codes.alias("codes"),
                         F.when(codes.isNull(), F.lit("no_code")).alias("error"))


def with_codes(df: DataFrame, col: str, codes: list[str] = CODES, valid_only: bool = True,
               keep_items: bool = False) -> DataFrame:
    """Adds ``codes`` (codes of the items) and ``labels`` (multi-hot vector in code order).

    With ``valid_only`` rows whose list does not parse or holds an item without a
    known code are dropped.
    """
    items = LF.parse_items(col)
    out = df.withColumn("_items", items)
    if valid_only:
        out = out.where(LF.is_valid_label_list(F.col("_items"), codes))
    out = out.withColumn("codes", F.transform(F.col("_items"), LF.item_code))
    out = out.withColumn("labels", LF.label_vector(F.col("codes"), codes))
    if keep_items:
        return out.withColumnRenamed("_items", "label_names")
    return out.drop("_items")


def code_counts(df: DataFrame, codes: list[str] = CODES) -> DataFrame:
    """Rows, and rows holding each code, as one global aggregate; then one row per code."""
    sums = [F.sum(F.element_at("labels", i + 1)).cast("bigint").alias(c) for i, c in enumerate(codes)]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    return wide.unpivot(["n_rows"], codes, "code", "positives").select(
        "code", F.coalesce("positives", F.lit(0)).alias("positives"), "n_rows")


def label_distribution(df: DataFrame, codes: list[str] = CODES) -> DataFrame:
    """Positives and negatives of every code that occurs at least once."""
    counts = code_counts(df, codes)
    return (counts.where(F.col("positives") > 0)
            .select("code", "positives", (F.col("n_rows") - F.col("positives")).alias("negatives")))


def label_vocabulary(df: DataFrame, codes: list[str] = CODES) -> DataFrame:
    """Distinct codes with their greatest name, name count and index in code order.

    ``df`` needs ``label_names`` and ``codes`` (see :func:`with_codes`). The
    result has at most ``len(codes)`` rows, so ranking it needs no partitioning.
    """
    pairs = df.select(F.explode(F.arrays_zip(F.col("codes").alias("code"),
                                             F.col("label_names").alias("name"))).alias("p"))
    per_code = (pairs.groupBy(F.col("p.code").alias("code"))
                .agg(F.max("p.name").alias("name"), F.count_distinct("p.name").alias("n_names")))
    from pyspark.sql import Window
    every = Window.partitionBy(F.lit(0))
    return per_code.select(
        (F.row_number().over(every.orderBy("code")) - 1).cast("int").alias("label_idx"),
        "code", "name", "n_names",
        F.count(F.lit(1)).over(every).cast("bigint").alias("n_labels"))


def multi_hot(df: DataFrame, id_col: str, codes: list[str] = CODES) -> DataFrame:
    """One 0/1 integer column per code, in code order."""
    return df.select(id_col, *[F.element_at("labels", i + 1).alias(c) for i, c in enumerate(codes)])


def pack_labels(df: DataFrame, id_col: str) -> DataFrame:
    """The label vector and its text form ``[0 1 0 ...]``."""
    return df.select(id_col, "labels", LF.vector_text(F.col("labels")).alias("labels_text"))


def labelset_frequencies(df: DataFrame) -> DataFrame:
    """Rows per distinct label vector; map-side partial counts absorb a dominant set."""
    return df.groupBy("labels").agg(F.count(F.lit(1)).alias("n_rows"))


def singleton_labelsets(df: DataFrame, id_col: str) -> DataFrame:
    """Label vectors held by exactly one row, that row, and how many such vectors exist."""
    sets = (df.groupBy("labels")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias(id_col))
            .where(F.col("_n") == 1)
            .select("labels", id_col))
    from pyspark.sql import Window
    # The singleton table has at most 2**K rows, so one window partition holds it.
    every = Window.partitionBy(F.lit(0))
    return sets.select("labels", id_col, F.count(F.lit(1)).over(every).cast("bigint").alias("n_singletons"))


def cooccurrence(df: DataFrame, codes: list[str] = CODES) -> DataFrame:
    """Rows holding both codes of every pair that occurs together, with each code's rows.

    Rows are first counted per distinct label vector (map-side partial
    counts; at most 2**K vectors). On that small table each vector's present
    labels are exploded and paired with the later present labels (at most
    K*(K-1)/2 pairs per vector), and the pair counts are summed.
    """
    k = len(codes)
    code_of = F.element_at(F.array(*[F.lit(c) for c in codes]), F.col("_i") + 1)
    sets = labelset_frequencies(df)
    ones = (sets.select("labels", "n_rows", F.posexplode("labels").alias("_i", "_bit"))
            .where(F.col("_bit") == 1))
    per_code = ones.groupBy("_i").agg(F.sum("n_rows").alias("_n")).select(code_of.alias("code"), "_n")
    later = F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                     lambda j: (j > F.col("_i")) & (F.element_at("labels", j + 1) == 1))
    pairs = ones.select("n_rows", code_of.alias("_c1"), F.explode(later).alias("_j"))
    pairs = pairs.select("n_rows", "_c1", F.element_at(F.array(*[F.lit(c) for c in codes]),
                                                      F.col("_j") + 1).alias("_c2"))
    counted = pairs.groupBy(F.least("_c1", "_c2").alias("code_a"), F.greatest("_c1", "_c2").alias("code_b")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"))
    # per_code has at most K rows.
    a = F.broadcast(per_code.select(F.col("code").alias("code_a"), F.col("_n").cast("bigint").alias("n_a")))
    b = F.broadcast(per_code.select(F.col("code").alias("code_b"), F.col("_n").cast("bigint").alias("n_b")))
    return counted.join(a, "code_a").join(b, "code_b").select("code_a", "code_b", "n_rows", "n_a", "n_b")


def audit_indicator_columns(df: DataFrame, indicator_columns: list[str],
                            codes: list[str] = CODES) -> DataFrame:
    """Codes that occur in label lists but have no column of exactly that name."""
    missing = [c for c in codes if c not in indicator_columns]
    counts = code_counts(df, codes)
    return (counts.where(F.col("code").isin(missing) & (F.col("positives") > 0))
            .select("code", "positives"))


def indicator_mismatches(df: DataFrame, indicator_columns: list[str],
                         codes: list[str] = CODES) -> DataFrame:
    """Per indicator column: rows where it says 1 but the list lacks the code, and the reverse."""
    idx = {c: i + 1 for i, c in enumerate(codes)}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in indicator_columns:
        holds = F.element_at("labels", idx[c]) == 1
        on = F.col(c) != 0
        aggs.append(F.count_if(on & ~holds).alias(f"on_{c}"))
        aggs.append(F.count_if((F.col(c) == 0) & holds).alias(f"off_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("code"), F.col("n_rows").alias("n_rows"),
                              F.col(f"on_{c}").alias("stale_on"), F.col(f"off_{c}").alias("stale_off"))
                     for c in indicator_columns])
    return wide.select(F.inline(rows))


def vocabulary_drift(df: DataFrame, serving_codes: list[str] = CODES) -> DataFrame:
    """Data-derived code order beside a fixed serving order, index by index."""
    from pyspark.sql import Window
    present = code_counts(df, serving_codes).where(F.col("positives") > 0).select("code")
    data = present.select(
        (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("code")) - 1).cast("int").alias("label_idx"),
        F.col("code").alias("data_code"))
    serving = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(serving_codes)], "label_idx int, serving_code string")
    joined = serving.join(data, "label_idx", "full_outer")
    return joined.select(
        "label_idx", "serving_code", "data_code",
        F.coalesce(F.col("serving_code") == F.col("data_code"), F.lit(False)).alias("same"))

"""Corpus profiling and duplicate jobs over the raw ``abstracts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, INDICATOR_COLUMNS, LABEL_LIST_COL, TEXT_COL
from labelkit.functions import text as TF
from labelkit.operators import dedup
from labelkit.operators import labels as L
from labelkit.operators import profile as P
from labelkit.operators import stats as S
from labelkit.plans.common import kept_rows
from labelkit.plans.oracle_sql import KEPT_CTE, USED_ROWS
from labelkit.sources import tables

CORPUS_WORD_RE = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]+"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the corpus in file order."""
    return P.preview(tables.corpus(spark, data_dir), ID_COL, n)


PREVIEW_ROWS_SQL = "SELECT * FROM abstracts ORDER BY row_id LIMIT 5"


def lookup_rows_by_id(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Given corpus rows by ``row_id``; by default the rows at positions 48 and last."""
    corpus = tables.corpus(spark, data_dir)
    if ids is not None:
        return P.lookup(corpus, ID_COL, ids)
    at_48 = P.id_at_position(corpus, ID_COL, 48)
    last = corpus.select(F.max(ID_COL)).scalar()
    return corpus.where((F.col(ID_COL) == at_48) | (F.col(ID_COL) == last))


LOOKUP_ROWS_BY_ID_SQL = """
SELECT * FROM abstracts
WHERE row_id IN (SELECT row_id FROM abstracts ORDER BY row_id LIMIT 1 OFFSET 48)
   OR row_id = (SELECT max(row_id) FROM abstracts)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, type, rows, non-null and null counts."""
    return P.profile_columns(tables.corpus(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type,
  CAST(count(*) AS BIGINT) AS n_rows, CAST(count("{c}") AS BIGINT) AS non_null,
  CAST(count(*) - count("{c}") AS BIGINT) AS nulls FROM abstracts"""
    for i, (c, t) in enumerate(
        [("row_id", "bigint"), ("Title", "string"), ("abstractText", "string"), ("meshMajor", "string"),
         ("pmid", "bigint"), ("meshid", "string"), ("meshroot", "string")]
        + [(c, "int") for c in INDICATOR_COLUMNS]))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of pmid and the 14 indicators."""
    return P.describe_numeric(tables.corpus(spark, data_dir), ["pmid"] + INDICATOR_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count("{c}") AS BIGINT) AS count, avg("{c}") AS mean,
  CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}") END AS std, CAST(min("{c}") AS DOUBLE) AS min,
  quantile_cont("{c}", 0.25) AS p25, quantile_cont("{c}", 0.5) AS p50, quantile_cont("{c}", 0.75) AS p75,
  CAST(max("{c}") AS DOUBLE) AS max FROM abstracts"""
    for c in ["pmid"] + INDICATOR_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct titles and abstract texts."""
    return P.distinct_counts(tables.corpus(spark, data_dir), ["Title", TEXT_COL])


DISTINCT_COUNTS_SQL = """
SELECT 'Title' AS column_name, CAST(count(DISTINCT Title) AS BIGINT) AS n_distinct FROM abstracts
UNION ALL
SELECT 'abstractText', CAST(count(DISTINCT abstractText) AS BIGINT) FROM abstracts
"""


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct titles and texts, for corpora too large to count exactly."""
    return P.approx_distinct(tables.corpus(spark, data_dir), ["Title", TEXT_COL])


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose exact text occurred at a smaller row_id, with the first such row."""
    return dedup.flag_duplicates(tables.corpus(spark, data_dir), TEXT_COL, ID_COL)


DUPLICATE_FLAGS_SQL = """
SELECT row_id, min(row_id) OVER (PARTITION BY abstractText) AS first_row_id FROM abstracts
QUALIFY row_id <> first_row_id
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All members of groups of two or more rows with the same non-null text."""
    return dedup.duplicate_groups(tables.corpus(spark, data_dir), TEXT_COL, ID_COL)


DUPLICATE_GROUPS_SQL = """
SELECT row_id, min(row_id) OVER w AS first_row_id, count(*) OVER w AS group_size,
       row_id = min(row_id) OVER w AS is_first
FROM abstracts WHERE abstractText IS NOT NULL
WINDOW w AS (PARTITION BY abstractText)
QUALIFY count(*) OVER w > 1
"""


def dedup_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row of each exact text, all columns unchanged."""
    return kept_rows(spark, data_dir)


DEDUP_ABSTRACTS_SQL = "WITH " + KEPT_CTE + " SELECT * FROM kept"


def uniqueness_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Surplus rows per text before and after deduplication; strict mode fails on any left."""
    raw = dedup.check_unique(tables.corpus(spark, data_dir), TEXT_COL, "raw")
    kept = dedup.check_unique(kept_rows(spark, data_dir, [ID_COL, TEXT_COL]), TEXT_COL,
                              "deduplicated", strict=strict)
    return raw.unionByName(kept)


UNIQUENESS_CHECK_SQL = "WITH " + KEPT_CTE + """
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) - count(DISTINCT abstractText) - max(CASE WHEN abstractText IS NULL THEN 1 ELSE 0 END) AS BIGINT)
  AS surplus_rows FROM abstracts
UNION ALL
SELECT 'deduplicated', CAST(count(*) AS BIGINT),
  CAST(count(*) - count(DISTINCT abstractText) - max(CASE WHEN abstractText IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM kept
"""


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts whose label lists differ; deduplication keeps the first."""
    return dedup.label_conflicts(tables.corpus(spark, data_dir), TEXT_COL, ID_COL, LABEL_LIST_COL)


DUPLICATE_LABEL_CONFLICTS_SQL = """
SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS group_size,
  CAST(count(DISTINCT meshroot) + max(CASE WHEN meshroot IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_meshroot_values,
  list(meshroot ORDER BY row_id)[1] AS kept_meshroot
FROM abstracts WHERE abstractText IS NOT NULL
GROUP BY abstractText
HAVING count(DISTINCT meshroot) + max(CASE WHEN meshroot IS NULL THEN 1 ELSE 0 END) > 1
"""


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept abstracts that differ from another kept abstract only in case or white space.

    Exact deduplication keeps such near copies; this lists each group's
    members so they can be reviewed or merged.
    """
    kept = kept_rows(spark, data_dir, [ID_COL, TEXT_COL])
    return dedup.near_duplicate_groups(kept, TEXT_COL, ID_COL, TF.loose_form(TEXT_COL))


def corpus_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: size, missing texts, duplicates, labels and text lengths.

    Two passes over the corpus: one for the raw counts and distinct titles,
    and one that deduplicates and reduces every kept row to a few numbers
    (label bits, validity, characters, words). That narrow table is
    materialized once; distinct texts, duplicates and every label and length
    figure come from it, so texts are shuffled only once.
    """
    from labelkit.functions import labels as LF
    from labelkit.session import checkpoint_root

    corpus = tables.corpus(spark, data_dir)
    raw = corpus.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(TEXT_COL).isNull()).alias("n_null_text"),
        F.count_distinct(dedup.digest("Title")).alias("n_distinct_titles"))
    kept = kept_rows(spark, data_dir, [ID_COL, TEXT_COL, LABEL_LIST_COL])
    # Each step is its own column so the regex parse runs once per row.
    encoded = L.with_codes(kept, LABEL_LIST_COL, CODES, valid_only=False, keep_items=True)
    encoded = encoded.withColumn("valid", LF.is_valid_label_list(F.col("label_names"), CODES))
    checkpoint_root(spark)
    narrow = encoded.select(
        "valid", F.when(F.col("valid"), LF.vector_mask(F.col("labels"))).alias("mask"),
        TF.n_chars(TEXT_COL).alias("n_chars"), TF.n_words(TEXT_COL).alias("n_words")).checkpoint()
    used = narrow.where("valid").select(LF.mask_vector(F.col("mask")).alias("labels"))
    n_labels = L.code_counts(used, CODES).where(F.col("positives") > 0).select(F.count(F.lit(1))).scalar()
    sets = L.labelset_frequencies(used).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("n_rows") == 1).alias("singles"))).scalar()
    kept_stats = narrow.agg(F.struct(
        F.count(F.lit(1)).alias("k"), F.count("n_chars").alias("t"),
        F.avg("n_words").alias("w"), F.avg("n_chars").alias("c"))).scalar()
    texts = narrow.where(F.col("n_chars").isNotNull())
    p95 = S.exact_percentiles(texts, "n_chars", [95.0]).select("value").scalar()
    n_kept = kept_stats.getField("k")
    n_sets, n_singletons = sets.getField("n"), sets.getField("singles")
    n_texts = kept_stats.getField("t")
    mean_words, mean_chars = kept_stats.getField("w"), kept_stats.getField("c")
    return raw.select(
        F.col("n_rows").cast("bigint"), F.col("n_null_text").cast("bigint"),
        F.col("n_distinct_titles").cast("bigint"), n_texts.cast("bigint").alias("n_distinct_texts"),
        (F.col("n_rows") - n_kept).cast("bigint").alias("n_duplicate_rows"),
        n_kept.cast("bigint").alias("n_kept"),
        n_labels.cast("bigint").alias("n_labels"), n_sets.cast("bigint").alias("n_labelsets"),
        n_singletons.cast("bigint").alias("n_singleton_labelsets"),
        mean_words.cast("double").alias("mean_words"), mean_chars.cast("double").alias("mean_chars"),
        p95.cast("double").alias("p95_chars"))


CORPUS_ANALYSIS_REPORT_SQL = USED_ROWS + r"""
, sets AS (SELECT labels, count(*) AS n FROM used GROUP BY labels)
, texts AS (SELECT length(abstractText) AS c,
                   length(regexp_extract_all(abstractText, '""" + CORPUS_WORD_RE + r"""')) AS w
            FROM kept WHERE abstractText IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE abstractText IS NULL) AS BIGINT) AS n_null_text,
  CAST(count(DISTINCT Title) AS BIGINT) AS n_distinct_titles,
  CAST(count(DISTINCT abstractText) AS BIGINT) AS n_distinct_texts,
  CAST(count(*) - (SELECT count(*) FROM kept) AS BIGINT) AS n_duplicate_rows,
  CAST((SELECT count(*) FROM kept) AS BIGINT) AS n_kept,
  CAST((SELECT count(DISTINCT c) FROM (SELECT unnest(codes) AS c FROM used)) AS BIGINT) AS n_labels,
  CAST((SELECT count(*) FROM sets) AS BIGINT) AS n_labelsets,
  CAST((SELECT count(*) FROM sets WHERE n = 1) AS BIGINT) AS n_singleton_labelsets,
  (SELECT avg(w) FROM texts) AS mean_words,
  (SELECT avg(c) FROM texts) AS mean_chars,
  (SELECT quantile_cont(c, 0.95) FROM texts) AS p95_chars
FROM abstracts
"""


def select_columns(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                   drop: list[str] | None = None) -> DataFrame:
    """The corpus with only the columns to keep, or without those to drop; by default without stale indicators."""
    if keep is None and drop is None:
        drop = INDICATOR_COLUMNS
    return P.select_columns(tables.corpus(spark, data_dir), keep, drop)


SELECT_COLUMNS_SQL = "SELECT row_id, Title, abstractText, meshMajor, pmid, meshid, meshroot FROM abstracts"

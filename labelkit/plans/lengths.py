"""Text-length and word-statistics jobs over the deduplicated corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import ID_COL, TEXT_COL
from labelkit.functions import text as TF
from labelkit.operators import stats as S
from labelkit.plans.common import kept_texts
from labelkit.plans.corpus import CORPUS_WORD_RE
from labelkit.plans.oracle_sql import KEPT_CTE
from labelkit.session import checkpoint_root
from labelkit.sources import tables

PERCENTILES = [50, 75, 90, 95, 99, 100]

_TEXTS_CTE = "WITH " + KEPT_CTE + r""",
texts AS (SELECT row_id, CAST(length(abstractText) AS BIGINT) AS n_chars,
                 CAST(length(regexp_extract_all(abstractText, '""" + CORPUS_WORD_RE + r"""')) AS BIGINT) AS n_words
          FROM kept WHERE abstractText IS NOT NULL)
"""


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_texts(spark, data_dir).select(
        ID_COL, TF.n_chars(TEXT_COL).alias("n_chars"), TF.n_words(TEXT_COL).alias("n_words"))


def _measures(lengths: DataFrame) -> DataFrame:
    """Long form (measure, value) of characters and words, one pass over the rows."""
    return lengths.select(F.explode(F.array(
        F.struct(F.lit("chars").alias("measure"), F.col("n_chars").alias("value")),
        F.struct(F.lit("words").alias("measure"), F.col("n_words").alias("value")))).alias("m")
    ).select("m.measure", "m.value")


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters (code points) and words of every kept abstract."""
    return _lengths(spark, data_dir)


TEXT_LENGTHS_SQL = _TEXTS_CTE + "SELECT row_id, n_chars, n_words FROM texts"


def length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles 50-100 of characters and words, interpolated like NumPy."""
    out = S.exact_percentiles(_measures(_lengths(spark, data_dir)), "value",
                              [float(p) for p in PERCENTILES], group_col="measure")
    return out.select("measure", F.col("percentile").cast("int").alias("percentile"), "value")


LENGTH_PERCENTILES_SQL = _TEXTS_CTE + """
, m AS (SELECT 'chars' AS measure, n_chars AS v FROM texts UNION ALL SELECT 'words', n_words FROM texts)
, q AS (SELECT measure, quantile_cont(v, [0.5, 0.75, 0.9, 0.95, 0.99, 1.0]) AS qs FROM m GROUP BY measure)
SELECT measure, CAST(unnest([50, 75, 90, 95, 99, 100]) AS INTEGER) AS percentile,
       CAST(unnest(qs) AS DOUBLE) AS value
FROM q
"""


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms: 50 bins of characters and 10 bins of words."""
    return S.histogram(_measures(_lengths(spark, data_dir)), "value",
                       {"chars": 50, "words": 10}, group_col="measure")


LENGTH_HISTOGRAMS_SQL = _TEXTS_CTE + """
, m AS (SELECT 'chars' AS measure, n_chars AS v, 50 AS bins FROM texts
        UNION ALL SELECT 'words', n_words, 10 FROM texts)
, st AS (SELECT measure, min(v) AS lo, max(v) AS hi, any_value(bins) AS bins FROM m GROUP BY measure)
, b AS (SELECT m.measure, CASE WHEN hi > lo THEN least((v - lo) * st.bins // (hi - lo), st.bins - 1)
                               ELSE st.bins // 2 END AS bin
        FROM m JOIN st USING (measure))
, frame AS (SELECT measure, unnest(range(bins)) AS bin,
                   CASE WHEN hi > lo THEN lo ELSE lo - 0.5 END AS l,
                   CASE WHEN hi > lo THEN hi ELSE hi + 0.5 END AS h, bins FROM st)
SELECT f.measure, CAST(f.bin AS INTEGER) AS bin, f.l + f.bin * (f.h - f.l) / f.bins AS lower,
       f.l + (f.bin + 1) * (f.h - f.l) / f.bins AS upper,
       CAST(count(b.bin) AS BIGINT) AS n_rows
FROM frame f LEFT JOIN b ON f.measure = b.measure AND f.bin = b.bin
GROUP BY f.measure, f.bin, f.l, f.h, f.bins
"""


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of characters over all rows with text, no deduplication."""
    corpus = tables.corpus(spark, data_dir).where(F.col(TEXT_COL).isNotNull())
    return S.approx_percentiles(corpus.select(TF.n_chars(TEXT_COL).alias("n_chars")), "n_chars",
                                PERCENTILES)



def _term_frequencies(texts: DataFrame) -> DataFrame:
    """``term``, ``df``, ``tf`` and ``idf`` of every letter word in the texts.

    Every text yields each of its distinct words once for the document count
    and each occurrence once for the total; both are summed per word in one
    partial aggregation, so a very common word costs one row per partition in
    the shuffle. A null word per text counts the texts. Only the word table is
    stored, which the number of texts is then read from.
    """
    words = TF.letter_words(TEXT_COL)
    in_text = F.concat(F.array_distinct(words), F.array(F.lit(None).cast("string")))
    found = texts.select(F.inline(F.array(F.struct(in_text.alias("terms"), F.lit(1).alias("df"), F.lit(0).alias("tf")),
                                          F.struct(words.alias("terms"), F.lit(0).alias("df"), F.lit(1).alias("tf")))))
    checkpoint_root(texts.sparkSession)
    per_term = (found.select(F.explode("terms").alias("term"), "df", "tf")
                .groupBy("term").agg(F.sum("df").alias("df"), F.sum("tf").alias("tf")).checkpoint())
    counted = per_term.where(F.col("term").isNull()).first()
    n_rows = counted["df"] if counted else 0
    per_term = per_term.where(F.col("term").isNotNull())
    return per_term.select("term", F.col("df").cast("bigint"), F.col("tf").cast("bigint"),
                           F.log((n_rows + 1) / (F.col("df") + 1)).alias("idf"))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency, occurrences and inverse document frequency of every letter word."""
    return _term_frequencies(kept_texts(spark, data_dir))


TERM_DOCUMENT_FREQUENCY_SQL = "WITH " + KEPT_CTE + r""",
texts AS (SELECT row_id, abstractText FROM kept WHERE abstractText IS NOT NULL),
w AS (SELECT row_id, unnest(regexp_extract_all(abstractText, '(\p{L}+)', 1)) AS term FROM texts),
per_row AS (SELECT row_id, term, count(*) AS tf FROM w GROUP BY ALL)
SELECT term, CAST(count(*) AS BIGINT) AS df, CAST(sum(tf) AS BIGINT) AS tf,
       ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf
FROM per_row GROUP BY term
"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept text as its distinct words in order and their TF-IDF weights; no words give empty arrays."""
    checkpoint_root(spark)
    texts = kept_texts(spark, data_dir).checkpoint()
    counts = texts.select(ID_COL, F.explode_outer(TF.letter_words(TEXT_COL)).alias("term")).groupBy(
        ID_COL, "term").agg(F.count("*").alias("n"))
    weighed = counts.join(_term_frequencies(texts).select("term", "idf"), "term", "left")
    entry = F.when(F.col("term").isNotNull(), F.struct("term", (F.col("n") * F.col("idf")).alias("weight")))
    vectors = weighed.groupBy(ID_COL).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return vectors.select(ID_COL, F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))

"""Label jobs over the deduplicated corpus.

Each job reads the ``abstracts`` table from ``data_dir``, keeps the first row
of every exact text and, where it says so, only rows whose label list is
valid. ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, INDICATOR_COLUMNS, LABEL_LIST_COL
from labelkit.functions import labels as LF
from labelkit.operators import labels as L
from labelkit.plans.common import kept_rows, used_rows
from labelkit.plans.oracle_sql import ITEM_RE, LIST_RE, PARSED_CTE, USED_ROWS
from labelkit.sources import tables

TREE_NUMBER = r"\A[A-NZ][0-9]"


def label_counts_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """After removing duplicate texts: abstracts with and without each label."""
    return L.label_distribution(used_rows(spark, data_dir), CODES)


LABEL_COUNTS_AFTER_DEDUP_SQL = USED_ROWS + r"""
, codes AS (SELECT unnest(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z']) AS code)
SELECT c.code,
       CAST(count(*) FILTER (WHERE list_contains(u.codes, c.code)) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE NOT list_contains(u.codes, c.code)) AS BIGINT) AS negatives
FROM codes c CROSS JOIN used u
GROUP BY c.code
HAVING count(*) FILTER (WHERE list_contains(u.codes, c.code)) > 0
"""


def parse_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's label list parsed to names, or null with the reason."""
    corpus = tables.corpus(spark, data_dir)
    return L.parse_label_list(corpus, LABEL_LIST_COL, [ID_COL])


PARSE_LABEL_LISTS_SQL = r"""
SELECT row_id,
  CASE WHEN regexp_full_match(meshroot, '""" + LIST_RE.replace("'", "''") + r"""')
    THEN list_transform(regexp_extract_all(meshroot, '(?s)(?:""" + ITEM_RE.replace("'", "''") + r""")'),
                        lambda x: regexp_replace(x[2:-2], '(?s)\\(.)', '\1', 'g'))
  END AS labels,
  CASE WHEN meshroot IS NULL THEN 'null'
       WHEN NOT regexp_full_match(meshroot, '""" + LIST_RE.replace("'", "''") + r"""') THEN 'malformed'
  END AS error
FROM abstracts
"""


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed code of every label in each parsable list; names without a code are rejected."""
    corpus = tables.corpus(spark, data_dir)
    return L.label_codes(corpus, LABEL_LIST_COL, [ID_COL])


LABEL_CODES_SQL = "WITH kept AS (SELECT * FROM abstracts)," + PARSED_CTE + r"""
SELECT row_id,
  CASE WHEN len(list_filter(items, lambda x: NOT (contains(x, '[') AND suffix(x, ']')))) = 0
    THEN list_transform(items, lambda x: string_split(x, '[')[-1][:-2]) END AS codes,
  CASE WHEN len(list_filter(items, lambda x: NOT (contains(x, '[') AND suffix(x, ']')))) > 0
    THEN 'no_code' END AS error
FROM parsed WHERE items IS NOT NULL
"""


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes of the deduplicated corpus with name, name count and index in code order."""
    return L.label_vocabulary(used_rows(spark, data_dir, keep_items=True), CODES)


LABEL_VOCABULARY_SQL = USED_ROWS + r"""
, pairs AS (SELECT unnest(items) AS name FROM used)
, per_code AS (SELECT name[-2:-2] AS code, max(name) AS name, count(DISTINCT name) AS n_names
               FROM pairs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY code) - 1 AS INTEGER) AS label_idx, code, name,
       CAST(n_names AS BIGINT) AS n_names, CAST(count(*) OVER () AS BIGINT) AS n_labels
FROM per_code
"""


def rows_with_label(spark: SparkSession, data_dir: str, label: str = "Arts and Letters [K]") -> DataFrame:
    """Deduplicated abstracts whose parsed list holds an item exactly equal to ``label``."""
    kept = kept_rows(spark, data_dir, [ID_COL, LABEL_LIST_COL])
    items = LF.parse_items(LABEL_LIST_COL)
    return kept.where(F.coalesce(F.array_contains(items, label), F.lit(False))).select(ID_COL, LABEL_LIST_COL)


ROWS_WITH_LABEL_SQL = USED_ROWS + r"""
SELECT row_id, meshroot FROM parsed WHERE list_contains(items, 'Arts and Letters [K]')
"""


def audit_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes found in label lists that have no indicator column in the export."""
    corpus_columns = tables.corpus(spark, data_dir).columns
    indicator_columns = [c for c in corpus_columns if len(c) == 1 and c.isupper()]
    return L.audit_indicator_columns(used_rows(spark, data_dir), indicator_columns, CODES)


AUDIT_INDICATOR_COLUMNS_SQL = USED_ROWS + r"""
SELECT 'K' AS code, CAST(count(*) AS BIGINT) AS positives FROM used WHERE list_contains(codes, 'K')
HAVING count(*) > 0
"""


def indicator_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator column: used rows where the stale column disagrees with the list."""
    used = used_rows(spark, data_dir, [ID_COL] + INDICATOR_COLUMNS)
    return L.indicator_mismatches(used, INDICATOR_COLUMNS, CODES)


INDICATOR_MISMATCHES_SQL = USED_ROWS + r"""
, cols AS (SELECT unnest(['A','B','C','D','E','F','G','H','I','J','L','M','N','Z']) AS code)
, long AS (
  SELECT c.code, list_contains(u.codes, c.code) AS holds,
    CASE c.code WHEN 'A' THEN u."A" WHEN 'B' THEN u."B" WHEN 'C' THEN u."C" WHEN 'D' THEN u."D"
      WHEN 'E' THEN u."E" WHEN 'F' THEN u."F" WHEN 'G' THEN u."G" WHEN 'H' THEN u."H"
      WHEN 'I' THEN u."I" WHEN 'J' THEN u."J" WHEN 'L' THEN u."L" WHEN 'M' THEN u."M"
      WHEN 'N' THEN u."N" WHEN 'Z' THEN u."Z" END AS v
  FROM cols c CROSS JOIN used u)
SELECT code, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE v <> 0 AND NOT holds) AS BIGINT) AS stale_on,
  CAST(count(*) FILTER (WHERE v = 0 AND holds) AS BIGINT) AS stale_off
FROM long GROUP BY code
"""


def multi_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per code A-N, Z for every used row."""
    return L.multi_hot(used_rows(spark, data_dir), ID_COL, CODES)


MULTI_HOT_ENCODE_SQL = USED_ROWS + r"""
SELECT row_id, """ + ", ".join(f'labels[{i + 1}] AS "{c}"' for i, c in enumerate(CODES)) + r"""
FROM used
"""


def pack_label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 label indicators of every used row as a vector and as ``[0 1 ...]`` text."""
    return L.pack_labels(used_rows(spark, data_dir), ID_COL)


PACK_LABEL_VECTORS_SQL = USED_ROWS + r"""
SELECT row_id, labels, '[' || array_to_string(labels, ' ') || ']' AS labels_text FROM used
"""


def labelset_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used rows per distinct label vector."""
    return L.labelset_frequencies(used_rows(spark, data_dir))


LABELSET_FREQUENCIES_SQL = USED_ROWS + r"""
SELECT labels, CAST(count(*) AS BIGINT) AS n_rows FROM used GROUP BY labels
"""


def singleton_labelsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label vectors held by exactly one used row, and how many there are."""
    return L.singleton_labelsets(used_rows(spark, data_dir), ID_COL)


SINGLETON_LABELSETS_SQL = USED_ROWS + r"""
, sets AS (SELECT labels, min(row_id) AS row_id FROM used GROUP BY labels HAVING count(*) = 1)
SELECT labels, row_id, CAST(count(*) OVER () AS BIGINT) AS n_singletons FROM sets
"""


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used rows per pair of codes that occur together, with each code's rows."""
    return L.cooccurrence(used_rows(spark, data_dir), CODES)


LABEL_COOCCURRENCE_SQL = USED_ROWS + r"""
, long AS (SELECT DISTINCT row_id, unnest(codes) AS code FROM used)
, n AS (SELECT code, count(*) AS n FROM long GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(any_value(na.n) AS BIGINT) AS n_a, CAST(any_value(nb.n) AS BIGINT) AS n_b
FROM long a JOIN long b ON a.row_id = b.row_id AND a.code < b.code
JOIN n na ON na.code = a.code JOIN n nb ON nb.code = b.code
GROUP BY a.code, b.code
"""


def vocabulary_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-derived code order beside the serving configuration's fixed code list."""
    return L.vocabulary_drift(used_rows(spark, data_dir), CODES)


VOCABULARY_DRIFT_CHECK_SQL = USED_ROWS + r"""
, data AS (SELECT CAST(row_number() OVER (ORDER BY code) - 1 AS INTEGER) AS label_idx, code
           FROM (SELECT DISTINCT unnest(codes) AS code FROM used))
, serving AS (SELECT CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS label_idx, unnest(l) AS code
              FROM (SELECT ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z'] AS l))
SELECT coalesce(s.label_idx, d.label_idx) AS label_idx, s.code AS serving_code, d.code AS data_code,
       coalesce(s.code = d.code, false) AS same
FROM serving s FULL OUTER JOIN data d ON s.label_idx = d.label_idx
"""


def label_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows whose label list is invalid, with the reason dataset preparation sets them aside."""
    from labelkit.functions import labels as LF
    from labelkit.plans.dataset import quarantine_reason
    kept = kept_rows(spark, data_dir, [ID_COL, LABEL_LIST_COL])
    parsed = kept.withColumn("_items", LF.parse_items(LABEL_LIST_COL))
    valid = LF.is_valid_label_list(F.col("_items"), CODES)
    return parsed.where(~valid).select(ID_COL, LABEL_LIST_COL,
                                       quarantine_reason(LABEL_LIST_COL, "_items").alias("reason"))


LABEL_LIST_QUARANTINE_SQL = USED_ROWS + r"""
SELECT p.row_id, p.meshroot,
  CASE WHEN p.meshroot IS NULL THEN 'null'
       WHEN p.items IS NULL THEN 'malformed'
       WHEN len(list_filter(p.items, lambda x: NOT (contains(x, '[') AND suffix(x, ']')))) > 0 THEN 'no_code'
       ELSE 'unknown_code' END AS reason
FROM parsed p ANTI JOIN used u USING (row_id)
"""


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distinct labels per used row (cardinality), that mean over 15 (density), and its spread."""
    used = used_rows(spark, data_dir).select(
        F.aggregate("labels", F.lit(0), lambda acc, v: acc + v).alias("n_labels"))
    return used.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("n_labels").alias("cardinality"),
                    (F.avg("n_labels") / len(CODES)).alias("density"),
                    F.min("n_labels").cast("int").alias("min_labels"),
                    F.max("n_labels").cast("int").alias("max_labels"),
                    F.count_if(F.col("n_labels") == 0).alias("n_without_labels"))


LABEL_CARDINALITY_SQL = USED_ROWS + r"""
, n AS (SELECT list_sum(labels) AS k FROM used)
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(k) AS cardinality, avg(k) / 15 AS density,
       CAST(min(k) AS INTEGER) AS min_labels, CAST(max(k) AS INTEGER) AS max_labels,
       CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS n_without_labels
FROM n
"""


def restore_lost_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every kept row: from its label list, else from its tree numbers, else null; ``origin`` says which.

    A tree number such as ``E04.659`` begins with the letter of its label. One
    item that is no tree number makes the whole list unusable.
    """
    kept = kept_rows(spark, data_dir, [ID_COL, LABEL_LIST_COL, "meshid"])
    parsed = kept.select(ID_COL, LF.parse_items(LABEL_LIST_COL).alias("items"), LF.parse_items("meshid").alias("numbers"))
    in_tree = F.coalesce(F.forall("numbers", lambda x: x.rlike(TREE_NUMBER)), F.lit(False))
    origin = F.when(LF.is_valid_label_list(F.col("items")), "list").when(in_tree, "tree").otherwise("none")
    codes = (F.when(F.col("origin") == "list", F.transform("items", LF.item_code))
             .when(F.col("origin") == "tree", F.transform("numbers", lambda x: x.substr(1, 1))))
    found = parsed.withColumn("origin", origin).select(ID_COL, "origin", codes.alias("codes"))
    return found.select(ID_COL, "origin", F.when(F.col("codes").isNotNull(), LF.label_vector(F.col("codes"))).alias("labels"))


RESTORE_LOST_LABELS_SQL = USED_ROWS + r"""
, tree AS (
  SELECT k.row_id, CASE WHEN regexp_full_match(meshid, '""" + LIST_RE.replace("'", "''") + r"""')
    THEN list_transform(regexp_extract_all(meshid, '(?s)(?:""" + ITEM_RE.replace("'", "''") + r""")'),
                        lambda x: regexp_replace(x[2:-2], '(?s)\\(.)', '\1', 'g')) END AS numbers
  FROM kept k ANTI JOIN used u USING (row_id))
, judged AS (SELECT *, coalesce(len(list_filter(numbers, lambda x: NOT regexp_matches(x, '^[A-NZ][0-9]'))) = 0, false) AS usable
             FROM tree)
SELECT row_id, 'list' AS origin, labels FROM used
UNION ALL
SELECT row_id, CASE WHEN usable THEN 'tree' ELSE 'none' END,
  CASE WHEN usable THEN [CASE WHEN list_contains(list_transform(numbers, lambda x: x[1]), c) THEN 1 ELSE 0 END
    FOR c IN ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z']] END
FROM judged
"""

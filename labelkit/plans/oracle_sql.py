"""Shared DuckDB fragments for the expected-result SQL of the corpus jobs.

The expected-result SQL states what a job returns over tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark job.
The fragments below define kept rows (first row per exact text) and used rows
(kept rows with a valid label list, their codes and 15-long label vector).
"""

ITEM_RE = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
LIST_RE = r"""(?s)^\s*\[\s*(?:(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")(?:\s*,\s*(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"))*)?\s*\]\s*$"""

KEPT_CTE = r"""
kept AS (
  SELECT * FROM abstracts
  QUALIFY row_number() OVER (PARTITION BY abstractText ORDER BY row_id) = 1
)"""

PARSED_CTE = r"""
parsed AS (
  SELECT k.*,
    CASE WHEN regexp_full_match(meshroot, '""" + LIST_RE.replace("'", "''") + r"""')
      THEN list_transform(regexp_extract_all(meshroot, '(?s)(?:""" + ITEM_RE.replace("'", "''") + r""")'),
                          lambda x: regexp_replace(x[2:-2], '(?s)\\(.)', '\1', 'g'))
    END AS items
  FROM kept k
)"""

USED_CTE = r"""
used AS (
  SELECT p.*, list_transform(items, lambda x: x[-2:-2]) AS codes,
    [CASE WHEN list_contains(list_transform(items, lambda x: x[-2:-2]), c) THEN 1 ELSE 0 END
     FOR c IN ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','Z']] AS labels
  FROM parsed p
  WHERE items IS NOT NULL
    AND len(list_filter(items, lambda x: NOT regexp_matches(x, '(?s)\[[A-NZ]\]$'))) = 0
)"""

USED_ROWS = "WITH " + KEPT_CTE + "," + PARSED_CTE + "," + USED_CTE

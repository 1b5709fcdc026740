"""Row sets shared by the corpus jobs.

* kept rows: per exact ``abstractText`` (nulls are one value) the row with the
  smallest ``row_id``; later copies are dropped whatever their labels.
* used rows: kept rows whose ``meshroot`` is a valid label list, with their
  ``codes`` and 15-long multi-hot ``labels`` vector in code order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import CODES, ID_COL, LABEL_LIST_COL, TEXT_COL
from labelkit.operators import dedup
from labelkit.operators import labels as L
from labelkit.sources import tables


def kept_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    corpus = tables.corpus(spark, data_dir)
    return dedup.keep_first(corpus, TEXT_COL, ID_COL, columns)


def used_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
              keep_items: bool = False) -> DataFrame:
    columns = columns or [ID_COL]
    carried = list(dict.fromkeys(columns + [LABEL_LIST_COL]))
    kept = kept_rows(spark, data_dir, carried)
    out = L.with_codes(kept, LABEL_LIST_COL, CODES, valid_only=True, keep_items=keep_items)
    extra = ["codes", "labels"] + (["label_names"] if keep_items else [])
    return out.select(*columns, *extra)


def kept_texts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Kept rows with a non-null text."""
    columns = columns or [ID_COL, TEXT_COL]
    return kept_rows(spark, data_dir, columns).where(F.col(TEXT_COL).isNotNull())

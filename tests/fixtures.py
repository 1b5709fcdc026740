"""Small hand-made tables with known answers. All rows are made up for the tests."""

from __future__ import annotations

import os

from labelkit.constants import INDICATOR_COLUMNS
from labelkit.sources.tables import CORPUS_SCHEMA

NBSP = " "

# (row_id, abstractText, meshroot): unsorted labels, CSV quoting, a lost duplicate,
# case, a repeated label, an empty list, Unicode spaces, name order unlike code order.
CORPUS_ROWS = [
    (0, "Alpha beta gamma.", "['Organisms [B]', 'Anatomy [A]']"),
    (1, 'Delta, "quoted"\nline two', "['Humanities [K]']"),
    (2, "Alpha beta gamma.", "['Diseases [C]']"),
    (3, "alpha beta gamma.", "['Anatomy [A]', 'Anatomy [A]']"),
    (4, "No labels here", "[]"),
    (5, f"a{NBSP}b  c", "['Anatomy [A]', 'Organisms [B]']"),
    (6, "Zeta", "['Geographicals [Z]', 'Organisms [B]']"),
]


def corpus_rows(rows=CORPUS_ROWS):
    out = []
    for rid, text, mesh in rows:
        out.append((rid, f"Title {rid}", text, "['x']", 1000 + rid, "['D01']", mesh) + (0,) * len(INDICATOR_COLUMNS))
    return out


def write_corpus(spark, folder: str, rows=CORPUS_ROWS) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(corpus_rows(rows), CORPUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "abstracts.parquet"))
    return folder


# WordPiece vocabulary with ids 0-10 in order.
SMALL_VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "Sample", "text", ".", "un", "##aff", "##able"]

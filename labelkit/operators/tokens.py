"""Cased WordPiece tokenization of a text column.

The rules are BERT's cased basic tokenizer followed by greedy WordPiece:

* remove U+0000, U+FFFD and control and format characters except tab, LF
  and CR; tab, LF, CR and space separators are white space;
* split on white space, then make every punctuation character a word;
* keep case and accents;
* a word over 100 characters is ``[UNK]``; otherwise take its longest prefix
  in the vocabulary and then repeatedly the longest ``##`` piece matching the
  rest; if a rest matches nothing the whole word is one ``[UNK]``.

Texts are cleaned and cut into words by Spark expressions. Only the search for
the longest pieces has none; it runs in an Arrow UDF, once per distinct word of
a part of a batch. Parts hold a bounded number of words, so memory does not grow
with the texts of a batch, and where only the number of tokens is asked for, no
ids are built. The vocabulary is a small table of fixed size; it is read once on the
driver behind a row-count check and shipped to executors as a broadcast
variable. Padding and masks are built with array functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.constants import CLS, PAD, SEP, UNK

MAX_VOCAB_ROWS = 1_000_000
MAX_WORD_CHARS = 100
REMEMBERED_WORDS = 1 << 16  # per task
WORDS_PER_PART = 1 << 17  # of a batch, searched at once

REMOVED = r"\uFFFD|[\p{Cc}\p{Cf}&&[^\t\n\r]]"
PUNCTUATION = r"!-/:-@\[-`{-~\p{P}"
WORD = rf"[{PUNCTUATION}]|[^\t\n\r\p{{Zs}}{PUNCTUATION}]+"


def load_vocab(vocab: DataFrame) -> dict[str, int]:
    """``token -> token_id`` from a vocabulary table, behind a size check."""
    rows = vocab.select("token", "token_id").limit(MAX_VOCAB_ROWS + 1).collect()
    if len(rows) > MAX_VOCAB_ROWS:
        raise ValueError(f"vocabulary has more than {MAX_VOCAB_ROWS} rows")
    return {r["token"]: int(r["token_id"]) for r in rows}


def split_words(text: Column) -> Column:
    """Words and punctuation characters of a text in order; null for null."""
    return F.regexp_extract_all(F.regexp_replace(text, REMOVED, ""), F.lit(WORD), 0)


def longest_pieces(word: str, vocab: dict[str, int]) -> list[int]:
    """Ids of the longest vocabulary entries that spell a word, taken from the left."""
    if len(word) > MAX_WORD_CHARS:
        return [vocab[UNK]]
    ids, rest, mark = [], word, ""
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if mark + rest[:n] in vocab), 0)
        if not size:
            return [vocab[UNK]]
        ids.append(vocab[mark + rest[:size]])
        rest, mark = rest[size:], "##"
    return ids


def _parts(words: pa.ListArray) -> Iterator[pa.ListArray]:
    """Cuts a batch so that each part holds ``WORDS_PER_PART`` words, or one longer text."""
    ends = np.cumsum(words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, before = 0, 0
    while start < len(words):
        stop = max(int(np.searchsorted(ends, before + WORDS_PER_PART, side="right")), start + 1)
        yield words.slice(start, stop - start)
        start, before = stop, ends[stop - 1]


def _starts(lengths: pa.Array) -> np.ndarray:
    """Where each of a row of lists starts, and the end of the last; a null list is empty."""
    return np.concatenate([[0], np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])


def _ids_of_texts(words: pa.ListArray, find: Callable[[str], list[int]]) -> pa.ListArray:
    """Joins the ids of each text's words; null for null."""
    distinct = words.flatten().dictionary_encode()
    ids = pa.array([find(word) for word in distinct.dictionary.to_pylist()], pa.list_(pa.int32())).take(distinct.indices)
    cuts = pa.array(_starts(ids.value_lengths())[_starts(words.value_lengths())], pa.int32())
    return pa.ListArray.from_arrays(cuts, ids.flatten(), mask=words.is_null())


def _sizes_of_texts(words: pa.ListArray, find: Callable[[str], list[int]]) -> pa.Array:
    """Number of ids of each text's words; null for null."""
    distinct = words.flatten().dictionary_encode()
    sizes = pa.array([len(find(word)) for word in distinct.dictionary.to_pylist()], pa.int64()).take(distinct.indices)
    return pa.array(np.diff(_starts(sizes)[_starts(words.value_lengths())]),
                    mask=words.is_null().to_numpy(zero_copy_only=False))


class WordPiece:
    """Column functions bound to one vocabulary."""

    def __init__(self, vocab_table: DataFrame):
        spark = vocab_table.sparkSession
        self.vocab = load_vocab(vocab_table)
        for special in (PAD, UNK, CLS, SEP):
            if special not in self.vocab:
                raise ValueError(f"vocabulary lacks {special}")
        bc = spark.sparkContext.broadcast(self.vocab)

        def over_batches(result: T.DataType, of_texts: Callable):
            @F.arrow_udf(result)
            def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                vocab = bc.value
                find = lru_cache(REMEMBERED_WORDS)(lambda word: longest_pieces(word, vocab))
                for words in batches:
                    yield pa.concat_arrays([of_texts(part, find) for part in _parts(words)])

            # Marked nondeterministic only so the optimizer never copies the call into
            # a filter pushed below a deduplication, which would tokenize texts twice.
            return search.asNondeterministic()

        self._ids = over_batches(T.ArrayType(T.IntegerType()), _ids_of_texts)
        self._sizes = over_batches(T.LongType(), _sizes_of_texts)

    def n_tokens(self, text: str | Column) -> Column:
        """Tokens of the text without special tokens or truncation; null for null."""
        col = F.col(text) if isinstance(text, str) else text
        return self._sizes(split_words(col))

    def first_ids(self, text: str | Column, n: int) -> Column:
        """Ids of the first ``n`` tokens (no special tokens); a null text has none."""
        col = F.col(text) if isinstance(text, str) else text
        # Every word has a token at least, so the first n words are enough.
        return F.slice(self._ids(F.slice(split_words(F.coalesce(col, F.lit(""))), 1, n)), 1, n)

    def all_ids(self, text: str | Column) -> Column:
        """Ids of all tokens (no special tokens); a null text has none."""
        col = F.col(text) if isinstance(text, str) else text
        return self._ids(split_words(F.coalesce(col, F.lit(""))))

    def frame(self, ids: Column, max_length: int = 100, padding: bool = True) -> tuple[Column, Column]:
        """``(input_ids, attention_mask)`` around ids: [CLS], ids, [SEP] and, if wanted, padding."""
        if max_length < 2:
            raise ValueError("max_length must leave room for [CLS] and [SEP]")
        used = F.size(ids) + 2
        pad = F.greatest(F.lit(max_length) - used, F.lit(0)) if padding else F.lit(0)
        input_ids = F.concat(F.array(F.lit(self.vocab[CLS])), ids, F.array(F.lit(self.vocab[SEP])),
                             F.array_repeat(F.lit(self.vocab[PAD]), pad))
        mask = F.concat(F.array_repeat(F.lit(1), used), F.array_repeat(F.lit(0), pad))
        return input_ids, mask


def token_lengths(df: DataFrame, id_col: str, text_col: str, vocab_table: DataFrame) -> DataFrame:
    wp = WordPiece(vocab_table)
    return df.select(id_col, wp.n_tokens(text_col).alias("n_tokens"))


def encode_text(df: DataFrame, id_col: str, text_col: str, vocab_table: DataFrame,
                max_length: int = 100, padding: bool = True, truncation: bool = True) -> DataFrame:
    """Token ids and attention mask; the tokenizer runs once per row.

    With ``padding`` shorter texts are filled up to ``max_length``, with
    ``truncation`` longer ones are cut to it; with both, all have that length.
    """
    wp = WordPiece(vocab_table)
    tokens = wp.first_ids(text_col, max_length - 2) if truncation else wp.all_ids(text_col)
    ids = df.select(id_col, tokens.alias("_ids"))
    input_ids, mask = wp.frame(F.col("_ids"), max_length, padding)
    return ids.select(id_col, input_ids.alias("input_ids"), mask.alias("attention_mask"))

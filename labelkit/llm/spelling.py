"""Spelling variants: words one typing error apart, led back to their common form.

A typing error changes a word's multiset of letters in two places at most. The
alphabet is cut into five parts; whichever two of them the error touches, the
letters in the other three stay the same. Each word therefore has a signature
for every choice of three parts, and words with an equal signature are
compared. An error also leaves the first or the last letters alone; they are
part of the signatures, which keeps anagrams apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.storage import stored
from labelkit.llm.words import blocks

WORD = "[A-Za-zÀ-ÿ]+"
PARTS, CHANGED = 5, 2
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter[str]) -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                              names=["word", "n"])

        counts, words = Counter(), re.compile(WORD)
        for batch in blocks(batches, limit=1 << 18):
            for text in batch.column("text").cast(pa.binary()):
                counts.update(words.findall((text.as_py() or b"").lower().decode()))
            if len(counts) > HELD_WORDS:
                yield batch_of(counts)
                counts = Counter()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: Column, min_chars: int) -> Column:
    """Hashes of which two words share at least one if one error turns one into the other."""
    letters = F.array_sort(F.split(word, ""))

    def part(number: int) -> Column:
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == number), "")

    parts = [part(number) for number in range(PARTS)]
    half = min_chars // 2
    ends = (F.substring(word, 1, half), F.right(word, F.lit(half)))
    return F.array(*(F.xxhash64(F.lit(number), end, *(parts[k] for k in kept))
                     for number, (kept, end) in enumerate(
                         (kept, end) for kept in combinations(range(PARTS), PARTS - CHANGED) for end in ends)))


def near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words one error apart, in both directions."""
    keyed = stored(words.select("word", "n", F.explode(signatures(F.col("word"), min_chars)).alias("signature")), "signatures")
    left, right = keyed.alias("l"), keyed.alias("r")
    one_error = (F.col("l.word") < F.col("r.word")) & (F.levenshtein("l.word", "r.word", 1) == 1)
    pairs = left.join(right, (F.col("l.signature") == F.col("r.signature")) & one_error).select(
        F.struct("l.word", "l.n").alias("a"), F.struct("r.word", "r.n").alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that it leads to; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts and the more common words that they may be misspellings of.

    Words have ``min_chars`` characters and ``min_count`` occurrences or more.
    Two are near if one inserted, deleted or replaced character turns one into
    the other. Returns ``word``, ``n`` (occurrences), ``n_near`` (near words),
    ``form`` (the near word with most occurrences, the first of several, if it
    has at least ``ratio`` times as many as the word; else null), ``form_n``
    (its occurrences) and ``root`` (where following forms ends, the word
    itself if it has no form). Null and empty texts have no words, repeated
    rows count each time, and other columns are ignored.
    """
    if ratio < 2 or min_chars < 2:
        raise ValueError("ratio and min_chars must be at least 2")
    words = stored(word_counts(docs, min_chars).where(F.col("n") >= min_count), "words")
    near = near_words(words, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")), "forms")
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

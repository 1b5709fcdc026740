"""Inputs that once gave wrong results: clashing column names, small sources, long words that look alike."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from labelkit.llm import bpe, exact_dedup, mixing
from labelkit.llm.words import TextBlock


def test_columns_may_have_any_names(spark):
    rows = [(k, f"text {k // 2}", "ab"[k % 2], 1.5, k, "kept") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double, _size int, _text string")
    docs = docs.withColumns({name: F.lit(name) for name in (
        "source_size", "_row", "row", "_draw", "_name", "_copies", "digest", "text_digest", "id", "a.b")})
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 7, 9, 11]
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert set(mixed.distinct().collect()) <= set(docs.collect()) and mixed.count() > 0


def test_small_sources_come_near_their_targets(spark):
    chance = np.random.default_rng(12)
    rows = [(100 * s + k, " ".join(["w"] * int(n)), f"s{s:02}") for s in range(12)
            for k, n in enumerate(chance.lognormal(4, 1, 5 + 3 * s) + 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.copies(docs).join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest")).collect()
    assert len(planned) == 12
    for row in planned:
        assert abs(row.taken - row.target) <= 0.05 * row.target, row


def test_long_words_that_differ_are_encoded_apart(spark):
    from tokenizers import Tokenizer

    # Words in the order of the Thue-Morse sequence and its opposite: polynomial sums modulo 2**64 take them for equal.
    bits = [bin(k).count("1") % 2 for k in range(4096)]
    texts = ["".join("ab"[bit] for bit in bits), "".join("ba"[bit] for bit in bits)]
    block = TextBlock(pa.array(texts))
    hashes = block.hashes(block.offsets[:-1], block.offsets[1:])
    assert hashes[0] != hashes[1]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, cuts = bpe.encode_block(bpe.load(), block)
    for text, start, end in zip(texts, cuts[:-1], cuts[1:]):
        assert ids[start:end].tolist() == reference.encode(text, add_special_tokens=False).ids
    folded = TextBlock(pa.array(["A" * 600, "a" * 600]), fold_case=True)
    assert len(set(folded.hashes(folded.offsets[:-1], folded.offsets[1:]).tolist())) == 1

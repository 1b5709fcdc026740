"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm import bpe, exact_dedup, line_dedup, mixing, near_dedup, passages, quality, secrets, toxicity
from labelkit.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded to BPE ids and decoded again."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), bpe.load())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at fixed weights takes from every document."""
    return mixing.copies(read_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because an earlier document has them, and a digest of the rest."""
    return line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts that every document belongs to, and which row stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 percent or more."""
    return near_dedup.find_near_copies(read_table(spark, data_dir, "documents"), size=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that occur in two or more documents."""
    return passages.find_repeats(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those found by form alone, and the places of all."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(secrets.listed(of_kind(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"))

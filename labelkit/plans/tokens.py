"""Subword-token jobs over the deduplicated corpus and the WordPiece vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.constants import ID_COL, TEXT_COL
from labelkit.operators import stats as S
from labelkit.operators import tokens as TK
from labelkit.plans.common import kept_texts
from labelkit.plans.lengths import PERCENTILES
from labelkit.sources import tables


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """WordPiece token count of every kept abstract, without special tokens or truncation."""
    return TK.token_lengths(kept_texts(spark, data_dir), ID_COL, TEXT_COL, tables.wordpiece_vocab(spark, data_dir))


def token_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles 50-100 of token counts."""
    out = S.exact_percentiles(token_lengths(spark, data_dir), "n_tokens", [float(p) for p in PERCENTILES])
    return out.select(F.col("percentile").cast("int").alias("percentile"), "value")


def token_length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of token counts, empty bins included."""
    return S.histogram(token_lengths(spark, data_dir), "n_tokens", bins)


def recommend_max_length(spark: SparkSession, data_dir: str, p: float = 0.95, cap: int = 512) -> DataFrame:
    """The 95th percentile of token counts, rounded up and capped at the model's limit."""
    q = S.exact_percentiles(token_lengths(spark, data_dir), "n_tokens", [p], scale=1.0)
    need = F.ceil(F.col("value")).cast("int")
    return q.select(F.col("value").alias("p95_tokens"), F.least(need, F.lit(cap)).alias("max_length"),
                    (need > cap).alias("capped"))


def encode_text(spark: SparkSession, data_dir: str, max_length: int = 100, padding: bool = True,
                truncation: bool = True) -> DataFrame:
    """Token ids and attention mask of every kept abstract, by default of fixed length."""
    return TK.encode_text(kept_texts(spark, data_dir), ID_COL, TEXT_COL, tables.wordpiece_vocab(spark, data_dir),
                          max_length, padding, truncation)


def truncation_share(spark: SparkSession, data_dir: str, max_length: int = 100) -> DataFrame:
    """How many kept abstracts lose tokens at a maximum length, and how many tokens they lose."""
    room = max_length - 2
    lengths = token_lengths(spark, data_dir)
    cut = F.col("n_tokens") > room
    agg = lengths.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(cut).alias("n_truncated"),
                      F.sum(F.when(cut, F.col("n_tokens") - room).otherwise(0)).alias("tokens_lost"))
    return agg.select(F.lit(max_length).alias("max_length"), F.col("n_rows").cast("bigint"),
                      F.col("n_truncated").cast("bigint"),
                      F.coalesce(F.try_divide(F.col("n_truncated").cast("double"), F.col("n_rows").cast("double")),
                                 F.lit(0.0)).alias("share"),
                      F.coalesce(F.col("tokens_lost"), F.lit(0)).cast("bigint").alias("tokens_lost"))



def encoder_inference(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      max_length: int = 100) -> DataFrame:
    """Logits of a user's exported encoder (ONNX) for every kept abstract with a text.

    Without ``model_path`` the model is the first row of the table ``encoder_model``.
    """
    from labelkit.operators import encoder
    model = model_path or bytes(tables.read_table(spark, data_dir, "encoder_model").orderBy("model_id").first().content)
    return encoder.encoder_logits(kept_texts(spark, data_dir), ID_COL, TEXT_COL,
                                  tables.wordpiece_vocab(spark, data_dir), model, max_length)

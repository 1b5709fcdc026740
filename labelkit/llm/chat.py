"""Chat formatting with Spark expressions.

A conversation becomes one training text. Adjacent turns of one role share a
block, and each turn can be read back exactly:

    <|role|>user<|text|>Hello<|text|>Are you there?<|end|><|role|>assistant<|text|>Yes<|end|>

Inside roles and texts a backslash goes before every backslash and before
every ``|`` that follows a ``<``, so that texts never contain a marker. A role
that is null has no ``<|role|>`` marker. The result also comes as segments,
each with a flag that says whether the model learns to write it; these are the
texts of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _block(turns: Column) -> Column:
    """The segments of adjacent turns of one role."""
    role = turns[0]["role"]
    head = F.when(role.isNull(), F.lit("")).otherwise(F.concat(F.lit(ROLE), escape(role)))
    learned = F.coalesce(role == LEARNED_ROLE, F.lit(False))
    markup = F.lit(False)
    texts = F.flatten(F.transform(turns, lambda turn: F.array(
        _segment(F.lit(TEXT), markup), _segment(escape(turn["text"]), learned))))
    return F.concat(F.array(_segment(head, markup)), texts, F.array(_segment(F.lit(END), markup)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    sorted by ``turn`` (null first), then role and text, so ties and repeated
    rows have a fixed order and all stay. A null text is empty; rows without
    ``conv_id`` form one conversation. Other columns are ignored. The segments
    joined in order give ``formatted``; ``learned`` marks assistant texts.
    """
    said = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    last = F.size("turns")
    first_of_block = F.filter(F.sequence(F.lit(1), last), lambda k: (k == 1) | ~F.element_at("turns", k)["role"]
                              .eqNullSafe(F.element_at("turns", F.greatest(k - 1, F.lit(1)))["role"]))
    placed = sorted_turns.withColumn("starts", first_of_block)
    blocks = F.transform("starts", lambda start, k: F.slice(
        "turns", start, F.coalesce(F.get("starts", k + 1), last + 1) - start))
    grouped = placed.select("conv_id", blocks.alias("blocks"))
    segments = grouped.select("conv_id", F.flatten(F.transform("blocks", _block)).alias("segments"))
    return segments.select(
        "conv_id", F.concat_ws("", F.transform("segments", lambda s: s["text"])).alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", -1)
        role = F.when(block.startswith(ROLE), unescape(F.substring(parts[0], len(ROLE) + 1, 1 << 30)))
        return F.transform(F.slice(parts, 2, F.size(parts) - 1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """Everything the model learns to write, in order, as the texts were before escaping."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])))


def digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` over role, newline, text and
    newline of every turn, ``loss_chars`` and ``loss_sha256`` of the learned
    text, and ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    spelled = F.concat_ws("", F.transform("turns", lambda turn: F.concat(
        F.coalesce(turn["role"], F.lit("")), F.lit("\n"), turn["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")

"""Quality rules: text statistics and the share of content lines.

Two base rules reject texts that are too short or repeat themselves. For the
rest, a linear-chain conditional random field labels every line as content or
boilerplate, and a text is kept if enough of its words are in content lines.
The field is trained on documents labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelkit.llm import line_crf
from labelkit.llm.samples import labelled_texts
from labelkit.llm.words import TextBlock, blocks, byte_set, mix, running_sum, windows

SYMBOLS = byte_set(b"#*$%&|<>")
MARKS = byte_set(b"!\"#$%&*+/<=>@[\\]^_`{|}~")
UPPER = byte_set(bytes(range(65, 91)))
LOWER = byte_set(bytes(range(97, 123)))
DIGITS = byte_set(b"0123456789")
SENTENCE_ENDS = byte_set(b".!?")

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5

LINE_FEATURES = ["always", "marks", "capitals", "digits", "again", "same_word", "few_words",
                 "long_words", "open_end"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags keys that occur more than once, and those that occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    several[order[1:]] = same
    earlier[order[1:]] = same
    several[order[:-1]] |= same
    return several, earlier


def measure(block: TextBlock) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Statistics per text, and per line its row, words and CRF features."""
    starts, ends = block.words()
    rows, hashes = block.row_of(starts), block.hashes(starts, ends)
    data = block.data
    in_word = running_sum(ends - starts)
    first_bytes = running_sum((data & 0xC0) != 0x80)

    at, keys = windows(hashes, rows, REPEAT_WINDOW)
    several, _ = _repeats(mix(keys + rows[at].astype(np.uint64)))
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(REPEAT_WINDOW):
        repeated[at[several] + k] = True

    line_rows, line_starts, line_ends = block.lines()
    words_before = np.searchsorted(starts, line_starts)
    n_words = np.searchsorted(starts, line_ends) - words_before
    line_keys = mix(block.hashes(line_starts, line_ends) + line_rows.astype(np.uint64))
    again = np.zeros(len(line_rows), dtype=bool)
    filled = np.flatnonzero(n_words > 0)
    again[filled] = _repeats(line_keys[filled])[1]

    texts = {
        "n_words": np.bincount(rows, minlength=block.rows),
        "word_chars": np.bincount(rows, weights=first_bytes[ends] - first_bytes[starts],
                                  minlength=block.rows).astype(np.int64),
        "n_symbols": block.per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_rows[again], minlength=block.rows),
        "n_repeat_words": np.bincount(rows[repeated], minlength=block.rows),
    }

    def share(table: np.ndarray) -> np.ndarray:
        sums = running_sum(table[data])
        return sums[line_ends] - sums[line_starts]

    counted = np.maximum(n_words, 1)
    word_bytes = in_word[words_before + n_words] - in_word[words_before]
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same = running_sum(same)
    upper, lower = share(UPPER), share(LOWER)
    closed = np.zeros(len(line_rows), dtype=bool)
    closed[filled] = SENTENCE_ENDS[data[ends[words_before[filled] + n_words[filled] - 1] - 1]]
    features = np.stack([
        np.ones(len(line_rows)),
        np.minimum(share(MARKS) / counted, 2),
        np.minimum(2 * upper / np.maximum(upper + lower, 1), 1),
        share(DIGITS) / np.maximum(word_bytes, 1),
        again,
        (same[words_before + n_words] - same[words_before]) / counted,
        n_words < 4,
        word_bytes / counted > 20,
        ~closed,
    ], axis=1)
    return texts, {"row": line_rows, "words": n_words, "features": features}


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(block: TextBlock, model: line_crf.LineModel) -> dict[str, np.ndarray]:
    texts, lines = measure(block)
    lengths = np.bincount(lines["row"], minlength=block.rows)
    content = line_crf.viterbi(model, lines["features"], lengths) == 0
    words = texts["n_words"]
    in_content = np.bincount(lines["row"], weights=lines["words"] * content, minlength=block.rows)
    texts["content_share"] = in_content / np.maximum(words, 1)
    texts["base_failed"] = (words < MIN_WORDS) | (
        texts["n_repeat_words"] > MAX_REPEATED_SHARE * words)
    texts["kept"] = ~texts["base_failed"] & (texts["content_share"] >= MIN_CONTENT_SHARE)
    return texts


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> line_crf.LineModel:
    """Fits the line model on at most ``sample_rows`` documents of known quality.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Every line of
    a good document counts as content, every line of a bad one as boilerplate.
    Without documents of both kinds the model labels all lines content.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"))
            _, lines = measure(block)
            cuts = np.searchsorted(lines["row"], np.arange(block.rows + 1))
            values = lines["features"].astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["doc_id", "label", "features"])

    sample = labelled_texts(docs, labels, "quality", sample_rows)
    rows = sorted(sample.mapInArrow(features, "doc_id long, label int, features binary").collect())
    if len({row.label for row in rows}) < 2:
        return line_crf.LineModel.blank(len(LINE_FEATURES))
    per_text = [np.frombuffer(row.features, dtype=np.float32).reshape(-1, len(LINE_FEATURES)) for row in rows]
    lengths = np.array([len(x) for x in per_text])
    bad = np.array([1 - row.label for row in rows])
    return line_crf.fit(np.concatenate(per_text).astype(float), lengths, np.repeat(bad, lengths))


def assess(docs: DataFrame, model: line_crf.LineModel) -> DataFrame:
    """Statistics and verdict per document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in five-word windows found at least twice),
    ``base_failed``, ``kept`` and ``content_share``. A null or empty text has
    no words and is rejected. Repeated rows are judged one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = _judge(TextBlock(batch.column("text")), model)
            names = [*STATISTICS, "base_failed", "kept", "content_share"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[name]) for name in names)],
                names=["doc_id", *names])

    counts = ", ".join(f"{name} long" for name in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id long, {counts}, base_failed boolean, kept boolean, content_share double")


def keep_good(docs: DataFrame, model: line_crf.LineModel) -> DataFrame:
    """The documents that :func:`assess` keeps, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(_judge(TextBlock(batch.column("text")), model)["kept"]))

    return docs.mapInArrow(kept, docs.schema)

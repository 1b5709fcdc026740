"""Byte-level BPE encoding and decoding in batched merge rounds.

Many distinct words are merged together: their symbols lie in one flat array,
and each round looks up adjacent pairs by binary search over sorted pair keys
and merges the lowest-ranked pair of every word. The vocabulary file is read
once where the job is started and shipped to the tasks as arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from labelkit.llm.words import TextBlock, blocks

BLOCK_BYTES = 1 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
NO_PAIR = np.int32(np.iinfo(np.int32).max)

# Suffixes after an apostrophe that are split off as one piece.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@dataclass(frozen=True)
class Codec:
    """A vocabulary as arrays.

    ``pair_keys`` (left id << 32 | right id, sorted) lead to ``pair_ranks`` and
    ``pair_ids``; ``token_bytes`` cut at ``token_cuts`` spells every id;
    ``kinds`` classes every code point for splitting; ``special`` holds the
    bytes and ids of special tokens, which are recognised inside texts.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    token_bytes: np.ndarray
    token_cuts: np.ndarray
    kinds: np.ndarray
    special: tuple[tuple[bytes, int], ...]


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the tokenizers library sees it."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    kinds = np.zeros(0x110000, dtype=np.uint8)
    points = np.array([p for p in range(0x110000) if not 0xD800 <= p < 0xE000], dtype=np.uint32)
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    for kind, others in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
        for _, (start, end) in Split(Regex(others), "removed").pre_tokenize_str(text):
            kinds[points[start:end]] = kind
    return kinds


def load(path: str | None = None) -> Codec:
    """Reads a byte-level BPE vocabulary file of the tokenizers library.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        stored = json.load(file)
    byte_of, ids = _byte_characters(), stored["model"]["vocab"]
    spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
    special = tuple((x["content"].encode(), x["id"]) for x in stored["added_tokens"])
    spelled |= {i: token for token, i in special}
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in stored["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return Codec(
        byte_ids=np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], dtype=np.int32),
        pair_keys=keys[order], pair_ranks=order.astype(np.int32),
        pair_ids=np.array([ids[a + b] for a, b in merges], dtype=np.int32)[order],
        token_bytes=np.frombuffer(b"".join(tokens), dtype=np.uint8),
        token_cuts=np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64),
        kinds=_character_kinds(), special=special)


def _special_spans(block: TextBlock, codec: Codec) -> list[tuple[int, int, int]]:
    data, found = block.data.tobytes(), []
    for token, token_id in codec.special:
        at = data.find(token)
        while at >= 0:
            row = int(block.row_of(np.array([at]))[0])
            inside = at + len(token) <= block.offsets[row + 1]
            if inside:
                found.append((at, at + len(token), token_id))
            at = data.find(token, at + (len(token) if inside else 1))
    return sorted(found)


def _pieces(block: TextBlock, codec: Codec, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """First byte of each piece that is encoded on its own.

    A piece is a run of letters, of numbers or of other visible characters
    with at most one space before it, a contraction such as ``'re``, or white
    space; the last white-space character before a visible one stands apart.
    """
    data = block.data
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    kind = codec.kinds[points]
    n = len(points)
    edge = np.zeros(n + 1, dtype=bool)  # no piece crosses these
    edge[np.searchsorted(leads, block.offsets)] = True
    for start, end, _ in spans:
        edge[np.searchsorted(leads, [start, end])] = True

    changes = np.ones(n + 1, dtype=bool)
    changes[1:n] = kind[1:] != kind[:-1]
    space = kind == SPACE
    blank = points == 32
    before_visible = np.zeros(n, dtype=bool)
    before_visible[:-1] = space[:-1] & ~space[1:] & ~edge[1:-1]
    begins = edge.copy()
    begins[:-1] |= changes[:-1] | before_visible
    joined = np.flatnonzero(before_visible & blank) + 1
    begins[joined] = False

    quotes = np.flatnonzero((points == 39) & begins[:-1])
    for ending in CONTRACTIONS:
        here = quotes[quotes + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            here = here[(points[here + k] == ord(letter)) & ~edge[here + k]]
        begins[here + 1] = False
        begins[here + len(ending) + 1] = True
    for start, end, _ in spans:
        first, last = np.searchsorted(leads, [start, end])
        begins[first + 1:last] = False
    return leads[np.flatnonzero(begins[:-1])]


def _look_up(codec: Codec, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(codec.pair_keys, keys), len(codec.pair_keys) - 1)
    known = codec.pair_keys[at] == keys
    return np.where(known, codec.pair_ranks[at], NO_PAIR), codec.pair_ids[at]


def merge_words(codec: Codec, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words, given their bytes in one array; returns ids and ids per word."""
    symbol = codec.byte_ids[symbols]
    word = np.repeat(np.arange(len(sizes)), sizes)
    done_ids, done_words = [], []

    rank, merged = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), dtype=np.int32)
    stale = np.flatnonzero(word[1:] == word[:-1])
    while len(symbol):
        rank[stale], merged[stale] = _look_up(codec, symbol[stale], symbol[stale + 1])
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lowest = np.minimum.reduceat(rank, first)
        lengths = np.diff(np.append(first, len(symbol)))
        active = np.repeat(lowest != NO_PAIR, lengths)
        done_ids.append(symbol[~active])
        done_words.append(word[~active])
        best = np.repeat(lowest, lengths)[active]
        symbol, word, rank, merged = symbol[active], word[active], rank[active], merged[active]
        hit = np.flatnonzero(rank == best)
        if not len(hit):
            break
        # In a run such as "aaa" pairs overlap; every second one is taken, from the left.
        new_run = np.concatenate([[True], np.diff(hit) > 1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
        symbol[hit] = merged[hit]
        keep = np.ones(len(symbol), dtype=bool)
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
        changed = place[hit]
        rank[changed] = NO_PAIR
        pending = np.zeros(len(word) + 1, dtype=bool)
        pending[changed] = True
        pending[changed - 1] = True  # -1 is the spare last place
        pending = np.flatnonzero(pending[:max(len(word) - 1, 0)])
        stale = pending[word[pending] == word[pending + 1]]
    if not done_ids:
        return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
    ids, words = np.concatenate(done_ids), np.concatenate(done_words)
    return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))


def _gather(values: np.ndarray, cuts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the slices of ``values`` that ``wanted`` names; also where each begins."""
    sizes = cuts[wanted + 1] - cuts[wanted]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(cuts[wanted] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def encode_block(codec: Codec, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block in one array, and where each text begins."""
    spans = _special_spans(block, codec)
    starts = _pieces(block, codec, spans)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
    ends = np.append(starts[1:], len(block.data))
    codes, distinct = pd.factorize(block.hashes(starts, ends))
    first = np.empty(len(distinct), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    symbols, _ = _gather(block.data, np.append(starts, len(block.data)), first)
    ids, counts = merge_words(codec, symbols, ends[first] - starts[first])
    if spans:  # each special token is one id, whatever its bytes would give
        ids = np.concatenate([ids, [token_id for _, _, token_id in spans]]).astype(np.int32)
        codes[np.searchsorted(starts, [start for start, _, _ in spans])] = len(counts) + np.arange(len(spans))
        counts = np.concatenate([counts, np.ones(len(spans), dtype=np.int64)])
    joined, begins = _gather(ids, np.concatenate([[0], np.cumsum(counts)]), codes)
    return joined, begins[np.searchsorted(starts, block.offsets)]


def decode_ids(codec: Codec, ids: np.ndarray) -> str:
    """The text that ids spell; bytes that are not UTF-8 become U+FFFD."""
    return _gather(codec.token_bytes, codec.token_cuts, ids)[0].tobytes().decode("utf-8", errors="replace")


def _shipped(docs: DataFrame, codec: Codec):
    """The codec's arrays as a broadcast value; their size is that of the vocabulary."""
    return docs.sparkSession.sparkContext.broadcast(tuple(vars(codec).values()))


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text; a null text counts as empty.

    Rows are encoded one by one, so repeated rows repeat, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    shared = _shipped(docs, codec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Codec(*shared.value)
        for batch in blocks(batches, limit=BLOCK_BYTES):
            ids, cuts = encode_block(known, TextBlock(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))],
                names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ``ids`` spell; null ids give an empty text."""
    shared = _shipped(encoded, codec)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Codec(*shared.value)
        for batch in batches:
            texts = [decode_ids(known, np.array(ids.as_py() or [], dtype=np.int64)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encodes and decodes every text and returns digests of both results.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    shared = _shipped(docs, codec)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Codec(*shared.value)
        for batch in blocks(batches, limit=BLOCK_BYTES):
            ids, cuts = encode_block(known, TextBlock(batch.column("text")))
            per_text = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(cuts)),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in per_text]),
                pa.array([hashlib.sha256(decode_ids(known, x).encode()).hexdigest() for x in per_text]),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

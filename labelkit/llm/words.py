"""Word, line and hash arrays over Arrow text columns.

The operators that run inside tasks work on the UTF-8 bytes of many texts at
once. A :class:`TextBlock` holds a few megabytes of consecutive rows; words
are maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Spans (words, lines) are hashed to 64 bits from one running polynomial sum, so
no Python code runs per word. Such sums can agree for long spans that differ,
so spans over 512 bytes are hashed by a digest of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_SPAN = 512

_MULTIPLIER = 0x9E3779B97F4A7C15 & ~7 | 5  # 5 modulo 8: powers differ in almost all bits


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over a 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


SPACE = byte_set(b" \t\n\r\x0b\x0c")
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, up to n."""
    if not _powers or len(_powers[0]) <= n:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        size = max(n + 1, BLOCK_BYTES + 1)
        tables = []
        for base in (_MULTIPLIER, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


class TextBlock:
    """UTF-8 bytes of consecutive rows: ``data`` and ``offsets`` (one more than rows)."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        if column.null_count:
            column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, ends, values = column.buffers()
        kind = np.int64 if wide else np.int32
        offsets = np.frombuffer(ends, dtype=kind)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets.astype(np.int64) - int(offsets[0])
        self.rows = len(column)
        self.fold_case = fold_case
        self._values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        self._sums: np.ndarray | None = None

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = running_sum(flags)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each word between bytes of ``gaps``; no word crosses a row."""
        inside = ~gaps[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.offsets] = True
        after_gap = np.empty_like(inside)
        before_gap = np.empty_like(inside)
        if len(inside):
            after_gap[0], before_gap[-1] = True, True
            after_gap[1:] = ~inside[:-1]
            before_gap[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (after_gap | cut[:-1]))
        ends = np.flatnonzero(inside & (before_gap | cut[1:])) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end byte of each line; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        start_rows = np.concatenate([np.arange(self.rows), self.row_of(breaks)])
        end_rows = np.concatenate([start_rows[self.rows:], np.arange(self.rows)])
        first = np.lexsort((starts, start_rows))
        last = np.lexsort((ends, end_rows))
        return start_rows[first], starts[first], ends[last]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
        powers, inverses = _power_tables(len(self.data))
        if self._sums is None:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(self._values[self.data] * powers[:len(self.data)], out=sums[1:])
            self._sums = sums
        found = mix((self._sums[ends] - self._sums[starts]) * inverses[starts])
        for k in np.flatnonzero(ends - starts > LONG_SPAN):
            span = self.data[starts[k]:ends[k]].tobytes()
            digest = hashlib.blake2b(span.lower() if self.fold_case else span, digest_size=8).digest()
            found[k] = int.from_bytes(digest, "little")
        return found


def running_sum(flags: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``size`` words within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(rows[:n] == rows[size - 1:])
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[starts + k]
    return starts, mix(total)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, of any length, from the words' hashes."""
    powers, inverses = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds ``limit`` text bytes, or one longer row."""
    for batch in batches:
        text = batch.column(column)
        lengths = text.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset:lengths.offset + len(batch) + 1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop

"""Secrets in texts: passwords, access keys, hex strings and keys that carry a checksum.

One Aho-Corasick pass over a text finds every keyword of every rule. Each
rule's regular expression is then tried only where one of its keywords begins,
and formats with a built-in checksum count only if it holds. Hex strings have
no keyword; a run of 24 hex digits leads to them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.words import blocks

HEX_DIGITS = 24
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
SECRETS = "array<struct<kind string, start long, end long>>"


def _number(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc32_holds(body: bytes) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of what stands before them."""
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6])


def base58_holds(key: bytes) -> bool:
    """Whether the last four of 82 bytes in base 58 begin the double SHA-256 of the others."""
    value = _number(key, BASE58)
    if value >> (82 * 8):
        return False
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_holds(key: bytes) -> bool:
    """Whether the Bech32 checksum over prefix and data comes out as 1."""
    prefix, _, data = key.lower().rpartition(b"1")
    values = [c >> 5 for c in prefix] + [0] + [c & 31 for c in prefix] + [BECH32.index(c) for c in data]
    check = 1
    for value in values:
        top = check >> 25
        check = (check & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate((0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)):
            if top >> bit & 1:
                check ^= term
    return check == 1


class Rule(NamedTuple):
    """``keywords`` are in lower case and begin every match of ``pattern``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool]


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I),
         lambda m: len(m[2]) >= 6),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_DIGITS),
    # Access tokens of code and package hosts: 30 random characters and their CRC-32.
    Rule("host_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(rb"(gh[pousr]|npm)_([A-Za-z0-9]+)"), lambda m: len(m[2]) == 36 and crc32_holds(m[2])),
    # Extended private keys of wallets: 78 bytes and a checksum in base 58.
    Rule("wallet_key", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]+"),
         lambda m: len(m[0]) == 111 and base58_holds(m[0])),
    # Private keys for file encryption: 32 bytes in Bech32.
    Rule("file_key", ("age-secret-key-1",), re.compile(rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]+"),
         lambda m: len(m[0]) == 74 and bech32_holds(m[0])),
)
BASE_KINDS = ("assign", "access", "hex")
_HEX_RUN = b"x" * HEX_DIGITS
_MARK_HEX = bytes(120 if chr(c) in "0123456789abcdef" else 0 for c in range(256))


@cache
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def _hits(data: bytes) -> Iterator[tuple[int, int]]:
    """Rule number and byte position of everything that may begin a secret."""
    # Latin-1 gives one character per byte; bytes.lower() changes only A-Z.
    for end, (number, length) in _keywords().iter(data.lower().decode("latin-1")):
        yield number, end - length + 1
    marked, at = data.translate(_MARK_HEX), 0
    while (at := marked.find(_HEX_RUN, at)) >= 0:
        yield 2, at
        end = marked.find(b"\0", at)
        at = len(marked) if end < 0 else end


def find_in_text(data: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of the secrets of a UTF-8 text.

    Matches of one rule do not overlap: the leftmost wins, also if it then
    fails its length or checksum. They come by start, then in the order of
    the rules.
    """
    found, free = [], [0] * len(RULES)
    for number, start in sorted(_hits(data)):
        rule = RULES[number]
        if start >= free[number] and (match := rule.pattern.match(data, start)):
            free[number] = match.end()
            if rule.holds(match):
                found.append((start, number, match.end()))
    places, before, count = {}, 0, 0
    for place in sorted({place for start, _, end in found for place in (start, end)}):
        count += len(data[before:place].decode())
        places[place], before = count, place
    return [(RULES[number].kind, places[start], places[end]) for start, number, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start and end in code points) of every row.

    A null text counts as empty and has none. Rows are judged one by one, so
    repeated rows and ids give repeated results; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").cast(pa.binary())
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_in_text(text.as_py() or b"")]
                     for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, secrets {SECRETS}")


def listed(secrets: Column) -> Column:
    """The secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

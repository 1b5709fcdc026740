"""Secret scan against plain regular expressions over whole texts. All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from labelkit.llm import secrets

PLAIN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               re.I | re.A, lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}
PIECES = ["password", "PassWd", "secret", "toKen", "api_key", "APIKEY", "AKIA", "akia", '"', "'", " ", "  ", ":", "=",
          "é", "漢", "\u017f", "\u212a", "\n", "abc123", "0123456789abcdef", "deadbeef", "ABCDEFGHIJKLMNOP", "x", "/", "-"]


def brute_force(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), number, m.end()) for number, (pattern, flags, holds) in enumerate(PLAIN.values())
             for m in re.finditer(pattern, text, flags) if holds(m)]
    return [(list(PLAIN)[number], start, end) for start, number, end in sorted(found)]


def base62(number: int) -> str:
    digits = ""
    while number:
        number, digit = divmod(number, 62)
        digits = chr(secrets.BASE62[digit]) + digits
    return digits.rjust(6, "0")


def test_rules_without_checksum_equal_regular_expressions():
    chance = random.Random(4)
    texts = ["".join(chance.choices(PIECES, k=chance.randrange(25))) for _ in range(20000)]
    assert sum(len(brute_force(text)) for text in texts) > 3000
    for text in texts:
        assert secrets.find_in_text(text.encode()) == brute_force(text), repr(text)


def test_checksums_decide():
    body = "Zq3" * 10
    token = "ghp_" + body + base62(zlib.crc32(body.encode()))
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    number = int.from_bytes(data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4], "big")
    wallet = ""
    while number:
        number, digit = divmod(number, 58)
        wallet = chr(secrets.BASE58[digit]) + wallet
    text = f"é {token}, {token[:-1]}! {wallet} {wallet[:-1]}1"
    start = text.index(wallet)
    assert secrets.find_in_text(text.encode()) == [("host_token", 2, 42), ("wallet_key", start, start + 111)]
    # The shortest valid string of the Bech32 definition, and the same with its last letter changed.
    assert secrets.bech32_holds(b"A12UEL5L") and not secrets.bech32_holds(b"A12UEL5Q")


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "token=abcdef", None), (3, "token=abcdef", None), (None, "é token = 'abcdef'", "x"),
            (4, "filler " * 200000 + "secret:0123456", "x")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string"))
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in found.collect()))
    assert got == [(0, [("assign", 2, 17)]), (1, []), (2, []), (3, [("assign", 0, 12)]), (3, [("assign", 0, 12)]),
                   (4, [("assign", 1400000, 1400014)])]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0

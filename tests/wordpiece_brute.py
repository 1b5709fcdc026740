"""A plain-Python statement of the cased WordPiece rules, used to check the Spark job."""

from __future__ import annotations

import unicodedata


def _removed(ch: str) -> bool:
    if ch in ("\x00", "�"):
        return True
    if ch in ("\t", "\n", "\r"):
        return False
    return unicodedata.category(ch) in ("Cc", "Cf")


def _space(ch: str) -> bool:
    return ch in ("\t", "\n", "\r") or unicodedata.category(ch) == "Zs"


def _punct(ch: str) -> bool:
    o = ord(ch)
    if 33 <= o <= 47 or 58 <= o <= 64 or 91 <= o <= 96 or 123 <= o <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def words(text: str) -> list[str]:
    out, cur = [], []
    for ch in text:
        if _removed(ch):
            continue
        if _space(ch):
            if cur:
                out.append("".join(cur))
                cur = []
        elif _punct(ch):
            if cur:
                out.append("".join(cur))
                cur = []
            out.append(ch)
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def wordpiece(word: str, vocab: dict[str, int]) -> list[str]:
    if len(word) > 100:
        return ["[UNK]"]
    pieces, start = [], 0
    while start < len(word):
        end, found = len(word), None
        while start < end:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = piece
                break
            end -= 1
        if found is None:
            return ["[UNK]"]
        pieces.append(found)
        start = end
    return pieces


def tokenize(text: str, vocab: dict[str, int]) -> list[str]:
    return [p for w in words(text) for p in wordpiece(w, vocab)]

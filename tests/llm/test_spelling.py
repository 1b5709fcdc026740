"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labelkit.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute_force(texts: list[str | None]) -> dict:
    counts = Counter(word for text in texts for word in re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if one_error(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


def test_variants_equal_all_pairs(spark):
    chance = random.Random(9)
    words = ["".join(chance.choices(["an", "ti", "é", "on", "Er", "s", "ß"], k=chance.randrange(3, 6))) for _ in range(60)]
    pool = []
    for word in words:
        pool += [word] * chance.choice([5, 30, 200, 1500])
        for _ in range(12):
            at = chance.randrange(len(word))
            pool += [word[:at] + chance.choice(["", "a", "ÿ", word[at] + "n"]) + word[at + 1:]] * chance.choice([2, 5, 6, 40])
    chance.shuffle(pool)
    texts = [" ".join(pool[k:k + 50]) for k in range(0, len(pool), 50)] + [None, "", "12 ?", "ANTION antionāantion"]
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(4)
    expected = brute_force(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    assert got == expected
    assert any(root not in (word, form) for word, (form, root, *_) in expected.items())


def test_odd_tables(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None, None, None, None)], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], SCHEMA), ratio=1)

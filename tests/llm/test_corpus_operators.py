"""Corpus operators against plain-Python statements of what they compute.

The small tables are made up. They hold nulls, empty texts, repeated rows,
ties, a long text and extra columns with awkward names.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labelkit.llm import (bpe, chat, components, exact_dedup, fixity, line_dedup, mixing, near_dedup, passages, quality,
                          toxicity)
from labelkit.llm.words import TextBlock

SCHEMA = "doc_id long, text string, source string, kept string, copies int"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
ODD = [
    (1, LONG, "a", "x", 1), (2, LONG, "a", "x", 1), (3, LONG.replace("w7 ", "other "), "b", None, 2),
    (4, None, None, None, None), (5, "", "b", "x", 1), (6, "  \n\t\n", "a", "x", 1),
    (7, "A shared line here\nonly in seven é", "b", "x", 1), (8, "  a SHARED line here \n\nonly in eight", "c", "x", 1),
    (9, "one", "c", "x", 1), (9, "one", "c", "x", 1), (None, "one", "c", "x", 1), (10, "ONE", None, "x", 1),
    (11, "tie tie tie tie " * 3000, "a", "x", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def codec():
    return bpe.load()


def _fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _by_id(rows):
    return {row.doc_id: row for row in rows}


def test_bpe_equals_the_tokenizers_library(spark, odd, codec):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "a", "é", "12", "!", "<|endoftext|>", "<|endof", "漢", "😀", "aaaa", " "]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)] + ["a" * 5000, None, ""]
    ids, cuts = bpe.encode_block(codec, TextBlock(pa.array(texts)))
    for text, start, end in zip(texts, cuts[:-1], cuts[1:]):
        assert ids[start:end].tolist() == reference.encode(text or "", add_special_tokens=False).ids, repr(text)
        assert bpe.decode_ids(codec, ids[start:end]) == (text or "")
    back = bpe.decode(bpe.encode(odd, codec), codec).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((r[0] or 0, r[1] or "") for r in ODD)


def test_chat_reads_back_and_masks_assistant_texts(spark):
    texts = ["a<|end|>b", "\\<|text|>", "<", "|x", None, "", "\\", "<|role|>\n"]
    roles = ["user", "assistant", "assistant", None, "assistant", "user", "user", "assistant"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(zip(roles, texts))] + [(2, None, "user", "x"), (None, 1, "user", "y")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = formatted.where("conv_id = 1").select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(role, text or "") for role, text in zip(roles, texts)]
    assert row.learned == "".join(text or "" for role, text in zip(roles, texts) if role == "assistant")
    assert row.formatted == "".join(s.text for s in row.segments)
    assert formatted.count() == 3


def test_quality_statistics(odd, empty):
    model = quality.train(odd, odd.select("doc_id", F.lit(1).alias("quality")))
    found = quality.assess(odd, model).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = next(r[1] for r in ODD if r[0] == row.doc_id) or ""
        words = text.encode().split()
        runs = defaultdict(list)
        for k in range(len(words) - 4):
            runs[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(repeated))
        assert row.kept == (not row.base_failed) == (len(words) >= 10 and len(repeated) <= 0.2 * len(words))
    assert quality.assess(empty, model).count() == 0
    assert quality.keep_good(odd, model).columns == odd.columns


def test_quality_and_toxicity_learn_from_labels(spark):
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for k in range(600):
        words = rng.choice(WORDS, 60).tolist()
        bad, toxic = k % 4 == 0, k % 3 == 0
        if toxic:
            words[7], words[30] = "dreadfulword", "nastyword"
        lines = [" ".join(words[j:j + 15]) + "." for j in range(0, 60, 15)]
        rows.append((k, "\n".join(line.replace(" ", "$$$ ") if bad else line for line in lines)))
        labels.append((k, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    seen, held_out = known.where("doc_id < 400"), known.where("doc_id >= 400")
    judged = quality.assess(docs, quality.train(docs, seen)).join(held_out, "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * judged.count()
    scored = toxicity.score(docs, toxicity.train(docs, seen)).join(held_out, "doc_id")
    assert scored.where("predicted = toxic").count() >= 0.95 * scored.count()


def test_toxicity_equals_plain_word_models(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON_WORDS", len(WORDS) // 2)  # the others are joined
    rng = np.random.default_rng(6)
    # Made-up documents: some labelled toxic, some ordinary, some without a label.
    texts = [rng.choice(WORDS, 40).tolist() + (["Nasty!", "slur"] if k % 3 == 0 else []) for k in range(90)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    labels = {k: int(k % 3 == 0) for k in range(60)}
    known = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    model = toxicity.train(docs, known, sample_rows=0)  # every label is counted
    held = [set(" ".join(words).lower().replace("!", "").split()) for words in texts]
    docs_with = Counter(word for words in held for word in words)
    sides = [Counter(word for k, label in labels.items() if label == side for word in held[k]) for side in (1, 0)]

    def chance(word, side):
        size = sum(side.values())
        shared = docs_with[word] / sum(docs_with.values())
        return max(side[word] - 2, 0) / size + sum(min(n, 2) for n in side.values()) / size * shared

    def gain(word):
        toxic, ordinary = (chance(word, side) for side in sides)
        return np.log(0.99 * ordinary + 0.01 * toxic) - np.log(ordinary)

    gains = {word: gain(word) for word in docs_with}
    assert any(value < 0 for value in gains.values())  # ordinary words speak against toxicity
    found = [*model.gains, *(row.gain for row in model.rare.collect())]
    assert 0 < len(model.gains) <= len(WORDS) // 2 < len(found)
    found += [model.unseen] * (len(gains) - len(found))  # words of documents without a label
    assert sorted(found) == pytest.approx(sorted(gains.values()))
    found = {row.doc_id: row.evidence for row in toxicity._evidence(docs, model).collect()}
    for k, words in enumerate(held):
        assert found[k] == pytest.approx(100 * sum(gains[word] for word in words) / len(words), abs=1e-4)


def test_toxicity_of_odd_rows(odd, empty):
    model = toxicity.train(odd, odd.select("doc_id", F.lit(0).alias("toxic")))
    scores = toxicity.score(odd, model).collect()
    assert len(scores) == len(ODD) and all(0 <= row.score <= 0.5 for row in scores)
    assert toxicity.score(empty, toxicity.train(empty, empty.select("doc_id", F.lit(0).alias("toxic")))).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(["w"] * int(rng.integers(1, 60))), "abcd"[min(int(rng.integers(0, 9)), 3)]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.copies(docs).join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    total = sum(row["size"] for row in planned)
    assert sum(row.target for row in planned) == pytest.approx(total)
    for row in planned:
        assert row.taken == pytest.approx(row.target, rel=0.02) and row.target <= 3 * row["size"]
    first, again = (sorted(map(tuple, mixing.copies(odd).collect()), key=repr) for _ in range(2))
    assert first == again and len(first) == len(ODD)
    assert mixing.mix(odd).columns == odd.columns
    assert mixing.copies(empty).count() == 0


def test_exact_copies(odd, empty):
    rows = exact_dedup.find_copies(odd).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ODD:
        groups[text or ""].append(doc_id)
    assert len(rows) == len(ODD)
    found = _by_id(rows)
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), i == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_copies(odd)
    assert left.columns == odd.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_shared_lines(odd, empty):
    def key(line):
        return _fold(line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in ODD:
        for line in (text or "").split("\n"):
            holders[key(line)].add(float("inf") if doc_id is None else doc_id)
    found = _by_id(line_dedup.drop_shared_lines(odd).collect())
    for doc_id, text, *_ in ODD:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (float("inf") if doc_id is None else doc_id)]
        assert (found[doc_id].n_lines, found[doc_id].n_dropped, found[doc_id].text) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_shared_lines(empty).count() == 0


def _components(sets: dict, percent: int) -> dict:
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_near_copies_equal_brute_force(spark, odd, empty):
    rng = np.random.default_rng(11)
    rows = []
    for k in range(240):  # one large group whose members drift apart, and unrelated texts
        words = list(WORDS[:120]) if k % 3 else rng.choice(WORDS, 50).tolist()
        for place in rng.integers(0, len(words), int(rng.integers(0, 12))):
            words[place] = f"edit{rng.integers(0, 40)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {k: set(zip(text.split(), text.split()[1:])) for k, text in rows}
    found = {row.doc_id: row.component_id for row in near_dedup.find_near_copies(docs, size=2).collect()}
    assert found == _components(sets, 80)

    result = near_dedup.find_near_copies(odd)
    assert result.count() == len(ODD)
    groups = _by_id(result.collect())
    assert [groups[i].component_id for i in (1, 2, 3, 4, 5, 9, 10)] == [1, 1, 1, 4, 5, 9, 9]
    assert groups[None].component_id is None and groups[4].n_shingles == 0
    assert near_dedup.drop_near_copies(odd).columns == odd.columns
    assert near_dedup.find_near_copies(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").where("a <> 100")
    groups = {row.node: row.component for row in components.connected(links).collect()}
    assert groups == {i: 0 if i < 100 else 100 for i in range(200)}


def test_repeated_passages(spark, odd, empty):
    rng = np.random.default_rng(4)
    shared = [f"s{i}" for i in range(60)]
    rows = []
    for k in range(40):
        words = [f"r{rng.integers(0, 10 ** 9)}" for _ in range(200)]
        if k < 10:
            at = int(rng.integers(0, 200))
            words[at:at] = shared
        elif k < 20:
            words[50:50] = shared[:40]  # too short to report
        rows.append((k, " ".join(words)))
    found = passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {k: text.split() for k, text in rows}
    assert {row.doc_id for row in found} | {row.other_id for row in found} == set(range(10))
    for row in found:
        assert texts[row.doc_id][row.start_word:][:row.n_words] == shared == texts[row.other_id][row.other_start:][:row.n_words]
    assert {(r.doc_id, r.other_id) for r in passages.find_repeats(odd).collect()} >= {(1, 2)}
    assert passages.find_repeats(empty).count() == 0


def _uncovered(texts: dict[int, list[str]], found) -> set[tuple[int, int]]:
    """Windows of 50 words that another document also has and no row covers."""
    holders, covered = defaultdict(set), defaultdict(set)
    for k, words in texts.items():
        for at in range(len(words) - 49):
            holders[tuple(words[at:at + 50])].add((k, at))
    for row in found:
        one = texts[row.doc_id][row.start_word:row.start_word + row.n_words]
        assert row.n_words >= 50 and one == texts[row.other_id][row.other_start:row.other_start + row.n_words]
        for doc, start in ((row.doc_id, row.start_word), (row.other_id, row.other_start)):
            covered[doc].update(range(start, start + row.n_words - 49))
    return {(k, at) for group in holders.values() if len({k for k, _ in group}) > 1
            for k, at in group if at not in covered[k]}


def test_repeated_passages_with_a_common_middle(spark):
    rng = np.random.default_rng(8)
    middle, texts = [f"m{i}" for i in range(45)], {}
    for k in range(300):
        words = [f"r{rng.integers(0, 10 ** 9)}" for _ in range(120)]
        words[60:60] = middle
        # Made-up pairs, far apart in order, that share a few words more on one side or both.
        pair, more = k % 150, k % 150 % 6
        if pair < 60:
            words[60 - more:60] = [f"p{pair}-{i}" for i in range(more)]
            words[105:110 - more] = [f"q{pair}-{i}" for i in range(5 - more)]
        texts[k] = words
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id long, text string")
    found = passages.find_repeats(docs).collect()
    assert {(row.doc_id, row.other_id) for row in found} == {(k, k + 150) for k in range(60)}
    assert not _uncovered(texts, found)


def test_every_copy_of_a_repeated_passage(spark):
    rng = np.random.default_rng(9)
    shared, texts = [f"s{i}" for i in range(60)], {}
    for k, copies in enumerate([9, 1, 2, 0]):
        texts[k] = [f"r{rng.integers(0, 10 ** 9)}" for _ in range(80)]
        for _ in range(copies):
            texts[k] += shared + [f"r{rng.integers(0, 10 ** 9)}" for _ in range(80)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id long, text string")
    found = passages.find_repeats(docs).collect()
    assert found and not _uncovered(texts, found)


def test_fixity_audit_finds_damage(spark):
    rows = [(f"file{k // 50}", k, f"record {k} " * (k % 9 + 200)) for k in range(400)] + [(None, None, None)]
    schema = "archive string, place long, record string"
    # Made-up damage: one record changed, one lost at the end of a file.
    damaged = [(a, p, r.replace("record 70 ", "rec0rd 70 ") if p == 70 else r) for a, p, r in rows if p != 149]
    whole, copy = fixity.build(spark.createDataFrame(rows, schema)), fixity.build(spark.createDataFrame(damaged, schema))
    found = sorted((row.archive, row.status) for row in fixity.audit(whole, copy).collect())
    assert found == [("file1", "corrupt"), ("file2", "missing")]
    assert fixity.audit(whole, whole).count() == 0
    nothing = fixity.build(spark.createDataFrame([], schema))
    assert fixity.audit(nothing, nothing).count() == 0
    assert fixity.audit(whole, nothing).count() == len(rows)


def test_fixity_audit_counts_identical_records(spark):
    schema = "archive string, place long, record string"
    # Made-up damage: the last of three identical records is lost, and one more appears in another file.
    rows = [("a", k, record) for k, record in enumerate(["same", "other", "same", "third", "same"])]
    rows += [("b", k, record) for k, record in enumerate(["same", "other"])]
    whole = fixity.build(spark.createDataFrame(rows, schema))
    copy = fixity.build(spark.createDataFrame([row for row in rows if row[:2] != ("a", 4)] + [("b", 2, "same")], schema))
    assert sorted((row.archive, row.offset, row.status) for row in fixity.audit(whole, copy).collect()) == [
        ("a", 18, "missing"), ("b", 9, "extra")]

"""Laws that hold whatever the data: idempotence, partition independence, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import data_root, rows_of_spark
from labelkit.operators import dedup, ranking
from labelkit.operators import split as SP
from labelkit.plans.common import used_rows
from labelkit.sources import tables


@pytest.fixture(scope="module")
def used(spark):
    return used_rows(spark, os.path.join(data_root(), "sf0.01")).cache()


def test_dedup_is_idempotent_and_unique(spark):
    corpus = tables.corpus(spark, os.path.join(data_root(), "odd"))
    once = dedup.keep_first(corpus, "abstractText", "row_id")
    twice = dedup.keep_first(once, "abstractText", "row_id")
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert once.groupBy("abstractText").count().where("count > 1").count() == 0
    shuffled = dedup.keep_first(corpus.repartition(5, "row_id"), "abstractText", "row_id")
    assert rows_of_spark(once) == rows_of_spark(shuffled)


def test_strict_uniqueness_fails_on_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",)], "t string")  # made-up duplicate rows
    with pytest.raises(Exception):
        dedup.check_unique(df, "t", "deduplicated", strict=True).collect()


def test_positions_are_a_permutation_independent_of_partitioning(spark, used):
    a = ranking.seeded_positions(used.repartition(3), "row_id", 42).select("row_id", "position")
    b = ranking.seeded_positions(used.repartition(11), "row_id", 42).select("row_id", "position")
    c = ranking.seeded_positions(used, "row_id", 7).select("row_id", "position")
    ra, rb, rc = rows_of_spark(a), rows_of_spark(b), rows_of_spark(c)
    assert ra == rb
    assert sorted(p for _, p in ra) == list(range(len(ra)))
    assert ra != rc
    by_id = [p for _, p in sorted(ra)]
    assert by_id != sorted(by_id)


def test_three_way_split_properties(spark, used):
    a = SP.three_way_split(used.repartition(4), "row_id", "labels", 0.1, 0.05, 42).select("row_id", "split")
    b = SP.three_way_split(used.repartition(9), "row_id", "labels", 0.1, 0.05, 42).select("row_id", "split")
    c = SP.three_way_split(used, "row_id", "labels", 0.1, 0.05, 43).select("row_id", "split")
    ra = rows_of_spark(a)
    assert ra == rows_of_spark(b)
    assert ra != rows_of_spark(c)
    n = used.count()
    assert len(ra) == n and len({r for r, _ in ra}) == n
    sizes = {s: sum(1 for _, x in ra if x == s) for s in ("train", "val", "tst")}
    for s, share in (("train", 0.85), ("val", 0.10), ("tst", 0.05)):
        assert abs(sizes[s] - share * n) <= 2 + 0.01 * n


def test_split_fractions_are_checked(spark, used):
    for val, tst in ((0.0, 0.1), (0.6, 0.4), (1.2, 0.1)):
        with pytest.raises(ValueError):
            SP.three_way_split(used, "row_id", "labels", val, tst, 42)


def test_quotas_keep_each_label_share():
    from fractions import Fraction
    # Made-up label-set counts: a dominant set, a singleton and all-zero rows.
    sets = {(1, 1, 0): 300, (1, 0, 0): 50, (0, 1, 1): 1, (0, 0, 0): 20, (0, 0, 1): 29}
    q = SP.holdout_quotas(sets, Fraction(3, 20), 60)
    assert all(0 <= q[s] <= sets[s] for s in sets)
    for j in range(3):
        pos = sum(n for s, n in sets.items() if s[j])
        held = sum(q[s] for s in sets if s[j])
        assert abs(held - 0.15 * pos) <= 2 + 0.01 * pos


def test_wordpiece_counts_match_plain_python(spark):
    import wordpiece_brute as WB
    from labelkit.plans import tokens
    from labelkit.plans.common import kept_texts
    d = os.path.join(data_root(), "odd")
    got = {r.row_id: r.n_tokens for r in tokens.token_lengths(spark, d).collect()}
    vocab = {r.token: r.token_id for r in tables.wordpiece_vocab(spark, d).collect()}
    for r in kept_texts(spark, d).collect():
        assert got[r.row_id] == len(WB.tokenize(r.abstractText, vocab)), r.row_id


def test_words_of_a_batch_are_searched_in_parts(monkeypatch):
    import pyarrow as pa
    from labelkit.operators import tokens
    monkeypatch.setattr(tokens, "WORDS_PER_PART", 4)
    texts = [["a", "b"], None, [], ["a", "a", "b"], ["b"] * 9, ["a"], None]
    pieces = {"a": [1], "b": [2, 3]}
    parts = list(tokens._parts(pa.array(texts, pa.list_(pa.string()))))
    assert [len(part.flatten()) for part in parts] == [2, 3, 9, 1]
    ids = pa.concat_arrays([tokens._ids_of_texts(part, pieces.get) for part in parts]).to_pylist()
    assert ids == [None if text is None else [i for word in text for i in pieces[word]] for text in texts]
    sizes = pa.concat_arrays([tokens._sizes_of_texts(part, pieces.get) for part in parts]).to_pylist()
    assert sizes == [None if text is None else len(found) for text, found in zip(texts, ids)]


def test_words_of_texts_with_unusual_characters(spark):
    import wordpiece_brute as WB
    from labelkit.operators.tokens import WordPiece
    # Made up: private-use characters, line and paragraph separators, format characters, unusual spaces.
    texts = ["a\ue000b", "one\u2028two\u2029three", "x\u200by\u00adz", "tab\tno\u00a0break\u3000wide\x85next", "e\u0301-\u00bfq\U0001f600$",
             "a" * 100, "a" * 101, "\ufffd\x00", "unknown\u6f22", "", None]
    pieces = sorted({c for text in texts for c in text or ""} - {"\u6f22"})
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", *pieces, *("##" + c for c in pieces), "two", "##re"]
    vocab = {token: k for k, token in enumerate(tokens)}
    pieced = WordPiece(spark.createDataFrame(list(vocab.items()), "token string, token_id int"))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", pieced.n_tokens("text").alias("n"), pieced.first_ids("text", 4).alias("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id]
        ids = [vocab[token] for token in WB.tokenize(text or "", vocab)]
        assert (row.n, row.ids) == (None if text is None else len(ids), ids[:4]), repr(text)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from labelkit.sources import csv as CSV
    corpus = tables.corpus(spark, os.path.join(data_root(), "odd"))
    path = str(tmp_path / "export")
    CSV.write_csv(corpus.repartition(3), path)
    back, rejects = CSV.read_csv(spark, path, tables.CORPUS_SCHEMA)
    assert rows_of_spark(back) == rows_of_spark(corpus)
    assert rejects.collect() == []


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    from labelkit.sources import csv as CSV
    monkeypatch.setattr(CSV, "ROWS_PER_FILE", 100)
    path = str(tmp_path / "export")
    rows = spark.range(0, 1050, 1, 1).withColumn("text", F.concat(F.lit("line\n,"), "id"))
    CSV.write_csv(rows, path)
    back, rejects = CSV.read_csv(spark, path, rows.schema)
    sizes = back.groupBy(F.col("_metadata.file_path")).agg(F.count("id").alias("n")).collect()
    assert sorted(row.n for row in sizes) == [50] + [100] * 10
    assert rows_of_spark(back) == rows_of_spark(rows) and rejects.collect() == []


def test_split_file_round_trip(spark, tmp_path, used):
    from labelkit.functions import labels as LF
    from labelkit.plans import dataset
    from labelkit.sources import csv as CSV
    path = str(tmp_path / "val.csv")
    rows = used.select("row_id", F.lit("t").alias("abstractText"), LF.vector_text(F.col("labels")).alias("labels"))
    CSV.write_csv(rows, path)
    back = dataset.read_split(spark, path)
    assert rows_of_spark(back.select("row_id", "labels")) == rows_of_spark(used.select("row_id", "labels"))


def test_checkpoint_round_trip_and_missing_epoch(spark, tmp_path):
    from labelkit.sources import checkpoints
    head = tables.head_weights(spark, os.path.join(data_root(), "sf0.001"))
    path = str(tmp_path / "head")
    checkpoints.save_head(head, path)
    assert checkpoints.saved_epochs(spark, path) == [1, 2, 3, 4, 5]
    for epoch in (1, 5):
        back = checkpoints.load_head(spark, path, epoch).select("term", "label_idx", "weight")
        want = head.where(F.col("epoch") == epoch).select("term", "label_idx", "weight")
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert checkpoints.load_codes(spark, path)[10] == "K"
    with pytest.raises(FileNotFoundError):
        checkpoints.load_head(spark, path, 9)


def test_file_order_numbering(spark, tmp_path):
    from labelkit.sources import csv as CSV
    from pyspark.sql import types as T
    # Made-up export without ids, written as two files.
    for i, rows in enumerate([["a\nb", "c"], ["d", "e", "f"]]):
        with open(tmp_path / f"part{i}.csv", "w", encoding="utf-8") as fh:
            fh.write("text\n" + "".join(f'"{r}"\n' for r in rows))
    schema = T.StructType([T.StructField("text", T.StringType())])
    rows, _ = CSV.read_csv(spark, str(tmp_path), schema)
    numbered = CSV.number_in_file_order(rows).orderBy("row_id").collect()
    assert [(r.row_id, r.text) for r in numbered] == [(0, "a\nb"), (1, "c"), (2, "d"), (3, "e"), (4, "f")]

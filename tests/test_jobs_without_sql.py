"""Jobs whose results are not fixed row for row, checked by their laws or by brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_root
from labelkit.plans import corpus, dataset, lengths, splits, tokens
from labelkit.plans.common import kept_texts, used_rows
from labelkit.sources import tables

SF = "sf0.01"


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), SF)


def test_approx_distinct_within_tolerance(spark, d):
    approx = {r.column_name: r.approx_distinct for r in corpus.approx_distinct_texts(spark, d).collect()}
    exact = {r.column_name: r.n_distinct for r in corpus.distinct_counts(spark, d).collect()}
    nonnull = tables.corpus(spark, d).agg(F.count("Title").alias("t"), F.count("abstractText").alias("a")).first()
    for col, limit in (("Title", nonnull.t), ("abstractText", nonnull.a)):
        allowed = 2 if exact[col] < 40 else 0.05 * exact[col]
        assert abs(approx[col] - exact[col]) <= allowed
        assert approx[col] <= limit


def test_approx_percentiles_rank_error(spark, d):
    values = np.sort(np.array([r.n for r in tables.corpus(spark, d).where("abstractText is not null")
                               .select(F.length("abstractText").alias("n")).collect()]))
    n = len(values)
    for r in lengths.approx_length_percentiles(spark, d).collect():
        if r.percentile == 100:
            assert r.value == values[-1]
            continue
        lo = np.searchsorted(values, r.value, "left")
        hi = np.searchsorted(values, r.value, "right")
        target = r.percentile / 100 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_training_batches_laws(spark, d):
    rows = splits.assign_training_batches(spark, d).toPandas()
    n = used_rows(spark, d).count()
    orders = []
    for epoch, part in rows.groupby("epoch"):
        assert sorted(part.position) == list(range(n))
        sizes = part.groupby("batch_id").size()
        assert (sizes.iloc[:-1] == 2).all() and sizes.iloc[-1] in (1, 2)
        orders.append(list(part.sort_values("position").row_id))
    assert len(orders) == 5 and len({tuple(o) for o in orders}) == 5
    again = splits.assign_training_batches(spark, d).toPandas()
    merged = rows.merge(again, on=["row_id", "epoch"])
    assert (merged.position_x == merged.position_y).all()


def test_split_label_balance_laws(spark, d):
    bal = splits.split_label_balance(spark, d).toPandas()
    used = used_rows(spark, d).toPandas()
    n = len(used)
    assert len(bal) == 45
    assert bal.groupby("code").n_rows.sum().eq(n).all()
    for i, code in enumerate("A B C D E F G H I J K L M N Z".split()):
        positives = sum(v[i] for v in used.labels)
        assert bal[bal.code == code].positives.sum() == positives


def test_token_summaries_match_numpy(spark, d):
    import wordpiece_brute as WB
    vocab = {r.token: r.token_id for r in tables.wordpiece_vocab(spark, d).collect()}
    counts = np.array([len(WB.tokenize(r.abstractText, vocab)) for r in kept_texts(spark, d).collect()])
    pct = {r.percentile: r.value for r in tokens.token_length_percentiles(spark, d).collect()}
    for p in (50, 75, 90, 95, 99, 100):
        assert pct[p] == pytest.approx(np.percentile(counts, p))
    rec = tokens.recommend_max_length(spark, d).first()
    assert rec.p95_tokens == pytest.approx(np.percentile(counts, 95))
    assert rec.max_length == min(math.ceil(np.percentile(counts, 95)), 512)
    hist = tokens.token_length_histogram(spark, d).orderBy("bin").collect()
    want, edges = np.histogram(counts, bins=50)
    assert [r.n_rows for r in hist] == list(want)
    assert [r.lower for r in hist] == pytest.approx(list(edges[:-1]))
    cut = tokens.truncation_share(spark, d).first()
    assert cut.n_truncated == int((counts > 98).sum())
    assert cut.tokens_lost == int(np.clip(counts - 98, 0, None).sum())


def test_encode_text_whole_corpus(spark):
    import wordpiece_brute as WB
    d = os.path.join(data_root(), "odd")
    vocab = {r.token: r.token_id for r in tables.wordpiece_vocab(spark, d).collect()}
    got = {r.row_id: (r.input_ids, r.attention_mask) for r in tokens.encode_text(spark, d).collect()}
    for r in kept_texts(spark, d).collect():
        ids = [vocab["[CLS]"]] + [vocab[t] for t in WB.tokenize(r.abstractText, vocab)[:98]] + [vocab["[SEP]"]]
        mask = [1] * len(ids) + [0] * (100 - len(ids))
        assert got[r.row_id] == (ids + [0] * (100 - len(ids)), mask)


def test_prepare_dataset_outputs(spark, d, tmp_path):
    out = str(tmp_path / "prepared")
    result = dataset.prepare_dataset(spark, d, out_dir=out).toPandas()
    used = used_rows(spark, d, ["row_id"]).toPandas()
    assert sorted(result.row_id) == sorted(used.row_id)
    codes = "A B C D E F G H I J K L M N Z".split()
    for r in result.head(50).itertuples():
        assert list(r.labels) == [getattr(r, c) for c in codes]
    n = len(result)
    for name, share in (("train", 0.85), ("val", 0.10), ("tst", 0.05)):
        assert abs((result.split == name).sum() - share * n) <= 2 + 0.01 * n
        text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
            f"{out}/{name}.csv")
        assert text.count() == (result.split == name).sum()
        assert text.select("labels").first()[0].startswith("[")
    vocab = spark.read.parquet(f"{out}/vocabulary").orderBy("label_idx").collect()
    assert [r.code for r in vocab][:3] == ["A", "B", "C"]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() > 0 and quarantine.where("reason is null").count() == 0
    with pytest.raises(ValueError):
        from labelkit.operators import split as SP
        SP.check_fractions(SP.as_fraction(0.5), SP.as_fraction(0.5))


def test_prepare_from_csv_export_equals_parquet(spark, tmp_path):
    from labelkit.sources import csv as CSV
    d = os.path.join(data_root(), "odd")
    CSV.write_csv(tables.corpus(spark, d).repartition(3), str(tmp_path / "export"))
    a = dataset.prepare_dataset(spark, d, out_dir=str(tmp_path / "a"))
    b = dataset.prepare_dataset(spark, d, out_dir=str(tmp_path / "b"), export_path=str(tmp_path / "export"),
                                source_format="csv")
    cols = ["row_id", "abstractText", "meshroot", "labels", "split"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_near_duplicates_match_plain_python(spark):
    import regex
    from collections import defaultdict
    d = os.path.join(data_root(), "odd")
    got = {r.row_id: (r.first_row_id, r.group_size) for r in corpus.near_duplicate_texts(spark, d).collect()}
    groups = defaultdict(list)
    for r in kept_texts(spark, d).collect():
        loose = regex.sub(r"[\s\x1c-\x1f]+", " ", r.abstractText).strip(" ").lower()
        groups[loose].append(r.row_id)
    want = {rid: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for rid in ids}
    assert got == want
    assert len(want) > 0


def test_dropping_columns_equals_keeping_the_others(spark, d):
    from labelkit.plans import corpus

    dropped = corpus.select_columns(spark, d, drop=["Title", "pmid"])
    kept = corpus.select_columns(spark, d, keep=list(reversed(dropped.columns)))
    assert dropped.schema == kept.schema and "Title" not in dropped.columns and "K" not in dropped.columns
    for wrong in ({"drop": ["K"]}, {"keep": ["row_id", "none"]}, {"keep": ["row_id"], "drop": ["A"]}):
        with pytest.raises(ValueError):
            corpus.select_columns(spark, d, **wrong)

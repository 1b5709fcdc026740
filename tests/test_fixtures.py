"""Hand-sized inputs with expected values, covering the awkward cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import SMALL_VOCAB, write_corpus
from labelkit.operators import metrics as M
from labelkit.operators import tokens as TK
from labelkit.plans import corpus, labels, lengths


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_corpus(spark, str(tmp_path_factory.mktemp("small")))


def test_duplicates(spark, small_dir):
    flags = corpus.duplicate_flags(spark, small_dir).collect()
    assert [(r.row_id, r.first_row_id) for r in flags] == [(2, 0)]
    groups = sorted(tuple(r) for r in corpus.duplicate_groups(spark, small_dir).collect())
    assert groups == [(0, 0, 2, True), (2, 0, 2, False)]
    kept = sorted(r.row_id for r in corpus.dedup_abstracts(spark, small_dir).collect())
    assert kept == [0, 1, 3, 4, 5, 6]


def test_label_vocabulary_and_counts(spark, small_dir):
    vocab = labels.label_vocabulary(spark, small_dir).orderBy("label_idx").collect()
    assert [(r.label_idx, r.code, r.n_labels) for r in vocab] == [(0, "A", 4), (1, "B", 4), (2, "K", 4), (3, "Z", 4)]
    counts = {r.code: (r.positives, r.negatives) for r in labels.label_counts_after_dedup(spark, small_dir).collect()}
    assert counts == {"A": (3, 3), "B": (3, 3), "K": (1, 5), "Z": (1, 5)}
    audit = [(r.code, r.positives) for r in labels.audit_indicator_columns(spark, small_dir).collect()]
    assert audit == [("K", 1)]


def test_labelsets(spark, small_dir):
    assert labels.labelset_frequencies(spark, small_dir).count() == 5
    singles = labels.singleton_labelsets(spark, small_dir).collect()
    assert len(singles) == 4 and all(r.n_singletons == 4 for r in singles)


def test_text_lengths(spark, small_dir):
    got = {r.row_id: (r.n_chars, r.n_words) for r in lengths.text_lengths(spark, small_dir).collect()}
    assert got == {0: (17, 3), 1: (24, 4), 3: (17, 3), 4: (14, 3), 5: (6, 3), 6: (4, 1)}
    mean_words = sum(w for _, w in got.values()) / len(got)
    assert mean_words == pytest.approx(2.833333, abs=1e-6)


def test_percentiles_and_histogram(spark, small_dir):
    pct = {(r.measure, r.percentile): r.value for r in lengths.length_percentiles(spark, small_dir).collect()}
    assert [pct[("chars", p)] for p in (50, 75, 90, 95, 99, 100)] == pytest.approx([15.5, 17, 20.5, 22.25, 23.65, 24])
    from labelkit.operators import stats as S
    chars = lengths.text_lengths(spark, small_dir)
    hist = S.histogram(chars, "n_chars", 4).orderBy("bin").collect()
    assert [r.lower for r in hist] == pytest.approx([4, 9, 14, 19])
    assert [r.n_rows for r in hist] == [2, 0, 3, 1]


def test_histogram_single_value(spark):
    from labelkit.operators import stats as S
    df = spark.createDataFrame([(7,), (7,)], "v long")
    hist = S.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.n_rows for r in hist] == [0, 0, 2, 0]
    assert hist[0].lower == pytest.approx(6.5) and hist[-1].upper == pytest.approx(7.5)


def test_label_list_parsing_rejects(spark):
    from labelkit.functions import labels as LF
    # Made-up label cells: valid lists and every malformed shape to reject.
    cells = ["oops", "", None, "['a',]", "('a',)", "[None]", "[['a']]", "['a', \"b\"]", " [ 'x [A]' ] ",
             "['it\\'s [B]']", "[]"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r.i: (r.items, r.err) for r in df.select("i", LF.parse_items("c").alias("items"),
                                                     LF.parse_error("c").alias("err")).collect()}
    for i in range(6):
        assert got[i][0] is None
    assert got[2][1] == "null" and got[0][1] == "malformed"
    assert got[6][0] is None
    assert got[7][0] == ["a", "b"]
    assert got[8][0] == ["x [A]"]
    assert got[9][0] == ["it's [B]"]
    assert got[10][0] == []


def test_codes_reject_names_without_code(spark):
    from labelkit.operators import labels as L
    df = spark.createDataFrame([(1, "['plain', 'x [A]']"), (2, "['x [A]', 'y  [B]']")], "row_id long, m string")
    got = {r.row_id: (r.codes, r.error) for r in L.label_codes(df, "m", ["row_id"]).collect()}
    assert got[1] == (None, "no_code")
    assert got[2] == (["A", "B"], None)


def test_scored_rows_metrics(spark):
    # Made-up logits and truths for three labels.
    rows = [(0, [2.0, -1.0, -3.0], [1, 0, 0]), (1, [0.3, 1.5, -2.0], [0, 1, 0]),
            (2, [0.0, -0.5, -1.0], [1, 1, 0]), (3, [-2.0, -2.0, -2.0], [0, 0, 0]),
            (4, [1.0, -1.0, -4.0], [1, 1, 0])]
    df = spark.createDataFrame(rows, "row_id long, logits array<double>, labels array<int>").withColumn("g", F.lit(1))
    codes = ["A", "B", "C"]
    preds = [r.p for r in df.orderBy("row_id").select(M.prediction_text("logits", codes).alias("p")).collect()]
    assert preds == ["A", "A,B", "", "", "A"]
    per = {r.code: (r.tp, r.fp, r.fn, r.tn) for r in M.confusion(df, ["g"], codes=codes).collect()}
    assert per == {"A": (2, 1, 1, 1), "B": (1, 0, 2, 2), "C": (0, 0, 0, 5)}
    macro = M.macro(M.confusion(df, ["g"], codes=codes), ["g"]).first()
    assert (macro.precision, macro.recall, macro.f1) == pytest.approx((0.555556, 0.333333, 0.388889), abs=1e-6)
    loss = M.mean_loss(df, ["g"], k=3).first().loss
    assert loss == pytest.approx(0.378494, abs=1e-6)
    batched = M.batch_mean_loss(df, ["g"], "row_id", 2, k=3).first()
    assert batched.loss == pytest.approx(0.406783, abs=1e-6) and batched.n_batches == 3


def test_loss_does_not_overflow(spark):
    df = spark.createDataFrame([([1000.0], [0]), ([-1000.0], [1])], "logits array<double>, labels array<int>")
    vals = [r.v for r in df.select(M.row_loss("logits", "labels", 1).alias("v")).collect()]
    assert vals == pytest.approx([1000.0, 1000.0])


def test_wordpiece_small_vocabulary(spark):
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(SMALL_VOCAB)], "token_id int, token string")
    texts = spark.createDataFrame([(0, "Sample text."), (1, "Sample text. unaffable sample"), (2, " ")],
                                  "row_id long, t string")
    counts = {r.row_id: r.n_tokens for r in TK.token_lengths(texts, "row_id", "t", vocab).collect()}
    assert counts == {0: 3, 1: 7, 2: 0}
    enc = {r.row_id: (r.input_ids, r.attention_mask) for r in TK.encode_text(texts, "row_id", "t", vocab, 6).collect()}
    assert enc[0] == ([2, 5, 6, 7, 3, 0], [1, 1, 1, 1, 1, 0])
    assert enc[1] == ([2, 5, 6, 7, 8, 3], [1, 1, 1, 1, 1, 1])
    assert enc[2] == ([2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0])

    def lengths(**choices) -> list[tuple[int, int]]:
        rows = TK.encode_text(texts, "row_id", "t", vocab, 6, **choices).collect()
        return [(len(r.input_ids), sum(r.attention_mask)) for r in sorted(rows)]

    assert lengths(padding=False) == [(5, 5), (6, 6), (2, 2)]
    assert lengths(truncation=False) == [(6, 5), (9, 9), (6, 2)]
    assert lengths(padding=False, truncation=False) == [(5, 5), (9, 9), (2, 2)]


def test_label_vector_text(spark):
    from labelkit.functions import vectors as VF
    df = spark.createDataFrame([("[0 1 0]",), ("'[1 0\n 1]'",)], "v string")
    assert [r.x for r in df.select(VF.parse_vector("v", 3).alias("x")).collect()] == [[0, 1, 0], [1, 0, 1]]
    for bad in ["[0 ... 1]", "[0, 1, 0]", "[0 1]", "[0 1 x]"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "v string").select(VF.parse_vector("v", 3)).collect()


def test_requests_status(spark):
    from labelkit.plans.linear import predict_requests
    from labelkit.operators import linear as LN
    # Made-up requests and a two-term head.
    weights = spark.createDataFrame([(1, "", i, -0.5) for i in range(15)] + [(1, "Sample", 0, 1.0)],
                                    "epoch int, term string, label_idx int, weight double")
    reqs = spark.createDataFrame([(1, "Sample text."), (2, ""), (3, " "), (4, None), (1, "Sample text.")],
                                 "request_id long, texts string")
    got = {r.request_id: (r.status, r.prediction) for r in predict_requests(reqs, LN.wide_weights(weights)).collect()}
    assert got == {1: ("ok", "A"), 2: ("empty_input", None), 3: ("ok", ""), 4: ("empty_input", None)}

"""Label-list parsing agrees with Python's literal parser on generated lists."""

from __future__ import annotations

import ast

from hypothesis import given, settings
from hypothesis import strategies as st

from labelkit.functions import labels as LF
from labelkit.functions import vectors as VF

# Item text drawn from characters that stress quoting: both quotes, backslash,
# brackets, commas, spaces and a few non-ASCII letters (made up for the test).
ITEM = st.text(alphabet=list("ab Z[],'\"\\é±Σ"), max_size=12)
LISTS = st.lists(st.lists(ITEM, max_size=5), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(LISTS)
def test_parser_matches_literal_eval(spark, lists):
    cells = [repr(items) for items in lists]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r.i: r.items for r in df.select("i", LF.parse_items("c").alias("items")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == ast.literal_eval(cell), cell


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=15, max_size=15), min_size=1, max_size=50))
def test_vector_text_round_trip(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "v array<int>")
    back = df.select(VF.parse_vector(LF.vector_text(df["v"]), 15).alias("w")).collect()
    assert [r.w for r in back] == vectors


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 8).flatmap(lambda k: st.tuples(
    st.just(k),
    st.dictionaries(st.tuples(*[st.integers(0, 1)] * k), st.sampled_from([1, 2, 3, 10, 50, 300, 2000]),
                    min_size=1, max_size=40),
    st.sampled_from(["0.15", "0.1", "0.05", "0.5"]))))
def test_quotas_hold_share_tolerances(case):
    import math
    from fractions import Fraction

    from labelkit.operators.split import holdout_quotas
    k, sets, share = case
    f = Fraction(share)
    n = sum(sets.values())
    quotas = holdout_quotas(sets, f, math.ceil(f * n))
    assert all(0 <= quotas[s] <= sets[s] for s in sets)
    assert abs(sum(quotas.values()) - math.ceil(f * n)) <= 2 + 0.01 * n
    for j in range(k):
        positives = sum(c for s, c in sets.items() if s[j])
        held = sum(quotas[s] for s in sets if s[j])
        assert abs(held - float(f) * positives) <= 2 + 0.01 * positives


VALUES = st.lists(st.one_of(st.integers(0, 5), st.integers(0, 10_000_000), st.just(7)), min_size=1, max_size=300)


@settings(max_examples=12, deadline=None)
@given(VALUES)
def test_exact_percentiles_match_numpy(spark, values):
    import numpy as np

    from labelkit.operators import stats
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ps = [0.0, 5.0, 50.0, 95.0, 99.0, 100.0]
    got = {r.percentile: r.value for r in stats.exact_percentiles(df, "v", ps).collect()}
    for p in ps:
        assert abs(got[p] - float(np.percentile(values, p))) <= 1e-6 * max(1.0, abs(float(np.percentile(values, p))))


@settings(max_examples=12, deadline=None)
@given(VALUES, st.integers(1, 60))
def test_histogram_matches_numpy(spark, values, bins):
    import numpy as np

    from labelkit.operators import stats
    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = stats.histogram(df, "v", bins).orderBy("bin").collect()
    want, edges = np.histogram(values, bins=bins)
    assert [r.n_rows for r in rows] == list(want)
    assert [r.lower for r in rows] == [float(e) for e in edges[:-1]] or all(
        abs(r.lower - e) <= 1e-6 * max(1.0, abs(e)) for r, e in zip(rows, edges[:-1]))


TEXTS = st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "hot", "x\ny"]), st.text(max_size=3)),
                 min_size=1, max_size=200)


@settings(max_examples=10, deadline=None)
@given(TEXTS)
def test_duplicate_operators_match_pandas(spark, texts):
    import pandas as pd

    from labelkit.operators import dedup
    # Made-up rows in a shuffled id order, so file order is not physical order.
    ids = list(range(len(texts)))[::-1]
    pdf = pd.DataFrame({"row_id": ids, "t": texts}).sort_values("row_id")
    df = spark.createDataFrame(list(zip(ids, texts)), "row_id long, t string").repartition(4)
    kept = sorted(r.row_id for r in dedup.keep_first(df, "t", "row_id").collect())
    assert kept == sorted(pdf.drop_duplicates(subset=["t"], keep="first").row_id)
    flagged = sorted(r.row_id for r in dedup.flag_duplicates(df, "t", "row_id").collect())
    assert flagged == sorted(pdf[pdf.duplicated(subset=["t"], keep="first")].row_id)
    members = sorted(r.row_id for r in dedup.duplicate_groups(df, "t", "row_id").collect())
    nonnull = pdf[pdf.t.notna()]
    assert members == sorted(nonnull[nonnull.duplicated(subset=["t"], keep=False)].row_id)

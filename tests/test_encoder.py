"""Encoder inference runs an exported ONNX graph on every text, batch by batch."""

from __future__ import annotations

import numpy as np
import pytest

from fixtures import SMALL_VOCAB
from onnx_graph import write_mean_embedding_model

ort = pytest.importorskip("onnxruntime")


def test_encoder_logits_match_numpy(spark, tmp_path):
    from labelkit.operators import encoder
    # Made-up embedding table and texts.
    rng = np.random.default_rng(0)
    table = rng.normal(size=(len(SMALL_VOCAB), 15))
    path = str(tmp_path / "tiny.onnx")
    write_mean_embedding_model(path, table)
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(SMALL_VOCAB)], "token_id int, token string")
    texts = spark.createDataFrame([(0, "Sample text."), (1, "Sample text. unaffable sample"), (2, " "), (3, None)],
                                  "row_id long, t string")
    got = {r.row_id: r.logits for r in encoder.encoder_logits(texts, "row_id", "t", vocab, path, 6).collect()}
    assert sorted(got) == [0, 1, 2]
    expected_ids = {0: [2, 5, 6, 7, 3], 1: [2, 5, 6, 7, 8, 3], 2: [2, 3]}
    for rid, ids in expected_ids.items():
        want = table[ids].astype(np.float32).mean(axis=0)
        assert np.allclose(got[rid], want, atol=1e-5)


def test_model_runs_on_few_texts_at_once():
    import pyarrow as pa

    from labelkit.operators import encoder
    sizes = []

    def run(ids, mask):
        sizes.append(len(ids))
        return np.stack([ids.sum(axis=1), mask.sum(axis=1)], axis=1).astype(np.float32)

    ids = [[k, k + 1, k + 2] for k in range(1000)]
    got = encoder._run_in_parts(run, pa.array(ids, pa.list_(pa.int32())), pa.array([[1, 1, 0]] * 1000, pa.list_(pa.int32())))
    assert got.to_pylist() == [[3.0 * k + 3, 2.0] for k in range(1000)]
    assert max(sizes) <= encoder.TEXTS_PER_RUN and sum(sizes) == 1000

"""Every job that has expected-result SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from frames import assert_same, data_root
from labelkit.plans import corpus, evaluation, labels, lengths, linear, requests, splits

CASES = [
    (labels, "label_counts_after_dedup"), (labels, "parse_label_lists"), (labels, "label_vocabulary"),
    (labels, "rows_with_label"), (labels, "audit_indicator_columns"), (labels, "indicator_mismatches"),
    (labels, "multi_hot_encode"), (labels, "pack_label_vectors"), (labels, "labelset_frequencies"),
    (labels, "singleton_labelsets"), (labels, "label_cooccurrence"), (labels, "vocabulary_drift_check"),
    (labels, "label_codes"), (labels, "label_cardinality"), (labels, "label_list_quarantine"),
    (labels, "restore_lost_labels"),
    (corpus, "select_columns"), (corpus, "preview_rows"), (corpus, "lookup_rows_by_id"), (corpus, "describe_numeric"),
    (corpus, "distinct_counts"), (corpus, "duplicate_flags"), (corpus, "duplicate_groups"),
    (corpus, "dedup_abstracts"), (corpus, "uniqueness_check"), (corpus, "duplicate_label_conflicts"),
    (corpus, "corpus_analysis_report"), (corpus, "column_profile"),
    (lengths, "text_lengths"), (lengths, "length_percentiles"), (lengths, "length_histograms"),
    (lengths, "term_document_frequency"),
    (evaluation, "threshold_predictions"), (evaluation, "bce_loss"), (evaluation, "batch_mean_loss"),
    (evaluation, "per_label_confusion"), (evaluation, "epoch_history"), (evaluation, "best_epoch"),
    (evaluation, "evaluate_checkpoint"), (evaluation, "suspect_labels"),
    (linear, "score_abstracts_linear"), (linear, "serve_predictions"), (linear, "checkpoint_roundtrip"),
    (linear, "linear_head_epoch_metrics"),
    (splits, "assign_eval_batches"), (requests, "request_log_report"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_expected_sql(spark, module, name, folder):
    data_dir = os.path.join(data_root(), folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, data_dir), data_dir, sql)

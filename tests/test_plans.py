"""Physical-plan checks: JVM-only label work, pruned scans, pushed filters, partial aggregation."""

from __future__ import annotations

import os
import re

import pytest

from frames import data_root
from labelkit.plans import corpus, evaluation, labels, lengths, linear


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


JVM_ONLY = [
    (labels, "label_counts_after_dedup"), (labels, "label_vocabulary"), (labels, "multi_hot_encode"),
    (labels, "labelset_frequencies"), (labels, "label_cooccurrence"), (labels, "parse_label_lists"),
    (corpus, "duplicate_flags"), (corpus, "duplicate_groups"), (corpus, "dedup_abstracts"),
    (corpus, "describe_numeric"), (corpus, "column_profile"), (lengths, "text_lengths"),
    (evaluation, "per_label_confusion"), (linear, "score_abstracts_linear"), (linear, "serve_predictions"),
]


@pytest.mark.parametrize("module,name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_evaluation(spark, d, module, name):
    plan = plan_of(getattr(module, name)(spark, d))
    for node in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_label_job_reads_only_needed_columns(spark, d):
    plan = plan_of(labels.label_counts_after_dedup(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "Title" not in read_schema and "meshMajor" not in read_schema
    assert "abstractText" in read_schema and "meshroot" in read_schema


def test_dedup_aggregates_map_side(spark, d):
    plan = plan_of(corpus.dedup_abstracts(spark, d))
    assert "partial_min_by" in plan


def test_epoch_filter_reaches_the_scan(spark, d):
    plan = plan_of(evaluation.threshold_predictions(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "EqualTo(epoch,5)" in scan


def test_scoring_joins_the_head_by_broadcast(spark, d):
    plan = plan_of(linear.score_abstracts_linear(spark, d))
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan


@pytest.mark.parametrize("module,name", [
    (labels, "label_counts_after_dedup"), (labels, "labelset_frequencies"), (labels, "pack_label_vectors"),
    (corpus, "duplicate_flags"), (corpus, "duplicate_groups"), (corpus, "uniqueness_check"),
    (corpus, "distinct_counts")], ids=lambda v: v if isinstance(v, str) else "")
def test_texts_are_not_shuffled(spark, d, module, name):
    df = getattr(module, name)(spark, d)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchanges and not any(re.search(r"[\[ ]abstractText#\d+[,\]]", columns) for columns in exchanges)

"""The command-line runner resolves a job, passes parameters and stores the result."""

from __future__ import annotations

import os

import pytest

from frames import data_root
from labelkit.__main__ import main, parse_args, resolve


def test_parse_and_resolve():
    args = parse_args(["plans.labels:rows_with_label", "--data", "d", "--out", "o", "--param", "label=x [A]"])
    assert args.param == ["label=x [A]"]
    assert resolve("plans.labels:rows_with_label").__name__ == "rows_with_label"


def test_runs_a_job_and_refuses_to_overwrite(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "counts")
    main(["plans.lengths:length_percentiles", "--data", d, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == 12
    main(["plans.corpus:preview_rows", "--data", d, "--out", str(tmp_path / "head"), "--param", "n=3"], spark=spark)
    assert spark.read.parquet(str(tmp_path / "head")).count() == 3
    with pytest.raises(Exception):
        main(["plans.lengths:length_percentiles", "--data", d, "--out", out], spark=spark)

"""Run one job and store its result.

``python -m labelkit MODULE:JOB --data DIR --out PATH``, or with
``spark-submit --py-files labelkit.zip labelkit/__main__.py MODULE:JOB ...``.

``MODULE`` is relative to the package (for example ``plans.labels``), ``JOB``
a function ``job(spark, data_dir, **params)``. Extra ``--param name=value``
pairs are passed as keyword arguments (integers and floats are converted).
The result is written as Parquet (or CSV with ``--format csv``); an existing
output path is an error, never overwritten.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="labelkit", description="Run one labelkit job and store its result.")
    parser.add_argument("job", help="MODULE:FUNCTION, for example plans.labels:label_counts_after_dedup")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    return parser.parse_args(argv)


def resolve(job: str):
    module_name, _, function_name = job.partition(":")
    module = importlib.import_module(f"labelkit.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None, spark=None) -> None:
    args = parse_args(argv)
    from labelkit.session import build_session

    spark = spark or build_session()
    params = dict(p.split("=", 1) for p in args.param)
    result = resolve(args.job)(spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.format == "csv":
        from labelkit.sources.csv import write_csv
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

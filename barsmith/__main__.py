"""Run one job from the command line.

    python -m barsmith JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name of ``barsmith.plans`` (for example ``symbol_report`` or
``ingest_responses_to_raw``); DATA_DIR holds the Parquet tables. With
``--out`` the result is written as Parquet, otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from barsmith.plans import adhoc, bars, ingest, messages, reports, requests, streams, training

MODULES = [reports, bars, ingest, messages, training, requests, streams, adhoc]


def _is_job(module, name: str, value) -> bool:
    """A public function of ``module`` taking (spark, data_dir, ...)."""
    if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
        return False
    params = list(inspect.signature(value).parameters)
    return params[:2] == ["spark", "data_dir"]


def find_job(name: str):
    for module in MODULES:
        value = getattr(module, name, None)
        if value is not None and _is_job(module, name, value):
            return value
    return None


def job_names() -> list[str]:
    return sorted({name for module in MODULES for name, value in vars(module).items() if _is_job(module, name, value)})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m barsmith", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name; omit to list them")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; by default the session's own")
    parser.add_argument(
        "--input-gb", type=float, help="size of the input; sizes shuffle partitions for a cluster run"
    )
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    from pyspark.sql import SparkSession

    from barsmith.session import cluster_settings

    builder = SparkSession.builder.appName(f"barsmith-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    if args.input_gb:
        for key, value in cluster_settings(int(args.input_gb * 1024**3)).items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point, for ``spark-submit`` or a scheduler.

    spark-submit --py-files clinicflow.zip clinicflow/cli.py hourly_refresh /data/practice --root hdfs:///lake/practice
    python -m clinicflow.cli monthly_payer_mix /data/practice --output /reports/payer_mix

Runs one job on a source snapshot. A report's rows are written as Parquet to
``--output`` (replacing an earlier copy); ``--preview N`` shows the first N instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans import completeness, dashboard, jobs, pipeline, release
from clinicflow.streaming import appointments as streaming


def available_jobs() -> dict:
    out = {}
    for module in (jobs, pipeline, completeness, dashboard, release, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            returns_rows = signature.return_annotation in ("DataFrame", DataFrame)
            params = list(signature.parameters)
            public = fn.__module__ == module.__name__ and not name.startswith("_")
            if public and returns_rows and params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(
        prog="clinicflow",
        description=__doc__.split("\n\n")[0],
        epilog="jobs: " + ", ".join(sorted(registry)),
    )
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="the job to run (listed below)")
    parser.add_argument("source_dir", help="folder with one Parquet table per source table")
    parser.add_argument("--root", help="table root for publishing jobs (default: inside the warehouse directory)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (default: today)")
    parser.add_argument("--since", type=dt.date.fromisoformat, help="start date for averages, or of the changes to refresh")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write the job's rows here as Parquet")
    target.add_argument("--preview", type=int, metavar="N", help="only show the first N rows")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for name, value in (("root", args.root), ("as_of", args.as_of), ("since", args.since)):
        if value is not None and name in params:
            kwargs[name] = value
    spark = SparkSession.builder.appName(f"clinicflow-{args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"Preview of at most {args.preview} rows:")
        result.show(args.preview, truncate=False)


if __name__ == "__main__":
    main()

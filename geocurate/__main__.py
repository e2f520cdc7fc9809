"""Command line: run one job over a snapshot folder.

    spark-submit --py-files geocurate.zip geocurate/__main__.py curate_snapshot /data/snapshot
    python -m geocurate audit_report /data/snapshot --output /data/reports/audit --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from geocurate import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geocurate", description="Run one curation job over a snapshot folder.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir", help="folder holding <layer>.parquet tables")
    parser.add_argument("--output", help="write the job's result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"geocurate-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=60)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ``python -m tapline {build,run,list} ...``."""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _job_names():
    from tapline import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tapline", description="Transit fare analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="full-refresh build of the marts")
    b.add_argument("source_dir")
    b.add_argument("--warehouse", help="storage root for published tables")
    b.add_argument("--lenient", action="store_true", help="log error-level rule failures instead of failing")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("source_dir")
    r.add_argument("--output", help="write the result as Parquet here instead of printing")
    r.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    spark = SparkSession.builder.appName("tapline").getOrCreate()
    from tapline import jobs
    from tapline.plans.build import build, mart_row_counts
    from tapline.sources.tables import read_table, read_taps, table_path
    from tapline.storage import Warehouse

    if args.command == "build":
        result = build(
            spark,
            read_taps(spark, table_path(args.source_dir, "taps")),
            read_table(spark, args.source_dir, "stops"),
            read_table(spark, args.source_dir, "corridors"),
            warehouse=Warehouse(spark, args.warehouse),
            fail_on_error=not args.lenient,
        )
        mart_row_counts(result).show()
        return 0
    if args.job not in _job_names():
        print(f"unknown job {args.job}; see `python -m tapline list`", file=sys.stderr)
        return 2
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

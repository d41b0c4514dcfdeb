"""Command line: run one ready-made job on a landing folder.

    python -m tillroll daily_sales /data/landing --output /data/out/daily

Jobs that keep tables, such as ``run_all_layers``, take their folder as ``--target``.
Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing what was there).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll.plans import reports


def jobs() -> dict:
    """The ready-made jobs by name: functions of (spark, landing folder), some with a folder for their tables (``target``)."""
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and [*inspect.signature(fn).parameters][:2] == ["spark", "root"]}


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job on a landing folder.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("landing", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--target", help="folder for the tables that the job keeps, where a stopped run resumes")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.target and "target" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --target")
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    result = known[args.job](spark, args.landing, **({"target": args.target} if args.target else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

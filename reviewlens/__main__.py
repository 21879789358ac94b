"""Command line: run one job over a table folder and write its result.

    python -m reviewlens <job> <tables_dir> <output_dir> [--format parquet|csv] [--show N]

``<job>`` is any function of ``reviewlens.plans.jobs`` taking (spark, tables_dir);
``report_suite`` writes its CSV folders under ``<output_dir>`` itself.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reviewlens.plans import jobs


def runnable_jobs() -> dict:
    """Job functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="reviewlens", description="Run a review analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding review_tsv.parquet, category_catalog.parquet, ...")
    parser.add_argument("output_dir", help="where the result is written (must not exist yet)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    if args.job == "report_suite":
        result = jobs.report_suite(spark, args.tables_dir, args.output_dir)
    else:
        result = available[args.job](spark, args.tables_dir)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output_dir)
        else:
            writer.parquet(args.output_dir)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run the batch job or write one named result as Parquet.

    python -m shoplytics batch-job --data /data/shop --output /out/shop
    python -m shoplytics query top_products --data /data/shop --output /out/top
    python -m shoplytics list

On a cluster, submit this file with spark-submit (shipping the package with
--py-files) and the same arguments.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplytics import queries
from shoplytics.functions.times import today
from shoplytics.plans import batch_job
from shoplytics.sources.storage import scratch_dir
from shoplytics.sources.tables import Tables, read_csv_table, write_parquet


def _named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplytics")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("batch-job", help="clean the four tables and write the eight results")
    job.add_argument("--data", required=True, help="folder with the shop's Parquet tables")
    job.add_argument("--output", required=True, help="folder receiving one sub-folder per result")
    job.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="of the input tables")
    job.add_argument("--as-of", default=today(), help="last day of the trend, today by default")
    for name in batch_job.OUTPUTS:
        job.add_argument(f"--{name.replace('_', '-')}", metavar="FOLDER", help="where to write this result instead")
    job.add_argument("--trending-days", type=int, default=batch_job.JobSettings.trending_days)
    job.add_argument("--top-n-per-category", type=int, default=batch_job.JobSettings.top_n_per_category)
    job.add_argument("--top-k-pairs", type=int, default=batch_job.JobSettings.top_k_pairs)
    job.add_argument("--top-n-products", type=int, default=batch_job.JobSettings.top_n_products)
    job.add_argument("--top-value-percent", type=int, default=batch_job.JobSettings.top_value_percent)
    one = sub.add_parser("query", help="write one named result as Parquet")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--output", required=True)
    sub.add_parser("list", help="list the named results")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_named_queries()):
            print(name)
        return
    spark = SparkSession.builder.appName("shoplytics").getOrCreate()
    if args.command == "batch-job":
        settings = batch_job.JobSettings(
            as_of=args.as_of,
            trending_days=args.trending_days,
            top_n_per_category=args.top_n_per_category,
            top_k_pairs=args.top_k_pairs,
            top_n_products=args.top_n_products,
            top_value_percent=args.top_value_percent,
        )
        names = ("customers", "products", "purchases", "browsing")
        if args.format == "csv":
            tables = {n: read_csv_table(spark, f"{args.data}/{n}.csv", n) for n in names}
        else:
            t = Tables(spark, args.data)
            tables = {n: t[n] for n in names}
        paths = batch_job.default_output_paths(args.output)
        paths |= {n: getattr(args, n) for n in batch_job.OUTPUTS if getattr(args, n)}
        counts = batch_job.run_batch_job(
            spark,
            tables,
            paths,
            scratch_dir(spark, "batch-job-staging"),
            settings,
        )
        counts.show(truncate=False)
    else:
        write_parquet(_named_queries()[args.name](spark, args.data), args.output)


if __name__ == "__main__":
    main()

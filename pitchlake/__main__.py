"""Command line: run the lake, one job or the dashboard's export over a folder of source tables.

    python -m pitchlake lake --tables /data/raw --root /lake/football [--resume]
    python -m pitchlake job league_season_stats --tables /data/raw [--show 20] [--save /gold/leagues]
    python -m pitchlake dashboard --tables /data/raw --to /exports/dashboard
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pitchlake.plans import jobs
from pitchlake.plans.inputs import SourceFolder
from pitchlake.plans.lake import run_lake
from pitchlake.sources.lake import read_table, write_table


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the lake or one job."""
    parser = argparse.ArgumentParser(prog="pitchlake")
    sub = parser.add_subparsers(dest="command", required=True)
    lake = sub.add_parser("lake", help="build all 21 lake tables")
    lake.add_argument("--tables", required=True, help="folder of <table>.parquet sources")
    lake.add_argument("--root", required=True, help="lake root folder")
    lake.add_argument("--resume", action="store_true", help="continue a stopped run")
    job = sub.add_parser("job", help="run one job and show its result")
    job.add_argument("name", choices=sorted(n[:-4] for n in dir(jobs) if n.endswith("_job")))
    job.add_argument("--tables", required=True, help="folder of <table>.parquet sources")
    job.add_argument("--show", type=int, default=20, help="rows to print")
    job.add_argument("--save", help="folder of a table to replace with the result")
    dashboard = sub.add_parser("dashboard", help="write the dashboard's tables")
    dashboard.add_argument("--tables", required=True, help="folder of <table>.parquet sources")
    dashboard.add_argument("--to", required=True, help="folder to write them to")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pitchlake-{args.command}").getOrCreate()
    if args.command == "lake":
        inputs = SourceFolder(spark, args.tables).inputs()
        run_lake(spark, inputs, args.root, resume=args.resume).show(30, truncate=False)
    elif args.command == "dashboard":
        jobs.dashboard_export_job(spark, args.tables, args.to).show(truncate=False)
    else:
        result = getattr(jobs, f"{args.name}_job")(spark, args.tables)
        if args.save:
            write_table(result, args.save)
            result = read_table(spark, args.save)
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

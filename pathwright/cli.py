"""Command-line entry for the journey jobs, for use with ``spark-submit``:

    spark-submit --py-files pathwright.zip pathwright/cli.py incremental-load \\
        --source /raw/page_views --rules /config/virtual_page_rules --dest /lake/journeys \\
        --start 2026-03-15
    python -m pathwright.cli preview --source ... --rules ... --rows 200
    python -m pathwright.cli backfill --source ... --rules ... --dest ... --first 2026-03-01 --last 2026-03-28
    python -m pathwright.cli sync --lake /lake/journeys --table analytics.journeys --start 2026-03-10 --end 2026-03-20

Sources are Parquet folders or files, or with ``--csv`` tracking CSV exports, whose bad records go to
``--rejected``. ``incremental-load`` also keeps the view and session tables if ``--views`` and
``--sessions`` name them. The session comes from ``SparkSession.builder``, so
cluster settings are whatever ``spark-submit`` passes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathwright.operators import journeys
from pathwright.plans import journey_load
from pathwright.sources import csv


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pathwright", description="journey jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    def with_sources(p):
        p.add_argument("--source", required=True, help="page hits (Parquet)")
        p.add_argument("--rules", required=True, help="virtual page rules (Parquet)")
        p.add_argument("--csv", help="column types of a CSV source, such as 'hit_id bigint, ...'")
        p.add_argument("--rejected", help="where bad CSV records go")
        return p

    load = with_sources(sub.add_parser("incremental-load", help="rebuild the lake table from a date"))
    load.add_argument("--dest", required=True)
    load.add_argument("--start", required=True, help="yyyy-MM-dd")
    load.add_argument("--views", help="view-level table to keep up to date")
    load.add_argument("--sessions", help="session-level table to keep up to date")
    back = with_sources(sub.add_parser("backfill", help="one incremental load per day, oldest first"))
    back.add_argument("--dest", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    prev = with_sources(sub.add_parser("preview", help="dry run: print journey rows, write nothing"))
    prev.add_argument("--rows", type=int, default=200)
    sync = sub.add_parser("sync", help="publish lake days to a warehouse table")
    sync.add_argument("--lake", required=True)
    sync.add_argument("--table", required=True)
    sync.add_argument("--start", required=True)
    sync.add_argument("--end", default=None)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pathwright-{args.job}").getOrCreate()
    if args.job == "sync":
        dropped = journey_load.warehouse_sync(spark, args.lake, args.table, args.start, args.end)
        print(f"dropped {dropped} warehouse days, appended the lake rows")
        return 0
    rules = spark.read.parquet(args.rules)
    if args.csv:
        text = csv.read_text_csv(spark, args.source, recursive=True)
        hits, rejected = csv.typed(text, StructType.fromDDL(args.csv))
        if args.rejected:
            rejected.write.mode("overwrite").parquet(args.rejected)
        elif not rejected.isEmpty():
            raise ValueError("the CSV source has bad records: name a folder for them with --rejected")
    else:
        hits = spark.read.parquet(args.source)
    if args.job == "incremental-load" and args.views and args.sessions:
        journey_load.load_all_tables(spark, hits, rules, args.dest, args.views, args.sessions, args.start)
        print(f"brought three tables up to date from {args.start}")
    elif args.job == "incremental-load":
        days = journey_load.incremental_load(spark, hits, rules, args.dest, args.start)
        print(f"wrote {len(days)} days from {args.start}")
    elif args.job == "backfill":
        runs = journey_load.backfill_by_day(spark, hits, rules, args.dest, args.first, args.last)
        print(f"ran {runs} daily loads")
    else:
        order = [F.col(c).asc_nulls_first() for c in (journeys.SESSION, *journeys.JOURNEY_ORDER)]
        journeys.journey_transform(hits, rules).orderBy(*order).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: load a window from a broker or a stored log, run any job, or maintain a table.

    python -m logferry load-topic --servers broker:9092 --spec orders.json --warehouse DIR \\
        --start 2025-02-05T00:00:00 --end 2025-02-05T00:10:00
    python -m logferry load-window --tables DIR --warehouse DIR --topic shop.orders \\
        --start 2025-02-05T00:00:00 --end 2025-02-12T00:00:00
    python -m logferry run current_table_files --tables DIR --out DIR
    python -m logferry maintain --table lake.raw.shop_orders
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict

from pyspark.sql import SparkSession

from logferry.plans import decode_jobs, ingest, log_jobs, maintenance, schedule
from logferry.plans.load import LoadResult, load_from_broker, load_window
from logferry.session import build_session
from logferry.sinks.tables import Lake, maintain
from logferry.specs import spec_from_json
from logferry.streaming import jobs as stream_jobs
from logferry.tables import Tables

JOB_MODULES = (ingest, decode_jobs, log_jobs, maintenance, schedule, stream_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m logferry")
    sub = parser.add_subparsers(dest="command", required=True)
    topic = sub.add_parser("load-topic", help="load one arrival window of a live topic into its table")
    topic.add_argument("--servers", required=True, help="bootstrap servers of the Kafka broker")
    topic.add_argument("--spec", required=True, help="file holding the job spec as JSON, in any store Spark reads")
    window = sub.add_parser("load-window", help="load one arrival window of a stored log into its table")
    window.add_argument("--tables", required=True, help="folder with log_records and topic_specs")
    window.add_argument("--topic", required=True)
    for load in (topic, window):
        load.add_argument("--warehouse", required=True, help="root folder of the lake tables")
        load.add_argument("--table", default=None, help="target table, if not the one the spec names")
        load.add_argument("--start", required=True, help="window start, ISO time in UTC")
        load.add_argument("--end", required=True, help="window end, ISO time in UTC")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    upkeep = sub.add_parser("maintain", help="merge small files; on an Iceberg catalog also expire and clean up")
    upkeep.add_argument("--table", required=True)
    for command in (topic, window, run, upkeep):
        command.add_argument("--master", default=None)
    return parser


def load(spark: SparkSession, args: argparse.Namespace) -> LoadResult:
    lake = Lake(spark, args.warehouse)
    if args.command == "load-topic":
        text = spark.read.text(args.spec, wholetext=True).first()[0]
        return load_from_broker(spark, args.servers, spec_from_json(spark, text), args.start, args.end, lake, args.table)
    t = Tables(spark, args.tables)
    return load_window(spark, t.log, t.specs, args.topic, args.start, args.end, lake, args.table)


def main(argv: list[str] | None = None) -> int:
    args = arguments().parse_args(argv)
    spark = build_session(args.master or "local[*]")
    if args.command == "run":
        find_job(args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.command == "maintain":
        maintain(Lake(spark), args.table)
    else:
        result = load(spark, args)
        print(json.dumps(asdict(result)))
        return 0 if result.status in ("loaded", "empty") else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

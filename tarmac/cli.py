"""Command-line entry points for the batch jobs, for use with spark-submit.

    spark-submit --py-files tarmac.zip tarmac/__main__.py analysis --tables DIR --out DIR
    python -m tarmac analysis --tables DIR --out DIR
    python -m tarmac analysis --csv flights.csv --out DIR
    python -m tarmac ingest  --tables DIR --out DIR
    python -m tarmac train   --tables DIR --models DIR
    python -m tarmac score   --tables DIR --model DIR/logistic --out DIR
    python -m tarmac refresh --tables DIR --state DIR --cutoff "2025-01-01 00:00:00.000000"
    python -m tarmac query   NAME --tables DIR --out DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever spark-submit or spark-defaults provide.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac", description="Airline punctuality jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("analysis", help="clean flight reports once and write the four delay reports as CSV")
    src = a.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of parquet tables")
    src.add_argument("--csv", help="flight reports as CSV with a header line")
    a.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="validate reports, quarantine bad ones, write clean ones by month")
    i.add_argument("--tables", required=True)
    i.add_argument("--out", required=True)
    t = sub.add_parser("train", help="fit, evaluate and save both late-departure classifiers")
    src = t.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of parquet tables")
    src.add_argument("--csv", help="flight reports as CSV with a header line")
    t.add_argument("--models", required=True)
    s = sub.add_parser("score", help="score upcoming flights with a saved bundle")
    s.add_argument("--tables", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--out", required=True)
    r = sub.add_parser("refresh", help="fold newly loaded reports into the stored monthly report")
    r.add_argument("--tables", required=True)
    r.add_argument("--state", required=True)
    r.add_argument("--cutoff", required=True)
    q = sub.add_parser("query", help="run one named query and write its result as parquet to <out>/<name>, which must not exist yet")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    return p


def run(argv: list[str], spark: SparkSession | None = None):
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    from tarmac import queries
    from tarmac.models import training
    from tarmac.plans import reporting, scoring
    from tarmac.sources.csv import read_flights_csv
    from tarmac.sources.tables import read_table

    def flights():
        if getattr(args, "csv", None):
            return read_flights_csv(spark, args.csv)
        return read_table(spark, args.tables, "flight_records")

    if args.job == "analysis":
        result = reporting.write_analysis_reports(flights(), args.out)
    elif args.job == "ingest":
        result = reporting.flight_ingest(spark, args.tables, args.out)
    elif args.job == "train":
        result = training.training_job(spark, flights(), args.models)
    elif args.job == "score":
        result = scoring.flight_scoring_job(spark, args.tables, args.model, args.out)
    elif args.job == "refresh":
        flights = read_table(spark, args.tables, "flight_records")
        result = reporting.incremental_monthly_refresh(spark, flights, args.state, args.cutoff)
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query: {args.name}")
        path = os.path.join(args.out, args.name)
        fn(spark, args.tables).write.parquet(path)
        result = spark.read.parquet(path)
    result.show(truncate=False)
    return result


def main() -> None:
    run(sys.argv[1:])

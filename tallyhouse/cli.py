"""The command line: build or audit the warehouse, run a named query, query stored tables with SQL, or run a stream."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.audit import audit_warehouse
from tallyhouse.jobs.build import build_warehouse
from tallyhouse.jobs.joinable import DIMENSIONS_BY_KEY
from tallyhouse.jobs.publish import publish, publish_views, register_layers
from tallyhouse.jobs.scoring import score_new_files, store_churn_model
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.scratch import temporary_results
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.distinct_lines import DistinctLines
from tallyhouse.streaming.high_loss_alerts import HighLossAlerts
from tallyhouse.streaming.monthly_revenue import MonthlyRevenue
from tallyhouse.streaming.revenue_star import RevenueStar
from tallyhouse.streaming.risk_watchlist import RiskWatchlist

STREAMING_JOBS = {
    job.name: job
    for job in (
        RevenueStar,
        MonthlyRevenue,
        DistinctLines,
        HighLossAlerts,
        RiskWatchlist,
    )
}


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_files(spark, args.landing)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_warehouse(
        Warehouse(spark, args.warehouse), args.landing, multi_line=not args.split_files
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_warehouse(Warehouse(spark, args.warehouse))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return store_churn_model(
        Warehouse(spark, args.warehouse),
        read_table(spark, args.data, "raw_subscribers"),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return score_new_files(Warehouse(spark, args.warehouse), args.landing)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    writes_tables = "location" in inspect.signature(query).parameters
    return (
        query(spark, args.data, args.warehouse)
        if writes_tables
        else query(spark, args.data)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    register_layers(warehouse)
    publish_views(warehouse)
    publish(
        warehouse,
        "gold",
        [name for name in DIMENSIONS_BY_KEY.values() if warehouse.has("gold", name)],
    )
    return spark.sql(args.statement)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMING_JOBS[args.name](Warehouse(spark, args.warehouse))
    if isinstance(job, RiskWatchlist):
        job.start_from(read_table(spark, args.data, "raw_subscribers"))
    job.start(
        stream_table(spark, args.data, job.source), every=args.every
    ).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--rows", type=int, default=50, help="number of rows to show (default: 50)"
        )
        return command

    files = add_command("files", _files, "list the files of a landing folder")
    build = add_command(
        "build", _build, "load new files and rebuild silver, gold and the KPIs"
    )
    audit = add_command(
        "audit", _audit, "compare each stored layer with the one before it"
    )
    train = add_command("train", _train, "train the churn model and store it")
    score = add_command(
        "score",
        _score,
        "score the subscribers of new files with the stored churn model",
    )
    run = add_command("run", _run, "run a named query on a folder of raw tables")
    sql = add_command("sql", _sql, "run SQL on the layers and KPIs of a warehouse")
    stream = add_command(
        "stream", _stream, "keep a live table current from a raw table's arriving files"
    )

    for command in (files, build, score):
        command.add_argument(
            "--landing",
            required=True,
            help="folder with the subfolders orders and subscribers",
        )
    for command in (train, run, stream):
        command.add_argument(
            "--data",
            required=True,
            help="folder of raw Parquet tables, such as a bronze layer",
        )
    for command in (build, audit, train, score, run, sql, stream):
        command.add_argument(
            "--warehouse",
            required=command is not run,
            help="location of the stored tables",
        )
    build.add_argument(
        "--split-files",
        action="store_true",
        help="spread each large file over many tasks",
    )
    run.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    sql.add_argument("statement")
    stream.add_argument("name", choices=sorted(STREAMING_JOBS))
    stream.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute', instead of only catching up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_results(spark):
        result = args.action(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)

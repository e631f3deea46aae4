"""Command-line interface for scheduled jobs and reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.declarations import BASE_CURRENCY, TRANSACTIONS
from tallyhouse.functions.times import days_between
from tallyhouse.operators.validation import require_schema
from tallyhouse.plans.metrics import jobs
from tallyhouse.plans.staging import inspection, load, recovery
from tallyhouse.plans.staging.accounting import build_load_report
from tallyhouse.session import build_session
from tallyhouse.sources import compaction
from tallyhouse.sources.buckets import store_bucketed
from tallyhouse.sources.csv_files import export_table
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.publishing import PublishedFolder
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Mart, Staging
from tallyhouse.streaming import ingest, operations, payments, warehouse
from tallyhouse.streaming.runner import read_feed

_QUERY_MODULES = [
    "tallyhouse.plans.staging.queries",
    "tallyhouse.plans.metrics.queries",
    "tallyhouse.plans.metrics.steps",
    "tallyhouse.plans.rates.queries",
    "tallyhouse.plans.quality.queries",
    "tallyhouse.plans.accounts.queries",
    "tallyhouse.plans.operations.queries",
    "tallyhouse.plans.network.queries",
    "tallyhouse.plans.estimates.queries",
    "tallyhouse.plans.models.queries",
    "tallyhouse.streaming.queries",
]

_FEED_JOBS = {
    "distinct-transactions": payments.DistinctTransactions,
    "blocked-share": payments.BlockedShare,
    "sender-sessions": payments.SenderSessions,
    "operation-state": operations.OperationState,
    "settlement-timeouts": operations.SettlementTimeouts,
}


def get_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a dataset directory, keyed by name."""
    return {
        name: function
        for module in map(import_module, _QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the landing directory into staging and reconcile line counts"""
    landing = Landing(spark, args.landing)
    staging = Staging(spark, args.staging)
    if args.only is None:
        return build_load_report(
            load.load_staging(landing, staging, null_safe=args.null_safe)
        )
    transaction_files, rate_files = load.split_deliveries(landing)
    if args.only == "rates":
        return load.load_rates(landing, staging, rate_files).account()
    return load.load_transactions(
        landing, staging, args.null_safe, transaction_files
    ).account()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """load only the transaction files that have landed since the last run"""
    landing = Landing(spark, args.landing)
    staging = Staging(spark, args.staging)
    ingest.ingest_new_files(landing, staging, args.checkpoint, args.null_safe)


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """export and store the metrics for the day before each run date"""
    staging = Staging(spark, args.staging)
    mart = Mart(spark, args.mart)
    run_date_range = args.run_date, args.until or args.run_date
    jobs.backfill_from_staging(staging, mart, *run_date_range, args.base)


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load landing files into staging, then compute the metrics"""
    landing = Landing(spark, args.landing)
    staging = Staging(spark, args.staging)
    mart = Mart(spark, args.mart)
    run_date_range = args.run_date, args.until or args.run_date
    if args.checkpoint is None:
        load_results = jobs.landing_to_metrics(
            landing, staging, mart, *run_date_range, args.base, null_safe=args.null_safe
        )
        return build_load_report(load_results)
    _ingest(spark, args)
    rates_result = load.load_rates(landing, staging, load.split_deliveries(landing)[1])
    jobs.backfill_from_staging(staging, mart, *run_date_range, args.base)
    return rates_result.account()


def _keep_current(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """ingest new data and refresh the current metrics for the affected dates"""
    landing = Landing(spark, args.landing)
    staging = Staging(spark, args.staging)
    mart = Mart(spark, args.mart)
    warehouse.keep_current(landing, staging, mart, args.base)
    return mart.current.read()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """describe the columns of landing files, or list one file's records"""
    inspect_fn = inspection.read_records if args.records else inspection.inspect_files
    return inspect_fn(Landing(spark, args.landing), args.file)


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """repair rejected lines and stage the payments that are still missing"""
    return recovery.recover_rejected_lines(Staging(spark, args.staging))


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge late-arriving typed batches and restate the affected metrics"""
    staging = Staging(spark, args.staging)
    mart = Mart(spark, args.mart)
    batches = spark.read.parquet(args.batches)
    require_schema(batches, TRANSACTIONS, extra=["batch_no"])
    return jobs.restate_metrics(batches, staging, mart, args.base)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """compact the small staging files created by late-arriving rows, sorting by sender"""
    days = args.days and days_between(*args.days)
    compaction.compact(
        Staging(spark, args.staging).transactions, args.target_bytes, days
    )


def _sender(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """look up staged transactions by sender account"""
    days = args.days and days_between(*args.days)
    return Staging(spark, args.staging).sent_by(args.account, days)


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list a table's stale directories so its owner can expire them"""
    table_dir = PublishedFolder(spark, args.table)
    paths = table_dir.leftovers()
    sizes = pa.array(map(table_dir.files.size, paths), pa.int64())
    return spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string()), "bytes": sizes})
    )


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the staged transactions as a catalog table that is bucketed and sorted by sender"""
    transactions, _ = Staging(spark, args.staging).read()
    store_bucketed(transactions, TRANSACTIONS, args.folder, args.name, args.buckets)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the staged transactions as CSV"""
    transactions, _ = Staging(spark, args.staging).read()
    export_table(transactions, TRANSACTIONS, args.folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """update a streaming job's tables from a feed of Parquet batches"""
    if args.job == "daily-metrics":
        rates = spark.read.parquet(args.rates)
        job = payments.DailyMetrics(spark, args.folder, rates, args.base)
    else:
        job = _FEED_JOBS[args.job](spark, args.folder)
    job.run(read_feed(spark, args.feed, args.files_per_batch))
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a query on a dataset directory"""
    return get_dataset_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(handler: Callable, *uri_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_").replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for option in uri_options:
            subparser.add_argument(f"--{option}", required=True, metavar="URI")
        return subparser

    load_files = add_command(_load, "landing", "staging")
    load_files.add_argument("--only", choices=["transactions", "rates"])
    ingest_files = add_command(_ingest, "landing", "staging", "checkpoint")
    metrics = add_command(_metrics, "staging", "mart")
    daily = add_command(_daily, "landing", "staging", "mart")
    daily.add_argument(
        "--checkpoint", metavar="URI", help="read only new files, as ingest does"
    )
    keep_current = add_command(_keep_current, "landing", "staging", "mart")
    inspect_files = add_command(_inspect, "landing")
    inspect_files.add_argument("--file", metavar="NAME", help="only this delivery")
    inspect_files.add_argument(
        "--records", action="store_true", help="list its distinct records"
    )
    recover = add_command(_recover, "staging")
    restate = add_command(_restate, "batches", "staging", "mart")
    compact = add_command(_compact, "staging")
    compact.add_argument("--target-bytes", type=int, default=compaction.TARGET_BYTES)
    sender = add_command(_sender, "staging")
    sender.add_argument("account", type=int)
    leftovers = add_command(_leftovers, "table")
    bucket = add_command(_bucket, "staging", "folder")
    bucket.add_argument(
        "--name", required=True, help="name of the table in the catalog"
    )
    bucket.add_argument("--buckets", required=True, type=int)
    add_command(_export, "staging", "folder")
    stream = add_command(_stream, "feed", "folder")
    stream.add_argument("job", choices=["daily-metrics", *_FEED_JOBS])
    stream.add_argument(
        "--rates", metavar="URI", help="table of rates, for daily-metrics"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    query = add_command(_query, "data")
    query_names = sorted(get_dataset_queries())
    query.add_argument("name", choices=query_names, metavar="NAME", help="%(choices)s")

    for command in (load_files, ingest_files, daily):
        command.add_argument(
            "--null-safe", action="store_true", help="let keys with nulls match"
        )
    for command in (compact, sender):
        command.add_argument(
            "--days", nargs=2, metavar=("FIRST", "LAST"), type=date.fromisoformat
        )
    for command in (metrics, daily):
        command.add_argument("--run-date", required=True, type=date.fromisoformat)
        command.add_argument(
            "--until", type=date.fromisoformat, help="last run date of a backfill"
        )
    for command in (metrics, daily, keep_current, restate, stream):
        command.add_argument(
            "--base", default=BASE_CURRENCY, help="code of the base currency"
        )
    report_commands = (
        load_files,
        daily,
        keep_current,
        inspect_files,
        recover,
        restate,
        sender,
        leftovers,
        stream,
        query,
    )
    for command in report_commands:
        command.add_argument(
            "--output", metavar="URI", help="new folder for the whole result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its result as Parquet if ``--output`` is set, or show a preview."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job == "daily-metrics" and not args.rates:
        parser.error("daily-metrics needs --rates")
    if args.run is _inspect and args.records and not args.file:
        parser.error("--records needs --file")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
        if args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(100, truncate=False)

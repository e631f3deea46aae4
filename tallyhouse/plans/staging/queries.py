"""Queries that run the staging jobs against a sandbox copy of a dataset."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import METRICS, RATES, TRANSACTIONS, TableSpec
from tallyhouse.operators.merge import deduplicate_with_counts, filter_new_rows
from tallyhouse.operators.validation import ValidationResult, validate_rows, parse_lines
from tallyhouse.plans.metrics.daily import global_metrics
from tallyhouse.plans.payments import SENDER
from tallyhouse.plans.staging import (
    inference,
    inspection,
    layouts,
    load,
    merges,
    recovery,
)
from tallyhouse.plans.staging.accounting import LOADED, DeliveryFiles, build_load_report
from tallyhouse.plans.staging.merges import BATCH_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import compaction, csv_files, dataset
from tallyhouse.sources.buckets import store_bucketed
from tallyhouse.sources.sandbox import Sandbox
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import DailyTable, empty_frame


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered batch files and return the staged transactions."""
    sandbox = Sandbox(spark, data_dir)
    landing, _ = run_concurrently(
        spark, sandbox.land_transaction_files, sandbox.restore_transactions
    )
    load.load_transactions(landing, sandbox.staging)
    return sandbox.staging.transactions.read().select(TRANSACTIONS.columns)


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rates file and return the staged rates."""
    sandbox = Sandbox(spark, data_dir)
    landing, _ = run_concurrently(spark, sandbox.land_rate_files, sandbox.restore_rates)
    load.load_rates(landing, sandbox.staging)
    return sandbox.staging.rates.read()


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily staging job and return its per-file load report."""
    sandbox = Sandbox(spark, data_dir)
    landing, rates_landing = sandbox.restore_all()
    return build_load_report(load.load_staging(landing, sandbox.staging, rates_landing))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction files with column names from the header and inferred types."""
    df = csv_files.read_with_inferred_schema(
        spark, Sandbox(spark, data_dir).land_transaction_files().folder
    )
    return df if df.columns else empty_frame(spark, TRANSACTIONS.schema)


def inspect_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns and value types of every archived file, using its own header."""
    sandbox = Sandbox(spark, data_dir)
    transaction_profile, rate_profile = run_concurrently(
        spark,
        lambda: inspection.inspect_files(sandbox.land_transaction_files()),
        lambda: inspection.inspect_files(sandbox.land_rate_files()),
    )
    return transaction_profile.selectExpr(
        "'transaction_lines' AS line_table", "*"
    ).union(rate_profile.selectExpr("'rate_lines' AS line_table", "*"))


def scan_numbered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data lines of the batches that a load would take: those before the first gap."""
    return load.select_batch_lines(_transaction_files(spark, data_dir).lines(LOADED))


def load_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the loadable batches into typed rows, ready to merge."""
    parsed = _transaction_files(spark, data_dir).lines(
        LOADED, prepare=load.make_line_parser(TRANSACTIONS)
    )
    return load.filter_accepted(load.select_batch_lines(parsed)).select(BATCH_COLUMNS)


def parse_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of every transaction file into typed rows, regardless of file name."""
    landing = Sandbox(spark, data_dir).land_transaction_files()
    parsed = landing.lines(prepare=load.make_line_parser(TRANSACTIONS))
    return load.filter_accepted(parsed).select("source_file", *TRANSACTIONS.columns)


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered batch files and return the recovery outcome of each rejected line."""
    sandbox = Sandbox(spark, data_dir)
    landing, _ = run_concurrently(
        spark, sandbox.land_transaction_files, sandbox.restore_transactions
    )
    load.load_transactions(landing, sandbox.staging)
    return recovery.recover_rejected_lines(sandbox.staging)


def dedup_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed rows within each file and count their occurrences."""
    lines = dataset.data_lines(dataset.transaction_lines(spark, data_dir))
    return deduplicate_with_counts(load.parse_valid_rows(lines, TRANSACTIONS))


def quarantine_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of all transaction files and return the reject table."""
    reject_table = Sandbox(spark, data_dir).staging.transaction_rejects
    lines = dataset.data_lines(dataset.transaction_lines(spark, data_dir))
    load.quarantine_rejected_lines(parse_lines(lines, TRANSACTIONS), reject_table)
    return reject_table.read()


def quarantine_rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of all rate files and return the reject table."""
    reject_table = Sandbox(spark, data_dir).staging.rate_rejects
    lines = dataset.data_lines(dataset.rate_lines(spark, data_dir))
    load.quarantine_rejected_lines(parse_lines(lines, RATES), reject_table)
    return reject_table.read()


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file and reason across both reject tables."""
    transaction_rejects, rate_rejects = run_concurrently(
        spark,
        lambda: quarantine_transaction_lines(spark, data_dir),
        lambda: quarantine_rate_lines(spark, data_dir),
    )
    return (
        transaction_rejects.withColumn("target_table", F.lit(TRANSACTIONS.name))
        .unionByName(rate_rejects.withColumn("target_table", F.lit(RATES.name)))
        .groupBy("target_table", "source_file", "reason")
        .agg(F.sum("n_copies").alias("n_lines"))
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each transaction file."""
    lines = dataset.data_lines(dataset.transaction_lines(spark, data_dir))
    return inference.infer_file_schemas(lines)


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming typed rows that violate the staging table contract, with reasons."""
    return _validate_batches(spark, data_dir).failing


def enforce_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming typed rows that satisfy the staging table contract."""
    return _validate_batches(spark, data_dir).passing


def dedup_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows within each batch and count their occurrences."""
    return deduplicate_with_counts(dataset.batches(spark, data_dir))


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows whose key is not in staging."""
    staged = dataset.transactions(spark, data_dir)
    return filter_new_rows(dataset.batches(spark, data_dir), staged, TRANSACTIONS.key)


def classify_incoming_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by identifying new rows, replays and corrections."""
    staged = dataset.transactions(spark, data_dir)
    return merges.classify_incoming_rows(dataset.batches(spark, data_dir), staged)


def merge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming quotes into the staged rates and return the inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_rates()
    incoming = load.parse_delivered_rates(
        dataset.data_lines(dataset.rate_lines(spark, data_dir))
    )
    merged = merges.merge_rates(incoming, sandbox.staging.rates)
    return merged.filter("is_new").select(RATES.columns)


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches as a single delivery and return the staged transactions."""
    table = _staged_transactions(spark, data_dir)
    merges.merge_delivery(dataset.batches(spark, data_dir), table)
    return table.read().select(TRANSACTIONS.columns)


def merge_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches in ``batch_no`` order and return the staged transactions."""
    table = _staged_transactions(spark, data_dir)
    merges.merge_batches(dataset.batches(spark, data_dir), table)
    return table.read().select(BATCH_COLUMNS)


def merge_batches_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a null-safe merge of the batches twice and return the rows inserted across both runs."""
    table = _staged_transactions(spark, data_dir)
    for _ in range(2):
        merges.merge_batches(dataset.batches(spark, data_dir), table, null_safe=True)
    return table.read().filter(F.col("batch_no").isNotNull()).select(BATCH_COLUMNS)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches into a copy of staging and return the corrected table."""
    corrected = merges.CorrectedTransactions(spark, create_scratch_folder(spark))
    corrected.start_from(dataset.transactions(spark, data_dir))
    corrected.upsert(dataset.batches(spark, data_dir))
    return corrected.read()


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged transactions to CSV and read them back."""
    export_dir = create_scratch_folder(spark)
    csv_files.export_table(
        dataset.transactions(spark, data_dir), TRANSACTIONS, export_dir
    )
    return csv_files.read_export(spark, TRANSACTIONS, export_dir)


def store_transactions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged transactions to a date-partitioned table and read them back."""
    table = DailyTable(spark, create_scratch_folder(spark), TRANSACTIONS.schema)
    table.replace(dataset.transactions(spark, data_dir))
    return table.read()


def sink_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date-partitioned table and return each partition's row count and time range."""
    return (
        store_transactions_by_day(spark, data_dir)
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
        )
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches, compact staging and return row and file statistics per date partition."""
    table = _staged_transactions(spark, data_dir)
    merges.merge_batches(dataset.batches(spark, data_dir), table)
    files = table.read_days(table.days(), with_file=True).select(
        "transaction_date", "file"
    )
    files_before = materialize(files.distinct().withColumnRenamed("file", "old_file"))
    compaction.compact(table)
    by_date_and_sender = table.read().groupBy("transaction_date", SENDER)
    return (
        by_date_and_sender.agg(
            F.count("*").alias("n_rows"), F.sum("amount").alias("amount")
        )
        .unionByName(files_before, allowMissingColumns=True)
        .unionByName(
            compaction.count_out_of_order(table, table.days()), allowMissingColumns=True
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(SENDER).alias("n_senders"),
            F.sum("amount").alias("amount_sum"),
            F.sum("n_out_of_order").alias("n_out_of_order"),
            F.count("old_file").alias("files_before"),
            F.count("file").alias("files_after"),
        )
    )


def store_bucketed_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions, rates and metrics as bucketed tables, then summarize each sender."""
    staged = dataset.transactions(spark, data_dir)
    rates = dataset.rates(spark, data_dir)
    (table, location), _, _ = run_concurrently(
        spark,
        lambda: _store_bucketed(staged, TRANSACTIONS),
        lambda: _store_bucketed(rates, RATES),
        lambda: _store_bucketed(global_metrics(staged, rates), METRICS),
    )
    unbucketed_scan = spark.read.schema(TRANSACTIONS.schema).parquet(location)
    return layouts.summarize_bucketed_senders(table, unbucketed_scan, _n_buckets(spark))


def sink_bucketed_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged transactions bucketed and sorted by sender, and read them back."""
    table, _ = _store_bucketed(dataset.transactions(spark, data_dir), TRANSACTIONS)
    return table


def _transaction_files(spark: SparkSession, data_dir: str) -> DeliveryFiles:
    landing = Sandbox(spark, data_dir).land_transaction_files()
    paths = landing.deliveries()
    return DeliveryFiles(landing, paths, load.classify_batch_files(paths))


def _validate_batches(spark: SparkSession, data_dir: str) -> ValidationResult:
    raw_batches = dataset.read_table(spark, data_dir, "transaction_batches")
    return validate_rows(raw_batches, TRANSACTIONS, extra=["batch_no"])


def _staged_transactions(spark: SparkSession, data_dir: str) -> DailyTable:
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_transactions()
    return sandbox.staging.transactions


def _n_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _store_bucketed(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, str]:
    """Write a bucketed table and return its DataFrame and location.

    The files are in scratch space, so the table is dropped from the catalog.
    """
    spark = df.sparkSession
    table_name = f"{spec.name}_{uuid.uuid4().hex}"
    location = store_bucketed(
        df, spec, create_scratch_folder(spark), table_name, _n_buckets(spark)
    )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table, location

"""Jobs that load, backfill and restate the metrics table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, METRICS, TRANSACTIONS
from tallyhouse.functions.payments import all_not_null, is_completed, transaction_day
from tallyhouse.functions.times import days_between, report_day
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.validation import validate_rows
from tallyhouse.plans.metrics.daily import global_metrics, metric_key
from tallyhouse.plans.staging.accounting import LoadResult
from tallyhouse.plans.staging.load import load_staging
from tallyhouse.plans.staging.merges import plan_merge
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import export_days
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Mart, Staging


def store_metrics(metrics: DataFrame, mart: Mart, load_no: int | None = None) -> None:
    """Insert rows with a new (day, currency) key, tagged with ``load_no`` or the next load number.

    Existing rows are not updated. Rows that fail validation go to the rejects table.
    ``metrics`` is read more than once, so it should be materialized.
    """
    mart.metrics.recover()
    valid_rows = _quarantine_invalid_rows(metrics, mart)
    mart.metrics.insert_new(_numbered(valid_rows, mart, load_no), METRICS.key)


def backfill_metrics(
    transactions: DataFrame,
    rates: DataFrame,
    mart: Mart,
    first_run: date | str,
    last_run: date | str,
    base: str = BASE_CURRENCY,
) -> None:
    """Backfill metrics for a range of run dates, each reporting on the previous day.

    Days are independent, so they are computed in one pass. Each day is exported to CSV, and rows
    not yet in the metrics table are inserted.
    """
    first_day = report_day(first_run)
    last_day = report_day(last_run)
    if last_day < first_day:
        raise ValueError(
            f"the last run date {last_run} is before the first, {first_run}"
        )
    metrics = materialize(
        global_metrics(transactions, rates, first_day, last_day, base)
    )
    days = days_between(first_day, last_day)
    run_concurrently(
        mart.spark,
        lambda: export_days(metrics, METRICS, "date_update", days, mart.exports),
        lambda: store_metrics(metrics, mart),
    )


def refresh_metrics_day(
    transactions: DataFrame,
    rates: DataFrame,
    mart: Mart,
    run_date: date | str,
    base: str = BASE_CURRENCY,
) -> None:
    """Run the daily job: export and store the metrics for the day before ``run_date``."""
    backfill_metrics(transactions, rates, mart, run_date, run_date, base)


def landing_to_metrics(
    landing: Landing,
    staging: Staging,
    mart: Mart,
    first_run: date | str,
    last_run: date | str,
    base: str = BASE_CURRENCY,
    rates_landing: Landing | None = None,
    null_safe: bool = False,
) -> list[LoadResult]:
    """Load staging, backfill the metrics from it and return both load results.

    The backfill never updates stored metrics, so it runs only after both loads have succeeded.
    """
    load_results = load_staging(landing, staging, rates_landing, null_safe)
    backfill_from_staging(staging, mart, first_run, last_run, base)
    return load_results


def backfill_from_staging(
    staging: Staging,
    mart: Mart,
    first_run: date | str,
    last_run: date | str,
    base: str = BASE_CURRENCY,
) -> None:
    """Run ``backfill_metrics`` on staged rows, listing only the reporting days' partitions."""
    days = days_between(report_day(first_run), report_day(last_run))
    backfill_metrics(*staging.read(days), mart, first_run, last_run, base)


def metrics_after_insert(new_rows: DataFrame, staging: Staging, base: str) -> DataFrame:
    """Compute post-insert values for the metrics rows that ``new_rows`` adds payments to.

    ``batch_no`` is the latest batch that adds a payment to the row. Only affected days are read.
    """
    table = staging.transactions
    columns = TRANSACTIONS.columns
    late_rows = new_rows.filter(is_completed())
    staged = (
        table.read_days(table.days_of(late_rows)).filter(is_completed()).select(columns)
    )

    # A row with a null in its key is inserted even if already staged, but then changes no metrics.
    null_key_rows = staged.filter(~all_not_null(*TRANSACTIONS.key))
    first_occurrences = late_rows.groupBy(columns).agg(
        F.min("batch_no").alias("batch_no")
    )
    affected_keys = (
        filter_new_rows(first_occurrences, null_key_rows, columns, null_safe=True)
        .select("currency_code", transaction_day(), "batch_no")
        .groupBy(metric_key())
        .agg(F.max("batch_no").alias("batch_no"))
    )
    metrics = global_metrics(
        staged.union(late_rows.select(columns)), staging.rates.read(), base=base
    )
    return metrics.join(affected_keys, list(METRICS.key))


def restate_metrics(
    batches: DataFrame, staging: Staging, mart: Mart, base: str = BASE_CURRENCY
) -> DataFrame:
    """Merge late-arriving batches into staging and upsert the metrics rows with new payments.

    Only affected days are recomputed. Returns the restated rows with their previous values. Metrics
    are written before staging, so a retry after a failure in between finds the same affected rows.
    """
    table = staging.transactions
    table.recover()
    mart.metrics.recover()
    new_rows = plan_merge(batches, table).filter("is_new")
    old_metrics = mart.metrics.read().select(
        *METRICS.key,
        F.col("amount_total").alias("old_amount_total"),
        F.col("cnt_transactions").alias("old_cnt_transactions"),
        F.col("cnt_accounts_make_transactions").alias("old_cnt_accounts"),
    )
    new_metrics = metrics_after_insert(new_rows, staging, base).select(METRICS.columns)
    restated = materialize(new_metrics.join(old_metrics, list(METRICS.key), "left"))
    valid_rows = _quarantine_invalid_rows(restated.select(METRICS.columns), mart)
    mart.metrics.upsert(_numbered(valid_rows, mart), METRICS.key)
    table.append(new_rows)
    return restated


def _quarantine_invalid_rows(metrics: DataFrame, mart: Mart) -> DataFrame:
    valid_rows, invalid_rows = validate_rows(metrics, METRICS)
    if not invalid_rows.isEmpty():
        mart.rejects.insert_new(invalid_rows, METRICS.key)
    return valid_rows


def _numbered(metrics: DataFrame, mart: Mart, load_no: int | None = None) -> DataFrame:
    max_load_no = mart.metrics.read().select(F.max("load_no")).scalar()
    return metrics.withColumn(
        "load_no", F.coalesce(F.lit(load_no), max_load_no + 1, F.lit(1))
    )

"""Query entry points that compute metrics or replay the metrics jobs on a sandboxed dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.declarations import METRICS
from tallyhouse.plans.metrics import daily, jobs, rollups, variants
from tallyhouse.plans.staging.load import load_rates
from tallyhouse.plans.staging.merges import merge_batches
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_files, dataset
from tallyhouse.sources.sandbox import Sandbox
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.warehouse import Mart

# Default range of run dates to replay.
FIRST_RUN = "2022-10-01"
LAST_RUN = "2022-11-01"


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, payment count, mean count per sender and sender count per day and currency."""
    return daily.global_metrics(*dataset.staged(spark, data_dir))


def convert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments with their rate and amount in the base currency."""
    return daily.convert_transactions(*dataset.staged(spark, data_dir))


def account_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's converted total and payment count per currency and day."""
    return daily.account_day_totals(*dataset.staged(spark, data_dir))


def refresh_metrics_day(
    spark: SparkSession, data_dir: str, run_date: str = LAST_RUN
) -> DataFrame:
    """Run the daily job once on an empty metrics table and return the result."""
    mart = Mart(spark, create_scratch_folder(spark))
    jobs.refresh_metrics_day(*dataset.staged(spark, data_dir), mart, run_date)
    return mart.metrics.read().select(METRICS.columns)


def backfill_metrics(
    spark: SparkSession,
    data_dir: str,
    first_run: str = FIRST_RUN,
    last_run: str = LAST_RUN,
) -> DataFrame:
    """Backfill an empty metrics table and return the result."""
    mart = Mart(spark, create_scratch_folder(spark))
    jobs.backfill_metrics(*dataset.staged(spark, data_dir), mart, first_run, last_run)
    return mart.metrics.read().select(METRICS.columns)


def landing_to_metrics(
    spark: SparkSession,
    data_dir: str,
    first_run: str = FIRST_RUN,
    last_run: str = LAST_RUN,
) -> DataFrame:
    """Run the full pipeline from landing files into an empty metrics table and return it."""
    sandbox = Sandbox(spark, data_dir)
    landing, rates_landing = sandbox.restore_all()
    jobs.landing_to_metrics(
        landing,
        sandbox.staging,
        sandbox.mart,
        first_run,
        last_run,
        rates_landing=rates_landing,
    )
    return sandbox.mart.metrics.read().select(METRICS.columns)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metrics before and after merging incoming batches and rates, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    staging, mart = sandbox.staging, sandbox.mart

    def stage_transactions() -> None:
        sandbox.restore_transactions()
        merge_batches(dataset.batches(spark, data_dir), staging.transactions)

    def stage_rates() -> None:
        sandbox.restore_rates()
        load_rates(sandbox.land_rate_files(), staging)

    def load_initial_metrics() -> None:
        jobs.store_metrics(
            materialize(global_metrics(spark, data_dir)), mart, load_no=1
        )

    run_concurrently(spark, stage_transactions, stage_rates, load_initial_metrics)
    latest_metrics = daily.global_metrics(
        staging.transactions.read(), staging.rates.read()
    )
    jobs.store_metrics(materialize(latest_metrics), mart, load_no=2)
    return mart.metrics.read()


def restate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics rows restated by late-arriving batches, with their previous values."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(
        spark,
        sandbox.restore_transactions,
        sandbox.restore_rates,
        lambda: jobs.store_metrics(
            materialize(global_metrics(spark, data_dir)), sandbox.mart
        ),
    )
    return jobs.restate_metrics(
        dataset.batches(spark, data_dir), sandbox.staging, sandbox.mart
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all metrics to one CSV file per day and read them back."""
    metrics = materialize(global_metrics(spark, data_dir))
    days = [day for (day,) in metrics.select("date_update").distinct().collect()]
    export_dir = create_scratch_folder(spark)
    csv_files.export_days(metrics, METRICS, "date_update", days, export_dir)
    return csv_files.read_export(spark, METRICS, export_dir)


def metrics_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics using forward-filled exchange rates."""
    return variants.metrics_with_forward_filled_rates(*dataset.staged(spark, data_dir))


def metrics_every_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics in every reporting currency."""
    return variants.metrics_every_base(*dataset.staged(spark, data_dir))


def metrics_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals with reversed payments reported separately."""
    return variants.metrics_net_of_reversals(*dataset.staged(spark, data_dir))


def metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by week, month and all time."""
    return rollups.metrics_by_period(*dataset.staged(spark, data_dir))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by currency, country and transaction type, with all subtotals."""
    return rollups.metrics_cube(*dataset.staged(spark, data_dir))


def metrics_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with lagged values and running sums."""
    return rollups.metrics_trends(global_metrics(spark, data_dir))

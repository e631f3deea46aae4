"""Recurring incremental load that keeps staging and metrics in sync with the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, METRICS, RATES
from tallyhouse.plans.metrics.daily import effective_rates, global_metrics
from tallyhouse.plans.metrics.jobs import metrics_after_insert
from tallyhouse.plans.payments import completed_payments_for_currency_days
from tallyhouse.plans.staging.load import (
    filter_accepted,
    make_line_parser,
    quarantine_rejected_lines,
    split_deliveries,
)
from tallyhouse.plans.staging.merges import plan_rates_merge
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import RATES_FILE, Landing, batch_file
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Mart, Staging
from tallyhouse.streaming.ingest import ingest_new_files


def keep_current(
    landing: Landing, staging: Staging, mart: Mart, base: str = BASE_CURRENCY
) -> None:
    """Ingest new transaction files, then the rates file, and update ``mart.current``.

    After a run, that table reflects all staged data: late-arriving payments update its rows, and
    late-arriving rates add payments that previously had no rate. Only days with new data are read,
    and no table is modified if nothing is new. The first run backfills from all data already
    staged. After that, no other process may load the same staging tables.

    Metrics are always written before their source rows are staged, so a retry after a failure
    between the two writes detects the same changes.
    """
    for table in (staging.transactions, staging.rates, mart.current):
        table.recover()
    if not mart.current.folder.names():
        metrics = global_metrics(
            staging.transactions.read(), staging.rates.read(), base=base
        )
        mart.current.replace(
            metrics.withColumn("last_changed_by", F.lit(None).cast("string"))
        )

    def update_metrics(new_transactions: DataFrame) -> None:
        updates = metrics_after_insert(new_transactions, staging, base)
        _upsert_current_metrics(
            mart, updates.withColumn("last_changed_by", batch_file(F.col("batch_no")))
        )

    ingest_new_files(landing, staging, mart.checkpoint, before_insert=update_metrics)
    _, rate_files = split_deliveries(landing)
    if rate_files:
        _ingest_rates(
            landing.lines(rate_files.values(), make_line_parser(RATES)),
            staging,
            mart,
            base,
        )


def _ingest_rates(parsed: DataFrame, staging: Staging, mart: Mart, base: str) -> None:
    merge_plan, _ = run_concurrently(
        staging.spark,
        lambda: plan_rates_merge(filter_accepted(parsed), staging.rates),
        lambda: quarantine_rejected_lines(parsed, staging.rate_rejects),
    )
    existing_rates = staging.rates.read()
    new_rates = merge_plan.filter("is_new").select(RATES.columns)
    rate_changes = materialize(
        effective_rates(new_rates, base).subtract(effective_rates(existing_rates, base))
    )
    affected_days = (
        rate_changes.select(F.col("transaction_date").cast("string"))
        .distinct()
        .collect()
    )
    if affected_days:
        payments = completed_payments_for_currency_days(
            staging.transactions.read_days([day for (day,) in affected_days]),
            rate_changes,
        )
        updates = global_metrics(payments, existing_rates.union(new_rates), base=base)
        _upsert_current_metrics(
            mart, updates.withColumn("last_changed_by", F.lit(RATES_FILE))
        )
    staging.rates.append(new_rates)


def _upsert_current_metrics(mart: Mart, updates: DataFrame) -> None:
    updates = materialize(updates.select(mart.current.schema.names))
    if not updates.isEmpty():
        mart.current.upsert(updates, METRICS.key)

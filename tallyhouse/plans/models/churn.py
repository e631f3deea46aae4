"""Churn prediction for accounts that send payments."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import as_date
from tallyhouse.operators.classifier import predict_probability
from tallyhouse.plans.payments import SENDER, completed_payments, filter_date_range
from tallyhouse.sources.scratch import materialize


def predict_account_churn(
    transactions: DataFrame, cutoff: date | str, horizon_days: int = 14
) -> DataFrame:
    """Predict ``p_churn``, the probability that a sender makes no payment within the horizon.

    Scores each sender seen before ``cutoff``. The model is trained on a snapshot from one horizon
    earlier, whose labels are known by ``cutoff``. Later rows only set ``churned``, for evaluation.
    """
    cutoff, horizon = as_date(cutoff), timedelta(days=horizon_days)
    payments = completed_payments(
        filter_date_range(transactions, None, cutoff + horizon - timedelta(days=1))
    )
    active_days = materialize(payments.groupBy(SENDER, "transaction_date").count())
    features = _feature_expressions(horizon_days)
    train, holdout = (
        _build_labeled_snapshot(active_days, snapshot_date, horizon_days).withColumns(
            features
        )
        for snapshot_date in (cutoff - horizon, cutoff)
    )
    return predict_probability(train, holdout, "churned", list(features)).select(
        SENDER, "n_rows", "days_idle", "churned", F.col("chance").alias("p_churn")
    )


def _build_labeled_snapshot(
    active_days: DataFrame, snapshot_date: date, horizon_days: int
) -> DataFrame:
    """Aggregate sender activity before ``snapshot_date`` and label churn over the next horizon."""
    days_ago = F.datediff(F.lit(snapshot_date), "transaction_date")
    is_past = days_ago > 0
    return (
        active_days.groupBy(SENDER)
        .agg(
            F.sum(F.when(is_past, F.col("count"))).alias("n_rows"),
            F.min(F.when(is_past, days_ago)).alias("days_idle"),
            F.max(F.when(is_past, days_ago)).alias("days_known"),
            F.count_if(is_past).alias("days_active"),
            F.count_if(days_ago.between(1, horizon_days)).alias("days_active_lately"),
            (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .filter(F.col("days_active") > 0)
    )


def _feature_expressions(horizon_days: int) -> dict[str, Column]:
    """Return features based on rates, since totals would grow between training and scoring."""
    days_idle = F.col("days_idle")
    tenure_days = F.col("days_known")
    days_active = F.col("days_active")
    # Smooth with seven extra days to avoid inflated rates for senders seen only once or twice.
    activity_rate = days_active / (tenure_days - days_idle + 7)
    return {
        "log_idle": F.log(days_idle),
        "log_pace": F.log(days_active / (tenure_days + 7)),
        "log_lately": F.log1p("days_active_lately"),
        "log_visits_missed": F.log1p(activity_rate * (days_idle - 1)),
        "chance_of_a_lull": F.exp(-activity_rate * horizon_days),
    }

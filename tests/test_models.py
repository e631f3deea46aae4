"""Tests for the models' deterministic columns, holdout accuracy and absence of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.plans.models import (
    anomalies,
    blocking,
    churn,
    forecast,
    queries,
    segments,
    sql,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import dataset
from tests.support import assert_matches_sql, payment, rates, collect_rows, transactions


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("query", "facts", "estimate", "highest"),
    [
        (queries.forecast_daily_counts, sql.FORECAST_FACTS, "forecast_count", 1e9),
        (queries.predict_blocked_payments, sql.BLOCKING_FACTS, "p_blocked", 1),
        (queries.predict_account_churn, sql.CHURN_FACTS, "p_churn", 1),
        (queries.segment_accounts, sql.SEGMENT_FACTS, "segment", 4),
    ],
    ids=["forecast", "blocking", "churn", "segments"],
)
def test_output_matches_reference_sql_and_predictions_are_in_range(
    spark, rough_dir, empty_dir, query, facts, estimate, highest
):
    for data_dir in (rough_dir, empty_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df.drop(estimate), facts, data_dir)
        assert all(
            0 <= value <= highest
            for (value,) in collect_rows(result_df.select(estimate))
        )


def test_forecast_is_no_worse_than_four_week_mean_baseline(spark, large_dir):
    forecast_pdf = queries.forecast_daily_counts(spark, large_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_count", "baseline_count"]]
        .sub(forecast_pdf.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= errors.baseline_count


def test_blocking_model_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored_pdf = queries.predict_blocked_payments(spark, large_dir).toPandas()
    is_blocked = scored_pdf.status == "blocked"
    assert area_under_curve(scored_pdf.p_blocked, is_blocked) >= 0.70
    assert scored_pdf.p_blocked.mean() == pytest.approx(is_blocked.mean(), abs=0.03)


def test_churn_model_meets_auc_threshold(spark, large_dir):
    scored_pdf = queries.predict_account_churn(spark, large_dir).toPandas()
    assert area_under_curve(scored_pdf.p_churn, scored_pdf.churned) >= 0.74


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    senders_pdf = queries.segment_accounts(spark, large_dir).toPandas()
    features = senders_pdf.drop(columns=["account_number_from", "segment"])
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(senders_pdf.segment).mean()
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.log_rows.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == senders_pdf.segment).mean() >= 0.95
    assert (
        distances[senders_pdf.index, senders_pdf.segment].sum()
        <= 0.4 * (standardized**2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_senders_than_segments(spark):
    similar_rows = [payment(sender=1), payment(sender=2)]
    for rows, expected in (
        (similar_rows, {1: 0, 2: 0}),
        ([*similar_rows, payment(id="more")], {1: 1, 2: 0}),
    ):
        segments_df = segments.segment_accounts(transactions(spark, rows))
        assert (
            dict(collect_rows(segments_df.select("account_number_from", "segment")))
            == expected
        )


@pytest.mark.parametrize(
    ("model", "key", "estimate"),
    [
        (
            forecast.forecast_daily_counts,
            ["currency_code", "forecast_date"],
            "forecast_count",
        ),
        (churn.predict_account_churn, ["account_number_from"], "p_churn"),
        (
            blocking.predict_blocked_payments,
            [column for column in TRANSACTIONS.columns if column != "status"],
            "p_blocked",
        ),
    ],
    ids=["forecast", "churn", "blocking"],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, sample_dir, model, key, estimate
):
    original_df = dataset.transactions(spark, sample_dir)
    is_holdout = F.col("transaction_dt").cast("date") >= queries.CUTOFF
    flipped_status = F.when(F.col("status") == "done", "blocked").otherwise("done")
    perturbed_df = original_df.where(is_holdout & (F.col("amount") > 2000)).withColumn(
        "status", flipped_status
    )

    original_pdf, perturbed_pdf = run_concurrently(
        spark,
        lambda: model(original_df, queries.CUTOFF).toPandas(),
        lambda: model(
            original_df.where(~is_holdout).union(perturbed_df), queries.CUTOFF
        ).toPandas(),
    )
    joined_pdf = original_pdf.merge(perturbed_pdf, on=key)
    assert len(joined_pdf) > 100
    np.testing.assert_allclose(
        joined_pdf[f"{estimate}_x"], joined_pdf[f"{estimate}_y"], atol=1e-6
    )


def test_injected_anomalies_rank_highest(spark):
    def make_payment(day: int, **overrides) -> tuple:
        return payment(at=datetime(2022, 10, 1) + timedelta(days=day), **overrides)

    rows = [
        make_payment(
            day, sender=sender, amount=100 * sender + day, receiver=50 + day % 2
        )
        for sender in range(1, 21)
        for day in range(20)
    ]
    # Large amounts are not anomalous if they match the sender's baseline after currency conversion.
    rows += [make_payment(day, sender=99, amount=10**7) for day in range(20)]
    rows += [make_payment(20, sender=3, currency="410", amount=300_000)]
    rows += [make_payment(20, sender=1, amount=10**7, receiver=50)]
    rows += [make_payment(20, sender=2, amount=5, receiver=100 + n) for n in range(40)]
    rows += [payment(sender=4, at=None)]
    rows += [make_payment(25, sender=4, amount=None, receiver=None, country=None)]
    rates_df = rates(spark, [("430", "410", 1000.0, date(2022, 1, 1))])

    account_days_df = anomalies.aggregate_account_days(
        transactions(spark, rows), rates_df
    )
    ranking = sorted(
        anomalies.rank_anomalies(
            anomalies.score_account_days(account_days_df)
        ).collect()
    )
    first, second, third, *_ = ranking

    assert (first.account_number_from, first.main_reason) == (
        2,
        "n_unfamiliar_receivers",
    )
    assert (first.n_payments, first.n_receivers, first.amount_total) == (40, 40, 200.0)
    assert (second.account_number_from, second.main_reason) == (1, "amount_total")
    assert second.usual_value == pytest.approx(110, rel=0.2)
    assert [row.unusual_rank for row in ranking] == list(
        range(1, account_days_df.count() + 1)
    )
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    assert third.score < 3 < second.score

"""Predict the probability that a payment is blocked."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.payments import (
    BLOCKED,
    DONE,
    has_status,
    is_customer,
    transaction_day,
)
from tallyhouse.functions.times import as_date
from tallyhouse.operators.classifier import predict_probability
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.payments import RECEIVER, SENDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ["country", "transaction_type"]
_NIGHT_END_HOUR = 6

# Log amounts are binned to this width (about 28%) to limit the number of distinct training rows.
_LOG_AMOUNT_BIN_WIDTH = 0.25


def predict_blocked_payments(transactions: DataFrame, cutoff: date | str) -> DataFrame:
    """Train on done or blocked payments before ``cutoff`` and predict ``p_blocked`` from then on.

    A score depends on the training data and on the row's own amount, hour, country, currency and
    type, never on its status or on other holdout rows.
    """
    labeled = transactions.filter(has_status(DONE, BLOCKED) & is_customer(SENDER))
    is_before_cutoff = transaction_day() < as_date(cutoff)
    train, holdout = (
        labeled.filter(split_filter).select(TRANSACTIONS.columns).distinct()
        for split_filter in (is_before_cutoff, ~is_before_cutoff)
    )
    train = materialize(train)
    home_countries, currency_profiles = run_concurrently(
        transactions.sparkSession,
        lambda: materialize(_most_frequent_country(train, SENDER, "home_country")),
        lambda: materialize(_currency_profiles(train)),
    )
    features = _feature_expressions()

    def add_features(payments: DataFrame) -> DataFrame:
        with_home_country = lookup_join(payments, home_countries, [SENDER], "left")
        enriched = lookup_join(
            with_home_country, currency_profiles, ["currency_code"], "left"
        )
        return enriched.withColumns(features)

    examples = add_features(train).withColumn("is_blocked", has_status(BLOCKED))
    scored = predict_probability(
        examples,
        add_features(holdout),
        "is_blocked",
        list(features),
        _CATEGORICAL_COLUMNS,
    )
    return scored.select(*TRANSACTIONS.columns, F.col("chance").alias("p_blocked"))


def _log_abs_amount() -> Column:
    """Return the log of the absolute amount, or null if the amount is zero or null."""
    return F.log(F.abs(F.col("amount").cast("double")))


def _most_frequent_country(payments: DataFrame, key: str, output_col: str) -> DataFrame:
    counts = (
        payments.filter(F.col("country").isNotNull()).groupBy(key, "country").count()
    )
    return counts.groupBy(key).agg(
        F.max(F.struct("count", "country"))["country"].alias(output_col)
    )


def _currency_profiles(payments: DataFrame) -> DataFrame:
    mean_log_amounts = payments.groupBy("currency_code").agg(
        F.avg(_log_abs_amount()).alias("usual_size")
    )
    countries = _most_frequent_country(payments, "currency_code", "currency_country")
    return mean_log_amounts.join(countries, "currency_code", "left")


def _feature_expressions() -> dict[str, Column]:
    """Return numeric feature expressions, defaulting to 0 when their inputs are null."""
    centered_log_amount = (
        F.rint((_log_abs_amount() - F.col("usual_size")) / _LOG_AMOUNT_BIN_WIDTH)
        * _LOG_AMOUNT_BIN_WIDTH
    )
    # For senders with no history, fall back to the currency's most frequent country.
    home_country = F.coalesce("home_country", "currency_country")
    features = {
        "size": centered_log_amount,
        "size_above_usual": F.greatest(centered_log_amount, F.lit(0.0)),
        "size_far_above_usual": F.greatest(centered_log_amount - 3, F.lit(0.0)),
        "is_foreign": F.col("country") != home_country,
        "is_night": F.hour("transaction_dt") < _NIGHT_END_HOUR,
        "is_to_customer": is_customer(RECEIVER),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }

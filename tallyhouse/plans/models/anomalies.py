"""Anomaly detection on daily sender activity, relative to each sender's own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.payments import RECEIVER, SENDER, completed_payments
from tallyhouse.plans.rates.routes import build_conversion_edges
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate

_ACCOUNT_DAY_KEY = [SENDER, "transaction_date"]
_MEASURES = [
    "amount_total",
    "n_payments",
    "n_countries",
    "n_unfamiliar_countries",
    "n_receivers",
    "n_unfamiliar_receivers",
]

# Weight of the population prior, in equivalent days of a sender's own history.
_PRIOR_DAYS = 3

# Minimum standard deviation on the log scale, so that a low-variance sender is not flagged for
# a change of a few percent.
_MIN_STDDEV = 0.25

# Weight of negative z-scores: unusually low activity is less risky than unusually high activity.
_LOW_ACTIVITY_WEIGHT = 0.5


def aggregate_account_days(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Aggregate the total amount and the payment, country and receiver counts per sender and day.

    A country or receiver is unfamiliar if it appears on only one day for that sender. Amounts are
    converted at each currency's median rate, so that a bad or missing quote does not flag an
    account. The total is null if the day has no convertible amount.
    """
    median_rates = (
        build_conversion_edges(rates)
        .filter(F.col("next_code") == base)
        .groupBy("currency_code")
        .agg(F.median("step_rate").alias("rate"))
    )
    rate = F.when(F.col("currency_code") == base, 1.0).otherwise(F.col("rate"))
    timestamped_payments = completed_payments(transactions, "transaction_dt")
    payments = lookup_join(
        timestamped_payments, median_rates, ["currency_code"], "left"
    )
    abs_amount = F.abs(F.col("amount") * rate).alias("moved")
    converted = payments.select(*_ACCOUNT_DAY_KEY, "country", RECEIVER, abs_amount)

    # Each payment is counted in both grouping sets (country and receiver), so totals are halved.
    subtotals = converted.groupingSets(
        [[*_ACCOUNT_DAY_KEY, "country"], [*_ACCOUNT_DAY_KEY, RECEIVER]],
        *_ACCOUNT_DAY_KEY,
        "country",
        RECEIVER,
    ).agg(F.sum("moved").alias("moved"), F.count("*").alias("n_payments"))
    n_days = F.count("*").over(Window.partitionBy(SENDER, "country", RECEIVER))
    is_unfamiliar = F.col("n_days") == 1
    return (
        subtotals.withColumn("n_days", n_days)
        .groupBy(_ACCOUNT_DAY_KEY)
        .agg(
            F.nullifzero(F.sum("moved") / 2).alias("amount_total"),
            (F.sum("n_payments") / 2).cast("long").alias("n_payments"),
            F.count("country").alias("n_countries"),
            F.count(F.when(is_unfamiliar, F.col("country"))).alias(
                "n_unfamiliar_countries"
            ),
            F.count(RECEIVER).alias("n_receivers"),
            F.count(F.when(is_unfamiliar, F.col(RECEIVER))).alias(
                "n_unfamiliar_receivers"
            ),
        )
    )


def score_account_days(account_days: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` to each row from ``aggregate_account_days``.

    Each log-scaled measure is standardized against the sender's other days (leave-one-out), so an
    outlier cannot distort its own baseline. The score is the L2 norm of these z-scores.
    ``main_reason`` is the measure with the largest deviation, and ``usual_value`` is its baseline.
    """
    moments = (
        F.array(F.avg(F.log1p(name)), F.var_pop(F.log1p(name))) for name in _MEASURES
    )
    account_days, population_stats = materialize_and_aggregate(
        account_days, F.array(*moments)
    )
    with_deviations = _with_leave_one_out_stats(account_days).withColumns(
        {
            f"_{name}": _smoothed_z_score(name, mean or 0.0, variance or 0.0)
            for name, (mean, variance) in zip(_MEASURES, population_stats)
        }
    )
    deviations = [F.col(f"_{name}") for name in _MEASURES]
    max_deviation = F.greatest(*deviations)
    return with_deviations.select(
        *account_days.columns,
        F.sqrt(sum(deviation["distance"] ** 2 for deviation in deviations)).alias(
            "score"
        ),
        max_deviation["measure"].alias("main_reason"),
        max_deviation["usual"].alias("usual_value"),
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add ``unusual_rank`` to each account-day, ordered by descending score, account and day."""
    ranked = with_global_row_number(
        materialize(scored), [F.desc("score"), *_ACCOUNT_DAY_KEY], "unusual_rank"
    )
    return ranked.select("unusual_rank", *scored.columns)


def _with_leave_one_out_stats(account_days: DataFrame) -> DataFrame:
    """Add each log measure's count, sum and sum of squares over the sender's other days.

    The size of each window partition is bounded by the number of calendar days.
    """

    def leave_one_out_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(SENDER)) - value

    sums = {}
    for measure in _MEASURES:
        value = F.log1p(measure)
        sums[f"_days_{measure}"] = leave_one_out_sum(value.isNotNull().cast("int"))
        sums[f"_total_{measure}"] = leave_one_out_sum(value)
        sums[f"_squares_{measure}"] = leave_one_out_sum(value * value)
    return account_days.withColumns(sums)


def _smoothed_z_score(measure: str, prior_mean: float, prior_variance: float) -> Column:
    """Score a measure against the sender's other days, smoothed with the population prior."""
    value = F.log1p(measure)
    n_other_days = F.col(f"_days_{measure}")
    total = F.col(f"_total_{measure}")
    sum_squares = F.col(f"_squares_{measure}")
    sum_sq_deviations = F.greatest(
        sum_squares - F.try_divide(total * total, n_other_days), F.lit(0.0)
    )

    mean = (total + prior_mean) / (n_other_days + 1)
    variance = (sum_sq_deviations + _PRIOR_DAYS * prior_variance) / (
        n_other_days + _PRIOR_DAYS
    )
    stddev = F.sqrt(variance * (1 + 1 / (n_other_days + 1)) + _MIN_STDDEV**2)
    z_score = (value - mean) / stddev
    return F.struct(
        F.greatest(z_score, -_LOW_ACTIVITY_WEIGHT * z_score, F.lit(0.0)).alias(
            "distance"
        ),
        F.lit(measure).alias("measure"),
        F.expm1(mean).alias("usual"),
    )

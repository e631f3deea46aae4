"""Cross-rate conversion that chains same-day quotes for currencies with no direct quote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY
from tallyhouse.functions.csv_fields import is_finite
from tallyhouse.plans.metrics.daily import filter_convertible_payments
from tallyhouse.plans.payments import CURRENCY_DAY_KEY
from tallyhouse.sources.scratch import materialize


def build_conversion_edges(rates: DataFrame) -> DataFrame:
    """Build daily edges from ``currency_code`` to ``next_code``, each with a ``step_rate``.

    The rate is the highest valid direct quote, falling back to the reciprocal of the highest valid
    inverse quote.
    """
    from_code, to_code, quote = map(
        F.col, ("currency_code", "currency_code_with", "currency_with_div")
    )
    null_rate = F.lit(None).cast("double")
    bidirectional_edges = F.stack(
        F.lit(2),
        from_code,
        to_code,
        quote,
        null_rate,
        to_code,
        from_code,
        null_rate,
        quote,
    )
    return (
        rates.filter(is_finite(quote) & (quote > 0) & (from_code != to_code))
        .select(
            F.col("date_update").alias("transaction_date"),
            bidirectional_edges.alias(
                "currency_code", "next_code", "direct", "opposite"
            ),
        )
        .groupBy(*CURRENCY_DAY_KEY, "next_code")
        .agg(F.coalesce(F.max("direct"), 1 / F.max("opposite")).alias("step_rate"))
    )


def find_routes_to_base(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Find the shortest route (``codes``) to ``base`` and its ``rate`` per foreign currency and day.

    Ties on hop count go to the lexicographically smallest ``codes``. A breadth-first search from
    ``base`` processes all days at once, adding one hop per iteration.
    """
    from_code = F.col("currency_code")
    edges = materialize(build_conversion_edges(rates).filter(from_code != base))
    routes = frontier = edges.filter(F.col("next_code") == base).select(
        *CURRENCY_DAY_KEY,
        F.array(from_code, "next_code").alias("codes"),
        F.col("step_rate").alias("rate")
    )
    while True:
        extended_route = F.struct(
            F.array_prepend("codes", from_code).alias("codes"),
            (F.col("step_rate") * F.col("rate")).alias("rate"),
        )
        frontier = materialize(
            edges.join(
                frontier.withColumnRenamed("currency_code", "next_code"),
                ["transaction_date", "next_code"],
            )
            .join(routes.select(CURRENCY_DAY_KEY), CURRENCY_DAY_KEY, "left_anti")
            .groupBy(CURRENCY_DAY_KEY)
            .agg(F.min(extended_route).alias("best"))
            .select(*CURRENCY_DAY_KEY, "best.*")
        )
        if frontier.isEmpty():
            return routes
        routes = routes.unionByName(frontier)


def convert_via_rate_routes(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Convert completed payment totals per day and currency to ``base`` via the shortest route.

    The converted total is null if no route exists.
    """
    totals = (
        filter_convertible_payments(transactions)
        .groupBy(CURRENCY_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.col("amount").cast("double")).alias("amount"),
        )
    )
    is_base = F.col("currency_code") == base
    codes = F.when(is_base, F.array("currency_code")).otherwise(F.col("codes"))
    rate = F.when(is_base, 1.0).otherwise(F.col("rate"))
    return totals.join(
        find_routes_to_base(rates, base), CURRENCY_DAY_KEY, "left"
    ).select(
        "transaction_date",
        "currency_code",
        "n_rows",
        F.array_join(codes, ">").alias("route"),
        (F.array_size(codes) - 1).alias("n_steps"),
        rate.alias("rate"),
        (rate * F.col("amount")).alias("amount_total"),
    )

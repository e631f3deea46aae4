"""Query entry points for the exchange rate reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.rates import audits, exposure, routes
from tallyhouse.plans.staging.load import parse_delivered_rates
from tallyhouse.sources import dataset


def audit_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (currency pair, date) keys in the rates table."""
    return audits.find_duplicate_rate_keys(dataset.rates(spark, data_dir))


def audit_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate rate keys with the number of payments overcounted for each."""
    return audits.audit_rate_keys(*dataset.staged(spark, data_dir))


def audit_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote with the previous quote and with its inverse quote."""
    return audits.audit_rate_moves(dataset.rates(spark, data_dir))


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments excluded from the metrics because of a missing rate."""
    return exposure.missing_rate_exposure(*dataset.staged(spark, data_dir))


def rate_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the revised rates in the delivered file would change the totals."""
    delivered_rates = parse_delivered_rates(
        dataset.data_lines(dataset.rate_lines(spark, data_dir))
    )
    return exposure.rate_correction_impact(
        *dataset.staged(spark, data_dir), delivered_rates
    )


def revalue_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly turnover at daily rates and at closing rates."""
    return exposure.revalue_at_month_end(*dataset.staged(spark, data_dir))


def convert_via_rate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily totals to the base currency using the shortest conversion route."""
    return routes.convert_via_rate_routes(*dataset.staged(spark, data_dir))

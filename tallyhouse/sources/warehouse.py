"""The staging and mart layers of the warehouse and their tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.declarations import METRICS, RATES, TRANSACTIONS
from tallyhouse.sources.tables import DailyTable, Days, Table

REJECTED_LINES_SCHEMA = (
    "source_file string, raw_line string, reason string, n_copies bigint"
)
_RECOVERIES_SCHEMA = "recovery_no int, source_file string, raw_line string, repair string, outcome string"


class Staging:
    """The staging layer: loaded transactions and rates, and their rejected lines.

    Transactions are partitioned by day, with each file sorted by sender. Each row records its
    source ``batch_no``, if known. ``recoveries`` tracks the outcome for each rejected line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        transactions_path = f"{folder}/{TRANSACTIONS.name}"
        rates_path = f"{folder}/{RATES.name}"
        transactions_schema = TRANSACTIONS.schema.add("batch_no", "long")
        sender_col = TRANSACTIONS.sort_by
        recoveries_schema = StructType(
            [*StructType.fromDDL(_RECOVERIES_SCHEMA), *TRANSACTIONS.schema]
        )
        self.transactions = DailyTable(
            spark, transactions_path, transactions_schema, sort_by=[sender_col]
        )
        self.transaction_rejects = Table(
            spark, f"{transactions_path}_rejects", REJECTED_LINES_SCHEMA
        )
        self.recoveries = Table(
            spark, f"{transactions_path}_recoveries", recoveries_schema
        )
        self.rates = Table(spark, rates_path, RATES.schema)
        self.rate_rejects = Table(spark, f"{rates_path}_rejects", REJECTED_LINES_SCHEMA)

    def read(self, days: Days | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the transactions, optionally limited to ``days``, and the rates.

        A missing transactions folder is treated as a mistyped path and raises an error.
        """
        table = self.transactions
        if not table.folder.exists():
            raise FileNotFoundError(f"nothing has been loaded into {table.folder.path}")
        return (
            table.read() if days is None else table.read_days(days)
        ), self.rates.read()

    def sent_by(self, account: int, days: Days | None = None) -> DataFrame:
        """Return one sender's transactions. Parquet statistics let the scan skip other pages."""
        transactions, _ = self.read(days)
        return transactions.filter(F.col(TRANSACTIONS.sort_by) == account)


class Mart:
    """The mart layer: daily metrics, metric rows that failed validation, and CSV exports.

    A ``metrics`` row records the 1-based number of the load that wrote it and is never updated.
    ``current`` holds the same metrics kept up to date, with the last file that changed each row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        metrics_path = f"{folder}/{METRICS.name}"
        self.metrics = Table(
            spark, metrics_path, METRICS.schema.add("load_no", "integer")
        )
        self.rejects = Table(
            spark, f"{metrics_path}_rejects", METRICS.schema.add("reason", "string")
        )
        current_schema = METRICS.schema.add("last_changed_by", "string")
        self.current = Table(spark, f"{metrics_path}_current", current_schema)
        self.checkpoint = f"{folder}/checkpoint"
        self.exports = f"{folder}/exports"

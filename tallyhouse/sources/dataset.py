"""Readers for a dataset: a read-only folder with a staging snapshot and archived deliveries.

====================================  ====================================================
``stg_transactions.parquet``          staged transactions
``currencies_history.parquet``        staged exchange rates
``transaction_batches.parquet``       typed transactions waiting to be merged, by batch_no
``transaction_lines.parquet``         raw transaction files: source_file, line_no, raw_line
``rate_lines.parquet``                the raw rates file, with the same schema
====================================  ====================================================

Reports read the dataset in place. Jobs that modify tables run on a ``Sandbox`` created from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.declarations import RATES, TRANSACTIONS

_LINES_SCHEMA = "source_file string, line_no bigint, raw_line string"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read one table of the dataset. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.schema)


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATES.name, RATES.schema)


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return both staging tables: transactions and rates."""
    return transactions(spark, data_dir), rates(spark, data_dir)


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = StructType([StructField("batch_no", LongType()), *TRANSACTIONS.schema])
    return read_table(spark, data_dir, "transaction_batches", schema)


def transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_lines", _LINES_SCHEMA)


def rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_lines", _LINES_SCHEMA)


def data_lines(archived_lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines, and return ``source_file`` and ``raw_line``."""
    is_data = (F.col("line_no") != 1) & (F.col("raw_line") != "")
    return archived_lines.filter(is_data).select("source_file", "raw_line")

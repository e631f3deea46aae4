"""Schemas, constraints, merge keys and storage layouts for the three warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column with its constraints. ``max_length`` counts Unicode code points."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge key and storage layout.

    ``key`` is the merge key used to detect new rows; it need not be unique. ``file_order`` is the
    CSV column order, if it differs from the table's column order.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    spread_by: str
    sort_by: str
    file_order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def file_fields(self) -> list[Field]:
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in self.file_order or self.columns]


TRANSACTIONS = TableSpec(
    name="stg_transactions",
    fields=(
        Field("operation_id", StringType(), max_length=60),
        Field("account_number_from", LongType()),
        Field("account_number_to", LongType()),
        Field("currency_code", StringType(), max_length=200),
        Field("country", StringType(), max_length=30),
        Field("status", StringType(), max_length=30),
        Field("transaction_type", StringType(), max_length=30),
        Field("amount", LongType()),
        Field("transaction_dt", TimestampNTZType()),
    ),
    key=(
        "operation_id",
        "account_number_from",
        "account_number_to",
        "currency_code",
        "country",
        "status",
        "transaction_type",
        "transaction_dt",
    ),
    spread_by="account_number_from",
    sort_by="account_number_from",
)

RATES = TableSpec(
    name="currencies_history",
    fields=(
        Field("currency_code", StringType(), required=True, max_length=200),
        Field("currency_code_with", StringType(), required=True, max_length=200),
        Field("currency_with_div", DoubleType(), required=True),
        Field("date_update", DateType(), required=True),
    ),
    key=("currency_code", "currency_code_with", "date_update"),
    spread_by="currency_code",
    sort_by="currency_code",
    file_order=(
        "currency_code",
        "currency_code_with",
        "date_update",
        "currency_with_div",
    ),
)

METRICS = TableSpec(
    name="global_metrics",
    fields=(
        Field("date_update", DateType(), required=True),
        Field("currency_from", StringType(), required=True, max_length=200),
        Field("amount_total", DoubleType()),
        Field("cnt_transactions", LongType()),
        Field("avg_transactions_per_account", DoubleType()),
        Field("cnt_accounts_make_transactions", LongType()),
    ),
    key=("date_update", "currency_from"),
    spread_by="currency_from",
    sort_by="date_update",
)

# Default currency code for reported totals.
BASE_CURRENCY = "430"

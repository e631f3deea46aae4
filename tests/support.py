"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.declarations import RATES, TRANSACTIONS
from tallyhouse.sources import scratch
from tallyhouse.sources.filesystem import FileSystem

_DEFAULT_PAYMENT = {
    "id": "op",
    "sender": 1,
    "receiver": 9,
    "currency": "430",
    "country": "north",
    "status": "done",
    "type": "transfer",
    "amount": 100,
    "at": "2022-10-01 12:00:00",
}


def payment(**changes) -> tuple:
    """Build a completed payment row in schema order, overriding defaults with ``changes``."""
    assert changes.keys() <= _DEFAULT_PAYMENT.keys()
    *values, timestamp = {**_DEFAULT_PAYMENT, **changes}.values()
    return *values, (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def transactions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, TRANSACTIONS.schema)


def rates(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, RATES.schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so that rounding error does not determine the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{count_message}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected), count_message


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path):
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the dataset."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    schemas = [
        [f"{f.name} {f.type}" for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = (
        table.cast(expected.schema).sort_by(sort_keys) for table in (actual, expected)
    )
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        assert_same_rows(collect_rows(actual), collect_rows(expected))
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the final plan of every DataFrame materialized inside the block."""
    original_store, plans = scratch._store, []

    def capturing_store(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
        plans.append(final_plan(df))
        return original_store(df, spark, path)

    with mock.patch.object(scratch, "_store", capturing_store):
        yield plans


def write_landing_file(
    landing_dir: Path, name: str, lines: Iterable[str], ending: str = "\n"
) -> None:
    """Write a landing file containing a header followed by ``lines``."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_bytes(
        "".join(line + ending for line in ["header", *lines]).encode()
    )


def list_data_files(root_dir: Path) -> set[str]:
    """Return the relative paths of all published Parquet files under ``root_dir``."""
    paths = (path.relative_to(root_dir) for path in root_dir.rglob("*.parquet"))
    return {str(path) for path in paths if "_writes" not in path.parts}


def simulate_other_process() -> AbstractContextManager:
    """Treat writes inside the block as if a different process made them."""
    return mock.patch("tallyhouse.sources.publishing._written_in_this_run", set())


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping(at_move: int = 1, into: str = "") -> Iterator[None]:
    """Simulate a crash on the ``at_move``-th rename whose target contains ``into``.

    All subsequent renames also fail, regardless of their target.
    """
    original_move = FileSystem.move
    matched_targets = []

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if into in target:
            matched_targets.append(target)
        if len(matched_targets) >= at_move:
            raise SimulatedCrash(f"stopped before {target}")
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", failing_move):
        yield

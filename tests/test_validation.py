"""Test strict CSV parsing and schema validation. The malformed lines are synthetic."""

import csv
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.declarations import METRICS, RATES, TRANSACTIONS
from tallyhouse.functions.csv_fields import field_text, split_fields
from tallyhouse.operators.validation import (
    SchemaMismatchError,
    validate_rows,
    parse_lines,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    payment,
    rates,
    collect_rows,
    transactions,
)

DAY = date(2022, 10, 1)


def parse_fields_by_brute_force(line: str) -> list[str | None] | None:
    """Return the parsed fields if some valid quoting reproduces the line exactly, else None."""
    values = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + value.replace('"', '""') + '"']
        + ([] if set(value) & set(',"') else [value])
        for value in values
    ]
    is_valid = line in map(",".join, itertools.product(*quoting_variants))
    return [value or None for value in values] if is_valid else None


def test_split_fields_follows_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a," ', repeat=n)
    ]
    fields_df = make_dataframe(
        spark, [(line,) for line in lines], "line string"
    ).select("line", F.transform(split_fields(F.col("line")), field_text))
    assert dict(collect_rows(fields_df)) == {
        line: parse_fields_by_brute_force(line) for line in lines
    }


def test_parse_lines_enforces_declared_types(spark):
    expected_reasons = {
        "ok,3000000000,+9,008,NA,done ,null,-5000000000,2022-03-13 02:30:00.000001": None,
        "bad,abc,9,410,north,done,transfer,100,2022-10-01 10:00:00": "malformed",
        "bad,1,9,410,north,done,transfer,12.5,2022-10-01 10:00:00": "malformed",
        "bad,1,9,410,north,done,transfer,100,2022-13-45 10:00:00": "malformed",
        "bad,1,9,410": "malformed",
        "bad,1,9,410,north,done,transfer,100,2022-10-01 10:00:00,extra": "malformed",
        f"bad,1,9,410,{'x' * 31},done,transfer,100,2022-10-01 10:00:00": "too_long:country",
    }
    parsed_df = parse_lines(
        make_dataframe(spark, zip(expected_reasons), "raw_line string"), TRANSACTIONS
    )

    assert (
        dict(collect_rows(parsed_df.select("raw_line", "reason"))) == expected_reasons
    )
    expected_ts = datetime(2022, 3, 13, 2, 30, 0, 1)
    assert collect_rows(
        parsed_df.filter("reason IS NULL").select(TRANSACTIONS.columns)
    ) == [
        (
            "ok",
            3_000_000_000,
            9,
            "008",
            "NA",
            "done ",
            "null",
            -5_000_000_000,
            expected_ts,
        )
    ]


def test_invalid_utf8_is_flagged_as_malformed(spark):
    line_col = F.lit(b"\xff,430,2022-10-01,1").cast("string").alias("raw_line")
    assert (
        parse_lines(spark.range(1).select(line_col), RATES).first()["reason"]
        == "malformed"
    )


def test_rate_validation_rejects_null_and_overlong_values(spark):
    valid_row = ("410", "430", 0.0, DAY)
    null_row = ("x" * 201, "430", None, None)
    overlong_row = ("x" * 201, "8", 1.0, DAY)
    valid_df, invalid_df = validate_rows(
        rates(spark, [valid_row, null_row, overlong_row, overlong_row]), RATES
    )

    assert_same_rows(valid_df, [valid_row])
    assert_same_rows(
        invalid_df,
        [
            (*null_row, "null:currency_with_div", 3),
            *[(*overlong_row, "too_long:currency_code", 1)] * 2,
        ],
    )


def test_metrics_validation_rejects_nulls_only_in_key_columns(spark):
    valid_row = (DAY, "410", None, None, None, None)
    null_key_row = (None, "410", 1.0, 1, 1.0, 1)
    valid_df, invalid_df = validate_rows(
        make_dataframe(spark, [valid_row, null_key_row], METRICS.schema), METRICS
    )

    assert_same_rows(valid_df, [valid_row])
    assert_same_rows(invalid_df, [(*null_key_row, "null:date_update", 1)])


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("country"),
        lambda df: df.withColumn("note", F.lit("x")),
        lambda df: df.withColumn("amount", F.col("amount").cast("int")),
        lambda df: df.withColumn(
            "transaction_dt", F.col("transaction_dt").cast("timestamp")
        ),
    ],
    ids=["missing column", "extra column", "narrower type", "time with a zone"],
)
def test_validate_rows_raises_on_schema_mismatch(spark, change):
    with pytest.raises(SchemaMismatchError):
        validate_rows(change(transactions(spark, [payment()])), TRANSACTIONS)

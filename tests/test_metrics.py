"""Tests for the daily metrics and the jobs that persist them, using hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.declarations import METRICS
from tallyhouse.functions.times import report_day
from tallyhouse.plans.metrics import jobs
from tallyhouse.plans.metrics.daily import global_metrics
from tallyhouse.sources.warehouse import Mart, Staging
from tests.rough_data import BATCHES_SCHEMA
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_dataframe,
    payment,
    rates,
    collect_rows,
    stopping,
    transactions,
)

FIRST = date(2022, 10, 1)
SECOND = date(2022, 10, 2)

QUOTES = [
    ("410", "430", 0.5, FIRST),
    ("410", "420", 9.0, FIRST),
    ("420", "430", 1.25, FIRST),
    ("430", "410", 2.0, FIRST),
    ("430", "450", 4.0, FIRST),
    ("450", "410", 3.0, FIRST),
    ("460", "430", 2.0, FIRST),
    ("410", "430", 0.75, SECOND),
]

PAYMENTS = [
    # Exact duplicates count once, queued rows are excluded, and refunds reduce the total.
    payment(id="a", currency="410"),
    payment(id="a", currency="410"),
    payment(id="a", currency="410", status="queued"),
    payment(id="b", currency="410", amount=-40),
    payment(
        id="c", currency="410", amount=200, sender=2, at="2022-10-01 23:59:59.999999"
    ),
    # The sender must be a customer; the receiver need not be.
    payment(id="d", currency="410", sender=0),
    payment(id="e", currency="410", sender=-1),
    payment(id="f", currency="430", amount=70, receiver=-9),
    # A row with a null id is summed but not counted; a null amount is counted but not summed.
    payment(id=None, currency="420", amount=80, sender=3),
    payment(id="g", currency="420", amount=None, sender=4),
    payment(id="i", currency="460", amount=None),
    # Conversion does not fall back to an inverse rate, a cross rate or the previous day's rate.
    payment(id="h", currency="450"),
    payment(id="l", currency="420", at="2022-10-02 09:00:00"),
    # Even the base currency needs at least one exchange rate on the transaction date.
    payment(id="k", currency="430", at="2022-10-02 09:00:00"),
    # Two distinct rows with the same id are both counted.
    payment(id="j", currency="410", amount=400, at="2022-10-02 00:00:00"),
    payment(id="j", currency="410", amount=400, at="2022-10-02 00:00:01"),
]

EXPECTED = [
    (FIRST, "410", 130.0, 3, 1.5, 2),
    (FIRST, "420", 100.0, 1, 0.5, 2),
    (FIRST, "430", 70.0, 1, 1.0, 1),
    (FIRST, "460", None, 1, 1.0, 1),
    (SECOND, "410", 600.0, 2, 2.0, 1),
]


@pytest.fixture
def staged(spark):
    return transactions(spark, PAYMENTS), rates(spark, QUOTES)


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))


def test_global_metrics_match_expected_values(staged):
    assert_same_rows(global_metrics(*staged), EXPECTED)


def test_conflicting_rates_double_count_payments(spark):
    rate_rows = [*QUOTES, QUOTES[0], ("410", "430", 0.25, SECOND)]
    metrics_df = global_metrics(transactions(spark, PAYMENTS), rates(spark, rate_rows))
    assert_same_rows(metrics_df, [*EXPECTED[:-1], (SECOND, "410", 800.0, 4, 4.0, 1)])


def test_date_range_and_base_currency_are_configurable(staged):
    assert_same_rows(
        global_metrics(*staged, "2022-10-01", FIRST, base="410"),
        [
            (FIRST, "410", 260.0, 3, 1.5, 2),
            (FIRST, "430", 140.0, 1, 1.0, 1),
            (FIRST, "450", 300.0, 1, 1.0, 1),
        ],
    )


def test_report_day_is_day_before_run_date():
    assert report_day("2024-03-01") == date(2024, 2, 29)
    with pytest.raises(ValueError):
        report_day("2023-02-29")


def test_backfill_preserves_existing_rows_and_recovers_from_crash(spark, staged, mart):
    initial_df = transactions(spark, [payment(currency="410", amount=2)])
    jobs.refresh_metrics_day(initial_df, staged[1], mart, "2022-10-02")

    with stopping(into="global_metrics/part-"), pytest.raises(SimulatedCrash):
        jobs.backfill_metrics(*staged, mart, "2022-10-02", "2022-10-04")
    jobs.backfill_metrics(*staged, mart, "2022-10-02", "2022-10-04")

    assert_same_rows(
        mart.metrics.read(),
        [(FIRST, "410", 1.0, 1, 1.0, 1, 1), *((*row, 2) for row in EXPECTED[1:])],
    )
    exports = {path.name: path.read_text() for path in Path(mart.exports).glob("*.csv")}
    header = ",".join(METRICS.columns) + "\n"
    assert len(exports.pop("global_metrics_2022-10-01.csv").splitlines()) == 5
    assert exports == {
        "global_metrics_2022-10-02.csv": header + "2022-10-02,410,600.0,2,2.0,1\n",
        "global_metrics_2022-10-03.csv": header,
    }


def test_backfill_rejects_reversed_date_range(staged, mart):
    with pytest.raises(ValueError, match="before the first"):
        jobs.backfill_metrics(*staged, mart, "2022-10-04", "2022-10-02")


def test_schema_violations_are_written_to_rejects_once(spark, mart):
    too_long = (FIRST, "x" * 201, 1.0, 1, 1.0, 1)
    for _ in range(2):
        jobs.store_metrics(
            make_dataframe(spark, [EXPECTED[0], too_long], METRICS.schema), mart
        )

    assert collect_rows(mart.metrics.read()) == [(*EXPECTED[0], 1)]
    assert collect_rows(mart.rejects.read()) == [(*too_long, "too_long:currency_from")]


def test_restatement_matches_full_recompute_after_crash(spark, staged, mart, tmp_path):
    staging = Staging(spark, str(tmp_path / "staging"))
    staging.transactions.append(
        make_dataframe(spark, [(None, *row) for row in PAYMENTS], BATCHES_SCHEMA)
    )
    staging.rates.append(staged[1])
    jobs.store_metrics(make_dataframe(spark, EXPECTED, METRICS.schema), mart)
    late_row = payment(id="late", currency="410", at="2022-10-02 10:00:00")
    null_id_duplicate = payment(id=None, currency="420", amount=80, sender=3)
    batches_df = make_dataframe(
        spark, [(1, *late_row), (1, *null_id_duplicate)], BATCHES_SCHEMA
    )

    with stopping(into="stg_transactions"), pytest.raises(SimulatedCrash):
        jobs.restate_metrics(batches_df, staging, mart)
    restated_df = jobs.restate_metrics(batches_df, staging, mart)
    assert jobs.restate_metrics(batches_df, staging, mart).isEmpty()

    new_row = (SECOND, "410", 675.0, 3, 3.0, 1)
    assert collect_rows(restated_df.select(METRICS.columns)) == [new_row]
    assert_same_rows(
        mart.metrics.read().select(METRICS.columns), [*EXPECTED[:-1], new_row]
    )
    assert_same_rows(global_metrics(*staging.read()), [*EXPECTED[:-1], new_row])

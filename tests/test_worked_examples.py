"""Edge-case tests for report queries, using small inputs and hand-calculated expected results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.cli import get_dataset_queries
from tests.rough_data import write_dataset
from tests.support import assert_same_rows, payment, collect_rows

Example = tuple[dict[str, list[tuple]], list[tuple]]
EXAMPLES: dict[str, Callable[[], Example]] = {}
MICRO = 1e-6


def example(builder: Callable[[], Example]) -> None:
    """Register a builder of input tables and expected rows for the query of the same name."""
    EXAMPLES[builder.__name__] = builder


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Saturday, 1 October 2022."""
    return date(2022, 9, 30) + timedelta(days=day_number)


def at(day_number: int = 1, seconds: float = 0) -> datetime:
    return datetime(2022, 9, 30) + timedelta(days=day_number, seconds=seconds)


def staged(rows=(), rates=(), **extra_tables) -> dict[str, list[tuple]]:
    rate_rows = [(*rate[:3], day(rate[3])) for rate in rates]
    return {
        "stg_transactions": list(rows),
        "currencies_history": rate_rows,
        **extra_tables,
    }


def build_staged_events(*events: tuple) -> dict[str, list[tuple]]:
    return staged(
        payment(id=op_id, status=status, at=ts) for op_id, status, ts in events
    )


def file(filename: str, *lines: str) -> list[tuple]:
    return [
        (filename, line_number, line)
        for line_number, line in enumerate(["header", *lines], 1)
    ]


@example
def audit_rate_keys():
    rates = [("410", "430", rate, 1) for rate in (1.0, 1.0, 2.0)] + [
        ("410", "430", 1.0, 2)
    ]
    rates += [("410", "420", 3.0, 1), ("410", "420", 4.0, 1)]
    rows = [payment(currency="410")] * 2 + [payment(currency="410", sender=0)]
    return staged(rows, rates), [
        ("410", "430", day(1), 3, 2, 1.0, 2.0, 1),
        ("410", "420", day(1), 2, 2, 3.0, 4.0, 0),
    ]


@example
def audit_unique_key():
    rates = [
        ("A", "B", 1.0, 1),
        ("A", "B", 1.0, 1),
        ("B", "A", 1.0, 1),
        ("A", "B", 2.0, 2),
    ]
    return staged([], rates), [("A", "B", day(1), 2, 1, 1.0, 1.0)]


@example
def audit_rate_moves():
    rates = [
        ("A", "B", 4.0, 1),
        ("A", "B", 0.0, 2),
        ("A", "B", 5.0, 9),
        ("A", "B", 1.0, 9),
    ]
    rates += [("B", "A", 0.25, 9), ("B", "A", 0.5, 10), ("B", "A", float("inf"), 11)]
    return staged([], rates), [
        ("A", "B", day(1), 4.0, None, None, None, False),
        ("A", "B", day(2), 0.0, day(1), 0.0, None, True),
        ("A", "B", day(9), 5.0, day(1), 1.25, 1.25, False),
        ("B", "A", day(9), 0.25, None, None, 1.25, False),
        ("B", "A", day(10), 0.5, day(9), 2.0, None, True),
    ]


@example
def missing_rate_exposure():
    rows = [
        payment(currency="410", at=at(n), amount=a)
        for n, a in [(1, 5), (3, 7), (3, None)]
    ]
    rows += [payment(at=at(1), amount=None), payment(at=at(3))]
    return staged(rows, [("410", "430", 2.0, 1), ("430", "410", 0.5, 3)]), [
        (day(3), "410", 2, 1, 7, day(1), True),
        (day(1), "430", 1, 1, None, None, False),
    ]


@example
def rate_correction_impact():
    lines = [
        f"410,430,2022-10-0{n},{rate}" for n, rate in [(1, 2.5), (1, 1), (2, 2), (3, 9)]
    ]
    rates = [("410", "430", 2.0, n) for n in (1, 2, 3)]
    rate_lines = file("currencies_history.csv", *lines)
    return staged([payment(currency="410")] * 2, rates, rate_lines=rate_lines), [
        ("410", day(1), 2.0, 2.5, 1, 100, 50.0),
        ("410", day(3), 2.0, 9.0, 0, 0, 0.0),
    ]


@example
def revalue_at_month_end():
    rows = [payment(currency="410", at=at(n)) for n in (1, 2, 3)] + [payment()]
    rates = [
        ("410", "430", rate, n)
        for rate, n in [(1, 1), (2, 1), (3, 2), (5, 31), (9, 32)]
    ]
    return staged(rows, rates), [(day(1), "410", 200, 500.0, day(31), 5.0, 1000.0)]


@example
def convert_via_rate_routes():
    rates = [
        ("X", "B", 3.0, 1),
        ("B", "430", 3.0, 1),
        ("A", "X", 0.5, 1),
        ("A", "430", 4.0, 1),
    ]
    rows = [payment(currency=code) for code in ("X", "Y", "430")]
    return staged(rows, [*rates, ("Y", "430", 0.0, 1)]), [
        (day(1), "X", 1, "X>A>430", 2, 8.0, 800.0),
        (day(1), "Y", 1, None, None, None, None),
        (day(1), "430", 1, "430", 0, 1.0, 100.0),
    ]


@example
def audit_transaction_keys():
    rows = [payment(), payment(amount=None), payment(amount=None), payment(id="alone")]
    rows += [payment(id=None, amount=None)] * 2
    return staged(rows), [
        (*rows[0][:7], rows[0][8], 3, 2, 100, 100, False),
        (*rows[-1][:7], rows[0][8], 2, 1, None, None, True),
    ]


@example
def late_arrivals():
    arrivals = [
        (1, at(1)),
        (1, at(5)),
        (3, at(5, -MICRO)),
        (3, at(5)),
        (3, at(9)),
        (3, None),
    ]
    batches = [(n, *payment(at=ts)) for n, ts in arrivals] + [
        (4, *payment(status="DONE"))
    ]
    return {"transaction_batches": batches}, [
        (1, 0, 2, 2),
        (3, 1, 1, 1),
        (3, 0, 2, 2),
        (3, None, 1, 1),
        (4, 8, 1, 0),
    ]


@example
def profile_transactions():
    rows = [payment(id=op_id, country=None, at=None) for op_id in ("é🙂", "", "", None)]
    return staged(rows), [
        (None, "operation_id", 4, 1, 2, 2, 2),
        (None, "account_number_from", 4, 0, 1, 4, None),
        (None, "account_number_to", 4, 0, 1, 4, None),
        (None, "currency_code", 4, 0, 1, 4, 3),
        (None, "country", 4, 4, 0, 0, None),
        (None, "status", 4, 0, 1, 4, 4),
        (None, "transaction_type", 4, 0, 1, 4, 8),
        (None, "amount", 4, 0, 1, 4, None),
        (None, "transaction_dt", 4, 4, 0, 0, None),
    ]


@example
def reconcile_metrics_inputs():
    rows = [payment()] * 3 + [
        payment(status=None, sender=0),
        payment(sender=0),
        payment(at=None),
    ]
    return staged(rows, [("430", "410", 2.0, 1), ("430", "420", 3.0, 1)]), [
        (day(1), "430", 5, 2, 1, 1, 0, 1),
        (None, "430", 1, 0, 0, 0, 1, 0),
    ]


@example
def audit_spellings():
    composed = "K\u00e8lmont"
    decomposed = "Ke\u0300lmont"
    rows = [payment(country=composed, currency="008")] * 2
    rows += [
        payment(country=decomposed, currency="8.0", status="DONE"),
        payment(currency="080"),
    ]
    return staged(rows), [
        ("country", decomposed, 1, composed, 2),
        ("currency_code", "8.0", 1, "008", 2),
        ("status", "DONE", 1, "done", 3),
    ]


@example
def audit_operation_conflicts():
    rows = [payment(id="one instant", country=country) for country in ("north", None)]
    rows += [payment(id="copied")] * 2 + [
        payment(id="copied", status="queued", amount=None)
    ]
    rows += [
        payment(id="amended"),
        payment(id="amended", status="queued", amount=5, receiver=2),
    ]
    return staged(rows), [
        ("one instant", 2, False, False, False, True),
        ("amended", 2, False, True, True, False),
    ]


@example
def top_senders():
    rows = [payment(sender=n) for n in range(1, 12)] + [payment(sender=12, amount=900)]
    rows += [
        payment(at=at(2), sender=n, amount=amount) for n, amount in [(1, -5), (2, 5)]
    ]
    return staged(rows), [
        (day(1), "430", 1, 12, 900, 1, 0.45),
        *((day(1), "430", n + 1, n, 100, 1, 0.05) for n in range(1, 10)),
        (day(2), "430", 1, 2, 5, 1, None),
        (day(2), "430", 2, 1, -5, 1, None),
    ]


@example
def account_running_flows():
    rows = [payment(), payment(sender=0, receiver=1, amount=30, at=at(3))]
    rows += [payment(receiver=1, amount=-7, at=at(3))]
    return staged(rows), [
        (1, "430", day(1), 0, 100, -100),
        (1, "430", day(3), 23, -7, -70),
        (9, "430", day(1), 100, 0, 100),
    ]


@example
def bilateral_netting():
    rows = [payment(), payment(receiver=1)]
    rows += [
        payment(sender=9, receiver=1, at=at(32, seconds)) for seconds in (-MICRO, 0)
    ]
    return staged(rows), [
        (day(1), "430", 1, 9, 100, 100, 0, 2),
        (day(32), "430", 1, 9, 0, 100, -100, 1),
    ]


@example
def rolling_active_accounts():
    rows = [
        payment(sender=s, at=at(n))
        for s, n in [(1, 1), (2, 7), (2, 8), (3, 28), (3, 29)]
    ]
    return staged(rows), [
        ("430", day(1), 1, 1, 1, 1, 1),
        ("430", day(7), 1, 2, 2, 1, 2),
        ("430", day(8), 1, 1, 2, 0, 2),
        ("430", day(28), 1, 1, 3, 1, 3),
        ("430", day(29), 1, 1, 2, 0, 3),
    ]


@example
def retention_cohorts():
    activity = [(1, at(1)), (2, at(3, -MICRO)), (3, at(3)), (1, at(10))]
    return staged(payment(sender=sender, at=ts) for sender, ts in activity), [
        (day(-4), 0, 2, 2, 1.0),
        (day(-4), 1, 2, 0, 0.0),
        (day(-4), 2, 2, 1, 0.5),
        (day(3), 0, 1, 1, 1.0),
        (day(3), 1, 1, 0, 0.0),
    ]


@example
def double_charges():
    charges = [("b", 0), ("a", 0), ("c", 60), ("c", 100), ("d", 120 + MICRO)]
    rows = [payment(id=op_id, at=at(1, seconds)) for op_id, seconds in charges]
    return staged([*rows, payment(id="e", amount=5, at=at(1, 1))]), [
        ("b", 1, 9, "430", 100, at(1), "a", at(1)),
        ("c", 1, 9, "430", 100, at(1, 60), "b", at(1)),
    ]


@example
def sender_velocity():
    rows = [payment(at=at(2, seconds)) for seconds in (-1800, 1800)]
    rows += [
        payment(sender=2, at=at(2, seconds))
        for seconds in (-1800, 1800 - MICRO, 1800, 1800)
    ]
    return staged(rows), [(1, 2, 1, at(2, -1800)), (2, 3, 2, at(2, 1800 - MICRO))]


@example
def amount_outliers():
    amounts = [90, 99, 99, 99, 99, 101, 101, 101, 101, 111]
    rows = [payment(id=str(n), amount=amount) for n, amount in enumerate(amounts)]
    undersized_sample = [
        payment(sender=2, amount=amount) for amount in [*range(8), 10**6]
    ]
    return staged(rows + undersized_sample), [(*rows[-1], 100.0, 1.0)]


@example
def recurring_payments():
    schedules = {100: (1, 1, 8, 15, 24, 34), 200: (1, 8, 15, 26), 300: (1, 8, 15)}
    rows = [
        payment(amount=amount, at=at(n))
        for amount, days in schedules.items()
        for n in days
    ]
    return staged(rows), [(1, 9, "430", 100, 5, day(1), day(34), 7, day(41))]


STATUS_EVENTS = [
    ("a", "done", at(1)),
    ("a", "queued", at(1)),
    ("a", "done", at(1, 1.5)),
    ("a", "DONE", at(2)),
    ("b", "queued", at(2)),
    ("b", "queued", at(2)),
]


@example
def operation_status_history():
    return build_staged_events(*STATUS_EVENTS), [
        ("a", 1, "queued", at(1), at(1), False),
        ("a", 2, "done", at(1), at(1, 1.5), False),
        ("a", 3, "done", at(1, 1.5), None, True),
        ("b", 1, "queued", at(2), None, True),
    ]


@example
def status_transitions():
    return build_staged_events(*STATUS_EVENTS), [
        ("queued", "done", 1, 0.5, 0.0, 0.0),
        ("queued", None, 1, 0.5, None, None),
        ("done", "done", 1, 0.5, 1.5, 1.5),
        ("done", None, 1, 0.5, None, None),
    ]


@example
def settlement_times():
    extra_events = [
        ("b", "done", at(2, -MICRO)),
        ("c", "queued", at(2, -1)),
        ("c", "done", at(2, 1)),
    ]
    return build_staged_events(*STATUS_EVENTS, *extra_events), [
        (day(1), 2, 2, 0, 2_000_000, 2_000_000, 2_000_000),
        (day(2), 1, 0, None, None, None, None),
    ]


@example
def open_operations_backlog():
    extra_events = [
        ("a", "processing", at(3)),
        ("b", "done", at(1)),
        ("b", "blocked", at(4)),
    ]
    return build_staged_events(*STATUS_EVENTS, *extra_events), [
        (day(1), 1, 1, 0, None),
        (day(2), 1, 0, 1, at(2)),
        (day(3), 0, 0, 1, at(2)),
        (day(4), 0, 1, 0, None),
    ]


@example
def stream_settlement_timeouts():
    events = [(op_id, "queued", at(1)) for op_id in "abc"] + [
        ("c", "done", at(1, 3600 + MICRO))
    ]
    events += [
        ("a", "blocked", at(1)),
        ("a", "done", at(1)),
        ("b", "blocked", at(1, 3600)),
    ]
    return {
        "transaction_batches": [
            (1, *row) for row in build_staged_events(*events)["stg_transactions"]
        ]
    }, [
        ("a", at(1), "done", at(1)),
        ("b", at(1), "blocked", at(1, 3600)),
        ("c", at(1), "timed_out", None),
    ]


@example
def metrics_carried_rates():
    rows = [payment(currency="410", at=at(n)) for n in (1, 5)] + [payment(id=None)]
    rates = [("410", "430", 1.0, 2), ("410", "430", 2.0, 2), ("410", "430", 9.0, 6)]
    return staged(rows, rates), [
        (day(5), "410", 200.0, 1, 1.0, 1, day(2)),
        (day(1), "430", 100.0, 0, 0.0, 1, day(1)),
    ]


@example
def metrics_every_base():
    rates = [("410", "430", 2.0, 1), ("410", "430", 3.0, 1), ("420", "410", 5.0, 1)]
    return staged([payment(currency="410"), payment()], rates), [
        ("430", day(1), "410", 500.0, 2, 2.0, 1),
        ("410", day(1), "410", 100.0, 1, 1.0, 1),
    ]


@example
def metrics_net_of_reversals():
    rows = [
        payment(id=op_id, amount=amount)
        for op_id, amount in [("a", 1), ("b", 20), (None, 300)]
    ]
    rows += [payment(id=op_id, status="reversed") for op_id in ("a", None)]
    rows += [
        payment(id=op_id, status="reversed", at=at(n))
        for op_id, n in [("a", 9), ("b", 1)]
    ]
    return staged(rows, [("430", "410", 2.0, 1)]), [(day(1), "430", 3, 1, 1.0, 320.0)]


@example
def metrics_by_period():
    rows = [payment(at=at(0)), payment(currency="410", at=at(2))]
    base = (100.0, 1, 1.0, 1)
    foreign = (200.0, 1, 1.0, 1)
    total = (300.0, 2, 2.0, 1)
    rollup_rows = [("430", *base), ("410", *foreign), (None, *total)]
    return staged(rows, [("430", "410", 9.0, 0), ("410", "430", 2.0, 2)]), [
        *(("week", day(-4), *row) for row in rollup_rows),
        *(("all", None, *row) for row in rollup_rows),
        *(("month", day(-29), code, *base) for code in ("430", None)),
        *(("month", day(1), code, *foreign) for code in ("410", None)),
    ]


@example
def metrics_cube():
    by_country = [
        (True, "north", 100.0, 1, 1.0, 1),
        (True, None, 5.0, 1, 1.0, 1),
        (False, None, 105.0, 2, 2.0, 1),
    ]
    return staged(
        [payment(), payment(country=None, amount=5)], [("430", "410", 2.0, 1)]
    ), [
        (
            bool(code),
            is_grouped,
            bool(transaction_type),
            code,
            country,
            transaction_type,
            *metrics,
        )
        for code in ("430", None)
        for transaction_type in ("transfer", None)
        for is_grouped, country, *metrics in by_country
    ]


@example
def metrics_trends():
    amounts = {0: 1, 1: 20, 7: 300}
    rows = [payment(at=at(n), amount=amount) for n, amount in amounts.items()]
    rows += [payment(at=at(7), amount=-150, currency="410")]
    rates = [("430", "410", 9.0, n) for n in amounts] + [("410", "430", 2.0, 7)]
    return staged(rows, rates), [
        (day(0), "430", 1.0, None, None, 1.0, 1.0, 1.0),
        (day(1), "430", 20.0, 1.0, None, 21.0, 20.0, 1.0),
        (day(7), "430", 300.0, None, 1.0, 320.0, 320.0, None),
        (day(7), "410", -300.0, None, None, -300.0, -300.0, None),
    ]


@example
def payment_cycles():
    edges = [(1, 2), (2, 3), (3, 1), (2, 1), (2, 1), (3, 4), (4, 4), (4, 0), (0, 3)]
    rows = [payment(sender=sender, receiver=receiver) for sender, receiver in edges]
    return staged(rows), [(1, 1, 1), (2, 1, 1), (3, 0, 1)]


@example
def classify_incoming_rows():
    rows = [payment(), payment(), payment(amount=None), payment(id=None)]
    outcomes = {
        payment(amount=None): ("same", 3, 100),
        payment(amount=5): ("changed", 3, 100),
        payment(id="other"): ("new", 0, None),
        payment(id=None): ("null_key", 0, None),
    }
    batches = [(1, *row) for row in outcomes] * 2
    expected = [(1, *row, *outcome) for row, outcome in outcomes.items()]
    return staged(rows, transaction_batches=batches), expected


@example
def infer_file_schemas():
    lines = [
        f"a,+1,{2**63},008,NA,,1.5, 1,2022-10-01 00:00:00",
        "b,2,1,430,,,2,1,",
        "too,short",
    ]
    return {"transaction_lines": file("f", *lines)}, [
        ("f", "operation_id", "string", 2, 0, False),
        ("f", "account_number_from", "bigint", 2, 0, False),
        ("f", "account_number_to", "double", 2, 0, True),
        ("f", "currency_code", "bigint", 2, 0, True),
        ("f", "country", "string", 1, 1, False),
        ("f", "status", "empty", 0, 2, False),
        ("f", "transaction_type", "double", 2, 0, True),
        ("f", "amount", "string", 2, 0, True),
        ("f", "transaction_dt", "timestamp", 1, 1, False),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    queries = get_dataset_queries()

    def run_query(name: str, data_dir) -> list[tuple]:
        return collect_rows(
            queries[name](spark, write_dataset(data_dir, EXAMPLES[name]()[0]))
        )

    with ThreadPoolExecutor(6) as pool:
        names = (item.callspec.params["name"] for item in items)
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name]()[1])

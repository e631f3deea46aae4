"""Test that queries expressible in SQL match their reference SQL in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyhouse.cli import get_dataset_queries
from tallyhouse.operators.hot_keys import HOT_KEY_SETTING
from tallyhouse.session import run_concurrently
from tests.support import assert_matches_sql

QUERIES = get_dataset_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(spark, name: str, data_dir: str) -> None:
    try:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )
    except AssertionError as exc:
        exc.add_note(f"on {data_dir}")
        raise


@pytest.fixture(scope="class")
def checks(request, spark, sample_dir, rough_dir, empty_dir):
    """Run the selected query checks concurrently, since a single check leaves most cores idle."""
    items = [item for item in request.session.items if item.cls is request.cls]
    data_dirs = (sample_dir, rough_dir, empty_dir)
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: [pool.submit(check, spark, name, data_dir) for data_dir in data_dirs]
            for name in (item.callspec.params["name"] for item in items)
        }
        pool.shutdown(cancel_futures=True)


class TestOnSampleRoughAndEmptyData:
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if get_reference_sql(name)]
    )
    def test_query(self, checks, name):
        for future in checks[name]:
            future.result()


@pytest.mark.parametrize(
    "names",
    [
        [
            "operation_status_history",
            "double_charges",
            "sender_velocity",
            "amount_outliers",
        ],
        [
            "settlement_times",
            "trace_reversed_funds",
            "payment_cycles",
            "audit_transaction_keys",
        ],
        [
            "load_staging",
            "classify_incoming_rows",
            "upsert_corrections",
            "stream_operation_state",
        ],
        ["stream_settlement_timeouts", "stream_sender_sessions", "account_components"],
    ],
    ids=["hot keys", "second looks", "merges", "late rows and graphs"],
)
def test_matches_sql_with_large_data_plans(spark, configure, names, rough_dir):
    """Check results with broadcasts and partition coalescing off and most keys treated as hot."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            HOT_KEY_SETTING: 3,
        }
    )
    run_concurrently(spark, *(partial(check, spark, name, rough_dir) for name in names))


def test_matches_sql_when_keys_exceed_bloom_filter_capacity(
    spark, configure, monkeypatch, rough_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_SETTING: 3})
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_SIFTED_KEYS", 0)
    names = ["classify_incoming_rows", "operation_status_history", "upsert_corrections"]
    run_concurrently(spark, *(partial(check, spark, name, rough_dir) for name in names))


def test_matches_sql_with_mixed_hot_and_non_skewed_keys(spark, configure, rough_dir):
    configure({HOT_KEY_SETTING: 4})
    names = [
        "amount_outliers",
        "audit_transaction_keys",
        "double_charges",
        "operation_status_history",
        "sender_velocity",
        "stream_settlement_timeouts",
    ]
    run_concurrently(spark, *(partial(check, spark, name, rough_dir) for name in names))


def test_only_exempt_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "scan_csv",
        "compact_staging",
        "account_rank",
        "account_communities",
        "approx_active_accounts",
        "approx_amount_quantiles",
        "approx_currency_overlap",
        "approx_heavy_accounts",
        "audit_sample",
        "forecast_daily_counts",
        "predict_account_churn",
        "predict_blocked_payments",
        "score_unusual_account_days",
        "segment_accounts",
    }

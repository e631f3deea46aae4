"""Test the physical plan properties that determine whether queries scale to large data."""

import pytest

from tallyhouse.cli import get_dataset_queries
from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.operators.hot_keys import HOT_KEY_SETTING
from tallyhouse.plans.metrics.daily import global_metrics
from tallyhouse.sources import dataset
from tallyhouse.sources.tables import DailyTable
from tests.support import final_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: final_plan(get_dataset_queries()[name](spark, sample_dir))


def test_daily_metrics_push_down_filters_and_prune_partitions(
    spark, rough_dir, tmp_path
):
    transactions_df, rates_df = dataset.staged(spark, rough_dir)
    table = DailyTable(spark, str(tmp_path), TRANSACTIONS.schema)
    table.append(transactions_df)

    unpartitioned_plan, partitioned_plan = (
        final_plan(global_metrics(df, rates_df, "2022-10-31", "2022-10-31"))
        for df in (transactions_df, table.read())
    )
    assert "GreaterThanOrEqual(transaction_dt,2022-10-31T00:00)" in unpartitioned_plan
    assert "EqualTo(status,done)" in unpartitioned_plan
    assert "<= 2022-10-31)], PushedFilters" in partitioned_plan


@pytest.mark.parametrize(
    "name",
    [
        "global_metrics",
        "metrics_every_base",
        "metrics_cube",
        "metrics_by_period",
        "reconcile_metrics_inputs",
        "profile_transactions",
        "rolling_active_accounts",
        "account_running_flows",
        "top_senders",
        "audit_sample",
    ],
)
def test_transactions_are_scanned_once_and_stay_distributed(plan_of, name):
    plan = plan_of(name)
    assert plan.count("stg_transactions.parquet") == 1
    for antipattern in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert antipattern not in plan


@pytest.mark.parametrize(
    "name",
    ["approx_amount_quantiles", "approx_heavy_accounts", "rolling_active_accounts"],
)
def test_reports_prune_widest_column_when_unused(plan_of, name):
    assert "operation_id" not in plan_of(name)


@pytest.mark.parametrize("name", ["top_senders", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    limit_nodes = [
        line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_nodes)


@pytest.mark.parametrize(
    "name",
    [
        "operation_status_history",
        "double_charges",
        "sender_velocity",
        "amount_outliers",
    ],
)
def test_non_skewed_keys_are_shuffled_once(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["operation_status_history", "sender_velocity"])
def test_hot_keys_add_one_scan_and_are_partitioned_by_minute(plan_of, configure, name):
    configure({HOT_KEY_SETTING: 25})
    plan = plan_of(name)
    assert plan.count("stg_transactions.parquet") == 2
    assert "_minute" in plan

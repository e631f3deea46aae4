"""Tests that compare single-pass merges with sequential batch-by-batch merges."""

from unittest import mock

import pytest

from tallyhouse.operators.hot_keys import HOT_KEY_SETTING
from tallyhouse.operators.sizing import TASK_ROWS_SETTING, bounded_tasks
from tallyhouse.plans.staging.merges import (
    BATCH_COLUMNS,
    CorrectedTransactions,
    merge_batches,
)
from tallyhouse.sources.warehouse import Staging
from tests.rough_data import BATCHES_SCHEMA, generate_dirty_batches
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    final_plan,
    make_dataframe,
    payment,
    stopping,
    stored_plans,
    transactions,
)


def key_of(row: tuple) -> tuple:
    return *row[1:8], row[9]


def merge_row_by_row(batches: list[tuple], null_safe: bool) -> list[tuple]:
    table = []
    for batch_no in sorted({row[0] for row in batches}):
        existing_keys = {
            key for key in map(key_of, table) if null_safe or None not in key
        }
        table += {
            row
            for row in batches
            if row[0] == batch_no and key_of(row) not in existing_keys
        }
    return table


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_into_new_table_matches_sequential_merge(spark, tmp_path, null_safe):
    batches = generate_dirty_batches([], [2, 3, 10], seed=5)
    table = Staging(spark, str(tmp_path)).transactions

    merge_batches(make_dataframe(spark, batches, BATCHES_SCHEMA), table, null_safe)

    assert_same_rows(
        table.read().select(BATCH_COLUMNS), merge_row_by_row(batches, null_safe)
    )


def test_upsert_handles_out_of_order_batches_and_retry_after_crash(spark, tmp_path):
    staged = [
        payment(id="a", amount=1),
        payment(id="a", amount=2),
        payment(id=None, at=None),
    ]
    batch_2 = [(2, *payment(id="a", amount=9)), (2, *payment(id="b", amount=5))]
    batch_10 = [
        (10, *payment(id="a", amount=2)),
        (10, *payment(id=None, amount=None, at=None)),
    ]
    corrected = CorrectedTransactions(spark, str(tmp_path))
    corrected.start_from(transactions(spark, staged))

    with stopping(at_move=3), pytest.raises(SimulatedCrash):
        corrected.upsert(make_dataframe(spark, batch_10, BATCHES_SCHEMA))
    for batch in (batch_10, batch_2):
        corrected.upsert(make_dataframe(spark, batch, BATCHES_SCHEMA))

    assert_same_rows(
        corrected.read(),
        [(*batch_10[0], "kept"), (*batch_10[1], "updated"), (*batch_2[1], "inserted")],
    )


def test_initial_load_and_change_detection_each_shuffle_once(spark, tmp_path):
    staged = [
        payment(id="a", amount=1),
        payment(id="a", amount=2),
        payment(id="b", at=None),
    ]
    batch = [(1, *payment(id="a", amount=1)), (1, *payment(id="c", amount=None))]
    corrected = CorrectedTransactions(spark, str(tmp_path))

    with mock.patch.object(
        corrected.table, "_save", wraps=corrected.table._save
    ) as save_spy:
        corrected.start_from(transactions(spark, staged))
    with stored_plans() as plans:
        corrected.upsert(make_dataframe(spark, batch, BATCHES_SCHEMA))

    assert final_plan(save_spy.call_args.args[0]).count("- Exchange ") == 1
    assert sum(plan.count("- Exchange ") for plan in plans) == 1
    expected = [
        (*batch[0], "updated"),
        (*batch[1], "inserted"),
        (None, *staged[2], "kept"),
    ]
    assert_same_rows(corrected.read(), expected)


def test_upsert_rewrites_only_affected_files_in_skewed_partition(
    spark, tmp_path, configure
):
    configure({HOT_KEY_SETTING: 25, TASK_ROWS_SETTING: 10})
    unique_key_rows = [payment(id=str(n)) for n in range(99)]
    hot_key_rows = [payment(id=None, amount=n) for n in range(200)]
    correction = (1, *payment(id=None, amount=199))
    corrected = CorrectedTransactions(spark, str(tmp_path))
    corrected.start_from(transactions(spark, unique_key_rows + hot_key_rows))

    files = [list_data_files(tmp_path)]
    for _ in range(2):
        corrected.upsert(make_dataframe(spark, [correction], BATCHES_SCHEMA))
        files.append(list_data_files(tmp_path))

    assert (len(files[0]), len(files[0] - files[1]), files[2]) == (10, 1, files[1])
    expected = [
        (*correction, "kept"),
        *((None, *row, "kept") for row in unique_key_rows),
    ]
    assert_same_rows(corrected.read(), expected)


def test_corrections_add_no_shuffles_when_auto_broadcast_is_disabled(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    staged = [payment(id=str(n)) for n in range(50)]
    correction = (1, *payment(id="0", amount=7))
    corrected = CorrectedTransactions(spark, str(tmp_path))
    table = corrected.table

    with mock.patch.object(table, "_save", wraps=table._save) as save_spy:
        corrected.start_from(transactions(spark, staged))
    with stored_plans() as plans:
        corrected.upsert(make_dataframe(spark, [correction], BATCHES_SCHEMA))

    assert final_plan(save_spy.call_args.args[0]).count("- Exchange ") == 1
    assert all("LeftSemi" in plan for plan in plans)
    expected = [(*correction, "updated"), *((None, *row, "kept") for row in staged[1:])]
    assert_same_rows(corrected.read(), expected)


def test_rows_with_same_operation_id_are_colocated_in_one_file(
    spark, tmp_path, configure
):
    configure({TASK_ROWS_SETTING: 10})
    staged = [
        payment(id=str(n), status=status)
        for n in range(25)
        for status in ("queued", "done")
    ]
    corrected = CorrectedTransactions(spark, str(tmp_path))
    corrected.start_from(transactions(spark, staged))

    stored_df = corrected.table.read_days(corrected.table.days(), with_file=True)
    assert len(list_data_files(tmp_path)) > 1
    assert (
        stored_df.count(),
        stored_df.select("operation_id", "file").distinct().count(),
    ) == (50, 25)


def test_bounded_tasks_restores_config_on_outermost_exit_even_after_crash(
    spark, configure
):
    configure(
        {TASK_ROWS_SETTING: 10, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    )
    original_conf = spark.conf.getAll

    with pytest.raises(SimulatedCrash), bounded_tasks(spark):
        with bounded_tasks(spark, 500):
            assert ", 50), ENSURE_REQ" in final_plan(
                spark.range(9).selectExpr("id % 2").distinct()
            )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(16 * 2**20)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"
        raise SimulatedCrash

    assert spark.conf.getAll == original_conf

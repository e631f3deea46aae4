"""Test warehouse refresh, compaction and recovery. The malformed lines are synthetic."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.declarations import METRICS, TRANSACTIONS
from tallyhouse.plans.metrics.jobs import landing_to_metrics
from tallyhouse.plans.staging import load, queries, sql
from tallyhouse.plans.staging.inspection import inspect_files, read_records
from tallyhouse.plans.staging.merges import merge_delivery
from tallyhouse.plans.staging.recovery import recover_rejected_lines
from tallyhouse.sources.compaction import compact, count_out_of_order
from tallyhouse.sources.landing import RATES_FILE, Landing
from tallyhouse.sources.warehouse import Mart, Staging
from tallyhouse.streaming.warehouse import keep_current
from tests.rough_data import generate_dirty_payments
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    final_plan,
    write_landing_file,
    payment,
    collect_rows,
    stopping,
    stored_plans,
    transactions,
)
from tests.test_load import batch, line

DAY = date(2022, 10, 1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return Landing(spark, str(folder))


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, str(tmp_path / "staging"))


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))


def assert_sorted_by_sender(data_dir) -> None:
    for name in list_data_files(data_dir):
        senders = (
            pq.ParquetFile(data_dir / name).read()["account_number_from"].to_pylist()
        )
        assert senders == sorted(
            senders, key=lambda sender: (sender is not None, sender)
        )


def test_every_staged_file_is_sorted_by_sender(spark, staging, tmp_path):
    merge_delivery(
        transactions(spark, generate_dirty_payments(300, seed=1)), staging.transactions
    )
    assert_sorted_by_sender(tmp_path)
    assert "EqualTo(account_number_from,1)" in final_plan(staging.sent_by(1))


def test_compaction_is_idempotent_and_skips_compacted_partitions(
    spark, staging, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    table = staging.transactions
    small_batch = [payment(id=None, sender=2), payment(at=None)]
    merge_delivery(transactions(spark, [payment(at="2022-10-03")]), table)
    unaffected_files = list_data_files(tmp_path)
    for _ in range(3):
        merge_delivery(transactions(spark, small_batch), table)
    unsorted_rows = [
        payment(sender=n, at="2022-10-02") for n in (None, 3, 1, 2, None, None, 5, 4)
    ]
    partition_dir = tmp_path / "staging/stg_transactions/transaction_date=2022-10-02"
    partition_dir.mkdir()
    pq.write_table(
        make_arrow_table(unsorted_rows, TRANSACTIONS.schema),
        partition_dir / "old.parquet",
    )
    assert (
        sum(row[2] for row in collect_rows(count_out_of_order(table, table.days())))
        == 3
    )

    with stopping(at_move=4), pytest.raises(SimulatedCrash):
        compact(table)
    compact(table)
    compacted_files = list_data_files(tmp_path)
    compact(table)

    assert (
        list_data_files(tmp_path) == compacted_files > unaffected_files
        and len(compacted_files) == 4
    )
    assert_sorted_by_sender(tmp_path)
    expected = [payment(at="2022-10-03"), *small_batch * 3, *unsorted_rows]
    assert_same_rows(table.read().select(TRANSACTIONS.columns), expected)


def test_compaction_respects_target_file_size(spark, staging):
    table = staging.transactions
    for n in range(5):
        rows = [payment(id=f"{n}-{i**5}") for i in range(3000)]
        table.append(transactions(spark, rows).selectExpr("*", "1L AS batch_no"))
    target_bytes = int(2.2 * max(table.file_sizes(DAY).values()))
    compact(table, target_bytes)
    assert (
        len(table.file_sizes(DAY)) == 3
        and max(table.file_sizes(DAY).values()) <= target_bytes
    )
    assert table.folder.leftovers() == []


@pytest.mark.parametrize("data", ["rough_dir", "empty_dir"])
def test_compacted_partitions_preserve_merged_rows(spark, request, data):
    expected_sql = f"""
        SELECT transaction_dt::DATE AS transaction_date, count(*) AS n_rows,
            count(DISTINCT account_number_from) AS n_senders, sum(amount)::BIGINT AS amount_sum,
            0::BIGINT AS n_out_of_order, 1::BIGINT AS files_after
        FROM ({sql.MERGE_BATCHES_IN_ORDER}) GROUP BY ALL
    """
    data_dir = request.getfixturevalue(data)
    summary_df = (
        queries.compact_staging(spark, data_dir)
        .filter("files_before >= 1")
        .drop("files_before")
    )
    assert_matches_sql(summary_df, expected_sql, data_dir)


def test_rejected_lines_are_recovered_exactly_once_after_crash(
    folder, landing, staging, tmp_path
):
    def make_semicolon_line(**overrides) -> str:
        return line(**overrides).replace(",", ";")

    expected_outcomes = {
        (1, make_semicolon_line(id="staged", amount=7)): ("separator", "known"),
        (1, line(id=None) + ",x"): ("extra_fields", "inserted"),
        (1, make_semicolon_line(id=None)): ("separator", "repeated"),
        (1, line(id="new", country="a,b;c") + ',"x,y",'): ("extra_fields", "inserted"),
        (1, make_semicolon_line() + ";x"): (None, "rejected"),
        (2, line(id="new", country="a,b;c", amount=7) + ","): ("extra_fields", "known"),
        (2, make_semicolon_line(id=None)): ("separator", "inserted"),
        (2, make_semicolon_line(country="x" * 31)): (None, "rejected"),
    }
    for batch_no in (1, 2):
        malformed_lines = [text for n, text in expected_outcomes if n == batch_no]
        write_landing_file(
            folder, batch(batch_no), [line(id="staged"), *malformed_lines]
        )
    load.load_transactions(landing, staging)

    with stopping(into="stg_transactions/"), pytest.raises(SimulatedCrash):
        recover_rejected_lines(staging)
    recover_rejected_lines(staging)
    files_before_rerun = list_data_files(tmp_path)
    rerun_df = recover_rejected_lines(staging).select(
        "source_file", "raw_line", "repair", "outcome"
    )

    assert list_data_files(tmp_path) == files_before_rerun
    assert_same_rows(
        rerun_df,
        [
            (batch(n), text, *outcome)
            for (n, text), outcome in expected_outcomes.items()
        ],
    )
    staged_df = staging.transactions.read().select("batch_no", "operation_id")
    assert_same_rows(staged_df, [(1, "staged"), (1, None), (1, "new"), (2, None)])


def test_inspection_uses_per_file_headers(folder, landing):
    assert collect_rows(inspect_files(landing)) == []
    records = [
        "1,,x",
        '"1",,"x"',
        "2.5,2022-10-01,",
        "oops,2022-02-30,",
        "7,,",
        "short",
        'a"b,c,d',
    ]
    (folder / "any.csv").write_text(
        "\n".join(['n,"a ""day""",N', *records, "", "short"])
    )
    (folder / "bare.csv").write_text("only\n")
    (folder / "headless.csv").write_text("\n1,2\n")

    assert_same_rows(
        inspect_files(landing),
        [
            ("any.csv", 1, "n", 4, 3, 0, "bigint", 2, "1"),
            ("any.csv", 2, 'a "day"', 4, 3, 2, "date", 1, "2022-10-01"),
            ("any.csv", 3, "N", 4, 3, 3, "string", 0, "x"),
            ("bare.csv", 1, "only", 0, 0, 0, None, 0, None),
        ],
    )
    records_df = read_records(landing, "any.csv")
    assert records_df.columns == ["source_file", "n", 'a "day"', "N_3"]
    assert (
        sorted(collect_rows(records_df))[0] == ("any.csv", "1", None, "x")
        and records_df.count() == 4
    )
    with pytest.raises(FileNotFoundError):
        read_records(landing, "missing.csv")


def test_inspection_finds_first_values_across_part_files_and_splits_without_sorting(
    folder, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 8000})
    (folder / "any.csv").mkdir()
    for part, row_ids in enumerate([range(30), range(30, 150)]):
        records = [
            f"{999 - n:x<200},{999 - n if n >= 100 else ''}" for n in [*row_ids, 0]
        ]
        (folder / "any.csv" / f"part-{part}").write_text("\n".join(["a,b", *records]))

    with stored_plans() as plans:
        profile_df = inspect_files(landing)

    explode_plans = [plan for plan in plans if "posexplode" in plan]
    assert explode_plans and not any("Sort" in plan for plan in explode_plans)
    assert_same_rows(
        profile_df,
        [
            ("any.csv", 1, "a", 150, 0, 0, "string", 0, f"{999:x<200}"),
            ("any.csv", 2, "b", 150, 0, 100, "bigint", 0, "899"),
        ],
    )


def test_metrics_update_for_late_payments_and_rates(
    folder, landing, staging, mart, tmp_path
):
    refresh = partial(keep_current, landing, staging, mart)
    write_landing_file(
        folder,
        batch(1),
        [line(), line(id=None, sender=2), line(id="waits", currency="410")],
    )
    write_landing_file(folder, RATES_FILE, ["430,450,2022-10-01,3", "bad"])
    refresh()
    assert collect_rows(mart.current.read()) == [
        (DAY, "430", 200.0, 1, 0.5, 2, RATES_FILE)
    ]

    write_landing_file(folder, batch(2), [line(id="late", amount=5), "bad"])
    write_landing_file(folder, batch(3), [line(id=None, sender=2), line(amount=9)])
    write_landing_file(
        folder, RATES_FILE, ["430,420,2022-10-01,7", "410,430,2022-10-01,0.5", "bad"]
    )
    for table_name in ("stg_transactions", "currencies_history"):
        with stopping(into=f"{table_name}/"), pytest.raises(
            (SimulatedCrash, StreamingQueryException)
        ):
            refresh()
    refresh()
    files_before_rerun = list_data_files(tmp_path)
    refresh()

    assert list_data_files(tmp_path) == files_before_rerun
    expected = [
        (DAY, "430", 205.0, 2, 1.0, 2, batch(2)),
        (DAY, "410", 50.0, 1, 1.0, 1, RATES_FILE),
    ]
    assert_same_rows(mart.current.read(), expected)
    assert (staging.transactions.read().count(), staging.rates.read().count()) == (5, 3)


@pytest.mark.parametrize(
    "stage",
    "stg_transactions_rejects stg_transactions currencies_history exports global_metrics".split(),
)
def test_pipeline_recovers_from_crash_at_any_stage(
    folder, landing, staging, mart, stage
):
    write_landing_file(
        folder,
        batch(1),
        [line(currency="410"), line(id=None, sender=2, currency="410"), "bad"],
    )
    write_landing_file(folder, RATES_FILE, ["410,430,2022-10-01,0.5"])
    run_pipeline = partial(
        landing_to_metrics, landing, staging, mart, "2022-10-02", "2022-10-02"
    )

    with stopping(at_move=2, into=f"/{stage}/"), pytest.raises(SimulatedCrash):
        run_pipeline()
    run_pipeline()

    assert collect_rows(mart.metrics.read().select(METRICS.columns)) == [
        (DAY, "410", 100.0, 1, 0.5, 2)
    ]
    assert staging.transaction_rejects.read().count() == 1


def test_inspection_avoids_shuffling_by_file_with_auto_broadcast_disabled(
    folder, landing, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    (folder / "any.csv").write_text("a\n2\n1\n2\n")

    with stored_plans() as plans:
        profile_df = inspect_files(landing)

    raw_line_plans = [plan for plan in plans if "raw_line" in plan]
    assert raw_line_plans
    assert not any(
        "SortMergeJoin" in plan for plan in raw_line_plans if "posexplode" in plan
    )
    assert not any("hashpartitioning(xxhash64(part" in plan for plan in raw_line_plans)
    assert_same_rows(profile_df, [("any.csv", 1, "a", 2, 0, 0, "bigint", 0, "2")])

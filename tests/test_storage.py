"""Test table storage, CSV exports, bucketing and scratch space."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.plans.staging.layouts import summarize_senders
from tallyhouse.plans.staging.queries import scan_csv
from tallyhouse.sources import csv_files, dataset
from tallyhouse.sources.buckets import store_bucketed
from tallyhouse.sources.publishing import PublishedFolder, IncompleteWriteError
from tallyhouse.sources.scratch import (
    advance_state,
    materialize,
    scratch_scope,
    shared_folder,
)
from tallyhouse.sources.tables import DailyTable
from tests.rough_data import generate_dirty_payments
from tests.support import (
    SimulatedCrash,
    simulate_other_process,
    assert_same_rows,
    list_data_files,
    final_plan,
    payment,
    collect_rows,
    stopping,
    transactions,
)


def publish_files(folder: PublishedFolder, files: dict[str, str], replacing=()) -> None:
    with folder.draft(replacing) as draft_dir:
        for name, text in files.items():
            Path(draft_dir, name).parent.mkdir(parents=True, exist_ok=True)
            Path(draft_dir, name).write_text(text)


def read_folder_contents(folder: PublishedFolder) -> dict[str, str]:
    paths = [
        path for path in Path(folder.path).rglob("*") if "_writes" not in path.parts
    ]
    files = filter(Path.is_file, paths)
    return {str(path.relative_to(folder.path)): path.read_text() for path in files}


def test_write_is_atomic_after_crash_at_any_step(spark, tmp_path):
    files_before = {
        "kept/1": "a",
        "merged/1": "b",
        "replaced/1": "c",
        "emptied/1": "d",
        "file": "e",
    }
    new_files = {
        "merged/2": "f",
        "merged/3": "g",
        "replaced/2": "h",
        "added/1": "i",
        "file": "j",
    }
    files_after = {"kept/1": "a", "merged/1": "b", **new_files}

    for step in count(1):
        folder = PublishedFolder(spark, str(tmp_path / str(step)))
        with simulate_other_process():
            publish_files(folder, files_before)
        try:
            with stopping(at_move=step):
                publish_files(
                    folder,
                    new_files,
                    replacing=["replaced", "emptied", "file", "added"],
                )
        except SimulatedCrash:
            is_committed = step > 1
            if is_committed:
                with pytest.raises(IncompleteWriteError):
                    folder.names()
            folder.recover()
            assert read_folder_contents(folder) == (
                files_after if is_committed else files_before
            )
        else:
            break
    assert step > 8
    assert read_folder_contents(folder) == files_after
    replaced_contents = {
        path.read_text() for path in Path(folder.path).glob("_writes/*/replaced/*/1")
    }
    assert replaced_contents == {"c", "d"}


def test_run_deletes_only_its_own_replaced_files(spark, tmp_path):
    folder = PublishedFolder(spark, str(tmp_path))
    with simulate_other_process():
        publish_files(folder, {"day/old": "earlier", "old": "earlier"})
    partition_files = {f"day/{n}": "own" for n in range(100)}
    publish_files(folder, {**partition_files, "own": "own", "new day/1": "own"})
    assert read_folder_contents(folder).keys() > partition_files.keys()

    publish_files(folder, {"last": "z"}, replacing=["own", "new day", "day/7"])
    assert folder.leftovers() == []
    publish_files(folder, {"day/last": "z"}, replacing=["day", "old"])

    assert read_folder_contents(folder) == {"last": "z", "day/last": "z"}
    [leftover_dir] = folder.leftovers()
    retained_contents = [
        path.read_text() for path in Path(leftover_dir).rglob("*") if path.is_file()
    ]
    assert retained_contents == ["earlier"] * 2


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, str(tmp_path / "table"), TRANSACTIONS.schema)


DAY_BOUNDARY_PAYMENTS = [
    payment(at="2022-10-01 23:59:59.999999"),
    payment(at="2022-10-02 00:00:00"),
    payment(at=None),
]


def test_read_days_scans_only_requested_partitions(spark, table):
    assert table.read().isEmpty()
    table.append(transactions(spark, DAY_BOUNDARY_PAYMENTS))

    first_day_df = table.read_days([date(2022, 10, 1), "2030-01-01"])
    assert table.days() == ["2022-10-01", "2022-10-02", None]
    assert collect_rows(first_day_df) == [
        (*DAY_BOUNDARY_PAYMENTS[0], date(2022, 10, 1))
    ]
    assert all(
        "transaction_date=2022-10-01" in path for path in first_day_df.inputFiles()
    )
    assert collect_rows(table.read_days([None])) == [(*DAY_BOUNDARY_PAYMENTS[2], None)]


def test_replace_overwrites_all_rows(spark, table):
    table.replace(transactions(spark, DAY_BOUNDARY_PAYMENTS))
    table.replace(table.read().filter("transaction_dt IS NOT NULL"))
    assert_same_rows(
        table.read().select(TRANSACTIONS.columns), DAY_BOUNDARY_PAYMENTS[:2]
    )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(transactions(spark, DAY_BOUNDARY_PAYMENTS))
    unaffected_files = table.read_days(["2022-10-02"]).inputFiles()
    corrected_rows = [
        (*row[:7], 5, row[8])
        for row in (DAY_BOUNDARY_PAYMENTS[0], DAY_BOUNDARY_PAYMENTS[2])
    ]

    table.upsert(transactions(spark, corrected_rows), TRANSACTIONS.key)

    assert_same_rows(
        table.read().select(TRANSACTIONS.columns),
        [*corrected_rows, DAY_BOUNDARY_PAYMENTS[1]],
    )
    assert table.read_days(["2022-10-02"]).inputFiles() == unaffected_files


def test_append_is_idempotent_per_write_id(spark, table):
    for write_id in ("first", "first", "second"):
        table.append(transactions(spark, DAY_BOUNDARY_PAYMENTS), write_id)
    assert table.read().count() == 6


def test_upsert_rewrites_only_files_with_changed_rows(spark, table, tmp_path):
    table.append(transactions(spark, [payment(id="a"), payment(id="b")]))
    first_batch_files = list_data_files(tmp_path)
    table.append(transactions(spark, [payment(id="c"), payment(id="d")]))
    files_before_upsert = list_data_files(tmp_path)

    updates_df = transactions(spark, [payment(id="a"), payment(id="c", amount=5)])
    table.upsert(updates_df, TRANSACTIONS.key)

    assert list_data_files(tmp_path) & files_before_upsert == first_batch_files
    expected = [
        payment(id=operation_id, amount=5 if operation_id == "c" else 100)
        for operation_id in "abcd"
    ]
    assert_same_rows(table.read().select(TRANSACTIONS.columns), expected)


def test_read_matching_filters_old_partitions_regardless_of_batch_size(spark, table):
    timestamps = "2022-09-01", "2022-10-01", None
    old_rows, new_rows, null_ts_rows = (
        [payment(id=str(n), at=ts) for n in range(50)] for ts in timestamps
    )
    table.append(transactions(spark, old_rows + null_ts_rows + new_rows))
    incoming_df = transactions(spark, old_rows[:2] + null_ts_rows[:3] + new_rows[:40])

    with mock.patch("tallyhouse.operators.joins.MAX_SIFTED_KEYS", 10):
        matching_df = table.read_matching(incoming_df, TRANSACTIONS.key)
    assert_same_rows(
        matching_df.select(TRANSACTIONS.columns),
        old_rows[:2] + null_ts_rows[:3] + new_rows,
    )


def test_csv_export_round_trips_and_replaces_only_previous_export(spark, tmp_path):
    edge_cases = [
        "a,b",
        '"q"',
        " x ",
        "  ",
        "#c",
        "a\\",
        '\\"',
        "a\rb",
        "a\nb",
        "a\r\nb",
        "\n",
        "\0",
    ]
    edge_cases += ["NA", "null", "008", "é", "e\u0301", "\ufeff"]
    rows = [
        payment(id=text, country=text, at="2022-03-13 02:30:00.000001")
        for text in edge_cases
    ]
    rows += [
        (None,) * 9,
        payment(amount=-(2**63), at=datetime.max),
        payment(at=datetime.min),
    ]
    (tmp_path / "notes.txt").write_text("not part of the export")

    csv_files.export_table(
        transactions(spark, [payment()]), TRANSACTIONS, str(tmp_path)
    )
    export_df = transactions(spark, [*rows, payment(id="")])
    csv_files.export_table(export_df, TRANSACTIONS, str(tmp_path))

    round_trip_df = csv_files.read_export(spark, TRANSACTIONS, str(tmp_path))
    assert_same_rows(round_trip_df, [*rows, payment(id=None)])
    assert (tmp_path / "notes.txt").exists()
    headers = {path.read_text().partition("\n")[0] for path in tmp_path.glob("*.csv")}
    assert headers == {",".join(TRANSACTIONS.columns)}


def test_unknown_csv_is_read_with_inferred_schema(spark, tmp_path):
    (tmp_path / "unknown.csv").write_text('code,rate,note\n008,0.5,"a,""b"""\n')
    scanned_df = csv_files.read_with_inferred_schema(
        spark, str(tmp_path / "unknown.csv")
    )

    assert scanned_df.dtypes == [
        ("code", "int"),
        ("rate", "double"),
        ("note", "string"),
    ]
    assert collect_rows(scanned_df) == [(8, 0.5, 'a,"b"')]


def test_scan_csv_parses_landing_files_permissively(spark, sample_dir):
    raw_lines = collect_rows(
        dataset.data_lines(dataset.transaction_lines(spark, sample_dir))
    )
    expected = []
    for record in csv.reader(line for _, line in raw_lines):
        row = [field or None for field in [*record, *[""] * 9][:9]]
        # Receiver IDs are all numeric, some over 64 bits. Schema inference skips repeated headers.
        row[2] = None if row[2] in (None, "account_number_to") else Decimal(row[2])
        expected.append(tuple(row))

    scanned_df = scan_csv(spark, sample_dir)
    assert scanned_df.columns == TRANSACTIONS.columns
    assert_same_rows(scanned_df, expected)


def test_scan_csv_returns_no_rows_for_empty_input(spark, empty_dir):
    scanned_df = scan_csv(spark, empty_dir)
    assert (scanned_df.columns, scanned_df.count()) == (TRANSACTIONS.columns, 0)


def test_table_is_bucketed_and_sorted_by_sender(spark, tmp_path):
    rows = generate_dirty_payments(300, seed=1)
    for _ in range(2):
        df = transactions(spark, rows)
        location = store_bucketed(df, TRANSACTIONS, str(tmp_path), "spread", 4)

    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 4
    files = Path(location).glob("*.parquet")
    bucket_senders = [
        pq.read_table(file)["account_number_from"].drop_null().to_pylist()
        for file in files
    ]
    assert len(bucket_senders) == 4
    assert all(bucket == sorted(bucket) for bucket in bucket_senders)
    assert sum(len(set(bucket)) for bucket in bucket_senders) == len(
        set().union(*bucket_senders)
    )
    assert_same_rows(spark.table("spread"), rows)
    assert "Exchange" not in final_plan(summarize_senders(spark.table("spread")))


def test_store_bucketed_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        store_bucketed(
            transactions(spark, DAY_BOUNDARY_PAYMENTS),
            TRANSACTIONS,
            str(tmp_path),
            "precious",
            4,
        )
    assert spark.table("precious").count() == 3


def test_scratch_scope_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    with mock.patch(
        "tallyhouse.sources.scratch.shared_folder", return_value=str(tmp_path)
    ):
        unscoped_df = materialize(spark.range(3))
        with scratch_scope(spark):
            materialize(spark.range(3))
            assert len(list(tmp_path.iterdir())) == 3

    assert len(list(tmp_path.iterdir())) == 2
    assert unscoped_df.count() == 3


def test_advance_state_retains_only_input_and_latest_state(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = state_df = spark.read.parquet(str(tmp_path / "input"))
    with mock.patch(
        "tallyhouse.sources.scratch.shared_folder", return_value=str(tmp_path)
    ):
        for _ in range(3):
            state_df = advance_state(state_df, lambda df: materialize(df).union(df))

    assert len(list(tmp_path.iterdir())) == 2
    assert (input_df.count(), state_df.count()) == (3, 24)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None

    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert shared_folder(mock_spark) == "hdfs:///scratch"

    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)

"""Tests for the staging load using files on disk. All corrupt lines and files are synthetic."""

import gzip
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.operators.sizing import TASK_ROWS_SETTING
from tallyhouse.plans.staging import load
from tallyhouse.plans.staging.accounting import build_load_report
from tallyhouse.sources.landing import Landing, delivery_name
from tallyhouse.sources.sandbox import unpack_files
from tallyhouse.sources.warehouse import Staging
from tests.rough_data import csv_line
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_dataframe,
    write_landing_file,
    payment,
    collect_rows,
    stopping,
)

RATES_FILE = "currencies_history.csv"


def batch(number: int) -> str:
    return f"transactions_batch_{number}.csv"


def line(**overrides) -> str:
    return csv_line(payment(**overrides))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing [a] 100%"


@pytest.fixture
def landing(spark, folder):
    return Landing(spark, str(folder))


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, str(tmp_path / "staging area"))


def staged(staging: Staging) -> list[tuple]:
    return collect_rows(staging.transactions.read().select(TRANSACTIONS.columns))


def test_batches_are_loaded_up_to_first_sequence_gap():
    invalid_names = [
        "transactions_batch_0.csv",
        "transactions_batch_03.csv",
        f"{batch(3)}.tmp",
        "notes",
    ]
    assert load.classify_batch_files(
        [batch(2), batch(4), batch(1), *invalid_names]
    ) == {
        batch(1): "loaded",
        batch(2): "loaded",
        batch(4): "held_back",
        **dict.fromkeys(invalid_names, "ignored"),
    }
    assert load.classify_batch_files([batch(2)]) == {batch(2): "held_back"}
    assert set(load.classify_batch_files(map(batch, range(1, 1500))).values()) == {
        "loaded"
    }


def test_line_counts_reconcile_and_rerun_inserts_only_null_keys(
    folder, landing, staging, caplog
):
    string_codes_row = payment(id="b", currency="008", country="NA", amount=None)
    too_long = line(country="x" * 31)
    first_batch = [
        line(id="a"),
        line(id="a"),
        line(id="a", amount=7),
        "",
        "bad",
        "bad",
        too_long,
    ]
    write_landing_file(folder, batch(1), first_batch, ending="\r\n")
    write_landing_file(
        folder,
        batch(2),
        [line(id="a", amount=8), csv_line(string_codes_row), line(id=None)],
    )
    write_landing_file(folder, batch(3), [])
    write_landing_file(folder, batch(5), [line(id="late")])
    write_landing_file(folder, "readme.txt", ["x", " "])
    rate_lines = [
        "410,430,2022-10-01,0.5",
        "410,430,2022-10-01,.50",
        ",430,2022-10-01,1",
    ]
    write_landing_file(folder, RATES_FILE, rate_lines)

    assert_same_rows(
        build_load_report(load.load_staging(landing, staging)),
        [
            ("stg_transactions", batch(1), "loaded", 6, 3, 1, 0, 2),
            ("stg_transactions", batch(2), "loaded", 3, 0, 0, 1, 2),
            ("stg_transactions", batch(3), "loaded", 0, 0, 0, 0, 0),
            ("stg_transactions", batch(5), "held_back", 1, 0, 0, 0, 0),
            ("stg_transactions", "readme.txt", "ignored", 2, 0, 0, 0, 0),
            ("currencies_history", RATES_FILE, "loaded", 3, 1, 1, 0, 1),
        ],
    )
    assert batch(5) in caplog.text
    first_load_rows = [
        payment(id="a"),
        payment(id="a", amount=7),
        string_codes_row,
        payment(id=None),
    ]
    assert_same_rows(staged(staging), first_load_rows)

    load.load_transactions(landing, staging, null_safe=True)
    assert_same_rows(staged(staging), first_load_rows)

    load.load_staging(landing, staging)
    assert_same_rows(staged(staging), [*first_load_rows, payment(id=None)])
    assert_same_rows(staging.rates.read(), [("410", "430", 0.5, date(2022, 10, 1))])
    assert_same_rows(
        staging.transaction_rejects.read(),
        [
            (batch(1), "bad", "malformed", 2),
            (batch(1), too_long, "too_long:country", 1),
        ],
    )
    assert_same_rows(
        staging.rate_rejects.read(),
        [(RATES_FILE, ",430,2022-10-01,1", "null:currency_code", 1)],
    )


def test_corrupt_file_fails_transaction_load_but_not_rate_load(
    folder, landing, staging, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    write_landing_file(folder, batch(1), [line()])
    (folder / batch(2)).mkdir()
    (folder / batch(2) / "part-0.csv.gz").write_bytes(
        gzip.compress(b"header\n" * 1000)[:30]
    )
    write_landing_file(folder, RATES_FILE, ["410,430,2022-10-01,0.5"])

    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        load.load_staging(landing, staging)
    assert staged(staging) == []
    assert staging.rates.read().count() == 1


def test_missing_landing_folder_raises(landing, staging):
    with pytest.raises(FileNotFoundError):
        load.load_staging(landing, staging)


def test_rerun_recovers_from_partial_write(folder, landing, staging):
    rows = [
        payment(amount=amount, at=f"2022-10-0{day}")
        for day in (1, 2, 3)
        for amount in (1, 2)
    ]
    write_landing_file(folder, batch(1), [*map(csv_line, rows), "bad"])

    with stopping(at_move=2, into="transaction_date="), pytest.raises(SimulatedCrash):
        load.load_transactions(landing, staging)
    load.load_transactions(landing, staging)

    assert_same_rows(staged(staging), rows)
    assert staging.transaction_rejects.read().count() == 1


def test_header_is_skipped_only_in_first_file_split(folder, landing, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    files = {"long": [f"line {n}" for n in range(500)], "a+b": ["header"], "c d": ["x"]}
    for name, lines in files.items():
        write_landing_file(folder, name, lines)
    (folder / "blank first").write_text("\nkept")

    expected = [(name, text) for name, lines in files.items() for text in lines]
    assert landing.lines().rdd.getNumPartitions() > 4
    assert_same_rows(landing.lines(), [*expected, ("blank first", "kept")])
    line_counts = [(name, len(lines)) for name, lines in files.items()]
    assert_same_rows(
        landing.count_lines([landing.folder]), [*line_counts, ("blank first", 1)]
    )


def test_files_are_scanned_once_so_split_size_cannot_affect_headers(
    folder, landing, configure
):
    files = {
        batch(n): [f"line {n}.{line_no}" for line_no in range(200)] for n in range(1, 7)
    }
    for name, lines in files.items():
        write_landing_file(folder, name, lines)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    lines_df = landing.lines()
    configure({"spark.sql.files.maxPartitionBytes": 700})
    for name in files:
        write_landing_file(folder, name, ["changed since"])

    assert_same_rows(
        lines_df, [(name, text) for name, lines in files.items() for text in lines]
    )


@pytest.mark.parametrize(
    "uri, depth, name",
    [
        ("s3a://bucket/transactions_batch_1.csv", 0, batch(1)),
        ("s3a://bucket/in/2022/transactions_batch_2.csv/part-0.csv", 2, batch(2)),
        ("hdfs://namenode:8020/in/a%20b+c.csv", 1, "a b+c.csv"),
        ("abfss://files@account.example/in/source_file=x%253Ay/part=0/p.txt", 1, "x:y"),
        ("file:///in/notes", 1, "notes"),
        ("file:/in/notes", 1, "notes"),
    ],
)
def test_delivery_name_is_consistent_across_uri_schemes(spark, uri, depth, name):
    assert spark.range(1).select(delivery_name(F.lit(uri), depth)).first()[0] == name


def test_load_supports_hadoop_file_system(spark, tmp_path, configure):
    write_landing_file(tmp_path / "in", batch(1), [line(), "bad"])
    configure({"fs.viewfs.mounttable.remote.link./data": tmp_path.as_uri()})
    remote_staging = Staging(spark, "viewfs://remote/data/staging")

    result = load.load_transactions(
        Landing(spark, "viewfs://remote/data/in"), remote_staging
    )

    assert collect_rows(result.account()) == [
        ("stg_transactions", batch(1), "loaded", 2, 1, 0, 0, 1)
    ]
    assert staged(remote_staging) == [payment()]


def test_unpack_writes_single_file_for_sparse_line_numbers(spark, tmp_path):
    archived = [("sparse", n * 10**7 + 1, f"line {n}") for n in range(40)]
    lines_df = make_dataframe(
        spark, archived, "source_file string, line_no bigint, raw_line string"
    )
    unpack_files(lines_df, str(tmp_path))
    [file] = tmp_path.rglob("part-*.txt")
    assert file.read_text().splitlines() == [text for *_, text in archived]


def test_unpack_scales_task_count_with_input_size(spark, tmp_path, configure):
    configure({TASK_ROWS_SETTING: 10})
    archived = [
        (f"file {n}", line_no, f"line {line_no}")
        for n in range(20)
        for line_no in range(1, 11)
    ]
    lines_df = make_dataframe(
        spark, archived, "source_file string, line_no bigint, raw_line string"
    )
    unpack_files(lines_df, str(tmp_path))
    task_ids = [file.name.split("-")[1] for file in tmp_path.rglob("part-*.txt")]
    assert len(task_ids) == len(set(task_ids)) == 20


def test_unpack_round_trips_lines_across_part_files(spark, tmp_path):
    raw_lines = ["#x", " ", 'a"b', "a\rb", "\ufeffx", "a\\", "x", "x"]
    archived = [
        ("_odd/name:%", line_no, text)
        for line_no, text in enumerate(["header", *raw_lines], start=1)
    ]
    lines_df = make_dataframe(
        spark, archived, "source_file string, line_no bigint, raw_line string"
    )

    landing = unpack_files(lines_df, str(tmp_path / "files"), lines_per_part=2)

    assert len(list(tmp_path.rglob("part-*.txt"))) == 4
    assert list(landing.deliveries()) == ["_odd/name:%"]
    assert_same_rows(landing.lines(), [("_odd/name:%", text) for text in raw_lines])

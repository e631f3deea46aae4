"""End-to-end CLI tests, from the landing directory to metrics. Malformed lines are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tests.rough_data import BATCHES_SCHEMA, csv_line
from tests.support import make_arrow_table, write_landing_file, payment, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves arguments starting with '/' under ``tmp_path``."""
    return lambda command: main(
        [f"{tmp_path}{arg}" if arg[0] == "/" else arg for arg in command.split()]
    )


def test_daily_restate_stream_and_export_end_to_end(spark, run, tmp_path, capsys):
    def read_rows(path: str) -> list[tuple]:
        return collect_rows(spark.read.parquet(str(tmp_path / path)))

    day = date(2022, 10, 1)
    write_landing_file(
        tmp_path / "in", "transactions_batch_1.csv", [csv_line(payment(currency="410"))]
    )
    write_landing_file(
        tmp_path / "in", "currencies_history.csv", ["410,450,2022-10-01,0.5"]
    )
    run(
        "daily --landing /in --staging /stg --mart /mart --run-date 2022-10-02 --base 450"
    )
    assert "transactions_batch_1.csv|loaded" in capsys.readouterr().out
    assert read_rows("mart/global_metrics") == [(day, "410", 50.0, 1, 1.0, 1, 1)]

    (tmp_path / "late").mkdir()
    late_batch = make_arrow_table(
        [(2, *payment(id="late", currency="410"))], BATCHES_SCHEMA
    )
    pq.write_table(late_batch, tmp_path / "late" / "batch.parquet")
    run(
        "restate --batches /late --staging /stg --mart /mart --base 450 --output /changes"
    )
    assert read_rows("changes") == [(day, "410", 100.0, 2, 2.0, 1, 50.0, 1, 1)]

    rate_args = "--rates /stg/currencies_history --base 450"
    run(f"stream daily-metrics --feed /late --folder /job {rate_args}")
    assert read_rows("job/metrics") == [(day, "410", 50.0, 1, 1.0, 1)]

    run("export --staging /stg --folder /csv")
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 2


def test_daily_pipeline_runs_as_separate_commands(spark, run, tmp_path):
    write_landing_file(
        tmp_path / "in", "transactions_batch_7.csv", [csv_line(payment())]
    )
    write_landing_file(
        tmp_path / "in", "currencies_history.csv", ["430,450,2022-10-01,0.5"]
    )

    run("ingest --landing /in --staging /stg --checkpoint /log")
    run("load --only rates --landing /in --staging /stg --output /account")
    run("compact --staging /stg --days 2022-10-01 2022-10-02")
    run("metrics --staging /stg --mart /mart --run-date 2022-10-01 --until 2022-10-03")

    assert pq.read_table(tmp_path / "account")["n_inserted"].to_pylist() == [1]
    metrics_df = spark.read.parquet(str(tmp_path / "mart" / "global_metrics"))
    assert collect_rows(metrics_df) == [(date(2022, 10, 1), "430", 100.0, 1, 1.0, 1, 1)]


@pytest.mark.parametrize("mode", ["--null-safe", "--checkpoint /log"])
def test_next_daily_run_does_not_duplicate_rows(spark, run, tmp_path, mode):
    daily_command = f"daily --landing /in --staging /stg --mart /mart {mode} --run-date"
    write_landing_file(
        tmp_path / "in",
        "currencies_history.csv",
        [f"430,450,2022-10-0{n},0.5" for n in (1, 2)],
    )
    write_landing_file(
        tmp_path / "in", "transactions_batch_1.csv", [csv_line(payment(id=None))]
    )
    run(f"{daily_command} 2022-10-02")
    if "checkpoint" in mode:
        write_landing_file(
            tmp_path / "in",
            "transactions_batch_1.csv",
            [csv_line(payment(id="never read"))],
        )
    write_landing_file(
        tmp_path / "in",
        "transactions_batch_2.csv",
        [csv_line(payment(at="2022-10-02"))],
    )
    run(f"{daily_command} 2022-10-03")

    for table in ("stg/stg_transactions", "mart/global_metrics"):
        assert spark.read.parquet(str(tmp_path / table)).count() == 2


def test_warehouse_maintenance_commands(spark, run, tmp_path):
    def run_and_read(command: str, column: str) -> list:
        run(f"{command} --output /{command.split()[0]}")
        return pq.read_table(tmp_path / command.split()[0])[column].to_pylist()

    lines = [
        csv_line(payment()),
        csv_line(payment(id="mended", sender=5)).replace(",", ";"),
    ]
    write_landing_file(tmp_path / "in", "transactions_batch_1.csv", lines)
    write_landing_file(
        tmp_path / "in", "currencies_history.csv", ["430,450,2022-10-01,0.5"]
    )

    assert run_and_read(
        "inspect --landing /in --file transactions_batch_1.csv", "n_ragged"
    ) == [1]
    assert run_and_read(
        "keep-current --landing /in --staging /stg --mart /mart", "amount_total"
    ) == [100]
    assert run_and_read("recover --staging /stg", "outcome") == ["inserted"]
    assert run_and_read("sender 5 --staging /stg", "operation_id") == ["mended"]
    assert run_and_read("leftovers --table /stg/stg_transactions", "path") == []
    run("bucket --staging /stg --folder /buckets --name by_sender --buckets 2")
    assert spark.table("by_sender").count() == 2


def test_query_writes_full_result(spark, rough_dir, tmp_path):
    main(
        [
            "query",
            "dedup_batch_rows",
            "--data",
            rough_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    n_rows = pq.read_metadata(f"{rough_dir}/transaction_batches.parquet").num_rows
    assert sum(pq.read_table(tmp_path / "result")["n_copies"].to_pylist()) == n_rows


def test_metrics_fails_on_missing_staging_directory(run):
    with pytest.raises(FileNotFoundError):
        run("metrics --staging /nowhere --mart /mart --run-date 2022-10-02")


@pytest.mark.parametrize(
    "command",
    [
        "metrics --staging /stg --mart /mart --run-date 02.10.2022",
        "stream daily-metrics --feed /late --folder /job",
        "query no_such_query --data /data",
    ],
)
def test_rejects_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)

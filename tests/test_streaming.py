"""Test streaming jobs across incremental runs and mid-write crashes."""

import os
import shutil
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.staging.merges import BATCH_COLUMNS
from tallyhouse.sources import dataset
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.publishing import PublishedFolder
from tallyhouse.sources.warehouse import Staging
from tallyhouse.streaming import operations, payments, sql
from tallyhouse.streaming.ingest import ingest_new_files
from tallyhouse.streaming.runner import read_feed
from tests.rough_data import csv_line
from tests.support import (
    SimulatedCrash,
    simulate_other_process,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    write_landing_file,
    payment,
    rates,
    collect_rows,
    stopping,
    transactions,
)


@pytest.mark.parametrize(
    ("job_class", "expected", "stop_in"),
    [
        (
            payments.DistinctTransactions,
            sql.STREAM_DEDUP_TRANSACTIONS,
            "job/transactions/",
        ),
        (payments.DailyMetrics, sql.STREAM_DAILY_METRICS, "job/metrics/"),
        (payments.BlockedShare, sql.STREAM_BLOCKED_SHARE, "job/seen/"),
        (payments.SenderSessions, sql.STREAM_SENDER_SESSIONS, "job/sessions/"),
        (operations.OperationState, sql.STREAM_OPERATION_STATE, "job/operations/"),
        (
            operations.SettlementTimeouts,
            sql.STREAM_SETTLEMENT_TIMEOUTS,
            "job/settlements/",
        ),
    ],
    ids=["distinct", "metrics", "blocked share", "sessions", "state", "timeouts"],
)
def test_results_match_sql_after_crash_and_restart(
    spark, rough_dir, tmp_path, job_class, expected, stop_in
):
    if job_class is payments.DailyMetrics:
        job_class = partial(job_class, rates=dataset.rates(spark, rough_dir))
    batches = pq.read_table(Path(rough_dir) / "transaction_batches.parquet")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def append_and_run(part: int):
        pq.write_table(
            batches.take(list(range(part, len(batches), 3))),
            feed_dir / f"{part}.parquet",
        )
        job = job_class(spark, str(tmp_path / "job"))
        job.run(read_feed(spark, str(feed_dir)))
        return job

    append_and_run(2)
    with stopping(at_move=3, into=stop_in), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        append_and_run(0)
    assert_matches_sql(append_and_run(1).result(), expected, rough_dir)


@pytest.mark.parametrize(
    "job_class",
    [
        payments.DailyMetrics,
        payments.BlockedShare,
        payments.SenderSessions,
        operations.OperationState,
        operations.SettlementTimeouts,
    ],
)
def test_duplicates_rewrite_nothing_and_late_rows_rewrite_only_affected_files(
    spark, tmp_path, job_class
):
    feed_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    is_metrics_job = job_class is payments.DailyMetrics
    rate_args = (
        [rates(spark, [("430", "410", 2.0, date(2022, 10, 1))])]
        if is_metrics_job
        else []
    )

    def append_and_run(rows: list[tuple]) -> set[str]:
        transactions(spark, rows).write.mode("append").parquet(str(feed_dir))
        job_class(spark, str(job_dir), *rate_args).run(read_feed(spark, str(feed_dir)))
        return list_data_files(job_dir)

    def make_events(sender: int, day: int) -> list[tuple]:
        status_times = {
            "queued": f"2022-10-0{day} 1{sender}:00",
            "done": f"2022-10-0{day} 1{sender}:10",
        }
        operation_id = f"{sender}-{day}"
        return [
            payment(id=operation_id, sender=sender, status=status, at=ts)
            for status, ts in status_times.items()
        ]

    first_batch_files = append_and_run(make_events(1, day=1) + make_events(1, day=2))
    existing_files = append_and_run(make_events(5, day=1))
    assert (
        append_and_run(make_events(1, day=1) + make_events(5, day=1)) == existing_files
    )

    make_late_event = partial(payment, id="5-1", sender=5, at="2022-10-01 15:05")
    rewritten_files = existing_files - append_and_run(
        [make_late_event(status="done"), make_late_event(status="blocked")]
    )
    if is_metrics_job:
        assert {name.split("/")[0] for name in rewritten_files} == {"totals", "metrics"}
    else:
        assert len(rewritten_files) == 1 and not rewritten_files & first_batch_files


def test_stream_resumes_after_leftover_files_are_deleted(spark, tmp_path):
    job = payments.SenderSessions(spark, str(tmp_path))
    rows = [payment(at=f"2022-10-01 12:0{n}") for n in range(3)]
    with simulate_other_process():
        job.update(transactions(spark, rows[:1]), "first")
    with stopping(into="/seen/"), pytest.raises(SimulatedCrash):
        job.update(transactions(spark, rows[1:2]), "second")

    [leftover_dir] = PublishedFolder(spark, str(tmp_path / "sessions")).leftovers()
    shutil.rmtree(leftover_dir)
    job.update(transactions(spark, rows[1:2]), "second")
    job.update(transactions(spark, rows), "third")
    assert collect_rows(job.result()) == [(1, rows[0][8], rows[2][8], 3)]


def test_backlog_ingestion_skips_committed_chunks_after_crash(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "in"))
    staging = Staging(spark, str(tmp_path / "stg"))
    ingest = partial(ingest_new_files, landing, staging, str(tmp_path / "log"))
    for n in (10, 2, 1):
        rows = [payment(amount=n), payment(id=None, at=f"2022-09-{n:02}")]
        write_landing_file(
            tmp_path / "in", f"transactions_batch_{n}.csv", map(csv_line, rows)
        )

    with stopping(into="=2022-09-02"), pytest.raises(StreamingQueryException):
        ingest(bytes_per_write=1)
    with mock.patch.object(landing, "scan", wraps=landing.scan) as scan_spy:
        ingest()

    scan_spy.assert_called_once_with(
        [f"{landing.folder}/transactions_batch_10.csv"], mock.ANY
    )
    staged_df = staging.transactions.read().select("batch_no", "operation_id", "amount")
    assert_same_rows(
        staged_df, [(1, "op", 1), (1, None, 100), (2, None, 100), (10, None, 100)]
    )


def test_late_row_merges_sessions_across_days(spark, tmp_path):
    def make_half_hourly_payments(day: int) -> list[tuple]:
        return [
            payment(at=f"2022-10-0{day} {n // 2:02}:{n % 2 * 30:02}:00")
            for n in range(48)
        ]

    rows = [row for day in (1, 2, 3, 4) for row in make_half_hourly_payments(day)]
    job = payments.SenderSessions(spark, str(tmp_path))

    job.update(transactions(spark, rows[:5] + rows[6:]), "first")
    assert job.result().count() == 2
    job.update(transactions(spark, rows[5:7]), "second")
    assert collect_rows(job.result()) == [(1, rows[0][8], rows[-1][8], len(rows))]


def test_next_day_outcome_corrects_timeout(spark, tmp_path):
    queued = payment(status="queued", at="2022-10-01 23:30:00")
    done = payment(status="done", at="2022-10-02 00:30:00")
    job = operations.SettlementTimeouts(spark, str(tmp_path))

    job.update(job.select(transactions(spark, [queued])), "first")
    assert collect_rows(job.result()) == [("op", queued[8], "timed_out", None)]
    job.update(job.select(transactions(spark, [done])), "second")
    assert collect_rows(job.result()) == [("op", queued[8], "done", done[8])]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    staging = Staging(spark, str(tmp_path / "staging"))
    ingest = partial(
        ingest_new_files,
        Landing(spark, str(landing_dir)),
        staging,
        str(tmp_path / "log"),
    )
    null_key_rows = [payment(id=None, at=f"2022-10-0{day}") for day in (1, 2, 3)]

    write_landing_file(
        landing_dir,
        "transactions_batch_1.csv",
        map(csv_line, [payment(), null_key_rows[0]]),
    )
    write_landing_file(
        landing_dir,
        "transactions_batch_1 (copy).csv",
        [csv_line(payment(id="ignored")), "bad"],
    )
    ingest()

    # An ingested file is never reprocessed, even if it changes.
    write_landing_file(
        landing_dir, "transactions_batch_1.csv", [csv_line(payment(id="rewritten"))]
    )
    write_landing_file(
        landing_dir,
        "transactions_batch_3.csv",
        [*map(csv_line, [payment(amount=5), *null_key_rows]), "bad"],
    )
    with stopping(at_move=2, into="transaction_date="), pytest.raises(
        StreamingQueryException
    ):
        ingest()

    write_landing_file(
        landing_dir,
        "transactions_batch_4.csv",
        [csv_line(payment(id="stamped long ago"))],
    )
    os.utime(landing_dir / "transactions_batch_4.csv", (1000, 1000))
    ingest()

    assert_same_rows(
        staging.transactions.read().select(BATCH_COLUMNS),
        [(1, *payment()), (1, *null_key_rows[0]), (4, *payment(id="stamped long ago"))]
        + [(3, *row) for row in null_key_rows],
    )
    rejects_df = staging.transaction_rejects.read()
    assert collect_rows(rejects_df) == [
        ("transactions_batch_3.csv", "bad", "malformed", 1)
    ]

"""Incremental ingestion of newly landed transaction files into staging, each exactly once."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.plans.staging.load import (
    filter_accepted,
    select_batch_lines,
    make_line_parser,
    quarantine_rejected_lines,
)
from tallyhouse.plans.staging.merges import plan_merge
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import BATCH_FILE_TEMPLATE, Landing
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Staging
from tallyhouse.streaming.runner import run_available


def ingest_new_files(
    landing: Landing,
    staging: Staging,
    checkpoint: str,
    null_safe: bool = False,
    bytes_per_write: int = 2**39,
    before_insert: Callable[[DataFrame], None] = lambda df: None,
) -> None:
    """Load the batches that have landed since the last run with this ``checkpoint``.

    Lines are validated and merged as in the daily load, but files are never reprocessed and a
    missing batch number does not block later batches. For duplicate keys, the lower batch number
    takes precedence within a run, and the earlier run across runs. Keys are deduplicated against
    staging itself, so late data is always accepted. A delivery must appear under its final name
    only once it is complete.

    A backlog is processed in ascending order, about ``bytes_per_write`` at a time, so a failure
    loses only that much work. ``before_insert`` is called with the new rows before each write, and
    again on retry if the run fails before they are staged.
    """
    table = staging.transactions

    def stage_files(paths: list[str], write_id: str) -> None:
        parsed = select_batch_lines(
            landing.lines(paths, make_line_parser(TRANSACTIONS))
        )
        merge_plan, _ = run_concurrently(
            staging.spark,
            lambda: plan_merge(filter_accepted(parsed), table, null_safe),
            lambda: quarantine_rejected_lines(parsed, staging.transaction_rejects),
        )
        before_insert(merge_plan.filter("is_new"))
        table.append(merge_plan.filter("is_new"), write_id)

    def process_micro_batch(files: DataFrame, write_id: str) -> None:
        table.recover()
        batch_sizes = dict(files.groupBy("batch_no").sum("length").collect())
        paths = landing.deliveries()
        last_committed = max(
            (n for n in batch_sizes if table.folder.has_write(f"{write_id}-{n}")),
            default=0,
        )
        for batch_nos in _group_batches_by_size(
            {n: batch_sizes[n] for n in batch_sizes if n > last_committed},
            bytes_per_write,
        ):
            with scratch_scope(staging.spark):
                stage_files(
                    [paths[BATCH_FILE_TEMPLATE.format(n)] for n in batch_nos],
                    f"{write_id}-{batch_nos[-1]}",
                )

    run_available(landing.watch(), checkpoint, process_micro_batch)


def _group_batches_by_size(
    batch_sizes: dict[int, int], min_bytes: int
) -> Iterator[list[int]]:
    batch_nos, n_bytes = [], 0
    for batch_no in sorted(batch_sizes):
        batch_nos.append(batch_no)
        n_bytes += batch_sizes[batch_no]
        if n_bytes >= min_bytes:
            yield batch_nos
            batch_nos, n_bytes = [], 0
    if batch_nos:
        yield batch_nos

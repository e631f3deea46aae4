"""Load CSV files from a landing folder into the staging and reject tables."""

import logging
import re
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import RATES, TRANSACTIONS, TableSpec
from tallyhouse.operators.merge import deduplicate_with_counts
from tallyhouse.operators.validation import parse_lines
from tallyhouse.plans.staging.accounting import (
    HELD_BACK,
    IGNORED,
    LOADED,
    DeliveryFiles,
    LoadResult,
)
from tallyhouse.plans.staging.merges import merge_batches, merge_rates
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import (
    BATCH_FILE_PATTERN,
    RATES_FILE,
    Landing,
    LineTransform,
    batch_file,
    batch_number,
)
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Staging

log = logging.getLogger(__name__)


def split_deliveries(landing: Landing) -> tuple[dict[str, str], dict[str, str]]:
    """Split a landing folder's files into everything except the rates file, and the rates file."""
    other_files = landing.deliveries()
    rate_files = (
        {RATES_FILE: other_files.pop(RATES_FILE)} if RATES_FILE in other_files else {}
    )
    return other_files, rate_files


def classify_batch_files(file_names: Iterable[str]) -> dict[str, str]:
    """Assign a load state to each file based on its name.

    Batches are loaded from number 1 up to the first gap. Later batches are held back because the
    missing batch may contain the first occurrence of their keys. Non-batch files are ignored.
    """
    matches = {name: re.fullmatch(BATCH_FILE_PATTERN, name) for name in file_names}
    batch_numbers = {int(match[1]) for match in matches.values() if match}
    first_missing = next(
        batch_no for batch_no in count(1) if batch_no not in batch_numbers
    )
    return {
        name: (
            IGNORED
            if not match
            else LOADED if int(match[1]) < first_missing else HELD_BACK
        )
        for name, match in matches.items()
    }


def select_batch_lines(lines: DataFrame) -> DataFrame:
    """Select the lines from numbered transaction files and add their ``batch_no``."""
    with_batch_no = lines.select(
        batch_number(F.col("source_file")).alias("batch_no"), "*"
    )
    return with_batch_no.filter(F.col("batch_no").isNotNull())


def parse_valid_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines and return ``source_file`` and the declared columns of the valid rows."""
    return filter_accepted(parse_lines(lines, spec)).select(
        "source_file", *spec.columns
    )


def parse_delivered_rates(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of the rates file into quotes."""
    return parse_valid_rows(
        lines.filter(F.col("source_file") == RATES_FILE), RATES
    ).drop("source_file")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def quarantine_rejected_lines(parsed: DataFrame, reject_table: Table) -> None:
    """Insert invalid lines into a reject table, deduplicated by source file and raw line."""
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "raw_line", "reason"
    )
    reject_table.insert_new(
        deduplicate_with_counts(rejected),
        ["source_file", "raw_line"],
        among="source_file",
    )


def make_line_parser(spec: TableSpec) -> LineTransform:
    """Return a transform that parses lines once, at scan time. Only rejects keep ``raw_line``."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    return lambda lines: parse_lines(lines, spec).withColumn("raw_line", rejected_line)


def load_transactions(
    landing: Landing,
    staging: Staging,
    null_safe: bool = False,
    deliveries: Mapping[str, str] | None = None,
) -> LoadResult:
    """Load the numbered transaction files, restricted to ``deliveries`` if given.

    Invalid lines go to the reject table and rows are deduplicated within each file. A row is
    inserted if its key is neither in staging nor in an earlier file. A rerun reinserts only rows
    with a null key column; with ``null_safe``, the load is idempotent.
    """
    deliveries = landing.deliveries() if deliveries is None else deliveries
    files = DeliveryFiles(landing, deliveries, classify_batch_files(deliveries))
    if held_back := files.names(HELD_BACK):
        log.warning("held back behind a missing batch: %s", ", ".join(held_back))
    parsed = select_batch_lines(
        files.lines(LOADED, prepare=make_line_parser(TRANSACTIONS))
    )
    merged, _ = run_concurrently(
        staging.spark,
        lambda: merge_batches(filter_accepted(parsed), staging.transactions, null_safe),
        lambda: quarantine_rejected_lines(parsed, staging.transaction_rejects),
    )
    merged = merged.withColumn("source_file", batch_file(F.col("batch_no")))
    return LoadResult(TRANSACTIONS.name, files, parsed, merged)


def load_rates(
    landing: Landing, staging: Staging, deliveries: Mapping[str, str] | None = None
) -> LoadResult:
    """Load the rates file, if it is among the deliveries.

    Only new (currency pair, date) keys are inserted, so revised rates are ignored and the load is
    idempotent.
    """
    deliveries = landing.deliveries() if deliveries is None else deliveries
    states = {name: LOADED if name == RATES_FILE else IGNORED for name in deliveries}
    files = DeliveryFiles(landing, deliveries, states)
    if not files.names(LOADED):
        log.warning("%s has no %s", landing.folder, RATES_FILE)
    parsed = files.lines(LOADED, prepare=make_line_parser(RATES))
    merged, _ = run_concurrently(
        staging.spark,
        lambda: merge_rates(filter_accepted(parsed), staging.rates),
        lambda: quarantine_rejected_lines(parsed, staging.rate_rejects),
    )
    return LoadResult(
        RATES.name, files, parsed, merged.withColumn("source_file", F.lit(RATES_FILE))
    )


def load_staging(
    landing: Landing,
    staging: Staging,
    rates_landing: Landing | None = None,
    null_safe: bool = False,
) -> list[LoadResult]:
    """Run the daily transaction and rate loads concurrently. A failure in one won't stop the other.

    The rates file is read from ``rates_landing`` if given, otherwise from ``landing``.
    """
    if rates_landing is None:
        transaction_files, rate_files = split_deliveries(landing)
    else:
        transaction_files, rate_files = landing.deliveries(), rates_landing.deliveries()
    return run_concurrently(
        staging.spark,
        lambda: load_transactions(landing, staging, null_safe, transaction_files),
        lambda: load_rates(rates_landing or landing, staging, rate_files),
    )

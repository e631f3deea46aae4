"""Reprocess the reject table: repair lines where possible and stage them exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.csv_fields import split_fields
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.validation import parse_lines
from tallyhouse.plans.staging.load import filter_accepted, select_batch_lines
from tallyhouse.plans.staging.merges import BATCH_COLUMNS, plan_merge
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Staging

_LINE_KEY = ["source_file", "raw_line"]


def recover_rejected_lines(staging: Staging) -> DataFrame:
    """Try to recover unprocessed rejected lines and return all recorded outcomes.

    A line stays 'rejected' if no repair succeeds. A repaired row is 'known' if its key is already
    staged or appears in an earlier file, 'repeated' if it duplicates the row of a line that sorts
    before it in the same file, and 'inserted' otherwise. Outcomes are persisted first and then
    applied exactly once, so reruns are idempotent even for rows with a null key column.
    """
    for table in (
        staging.transactions,
        staging.transaction_rejects,
        staging.recoveries,
    ):
        table.recover()
    last_recovery_no = (
        staging.recoveries.read().agg(F.max("recovery_no")).first()[0] or 0
    )
    if last_recovery_no:
        _apply_recovery(staging, last_recovery_no)
    pending = filter_new_rows(
        staging.transaction_rejects.read(), staging.recoveries.read(), _LINE_KEY
    )
    outcomes = _classify_recovery_outcomes(
        materialize(pending.select(_LINE_KEY)), staging
    )
    staging.recoveries.append(
        outcomes.withColumn("recovery_no", F.lit(last_recovery_no + 1))
    )
    _apply_recovery(staging, last_recovery_no + 1)
    return staging.recoveries.read().drop("recovery_no")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return each repairable line with its first successful ``repair`` and the parsed row."""
    line = F.col("raw_line")
    n_fields = len(TRANSACTIONS.fields)
    fields = split_fields(line)
    repairs = {
        "separator": F.when(line.contains(";"), F.translate(line, ";", ",")),
        "extra_fields": F.when(
            F.size(fields) > n_fields, F.array_join(F.slice(fields, 1, n_fields), ",")
        ),
    }
    attempt = F.posexplode(F.array(*repairs.values())).alias("attempt", "raw_line")
    attempts = lines.select("source_file", line.alias("rejected"), attempt).filter(
        line.isNotNull()
    )
    repair = F.lit(list(repairs))[F.col("attempt")].alias("repair")
    return (
        filter_accepted(parse_lines(attempts, TRANSACTIONS))
        .groupBy("source_file", "rejected")
        .agg(
            F.min_by(F.struct(repair, *TRANSACTIONS.columns), "attempt").alias("first")
        )
        .select("source_file", F.col("rejected").alias("raw_line"), "first.*")
    )


def _classify_recovery_outcomes(lines: DataFrame, staging: Staging) -> DataFrame:
    repaired = materialize(select_batch_lines(repair_lines(lines)))
    first_lines = repaired.groupBy(BATCH_COLUMNS).agg(
        F.min("raw_line").alias("first_line")
    )
    enriched = repaired
    for lookup in (plan_merge(repaired, staging.transactions), first_lines):
        enriched = lookup_join(enriched, lookup, BATCH_COLUMNS, null_safe=True)
    outcome = (
        F.when(F.col("repair").isNull(), "rejected")
        .when(~F.col("is_new"), "known")
        .when(F.col("raw_line") != F.col("first_line"), "repeated")
        .otherwise("inserted")
    )
    return lines.join(enriched, _LINE_KEY, "left").withColumn("outcome", outcome)


def _apply_recovery(staging: Staging, recovery_no: int) -> None:
    outcomes = staging.recoveries.read().filter(F.col("recovery_no") == recovery_no)
    inserted = select_batch_lines(outcomes.filter(F.col("outcome") == "inserted"))
    staging.transactions.append(inserted, f"recovery-{recovery_no}")

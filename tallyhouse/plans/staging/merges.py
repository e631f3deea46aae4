"""Merge typed transaction batches and rates into target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import RATES, TRANSACTIONS
from tallyhouse.functions.payments import all_not_null
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.operators.merge import deduplicate_with_counts, flag_new_rows
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import DailyTable, Table

KEY = TRANSACTIONS.key
BATCH_COLUMNS = ["batch_no", *TRANSACTIONS.columns]


def plan_merge(
    batches: DataFrame, table: DailyTable, null_safe: bool = False
) -> DataFrame:
    """Return each batch's distinct rows with ``n_copies`` and an ``is_new`` flag marking inserts.

    The timestamp is part of the key, so only date partitions present in the batches are read.
    """
    incoming = batches.select(BATCH_COLUMNS)
    existing = table.read_matching(incoming, KEY)
    return materialize(flag_new_rows(incoming, existing, KEY, null_safe=null_safe))


def merge_batches(
    batches: DataFrame, table: DailyTable, null_safe: bool = False
) -> DataFrame:
    """Insert rows whose key is in neither the table nor an earlier batch.

    The merge is insert-only, so the first delivery of a key is retained. Unless ``null_safe`` is
    set, keys containing a null never match and are reinserted by every merge. Returns the result
    of ``plan_merge``.
    """
    table.recover()
    merge_plan = plan_merge(batches, table, null_safe)
    table.append(merge_plan.filter("is_new"))
    return merge_plan


def merge_delivery(
    transactions: DataFrame, table: DailyTable, batch_no: int = 1
) -> DataFrame:
    """Run ``merge_batches`` on the rows as a single batch, so none takes precedence."""
    return merge_batches(transactions.withColumn("batch_no", F.lit(batch_no)), table)


def plan_rates_merge(rates: DataFrame, table: Table) -> DataFrame:
    """Return the distinct quotes with ``n_copies`` and ``is_new``, as in ``plan_merge``."""
    incoming = rates.select(*RATES.columns, F.lit(1).alias("batch_no"))
    return materialize(flag_new_rows(incoming, table.read(), RATES.key))


def merge_rates(rates: DataFrame, table: Table) -> DataFrame:
    """Insert quotes with new (currency pair, date) keys; return the ``plan_rates_merge`` result."""
    table.recover()
    merge_plan = plan_rates_merge(rates, table)
    table.append(merge_plan.filter("is_new"))
    return merge_plan


def classify_incoming_rows(batches: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each distinct incoming row against staging, without modifying the table.

    The outcome is 'null_key', 'new', 'same' (a replay) or 'changed' (a correction, which an
    insert-only merge would ignore). ``n_staged`` and ``staged_amount`` are the count and maximum
    amount of the staged rows with the same key.
    """
    incoming = materialize(batches.select(BATCH_COLUMNS).distinct())
    candidates = split_by_bloom_filter(
        staged.select(*KEY, "amount"), incoming, incoming.count(), KEY
    ).candidates
    incoming_keys = incoming.select(*KEY).distinct()
    matches = materialize(
        lookup_join(
            deduplicate_with_counts(candidates), incoming_keys, KEY, "left_semi"
        )
    )
    key_stats = matches.groupBy(*KEY).agg(
        F.sum("n_copies").alias("n_staged"), F.max("amount").alias("staged_amount")
    )
    joined = lookup_join(
        lookup_join(incoming, key_stats, KEY, "left"),
        matches,
        [*KEY, "amount"],
        "left",
        null_safe=True,
    )
    outcome = (
        F.when(~all_not_null(*KEY), "null_key")
        .when(F.col("n_staged").isNull(), "new")
        .when(F.col("n_copies").isNotNull(), "same")
        .otherwise("changed")
    )
    return joined.select(
        *BATCH_COLUMNS,
        outcome.alias("outcome"),
        F.coalesce("n_staged", F.lit(0)).alias("n_staged"),
        "staged_amount",
    )


class CorrectedTransactions:
    """A copy of staging with one row per key, holding the amount from the latest batch.

    Key comparison is null-safe. Each row retains the maximum ``(batch_no, amount)`` seen for its
    key, so upserts are idempotent and can be applied in any order or grouping.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            TRANSACTIONS.schema.add("batch_no", "long")
            .add("was_staged", "boolean")
            .add("staged_amount", "long")
        )
        self.table = DailyTable(spark, path, schema)

    def start_from(self, staged: DataFrame) -> None:
        """Reinitialize the table from the staged rows, treating them as older than every batch."""
        with bounded_tasks(self.table.spark):
            self.table.replace_reduced(
                staged.select(TRANSACTIONS.columns),
                KEY,
                [F.max("amount").alias("amount")],
                batch_no=F.lit(None).cast("long"),
                was_staged=F.lit(True),
                staged_amount=F.col("amount"),
            )

    def upsert(self, batches: DataFrame) -> None:
        """Upsert numbered batches, rewriting only the files that contain changed rows.

        A single aggregation matches each key to its existing row, merges them and detects changes.
        The aggregation and the rewrite both sort each task's input, so task size is capped to
        avoid spills.
        """
        self.table.recover()
        # Double the count: each incoming row is shuffled along with its matching existing row.
        with bounded_tasks(self.table.spark, 2 * batches.count()):
            self._apply(batches)

    def _apply(self, batches: DataFrame) -> None:
        existing = self.table.read_matching(batches, KEY, with_file=True)
        # Nulls sort first: staged rows rank below any batch, and null amounts below any amount.
        version = F.struct("batch_no", "amount")
        is_existing = F.col("file").isNotNull()
        changes = materialize(
            batches.select(*BATCH_COLUMNS, F.lit(False).alias("was_staged"))
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(*KEY)
            .agg(
                F.max(version).alias("latest"),
                F.max(F.when(is_existing, version)).alias("stored"),
                F.max("file").alias("file"),
                F.bool_or("was_staged").alias("was_staged"),
                F.max("staged_amount").alias("staged_amount"),
            )
            .filter(~F.col("latest").eqNullSafe(F.col("stored")))
        )
        outdated = changes.filter(is_existing).select("*", "stored.*")
        deletes_per_file = dict(outdated.groupBy("file").count().collect())
        self.table.swap_rows(
            outdated, deletes_per_file, changes.select("*", "latest.*")
        )

    def read(self) -> DataFrame:
        """Return the corrected rows, labeled 'inserted', 'updated' or 'kept' relative to staging."""
        outcome = (
            F.when(~F.col("was_staged"), "inserted")
            .when(F.col("amount").eqNullSafe(F.col("staged_amount")), "kept")
            .otherwise("updated")
        )
        return self.table.read().select(*BATCH_COLUMNS, outcome.alias("outcome"))

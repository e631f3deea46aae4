"""Compact the small files created by late-arriving rows, and sort any unsorted files."""

from bisect import bisect_left, insort
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.filesystem import parallel_map
from tallyhouse.sources.tables import DailyTable, Days

TARGET_BYTES = 128 * 2**20


def compact(
    table: DailyTable, target_bytes: int = TARGET_BYTES, days: Days | None = None
) -> None:
    """Compact and sort the files in the given daily partitions (all by default).

    A file is rewritten only if it is unsorted or can be merged with another in its partition within
    ``target_bytes``, so a second run is a no-op. The table must have a single numeric sort column.
    The data and the record of committed writes are unchanged.
    """
    table.recover()
    requested_days = None if days is None else {day and str(day) for day in days}
    days = [
        day for day in table.days() if requested_days is None or day in requested_days
    ]
    out_of_order_counts = count_out_of_order(table, days).filter(
        F.col("n_out_of_order") > 0
    )
    unsorted_files = {row.file for row in out_of_order_counts.select("file").collect()}
    # A compacted file is smaller than the sum of its inputs, so another pass may merge more files.
    while groups := [
        group
        for sizes in parallel_map(table.file_sizes, days)
        for group in _bin_pack_files(sizes, target_bytes)
        if len(group) > 1 or group[0] in unsorted_files
    ]:
        group_ids = {
            name: group_id for group_id, group in enumerate(groups) for name in group
        }
        plan = pa.table({"file": list(group_ids), "to": list(group_ids.values())})
        plan = broadcast_if_small(table.spark.createDataFrame(plan), len(plan))
        df = table.read_files(group_ids, with_file=True).join(plan, "file")
        table.replace_files(
            df.repartitionById(len(groups), F.col("to").cast("int")), group_ids
        )


def _bin_pack_files(
    sizes: Mapping[str, int], target_bytes: int
) -> Collection[list[str]]:
    """Group files up to ``target_bytes`` per group, using best-fit decreasing bin packing."""
    groups: list[tuple[int, list[str]]] = []
    for name in sorted(sizes, key=sizes.get, reverse=True):
        index = bisect_left(groups, (sizes[name],))
        free_bytes, names = (
            groups.pop(index) if index < len(groups) else (target_bytes, [])
        )
        names.append(name)
        insort(groups, (free_bytes - sizes[name], names))
    return [names for _, names in groups]


def count_out_of_order(table: DailyTable, days: Days) -> DataFrame:
    """Count rows that sort before the previous row (nulls first), per day and ``file``.

    Rows are compared in the scan tasks, so only one summary row per file segment is shuffled.
    """

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["split"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                values = batch["value"][start:end]
                previous, current = values[:-1], values[1:]
                is_out_of_order = pc.coalesce(
                    pc.less(current, previous), previous.is_valid()
                )
                yield (
                    batch[start : start + 1]
                    .append_column("last", values[-1:])
                    .append_column("n_falls", pa.array([is_out_of_order.true_count]))
                )

    [sort_col], day_col = table.sort_by, table.day_column
    df = table.read_days(days, with_file=True)
    position = {"split": F.lit(0).cast("long"), "row_index": F.lit(0).cast("long")}
    if df.inputFiles():
        split_id = F.xxhash64("file", "_metadata.file_block_start")
        position = {"split": split_id, "row_index": F.col("_metadata.row_index")}
    df = df.withColumns(position).select(
        day_col, "file", *position, F.col(sort_col).alias("value")
    )
    segments = df.mapInArrow(
        summarize_segments, f"{df.schema.toDDL()}, last bigint, n_falls bigint"
    )
    prev_last = F.lag("last").over(Window.partitionBy("file").orderBy("row_index"))
    boundary_violation = F.coalesce(
        F.col("value") < prev_last, prev_last.isNotNull()
    ).cast("long")
    return (
        segments.withColumn("n_falls", F.col("n_falls") + boundary_violation)
        .groupBy(day_col, "file")
        .agg(F.sum("n_falls").alias("n_out_of_order"))
    )

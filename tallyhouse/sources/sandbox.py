"""An isolated working copy of a dataset for replaying its archived deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.session import run_concurrently
from tallyhouse.sources import dataset
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.scratch import materialize_and_aggregate, create_scratch_folder
from tallyhouse.sources.warehouse import Mart, Staging


def unpack_files(
    lines: DataFrame, folder: str, lines_per_part: int = 1_000_000
) -> Landing:
    """Rebuild a landing folder from archived lines, leaving every line unchanged.

    A large file is split into parts of up to twice ``lines_per_part`` lines, so that no single task
    writes all of it. Each part starts with the file's header, or an empty line if it has none.
    """
    is_header = F.col("line_no") == 1
    block_size = F.sum("count")
    lines_with_block = lines.withColumn(
        "block", F.floor(F.col("line_no") / lines_per_part)
    )
    file_window = Window.partitionBy("source_file")
    part_no = F.floor(
        (F.sum(block_size).over(file_window.orderBy("block")) - block_size)
        / lines_per_part
    )
    header = F.max(F.max("header")).over(file_window)
    # Use the header as a grouping key: aggregating a string would make Spark sort each task's lines.
    line_counts = lines_with_block.groupBy(
        "source_file", "block", F.when(is_header, F.col("raw_line")).alias("header")
    ).count()
    # The windows and the broadcast process only one row per block.
    part_end = F.sum("size").over(Window.orderBy("source_file", "part"))
    blocks, n_lines = materialize_and_aggregate(
        line_counts.groupBy("source_file", "block")
        .agg(
            F.format_string("%08d", part_no).alias("part"),
            F.coalesce(header, F.lit("")).alias("header"),
            block_size.alias("size"),
        )
        .withColumn("part_end", part_end),
        F.coalesce(F.sum("size"), F.lit(1)),
    )
    n_tasks = estimate_task_count(lines.sparkSession, n_lines)
    blocks = blocks.withColumn(
        "task", ((F.col("part_end") - 1) * n_tasks / n_lines).cast("int")
    )
    assignments = F.broadcast(blocks.select("source_file", "block", "part", "task"))
    assigned_lines = lookup_join(
        lines_with_block.filter(~is_header), assignments, ["source_file", "block"]
    )
    headers = blocks.selectExpr(
        "source_file", "part", "task", "1 AS line_no", "header AS raw_line"
    )
    (
        assigned_lines.select(headers.columns)
        .unionByName(headers.distinct())
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("source_file", "part", ~is_header, "line_no")
        .drop("task", "line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("source_file", "part")
        .text(folder)
    )
    return Landing(lines.sparkSession, folder)


class Sandbox:
    """An initially empty warehouse in scratch space, populated from the dataset on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = create_scratch_folder(spark)
        self.staging = Staging(spark, f"{self.folder}/staging")
        self.mart = Mart(spark, f"{self.folder}/mart")

    def restore_all(self) -> tuple[Landing, Landing]:
        """Restore both staging tables and return the transaction and rate landing folders."""
        transaction_landing, rate_landing, _, _ = run_concurrently(
            self.spark,
            self.land_transaction_files,
            self.land_rate_files,
            self.restore_transactions,
            self.restore_rates,
        )
        return transaction_landing, rate_landing

    def restore_transactions(self) -> None:
        staged = dataset.transactions(self.spark, self.data_dir)
        self.staging.transactions.append(
            staged.withColumn("batch_no", F.lit(None).cast("long"))
        )

    def restore_rates(self) -> None:
        self.staging.rates.append(dataset.rates(self.spark, self.data_dir))

    def land_transaction_files(self) -> Landing:
        lines = dataset.transaction_lines(self.spark, self.data_dir)
        return unpack_files(lines, f"{self.folder}/landing/transactions")

    def land_rate_files(self) -> Landing:
        lines = dataset.rate_lines(self.spark, self.data_dir)
        return unpack_files(lines, f"{self.folder}/landing/rates")

    def land_batches(self) -> str:
        """Write the typed batches as Parquet, partitioned by batch, and return the output path."""
        folder = f"{self.folder}/landing/batches"
        batches = dataset.batches(self.spark, self.data_dir)
        batches.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(
            folder
        )
        return folder

"""Parquet tables, either unpartitioned or partitioned by day."""

import fnmatch
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse.operators import joins
from tallyhouse.operators.hot_keys import split_hot_keys
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.publishing import PublishedFolder
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate

# Days are dates or ISO date strings; None selects the rows with a null timestamp.
Days = Collection[date | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


class Table:
    """A table stored as a folder of Parquet files. It reads as empty until the first write.

    Every write is atomic, and a write with a ``write_id`` is applied at most once. A job that is
    going to write must call ``recover`` before reading.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = PublishedFolder(spark, path)

    def recover(self) -> None:
        self.folder.recover()

    def read(self) -> DataFrame:
        return self._scan([self.folder.path] if self.folder.names() else [])

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        self._write(self._arranged(df), [], write_id)

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.recover()
        self._write(self._arranged(df), self._own_entries(), write_id)

    def insert_new(
        self, df: DataFrame, key_cols: Sequence[str], among: str | None = None
    ) -> None:
        """Append the rows whose key is not in the table yet, using null-safe equality.

        ``among`` is a key column with low cardinality in ``df``. Only existing rows with one of
        those values are compared.
        """
        self.recover()
        existing = self.read()
        if among and self.folder.names():
            filter_values = materialize(df.select(among).distinct())
            existing = lookup_join(
                existing, filter_values, [among], "left_semi", null_safe=True
            )
        self.append(filter_new_rows(df, existing, key_cols, null_safe=True))

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same key. Rewrites the whole table."""
        self.recover()
        self.replace(
            filter_new_rows(self.read(), df, key_cols, null_safe=True).unionByName(df)
        )

    def _own_entries(self) -> list[str]:
        return fnmatch.filter(self.folder.names(), "*.parquet")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(literal_path, paths))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Return ``df`` conformed to the table schema and partitioned for writing."""
        return df.select(self.schema.names).to(self.schema)

    def _write(
        self, output_df: DataFrame, replacing: list[str], write_id: str | None
    ) -> None:
        self.recover()
        if write_id is None or not self.folder.has_write(write_id):
            with self.folder.draft(replacing, write_id) as draft_dir:
                self._save(output_df, draft_dir, may_be_empty=bool(replacing))

    def _save(self, output_df: DataFrame, draft_dir: str, may_be_empty: bool) -> None:
        output_df.write.parquet(draft_dir)
        fs = self.folder.files
        # Spark writes one empty file for an empty DataFrame; a table with files does not need it.
        first_file, *other_files = (
            f"{draft_dir}/{name}" for name in fs.names(draft_dir)
        )
        if (
            not (other_files or may_be_empty or fs.count_rows(first_file))
            and self.folder.names()
        ):
            fs.delete(first_file)


class DailyTable(Table):
    """A table partitioned by the date of ``time_column``, which is exposed as ``day_column``.

    Each file is sorted ascending by ``sort_by``, so filters on it can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str = "transaction_dt",
        day_column: str = "transaction_date",
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        if day_column not in self.schema.names:
            self.schema = StructType(
                [*self.schema, StructField(day_column, DateType())]
            )
        self.time_column = time_column
        self.day_column = day_column
        self.sort_by = sort_by

    def days(self) -> list[str | None]:
        """List the days that have a partition."""
        values = (name.partition("=")[2] for name in self._own_entries())
        return [None if value == _NULL_PARTITION else value for value in values]

    def days_of(self, df: DataFrame) -> dict[str | None, int]:
        """Return the row count of ``df`` for each day. Only one row per day is collected."""
        daily_counts = df.groupBy(self._day().alias("day")).count()
        return dict(daily_counts.select(F.col("day").cast("string"), "count").collect())

    def file_sizes(self, day: date | str | None) -> dict[str, int]:
        """Return the size in bytes of each file in a partition, keyed by table-relative path."""
        fs, [partition_dir] = self.folder.files, self._names([day])
        paths = (
            f"{partition_dir}/{name}"
            for name in fs.names(f"{self.folder.path}/{partition_dir}")
        )
        return {path: fs.size(f"{self.folder.path}/{path}") for path in paths}

    def read_days(self, days: Days, with_file: bool = False) -> DataFrame:
        """Read the partitions for ``days``. Files in other partitions are not read or listed."""
        return self.read_files(
            set(self._names(days)).intersection(self.folder.names()), with_file
        )

    def read_files(self, paths: Collection[str], with_file: bool = False) -> DataFrame:
        """Read the table-relative ``paths``, optionally adding each row's path as ``file``."""
        df = self._scan([f"{self.folder.path}/{path}" for path in sorted(paths)])
        file_col = (
            F.substring_index("_metadata.file_path", "/", -2) if paths else F.lit("")
        )
        return df.withColumn("file", file_col) if with_file else df

    def read_matching(
        self, df: DataFrame, key_cols: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        """Read existing rows that may share a key with ``df``. The key must determine the day.

        Partitions are Bloom-filtered in ascending order of their row count in ``df``, up to the
        filter's capacity. However large a delivery is, old partitions that receive only a few
        late-arriving rows are not shuffled.
        """
        row_counts = self.days_of(df)
        days = sorted(row_counts, key=row_counts.get)
        running_totals = [
            n
            for n in accumulate(map(row_counts.get, days))
            if n <= joins.MAX_SIFTED_KEYS
        ]
        small_days = days[: len(running_totals)]
        large_days = days[len(running_totals) :]
        is_large_day = F.coalesce(self._day().cast("string"), F.lit("")).isin(
            [d or "" for d in large_days]
        )
        existing = self.read_days(small_days, with_file)
        candidates = split_by_bloom_filter(
            existing, df.filter(~is_large_day), max(running_totals, default=0), key_cols
        ).candidates
        return (
            candidates.unionByName(self.read_days(large_days, with_file))
            if large_days
            else candidates
        )

    def locate(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return existing rows that match a key in ``df`` (null-safe), with their ``file``."""
        self.recover()
        candidates = self.read_matching(df, key_cols, with_file=True)
        keys = df.select(*key_cols)
        return materialize(
            lookup_join(
                candidates, keys.distinct(), key_cols, "left_semi", null_safe=True
            )
        )

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, write_id: str | None = None
    ) -> None:
        """Replace ``old_df`` (existing rows with their ``file``) with deduplicated ``new_df``.

        Only files with deleted rows are rewritten; their other rows are copied without a shuffle.
        """
        columns = self.schema.names
        file_col = F.col("file")
        changes = materialize(
            old_df.unionByName(self._dated(new_df), allowMissingColumns=True)
            .groupBy(columns)
            .agg(
                F.bool_or(file_col.isNull()).alias("stays"),
                F.count(file_col).alias("n_stored"),
            )
            .filter(~F.col("stays") | (F.col("n_stored") == 0))
        )
        deletes = changes.filter(~F.col("stays")).select(columns)
        delete_counts = (
            lookup_join(old_df, deletes, columns, "left_semi", null_safe=True)
            .groupBy(file_col)
            .count()
        )
        self.swap_rows(
            deletes, dict(delete_counts.collect()), changes.filter("stays"), write_id
        )

    def swap_rows(
        self,
        deletes: DataFrame,
        delete_counts: Mapping[str, int],
        inserts: DataFrame,
        write_id: str | None = None,
    ) -> None:
        """Delete and insert rows in one write. ``delete_counts`` gives the deletes per file."""
        columns = self.schema.names
        deletes = self._dated(deletes)
        split = split_by_bloom_filter(
            self.read_files(delete_counts),
            deletes,
            sum(delete_counts.values()),
            columns,
        )
        retained = filter_new_rows(split.candidates, deletes, columns, null_safe=True)
        output_df = self._arranged(retained.unionByName(self._dated(inserts)))
        self.replace_files(output_df.unionByName(split.others), delete_counts, write_id)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, rewriting only the files that change. The key must determine the day."""
        self.revise(self.locate(df, key_cols), df)

    def replace_reduced(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        agg_exprs: Sequence[Column],
        **derived_cols: Column,
    ) -> None:
        """Overwrite the table with one row per key: ``agg_exprs`` and ``derived_cols`` built on them.

        A single shuffle both co-locates each key and distributes the days over equally sized tasks.
        The key must determine the day. Hot keys are pre-aggregated, so each aggregate must be
        aliased to its input column and be valid on its own partial results, as ``max`` is.

        Rows with the same day and first key column go to the same file, unless that value is a hot
        key. Such rows are similar, so compression does not degrade as a partition gains files.
        """
        self.recover()
        split = split_hot_keys(df, key_cols[:1])
        day_column = self.day_column
        row_count = F.count("*")
        df = split.ordinary.withColumn("_lot", F.xxhash64(key_cols[0]))
        if split.hot is not None:
            pre_aggregated = (
                split.hot.groupBy(*key_cols)
                .agg(*agg_exprs)
                .withColumn("_lot", F.xxhash64(*key_cols))
            )
            df = df.select(pre_aggregated.columns).union(pre_aggregated)
        df = df.withColumn(day_column, self._day())
        # The window and the broadcast process only one row per day.
        day_offset = F.sum(row_count).over(Window.orderBy(day_column)) - row_count
        day_stats, n_rows = materialize_and_aggregate(
            df.groupBy(day_column).agg(
                row_count.alias("_size"), day_offset.alias("_before")
            ),
            F.zeroifnull(F.sum("_size")),
        )
        n_tasks = estimate_task_count(self.spark, n_rows)
        position = F.col("_before") + F.pmod("_lot", "_size")
        aggregated = (
            lookup_join(df, F.broadcast(day_stats), [day_column], null_safe=True)
            .select(
                *df.columns,
                (position * n_tasks / max(n_rows, 1)).cast("int").alias("_task"),
            )
            .repartitionById(n_tasks, "_task")
            .groupBy("_task", *key_cols)
            .agg(*agg_exprs)
        )
        self._write(
            self._dated(aggregated.withColumns(derived_cols)), self._own_entries(), None
        )

    def replace_files(
        self, df: DataFrame, paths: Collection[str], write_id: str | None = None
    ) -> None:
        """Replace ``paths`` with ``df``, one file per task and day. ``df`` needs the day column."""
        self._write(df.select(self.schema.names), list(paths), write_id)

    def _own_entries(self) -> list[str]:
        return fnmatch.filter(self.folder.names(), f"{self.day_column}=*")

    def _day(self) -> Column:
        return F.col(self.time_column).cast("date")

    def _names(self, days: Days) -> list[str]:
        return [f"{self.day_column}={day or _NULL_PARTITION}" for day in days]

    def _dated(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df.withColumn(self.day_column, self._day()))

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small day into one file and splits a large one across many tasks.
        return self._dated(df).hint("rebalance", self.day_column)

    def _save(self, output_df: DataFrame, draft_dir: str, may_be_empty: bool) -> None:
        sorted_df = output_df.sortWithinPartitions(self.day_column, *self.sort_by)
        sorted_df.write.parquet(draft_dir, partitionBy=self.day_column)

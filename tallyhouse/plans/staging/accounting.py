"""Load audit reports: the state of each file and its line counts by outcome."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.landing import Landing, LineTransform

LOADED = "loaded"
HELD_BACK = "held_back"
IGNORED = "ignored"

_COUNT_COLUMNS = ["data_lines", "n_rejected", "n_repeated", "n_known", "n_inserted"]


@dataclass(frozen=True)
class DeliveryFiles:
    """Paths and states of the files discovered by a load, keyed by file name."""

    landing: Landing
    paths: Mapping[str, str]
    states: Mapping[str, str]

    def names(self, *states: str) -> list[str]:
        return [name for name, state in self.states.items() if state in states]

    def lines(
        self, *states: str, prepare: LineTransform = lambda lines: lines
    ) -> DataFrame:
        return self.landing.lines(
            [self.paths[name] for name in self.names(*states)], prepare
        )

    def count_lines(self, *states: str) -> DataFrame:
        return self.landing.count_lines(
            [self.paths[name] for name in self.names(*states)]
        )


@dataclass(frozen=True)
class LoadResult:
    """Result of a completed load. The parsed lines and merged rows remain in scratch space."""

    target_table: str
    files: DeliveryFiles
    parsed: DataFrame
    merged: DataFrame

    def account(self) -> DataFrame:
        """Return the state and data line count of each file.

        For loaded files, the count is broken down into rejected lines, duplicates within the file,
        rows whose key already exists and inserted rows.
        """
        line_count = F.lit(1).alias("data_lines")
        is_new = F.col("is_new")
        is_rejected = F.col("reason").isNotNull().cast("int").alias("n_rejected")
        partial_counts = [
            self.files.count_lines(HELD_BACK, IGNORED),
            self.parsed.select("source_file", line_count, is_rejected),
            self.merged.select(
                "source_file",
                (F.col("n_copies") - 1).alias("n_repeated"),
                (~is_new).cast("int").alias("n_known"),
                is_new.cast("int").alias("n_inserted"),
            ),
        ]
        counts = (
            _union_by_name(partial_counts)
            .groupBy("source_file")
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )
        return (
            self._states()
            .join(counts, "source_file", "left")
            .fillna(0)
            .select(F.lit(self.target_table).alias("target_table"), "*")
        )

    def _states(self) -> DataFrame:
        states = self.files.states
        columns = {"source_file": list(states), "file_state": list(states.values())}
        schema = pa.schema([(name, pa.string()) for name in columns])
        return self.files.landing.spark.createDataFrame(pa.table(columns, schema))


def build_load_report(results: Iterable[LoadResult]) -> DataFrame:
    """Combine the per-file statistics of multiple loads into one report."""
    return _union_by_name(result.account() for result in results)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

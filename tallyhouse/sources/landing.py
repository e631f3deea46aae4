"""Read raw lines from CSV files in the landing folder.

A delivery is a single file or, for output too large for one machine to write, a folder of part
files under the same name. A Spark partition folder named ``source_file=NAME`` is treated as
delivery NAME. Every physical file starts with a header line and has one record per line. Names
that start with '_' or '.' are uploads in progress and are ignored.
"""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.filesystem import FileSystem, literal_path
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import empty_frame

# Names of the delivered files. Batch numbers start at 1 and have no leading zeros.
RATES_FILE = "currencies_history.csv"
BATCH_FILE_TEMPLATE = "transactions_batch_{}.csv"
BATCH_FILE_PATTERN = r"transactions_batch_([1-9][0-9]*)\.csv"

_PARTITION_PREFIX = "source_file="
_LINES_SCHEMA = "source_file string, raw_line string"
_LINE_COUNTS_SCHEMA = "source_file string, data_lines bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Fail the job on corrupt or missing files, regardless of the session defaults.
_READ_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


def batch_number(source_file: Column) -> Column:
    """Extract the batch number from a transaction file name, or null for any other name."""
    return F.regexp_extract(source_file, rf"\A{BATCH_FILE_PATTERN}\z", 1).try_cast(
        "long"
    )


def batch_file(batch_no: Column) -> Column:
    """Build the transaction file name for a batch; the inverse of ``batch_number``."""
    return F.concat(
        F.lit("transactions_batch_"), batch_no.cast("string"), F.lit(".csv")
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def delivery_name(file_uri: Column, depth: int) -> Column:
    """Extract the delivery name from a file URI, given the landing folder's path ``depth``."""
    path = F.regexp_replace(file_uri, r"\A[^/]*(?://[^/]*)?/", "")
    entry = _percent_decode(F.split(path, "/")[depth])
    escaped = F.substr(entry, F.lit(len(_PARTITION_PREFIX) + 1))
    return F.when(
        entry.startswith(_PARTITION_PREFIX), _percent_decode(escaped)
    ).otherwise(entry)


class ScanResult(NamedTuple):
    """Data lines and headers from a single scan of physical files.

    ``lines`` holds the non-empty data lines, with ``order`` as the sort key within a delivery.
    ``headers`` holds the unvalidated first line of each ``part``. Both include ``source_file``.
    """

    lines: DataFrame
    headers: DataFrame


LineTransform = Callable[[DataFrame], DataFrame]


class Landing:
    """A landing folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def deliveries(self) -> dict[str, str]:
        """Return a mapping of delivery names to paths."""
        self._require_folder()
        paths = {}
        for entry in self._files.names(self.folder):
            escaped = entry.removeprefix(_PARTITION_PREFIX)
            paths[entry if escaped == entry else unquote(escaped)] = (
                f"{self.folder}/{entry}"
            )
        return paths

    def lines(
        self,
        paths: Iterable[str] | None = None,
        prepare: LineTransform = lambda lines: lines,
    ) -> DataFrame:
        """Return ``source_file`` and ``raw_line`` per data line in ``paths`` (all by default)."""
        paths = [self.folder] if paths is None else list(paths)
        if not paths:
            return prepare(empty_frame(self.spark, StructType.fromDDL(_LINES_SCHEMA)))
        return self.scan(paths, prepare).lines.drop("order")

    def scan(
        self, paths: Iterable[str], prepare: LineTransform = lambda lines: lines
    ) -> ScanResult:
        """Materialize the files to scratch space in one pass, splitting large files across tasks.

        ``prepare`` may add columns and clear ``raw_line``, but must preserve every row.

        Spark's CSV reader can skip headers, but it also drops whitespace-only lines, which must be
        accounted for. Lines are numbered instead, and because the numbering is not deterministic
        across scans, headers are identified from the materialized lines.
        """
        scanned = materialize(prepare(self._numbered(paths))).withColumn(
            "part", F.col("order.part")
        )
        position = F.col("order.position")
        headers = materialize(
            scanned.filter(F.col("order.split") == 0)
            .groupBy("part")
            .agg(F.min(position).alias("header_position"))
            .withColumn("source_file", self._delivery_name(F.col("part")))
        )
        # Broadcast ``headers`` (one row per file) to avoid shuffling a whole file to one task.
        joined = lookup_join(scanned, F.broadcast(headers), ["part"])
        is_header = position == F.col("header_position")
        columns = ["source_file", *scanned.drop("part", "is_empty").columns]
        return ScanResult(
            joined.filter(~is_header & ~F.col("is_empty")).select(columns),
            joined.filter(is_header).select("source_file", "part", "raw_line"),
        )

    def count_lines(self, paths: Collection[str]) -> DataFrame:
        """Return ``source_file`` and the ``data_lines`` count for each physical file."""
        if not paths:
            return empty_frame(self.spark, StructType.fromDDL(_LINE_COUNTS_SCHEMA))
        has_text = (~F.col("is_empty")).cast("long")
        first_split_position = F.when(
            F.col("order.split") == 0, F.col("order.position")
        )
        n_lines = (F.sum(has_text) - F.min_by(has_text, first_split_position)).alias(
            "data_lines"
        )
        counts = self._numbered(paths).groupBy("order.part").agg(n_lines)
        return counts.select(
            self._delivery_name(F.col("part")).alias("source_file"), "data_lines"
        )

    def watch(self) -> DataFrame:
        """Stream ``batch_no`` and ``length`` of new batch files without reading their contents."""
        self._require_folder()
        glob = f"{{,{_PARTITION_PREFIX}}}transactions_batch_[1-9]*.csv"
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = self.spark.readStream.options(**_READ_OPTIONS, maxFileAge="36500d")
        files = reader.load(
            f"{literal_path(self.folder)}/{glob}", "binaryFile", _BINARY_FILE_SCHEMA
        )
        batch_no = batch_number(self._delivery_name(F.col("_metadata.file_path")))
        return files.select(batch_no.alias("batch_no"), "length").dropna()

    def _numbered(self, paths: Iterable[str]) -> DataFrame:
        text_df = self.spark.read.options(**_READ_OPTIONS).text(
            list(map(literal_path, paths))
        )
        line = F.col("value")
        raw_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        order = F.struct(
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
        )
        is_empty = line.isin("", "\r").alias("is_empty")
        return text_df.select(
            raw_line.alias("raw_line"), order.alias("order"), is_empty
        )

    def _delivery_name(self, file_uri: Column) -> Column:
        return delivery_name(file_uri, self._files.depth(self.folder))

    def _require_folder(self) -> None:
        if not self._files.exists(self.folder):
            raise FileNotFoundError(f"there is no landing folder {self.folder}")

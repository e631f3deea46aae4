"""Write CSV exports and read CSV files that need no validation."""

import fnmatch
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import TableSpec
from tallyhouse.sources.filesystem import FileSystem, literal_path
from tallyhouse.sources.publishing import PublishedFolder

# Lossless RFC 4180 options: Spark's defaults would escape with a backslash, trim whitespace and
# truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files cannot be split across read tasks, so limit the size of exported files.
_ROWS_PER_FILE = 2_000_000


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files for exploration, taking column names from the header and inferring types.

    Return an empty DataFrame with no columns if the folder has no files.
    """
    text_df = spark.read.text(literal_path(path), recursiveFileLookup=True)
    if not text_df.inputFiles():
        return text_df.select()
    reader = spark.read.options(
        header=True, inferSchema=True, escape='"', recursiveFileLookup=True
    )
    return reader.csv(literal_path(path))


def export_table(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write the declared columns as CSV files, replacing any previous export in ``folder``.

    All values round-trip through ``read_export``, except that empty strings become null.
    """
    export = PublishedFolder(df.sparkSession, folder)
    export.recover()
    existing_files = fnmatch.filter(export.names(), "part-*.csv")
    with export.draft(replacing=existing_files) as draft:
        writer = df.select(spec.columns).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(draft)


def read_export(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read exported files with the declared schema. A malformed record fails the read."""
    reader = spark.read.schema(spec.schema).options(**_CSV_OPTIONS)
    return reader.csv(
        literal_path(folder), multiLine=True, mode="FAILFAST", pathGlobFilter="*.csv"
    )


def export_days(
    df: DataFrame, spec: TableSpec, day_column: str, days: Sequence[date], folder: str
) -> None:
    """Write ``<table>_<day>.csv`` for each of ``days``, replacing any existing file of that name.

    A day with no rows gets a header-only file. Each day is written by a single task, so this is
    intended for aggregates with few rows per day.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    file_names = {day: f"{spec.name}_{day}.csv" for day in days}
    with PublishedFolder(spark, folder).draft(replacing=file_names.values()) as draft:
        by_day = df.select(*spec.columns, F.col(day_column).alias("day"))
        writer = by_day.repartition("day").write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=0
        )
        writer.partitionBy("day").csv(f"{draft}/_days")
        written_partitions = fs.names(f"{draft}/_days")
        for day, file_name in file_names.items():
            if f"day={day}" in written_partitions:
                [part_file] = fs.names(f"{draft}/_days/day={day}")
                fs.move(f"{draft}/_days/day={day}/{part_file}", f"{draft}/{file_name}")
            else:
                fs.write_text(f"{draft}/{file_name}", ",".join(spec.columns) + "\n")

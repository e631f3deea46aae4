"""Data profiling for arbitrary landing files, using each file's header for its column names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.csv_fields import field_text, split_fields, strict_cast
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans.staging.inference import build_type_checks
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.scratch import materialize


def inspect_files(landing: Landing, name: str | None = None) -> DataFrame:
    """Profile record counts and value types per column, for all files or only the named one.

    Duplicate records count once, and lines whose field count differs from the header's are counted
    in ``n_ragged``. ``usual_type`` is the most common type in a column, so a few malformed lines do
    not widen it to string. A file without a readable header produces no rows.
    """
    # Each task holds its distinct records in memory, so cap its input regardless of file size.
    with bounded_tasks(landing.spark):
        headers, lines = _ordered_lines(landing, name)
        with bounded_tasks(landing.spark, lines.count()):
            return _describe_columns(headers, lines)


def _describe_columns(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the column profiles for ``inspect_files``. All work on ``lines`` runs eagerly."""
    text = F.col("text")
    type_checks = {
        **build_type_checks(text),
        "date": strict_cast(text, DateType()).isNotNull(),
    }
    type_checks["string"] = text.isNotNull()
    value_type = F.coalesce(
        *(F.when(check, type_name) for type_name, check in type_checks.items())
    )
    # Aggregate only numeric values: a string aggregate would make Spark sort each task's input.
    column_stats = materialize(
        _distinct_records(lines)
        .select("*", F.posexplode_outer("fields").alias("position", "text"))
        .withColumn("kind", value_type)
        .groupBy("source_file", "position")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("n_lines").alias("n_lines"),
            F.count(text).alias("n_values"),
            F.array(
                *(F.count_if(F.col("kind") == type_name) for type_name in type_checks)
            ).alias("by_type"),
            F.min(F.when(text.isNotNull(), F.col("order"))).alias("first_order"),
        )
    )
    first_line_keys = column_stats.selectExpr(
        "source_file", "position", "first_order AS order"
    )
    first_value = F.get(_fields(F.col("raw_line")), "position").alias("first_value")
    join_keys = ["source_file", "order"]
    first_lines = lookup_join(
        split_by_bloom_filter(
            lines, first_line_keys, first_line_keys.count(), join_keys
        ).candidates,
        first_line_keys,
        join_keys,
    )
    first_values = materialize(
        first_lines.select("source_file", "position", first_value)
    )
    ragged_counts = column_stats.filter("position IS NULL").selectExpr(
        "source_file", "n_lines AS n_ragged"
    )
    max_type_count = F.array_max("by_type")
    most_common_type = F.element_at(
        F.lit(list(type_checks)),
        F.array_position("by_type", max_type_count).cast("int"),
    )
    return (
        headers.select(
            "source_file", F.posexplode("names").alias("position", "column_name")
        )
        .join(column_stats, ["source_file", "position"], "left")
        .join(first_values, ["source_file", "position"], "left")
        .join(ragged_counts, "source_file", "left")
        .select(
            "source_file",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            "n_records",
            "n_ragged",
            (F.col("n_records") - F.col("n_values")).alias("n_empty"),
            F.when(max_type_count > 0, most_common_type).alias("usual_type"),
            (F.col("n_values") - max_type_count).alias("n_other_type"),
            "first_value",
        )
        .fillna(0)
    )


def read_records(landing: Landing, name: str) -> DataFrame:
    """Read only the named file and return its distinct records as strings, with ``source_file``.

    Column names come from the header. Empty or duplicate names are suffixed with the column number.
    """
    headers, lines = _ordered_lines(landing, name)
    header = headers.first()
    columns = {"source_file": F.col("source_file")}
    for column_no, column_name in enumerate(header.names if header else [], 1):
        while not column_name or column_name.lower() in columns:
            column_name = f"{column_name}_{column_no}"
        columns[column_name.lower()] = F.element_at("fields", column_no).alias(
            column_name
        )
    return (
        _distinct_records(lines)
        .filter(F.col("fields").isNotNull())
        .select(*columns.values())
    )


def _ordered_lines(landing: Landing, name: str | None) -> tuple[DataFrame, DataFrame]:
    """Return each file's column ``names``, and its lines with a numeric ``order`` sort key."""
    deliveries = landing.deliveries()
    if name is not None and name not in deliveries:
        raise FileNotFoundError(f"{landing.folder} has no {name}")
    scan = landing.scan([landing.folder if name is None else deliveries[name]])
    column_names = F.transform(
        _fields(F.col("header")), lambda field: F.coalesce(field, F.lit(""))
    )
    headers = materialize(
        scan.headers.groupBy("source_file")
        .agg(F.nullif(F.min_by("raw_line", "part"), F.lit("")).alias("header"))
        .select("source_file", column_names.alias("names"))
        .dropna()
    )
    lines = scan.lines.select("source_file", "raw_line", "order.*")
    split_keys = ["source_file", "part", "split"]
    min_position = F.min("position")
    split_length = F.max("position") - min_position + 1
    # The window and the broadcast stay small: one row per file split.
    start_offset = (
        F.sum(split_length).over(
            Window.partitionBy("source_file").orderBy("part", "split")
        )
        - split_length
    )
    split_offsets = materialize(
        lines.groupBy(split_keys)
        .agg((start_offset - min_position).alias("shift"))
        .join(
            headers.select("source_file", F.size("names").alias("n_columns")),
            "source_file",
        )
    )
    order = (F.col("position") + F.col("shift")).alias("order")
    lines_with_offsets = lookup_join(lines, F.broadcast(split_offsets), split_keys)
    return headers, lines_with_offsets.select(
        "source_file", "raw_line", "n_columns", order
    )


def _distinct_records(lines: DataFrame) -> DataFrame:
    """Deduplicate each file on ``fields``, returning the minimum ``order`` and ``n_lines``.

    Lines with the wrong field count are grouped into one row per file with null ``fields``.
    """
    fields = F.when(F.size("fields") == F.col("n_columns"), F.col("fields")).alias(
        "fields"
    )
    return (
        lines.withColumn("fields", _fields(F.col("raw_line")))
        .groupBy("source_file", fields)
        .agg(F.min("order").alias("order"), F.count("*").alias("n_lines"))
    )


def _fields(line: Column) -> Column:
    return F.transform(split_fields(line), field_text)

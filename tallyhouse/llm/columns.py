"""Column expressions shared across operators, using only built-in SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id`` without keeping it."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference inside a higher-order array function.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ngrams(items: Column, size: int) -> Column:
    """Return a struct of ``size`` consecutive items at each position, null-padded at the end."""
    shifted = (
        F.slice(items, n + 1, F.size(items)).alias(f"word_{n}") for n in range(size)
    )
    return F.arrays_zip(*shifted)


def chunk_array(items: Column, size: int) -> Column:
    """Split an array into consecutive chunks of ``size`` items; the last may be shorter."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(items), F.lit(size)), lambda n: n < F.size(items)
    )
    return F.transform(starts, lambda start: F.slice(items, start + 1, size))

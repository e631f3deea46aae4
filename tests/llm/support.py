"""Small test corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "row size score scores values gaps path words place count group fingerprint text_hash repeats "
    "piece length ahead stretch rank tree redacted grade sequence_id offset first"
).split()


def generate_text(n_words: int, seed: int, line_words: int = 12) -> str:
    """Generate ``n_words`` synthetic words, with ``line_words`` words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo an el".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "two  WORDS ", None),
    (6, "Ünï cödé İ ΟΔΟΣ é ́x 漢字 🙂🙂 \x00 a\x1fb\x85c <|endoftext|> it's ▁", "é"),
    (7, generate_text(60_000, seed=7), "b"),
    (8, "x" * 20_000, "a"),
    (9, generate_text(40, seed=9), "c"),
    (9, generate_text(40, seed=9), "c"),
    (9, generate_text(30, seed=10), "c"),
    (None, generate_text(50, seed=11), "c"),
    (None, generate_text(20, seed=12), None),
    (-(2**63), generate_text(40, seed=9), "a"),
    (2**63 - 1, "one", "B"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded = ((*row, "web")[:3] for row in rows)
    full_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in padded
    ]
    return make_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    placeholder = F.create_map(F.lit("not"), F.lit("ours"))
    return df.withColumns(
        {name: placeholder for name in _CLASHING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    return with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).repartition(3)
    )


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_no_python_udf_or_cartesian(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "Cartesian")
    )

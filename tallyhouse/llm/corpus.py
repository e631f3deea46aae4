"""Access to a corpus (a read-only directory of Parquet tables) and its tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.dataset import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
    return read_table(spark, data_dir, "labels")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding`` (an array of floats)."""
    return read_table(spark, data_dir, "embeddings")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return read_table(spark, data_dir, "conversations")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's driver-local path, in ``tokenizer_dir`` or else $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)

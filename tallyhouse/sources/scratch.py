"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That survives the loss of any executor, cuts
the lineage of iterative jobs and tells the planner their true size, so it broadcasts only what is
small. Each folder made here has a fresh random name, and only such folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.sources.filesystem import FileSystem, literal_path

_SETTING = "spark.checkpoint.dir"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = spark.conf.get(_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder that all executors can reach")
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    fs = FileSystem(spark, folder)
    fs.hadoop.deleteOnExit(fs.path(folder))
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that lasts until the enclosing ``scratch_scope`` or the application exits."""
    scope = _current_scope.get()
    folder = (
        f"{scope or shared_folder(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    )
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    if scope is None:
        fs.hadoop.deleteOnExit(fs.path(folder))
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames materialized inside the block cannot be used afterwards.
    """
    folder = create_scratch_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs = FileSystem(spark, folder)
    fs.delete(folder)
    fs.hadoop.cancelDeleteOnExit(fs.path(folder))


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read the result back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _store(rows, spark, create_scratch_folder(spark))


def _store(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    materialized = spark.read.schema(rows.schema).parquet(literal_path(folder))
    _folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames materialized by this module. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            _delete_scratch_folder(df.sparkSession, folder)


def advance_state(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``step(state)``, then release ``state`` and all scratch space the step used.

    An iterative job therefore stores at most two states at a time, however many steps it runs.
    """
    spark = state.sparkSession
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        next_state = _store(step(state), spark, folder)
    release(state)
    return next_state


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the value of ``agg_expr`` over it."""
    # Avoid Observation: in Spark 4.1 it leaves the session unserializable, which breaks every ML
    # model fitted in that session afterwards.
    materialized = materialize(rows)
    [(value,)] = materialized.agg(agg_expr).collect()
    return materialized, value

"""Catalog tables bucketed and sorted by their declared keys."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import TableSpec


def store_bucketed(
    df: DataFrame, spec: TableSpec, folder: str, table: str, n_buckets: int
) -> str:
    """Save ``df`` as the bucketed catalog table ``table`` and return its location.

    Joins and aggregations on the bucketing key then need no shuffle. Each call writes a new
    subfolder of ``folder`` and points the table at it; earlier versions stay on disk.
    """
    catalog = df.sparkSession.catalog
    if catalog.tableExists(table) and catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; replacing it would delete its files"
        )
    location = f"{folder}/{spec.name}/{uuid.uuid4().hex}"
    # Partitioning by bucket writes one file per bucket rather than one per bucket per task.
    # Rebalancing can still split a hot key's bucket across several tasks.
    bucket = F.pmod(F.hash(spec.spread_by), F.lit(n_buckets))
    (
        df.withColumn("_bucket", bucket)
        .hint("rebalance", "_bucket")
        .select(spec.columns)
        .write.bucketBy(n_buckets, spec.spread_by)
        .sortBy(spec.sort_by)
        .saveAsTable(table, format="parquet", mode="overwrite", path=location)
    )
    return location

"""Appending a prepared batch to a table of an external database over JDBC.

For targets that are a relational database rather than Parquet folders. The batch is first
checked with the same key guard as the Parquet store (against the rows already in the target,
read over JDBC), then written by Spark's JDBC writer: each task inserts its partition in
batches of ``batch_size`` rows over its own connection, with at most ``max_connections``
partitions writing at once. JDBC commits per partition, so a failed write can leave some
partitions stored; rerunning with ``append_missing_jdbc`` then inserts only the keys still
missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.sinks.store import KeyGuardError

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_MAX_CONNECTIONS = 16


def _options(url: str, table: str, properties: Mapping[str, str] | None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    opts.update(properties or {})
    return opts


def read_jdbc_keys(batch: DataFrame, url: str, table: str, key: Sequence[str],
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """The key columns of the rows already in the target table."""
    cols = ", ".join(key)
    query = f"(SELECT {cols} FROM {table}) stored_keys"
    return batch.sparkSession.read.format("jdbc").options(**_options(url, query, properties)).load()


def append_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = DEFAULT_MAX_CONNECTIONS,
) -> int:
    """Append ``batch`` to ``table`` after refusing null, repeated or already stored keys."""
    if batch_size < 1 or max_connections < 1:
        raise ValueError("batch_size and max_connections must be positive")
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    stats = batch.groupBy(*key).count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("count"), F.lit(0)).alias("most"),
        F.count_if(null_key).alias("null_keys"),
    ).first()
    if stats["null_keys"] or stats["most"] > 1:
        raise KeyGuardError(f"{table}: batch has null or repeated keys {list(key)}")
    if not stats["rows"]:
        return 0
    stored = read_jdbc_keys(batch, url, table, key, properties)
    if batch.join(stored, list(key), "left_semi").head(1):
        raise KeyGuardError(f"{table}: batch has keys that are already stored {list(key)}")
    _write(batch, url, table, properties, batch_size, max_connections)
    return int(stats["rows"])


def append_missing_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = DEFAULT_MAX_CONNECTIONS,
) -> None:
    """Insert only the rows whose key the target table lacks (completes a stopped load)."""
    stored = read_jdbc_keys(batch, url, table, key, properties)
    _write(batch.join(stored, list(key), "left_anti"), url, table, properties, batch_size, max_connections)


def _write(batch: DataFrame, url: str, table: str, properties, batch_size: int, max_connections: int) -> None:
    (
        batch.write.format("jdbc")
        .options(**_options(url, table, properties))
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .mode("append")
        .save()
    )

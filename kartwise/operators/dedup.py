"""Deduplication operators.

"First" always means the lowest value of the sheet-order column. Exact copies compare every data
column as raw values, with null equal to null. All operators aggregate with partial (map-side)
aggregation before the shuffle, so a hot group of copies or a hot key is reduced per input
partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartwise.operators.rows import data_columns
from kartwise.specs import ORDER_COL

COPIES = "copies"
DIGEST = "_digest"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """128 bits of a row's SHA-256: equal for rows equal in all ``columns`` (null equal to null), and for no others.

    Each value goes in behind its length, so no two different rows are hashed as the same text.
    """
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    cells = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.substring(F.unhex(F.sha2(F.concat(*cells), 256)), 1, 16)


def digest_of(df: DataFrame, columns: Sequence[str]) -> Column:
    """:func:`row_digest` of ``df``'s rows, with 0.0 and -0.0 alike, as when grouping by the values."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return row_digest([F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in floats else c for c in columns])


def exact_copy_groups(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """One row per distinct data row: its values, its first sheet row and the group size."""
    cols = data_columns(df, order_col)
    return df.groupBy(*cols).agg(
        F.min(order_col).alias(order_col), F.count(F.lit(1)).alias(COPIES)
    )


def repeated_digests(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """(_digest, first_row, copies) of the rows that ``df`` holds more than once.

    Only digests and sheet rows are shuffled. Written to storage, this is a table of known size, which Spark
    broadcasts if it is small; whole rows then stay where they are.
    """
    narrow = df.select(digest_of(df, data_columns(df, order_col)).alias(DIGEST), order_col)
    groups = narrow.groupBy(DIGEST).agg(F.min(order_col).alias("first_row"), F.count(F.lit(1)).alias(COPIES))
    return groups.where(F.col(COPIES) > 1)


def dedup_exact(df: DataFrame, order_col: str = ORDER_COL, written: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Keep the first of each group of exact copies; rows without copies are kept.

    ``written`` may store the digests of repeated rows and read them back.
    """
    repeated = written(repeated_digests(df, order_col)).select(F.col(DIGEST).alias("_repeated"), "first_row")
    marked = df.withColumn(DIGEST, digest_of(df, data_columns(df, order_col)))
    later = (F.col(DIGEST) == F.col("_repeated")) & (F.col(order_col) > F.col("first_row"))
    return marked.join(repeated, later, "left_anti").select(*df.columns)


def dedup_exact_rejects(df: DataFrame, order_col: str = ORDER_COL, written: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Every row that has an exact copy, the kept first copy included, with its group size.

    ``written`` is as for :func:`dedup_exact`.
    """
    repeated = written(repeated_digests(df, order_col))
    marked = df.withColumn(DIGEST, digest_of(df, data_columns(df, order_col)))
    return marked.join(repeated, DIGEST).select(*df.columns, COPIES)


def first_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Keep the first row per key, null keys forming one key of their own; nulls in ``order_cols`` come last.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so each
    input partition forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*(F.col(c).asc_nulls_last() for c in order_cols or (ORDER_COL,)))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_non_null_key(df: DataFrame, key: str, order_col: str = ORDER_COL) -> DataFrame:
    """Drop null keys, then keep the first row per key."""
    return first_per_key(df.where(F.col(key).isNotNull()), [key], order_col)

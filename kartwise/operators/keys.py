"""Primary- and foreign-key operators.

Key statistics are computed with a hash aggregate (map-side combine) and joined back, never with
an unbounded window. Null keys are split off before a join, or travel under their sheet row, so
they cannot pile into one shuffle partition. Whether a parent key set is broadcast is left to adaptive execution, which
measures its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.specs import ORDER_COL

KEY_FIRST = "_key_first"
KEY_ROWS = "_key_rows"
ORPHAN_COLUMN = "_orphan_column"


@dataclass
class KeySet:
    """Distinct non-null values of a parent key."""

    keys: DataFrame  # one column, unique values

    def for_join(self, column: str) -> DataFrame:
        only = self.keys.columns[0]
        return self.keys.select(F.col(only).alias(column))


def with_key_stats(df: DataFrame, key: str, order_col: str = ORDER_COL) -> DataFrame:
    """Add the first sheet row and the row count of each row's key (null for null keys)."""
    stats = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order_col).alias(KEY_FIRST), F.count(F.lit(1)).alias(KEY_ROWS))
    )
    with_stats = df.where(F.col(key).isNotNull()).join(stats, key, "inner")
    nulls = (
        df.where(F.col(key).isNull())
        .withColumn(KEY_FIRST, F.lit(None).cast("long"))
        .withColumn(KEY_ROWS, F.lit(None).cast("long"))
    )
    return with_stats.unionByName(nulls)


def is_key_violation(key: str):
    return F.col(key).isNull() | (F.col(KEY_ROWS) > 1)


def key_violations(df: DataFrame, key: str, order_col: str = ORDER_COL) -> DataFrame:
    """Rows whose key is null or shared with another row, the first holder included."""
    flagged = with_key_stats(df, key, order_col)
    return flagged.where(is_key_violation(key)).drop(KEY_FIRST, KEY_ROWS)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is null; if the key column is absent, keep every row."""
    if key not in df.columns:
        return df
    return df.where(F.col(key).isNotNull())


def look_up(df: DataFrame, column: str, table: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Add the other columns of ``table``, whose first column is its unique key; null where it lacks a row's ``column``.

    Null keys never match. They travel under their sheet row instead, so they spread over all tasks.
    """
    key, *rest = table.columns
    table = table.select(F.col(key).alias("_looked_up"), *rest)
    match = (F.coalesce(F.col(column), F.col(order_col)) == F.col("_looked_up")) & F.col(column).isNotNull()
    return df.join(table, match, "left").drop("_looked_up")


def check_foreign_keys(df: DataFrame, checks: Sequence[tuple[str, KeySet]]) -> DataFrame:
    """Mark each row with the first foreign-key column it fails, in checking order.

    Adds ``_orphan_column``: null for rows whose every key names a parent, else the first
    failing column. A null key fails. Each key is one left join, so ``df`` is read once.
    """
    out, failures = df, [F.lit(None).cast("string")]
    for i, (column, parents) in enumerate((c, p) for c, p in checks if c in df.columns):
        out = look_up(out, column, parents.for_join(column).withColumn(f"_found_{i}", F.lit(True)))
        failures.insert(i, F.when(F.col(f"_found_{i}").isNull(), F.lit(column)))
    return out.select(*df.columns, F.coalesce(*failures).alias(ORPHAN_COLUMN))


def key_bitmaps(parents: KeySet) -> DataFrame:
    """(bucket, bits): the whole-number keys as bitmaps, one for each 32,768 successive numbers.

    Where keys are dense, this takes a few bits for each, so that even very many can be broadcast. Sparse keys are right too, but save nothing.
    """
    key = parents.keys.columns[0]
    return parents.keys.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")
    )


def keep_in_bitmaps(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is one of the keys in :func:`key_bitmaps`; null never is."""
    place = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(column) == F.col("_bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return df.join(bitmaps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits")), found, "left_semi")


# Places of the bitmaps that stand for hashed values: 8 MB at most.
_PLACES = 1 << 26


def keep_likely(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` is among ``values``, which has it too, and few others.

    The values are sent to all tasks as bitmaps of their hashes, whose size has a fixed bound. An exact join behind it then has few rows to shuffle.
    """
    place = F.pmod(F.xxhash64(column), F.lit(_PLACES))
    bitmaps = key_bitmaps(KeySet(values.select(place.alias("place"))))
    return keep_in_bitmaps(df.withColumn("_place", place), "_place", F.broadcast(bitmaps)).drop("_place")


def keep_valid(df: DataFrame, checks: Sequence[tuple[str, KeySet]]) -> DataFrame:
    """Keep rows whose foreign keys all name a parent (semi joins, in checking order)."""
    out = df
    for column, parents in checks:
        if column in out.columns:
            out = out.join(parents.for_join(column), column, "left_semi")
    return out.select(*df.columns)


def orphans(df: DataFrame, checks: Sequence[tuple[str, KeySet]]) -> DataFrame:
    """Rows failing a foreign-key check, with the first failing column in ``column``."""
    marked = check_foreign_keys(df, checks)
    return marked.where(F.col(ORPHAN_COLUMN).isNotNull()).withColumnRenamed(ORPHAN_COLUMN, "column")

"""Structured Streaming: clean sheet rows as they arrive, keeping the first row per key.

Each micro-batch N is handled by :class:`KeepFirstWriter` inside ``foreachBatch``:

1. blank rows and null keys are skipped; every row is cleaned value by value;
2. within the batch, the first row per key (lowest sheet row) is a candidate, found with a
   hash aggregate joined back (a hot key is combined per partition, never gathered whole);
3. a candidate whose key is already stored by a batch before N is rejected, as is every later
   row of a key within the batch; the stored keys are read as one column, limited to the
   batch's key range;
4. accepted rows go to partition ``batch_id=N`` of the stored table, rejects to partition
   ``batch_id=N`` of the reject table, both with dynamic partition overwrite;
5. each rollup writes snapshot N.

Batch N's output depends only on its input rows and on batches before N, so when a stopped
query replays batch N from its checkpoint the same rows are recomputed and replace whatever a
half-finished attempt left: each key is stored exactly once, however often the stream stops.
Everything runs as Spark SQL in the JVM; no per-key Python is involved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartwise.operators.keys import KEY_FIRST, with_key_stats
from kartwise.operators.rows import all_null
from kartwise.plans.cleaning import typed_frame
from kartwise.sinks.files import write_table
from kartwise.specs import ORDER_COL, DatasetSpec
from kartwise.storage import latest_numbered

BATCH_COL = "batch_id"
STATUS_COL = "status"
ACCEPTED = "accepted"
REPEATED = "repeated_in_batch"
ALREADY_SEEN = "already_seen"


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str] = ()) -> DataFrame:
    """A partitioned Parquet table, or an empty frame when nothing was written yet."""
    extra = [T.StructField(p, T.DateType() if p.endswith(("_day", "_month")) else T.LongType(), True)
             for p in partitions]
    full = T.StructType(schema.fields + extra + [T.StructField(BATCH_COL, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)  # the folder does not exist before the first batch


def _overwrite_partition(df: DataFrame, batch_id: int, path: str, partitions: Sequence[str] = ()) -> None:
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partitions, BATCH_COL)
        .parquet(path)
    )


def _null_safe_in(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``df`` with ``keys`` on ``columns``, null equal to null."""
    left = df.alias("_l")
    right = keys.select(*columns).alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in columns])
    return left.join(right, cond, how).select("_l.*")


# -- rollups ----------------------------------------------------------------------------------

@dataclass
class Rollup:
    """A summary kept up to date from each batch's accepted rows; one folder, snapshot N, per batch.

    Additive rollups (``measures`` given) merge the batch's partial sums into the previous
    snapshot. Other rollups recompute the keys the batch touched from stored rows, reading only
    the stored partitions the batch touched (``partition`` names the stored table's partition
    column, which ``with_keys`` also adds). ``finish`` turns a snapshot into the reported rows.
    """

    name: str
    keys: list[str]
    with_keys: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    measures: list[str] = field(default_factory=list)
    finish: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    partition: str | None = None

    def path(self, root: str) -> str:
        return f"{root}/rollups/{self.name}"

    def snapshot(self, spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        """The last snapshot (that of a batch before ``before``), found by its folder's name; None if there is none."""
        number = latest_numbered(spark, self.path(root), BATCH_COL, before)
        return None if number is None else spark.read.schema(schema).parquet(f"{self.path(root)}/{BATCH_COL}={number}")

    def update(self, spark: SparkSession, root: str, stored: Callable[[DataFrame], DataFrame],
               new_rows: DataFrame, batch_id: int) -> None:
        batch_part = self.compute(self.with_keys(new_rows))
        schema = batch_part.schema
        prev = self.snapshot(spark, root, schema, batch_id)
        if self.measures:
            merged = batch_part if prev is None else prev.unionByName(batch_part)
            snapshot = merged.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        else:
            touched = self.with_keys(new_rows).select(*self.keys).distinct()
            partitions = self.with_keys(new_rows).select(self.partition).distinct()
            relevant = _null_safe_in(self.with_keys(stored(partitions)), touched, self.keys, "left_semi")
            recomputed = self.compute(relevant)
            kept = None if prev is None else _null_safe_in(prev, touched, self.keys, "left_anti")
            snapshot = recomputed if kept is None else kept.select(*schema.fieldNames()).unionByName(recomputed)
        write_table(snapshot.select(*schema.fieldNames()), f"{self.path(root)}/{BATCH_COL}={batch_id}")

    def read(self, spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
        """The latest snapshot, finished."""
        last = self.snapshot(spark, root, schema)
        return self.finish(spark.createDataFrame([], schema) if last is None else last)


# -- the batch writer -------------------------------------------------------------------------

class KeepFirstWriter:
    """The ``foreachBatch`` function of a keep-first cleaning stream (see module docstring).

    ``partition_by`` optionally names a derived column (``name``, ``function``) the stored
    table is partitioned by, so rollups that recompute touched keys read only those partitions.
    """

    def __init__(
        self,
        spec: DatasetSpec,
        root: str,
        rollups: Sequence[Rollup] = (),
        stamp_created_at: bool = False,
        partition_by: tuple[str, Callable[[DataFrame], F.Column]] | None = None,
    ):
        self.spec = spec
        self.key = spec.key[0]
        self.root = root.rstrip("/")
        self.rollups = list(rollups)
        self.stamp_created_at = stamp_created_at
        self.partition_by = partition_by

    # Accepted and rejected rows of a batch are written by one job into one folder partitioned
    # by status; the stored table is its accepted partition.
    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def table_path(self) -> str:
        return f"{self.rows_path}/{STATUS_COL}={ACCEPTED}"

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Rejected rows with their reason (repeated_in_batch or already_seen)."""
        schema = T.StructType(self.stored_schema().fields + [T.StructField(STATUS_COL, T.StringType(), True)])
        df = _read_partitioned(spark, self.rows_path, schema, self._partitions())
        return df.where(F.col(STATUS_COL) != ACCEPTED).withColumnRenamed(STATUS_COL, "reason")

    def _partitions(self) -> list[str]:
        return [self.partition_by[0]] if self.partition_by else []

    def stored_schema(self) -> T.StructType:
        fields = list(self.spec.clean_schema.fields)
        if self.stamp_created_at:
            fields.append(T.StructField("created_at", T.TimestampType(), True))
        return T.StructType(fields)

    def stored(self, spark: SparkSession, partitions: DataFrame | None = None) -> DataFrame:
        """Stored rows (optionally only of the given partitions), without the layout columns."""
        df = _read_partitioned(spark, self.table_path, self.stored_schema(), self._partitions())
        if partitions is not None and self.partition_by:
            df = _null_safe_in(df, partitions, self._partitions(), "left_semi")
        return df.drop(BATCH_COL, *self._partitions())

    def classify(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Cleaned rows of raw batch N with a status: accepted, repeated_in_batch, already_seen.

        The first row per key within the batch is a candidate; it is accepted unless its key is
        stored by an earlier batch. Stored keys are read as one column, restricted to the
        batch's key range so Parquet statistics skip files of older keys.
        """
        spark = batch.sparkSession
        key = self.key
        rows = typed_frame(batch.where(~all_null(self.spec.data_columns) & F.col(key).isNotNull()), self.spec)
        flagged = with_key_stats(rows, key)
        first = F.col(ORDER_COL) == F.col(KEY_FIRST)
        bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        seen = _read_partitioned(spark, self.table_path, self.stored_schema(), self._partitions()).where(
            (F.col(BATCH_COL) < batch_id) & F.col(key).between(bounds["lo"], bounds["hi"])
        ).select(key, F.lit(True).alias("_seen"))
        marked = flagged.join(seen, key, "left")
        status = (
            F.when(F.col("_seen"), F.lit(ALREADY_SEEN))
            .when(first, F.lit(ACCEPTED))
            .otherwise(F.lit(REPEATED))
        )
        return marked.select(*self.spec.data_columns, ORDER_COL, status.alias(STATUS_COL))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = self.classify(batch, batch_id)
        if self.stamp_created_at:
            out = out.withColumn("created_at", F.current_timestamp())
        if self.partition_by:
            out = out.withColumn(self.partition_by[0], self.partition_by[1](out))
        layout = [*self.stored_schema().fieldNames(), STATUS_COL, *self._partitions()]
        _overwrite_partition(out.select(*layout), batch_id, self.rows_path, [STATUS_COL, *self._partitions()])
        if self.rollups:
            new_rows = _read_partitioned(spark, self.table_path, self.stored_schema(), self._partitions()).where(
                F.col(BATCH_COL) == batch_id
            ).drop(BATCH_COL, *self._partitions())
            for rollup in self.rollups:
                rollup.update(spark, self.root, lambda partitions: self.stored(spark, partitions), new_rows, batch_id)


def sheet_stream(
    spark: SparkSession, source_dir: str, spec: DatasetSpec, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw sheet files under ``source_dir`` as a stream, read with the declared schema.

    Files named like the sheet (``raw_orders*.parquet``), and part files of folders named so, are picked
    up in arrival order.
    """
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{spec.sheet}*.parquet")


def run_available(
    stream: DataFrame, writer: KeepFirstWriter, checkpoint: str, timeout_s: float | None = None
) -> None:
    """Process every file available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()

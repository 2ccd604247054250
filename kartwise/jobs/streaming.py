"""Streaming jobs: the order and feedback sheets read as streams of arriving rows.

Every job reads the sheet files under the source folder as a file stream, processes all that is
available, and stops; its checkpoint and outputs live under a fresh run folder, so a later call
with the same run folder resumes where the previous one stopped (see
:mod:`kartwise.streaming.keep_first`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kartwise.config import new_run_dir
from kartwise.specs import DATASETS, ORDER_COL
from kartwise.streaming.keep_first import KeepFirstWriter, Rollup, run_available, sheet_stream
from kartwise.streaming.rollups import DAILY_SALES, DAILY_SENTIMENT, HOURLY_LATENESS, ORDER_MONTH

ORDERS = DATASETS["orders"]

SALES_SCHEMA = (
    "sale_day date, total_orders bigint, unique_customers bigint, total_sales decimal(28,2), "
    "average_order_value double"
)
LATENESS_SCHEMA = "window_start timestamp_ntz, delivered bigint, late bigint"
SENTIMENT_SCHEMA = "feedback_date date, sentiment string, feedback_count bigint"


def stream_sheet(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    dataset: str = "orders",
    rollups: tuple[Rollup, ...] = (),
    stamp_created_at: bool = False,
    max_files_per_trigger: int | None = None,
) -> KeepFirstWriter:
    """Run (or resume) a keep-first cleaning stream over the sheet files in ``source_dir``."""
    spec = DATASETS[dataset]
    partition_by = ORDER_MONTH if dataset == "orders" else None
    writer = KeepFirstWriter(spec, f"{run_dir}/out", rollups, stamp_created_at, partition_by)
    stream = sheet_stream(spark, source_dir, spec, max_files_per_trigger)
    run_available(stream, writer, f"{run_dir}/checkpoint")
    return writer


def stored_orders(spark: SparkSession, writer: KeepFirstWriter) -> DataFrame:
    return writer.stored(spark).select(*ORDERS.data_columns, ORDER_COL)


def sales_from(spark: SparkSession, writer: KeepFirstWriter) -> DataFrame:
    out = DAILY_SALES.read(spark, writer.root, StructType.fromDDL(SALES_SCHEMA))
    return out.select(
        F.col("sale_day").alias("order_date"), "total_orders", "unique_customers", "total_sales", "average_order_value"
    )


def stream_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders as rows arrive, keeping the first row per order across batches and restarts."""
    writer = stream_sheet(spark, source_dir, new_run_dir(spark, "stream-orders"))
    return stored_orders(spark, writer)


def stream_orders_append_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append streamed cleaned orders, with created_at, to a stored table exactly once."""
    writer = stream_sheet(spark, source_dir, new_run_dir(spark, "stream-append"), stamp_created_at=True)
    return stored_orders(spark, writer)


def stream_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales summary kept up to date as orders stream in, late rows included."""
    writer = stream_sheet(spark, source_dir, new_run_dir(spark, "stream-sales"), rollups=(DAILY_SALES,))
    return sales_from(spark, writer)


def stream_late_deliveries_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries and late deliveries per hour of promised time as orders stream in."""
    writer = stream_sheet(spark, source_dir, new_run_dir(spark, "stream-late"), rollups=(HOURLY_LATENESS,))
    return HOURLY_LATENESS.read(spark, writer.root, StructType.fromDDL(LATENESS_SCHEMA))


def stream_feedback_sentiment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feedback per day and normalised sentiment as feedback streams in (first row per id)."""
    writer = stream_sheet(
        spark, source_dir, new_run_dir(spark, "stream-feedback"), dataset="feedback", rollups=(DAILY_SENTIMENT,)
    )
    return DAILY_SENTIMENT.read(spark, writer.root, StructType.fromDDL(SENTIMENT_SCHEMA))

"""Validation jobs: flags per cleaned row, delivery features and rule violation counts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from kartwise.operators.rules import RULE_DATASET_ORDER, violation_counts
from kartwise.plans.stored import cleaned_tables, validated_table
from kartwise.plans.validation import delivery_features, validation_report
from kartwise.sources.raw import SheetSet


def _cleaned(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return cleaned_tables(SheetSet(spark, source_dir), names)


def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return validation_report(name, validated_table(SheetSet(spark, source_dir), name))


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rule flags with each order's signed delay and late flag."""
    return _report(spark, source_dir, "orders")


def validate_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign-day rule flags: negative spend, clicks over impressions, conversions over clicks."""
    return _report(spark, source_dir, "marketing")


def validate_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feedback rule flags: rating outside 1-5, sentiment outside the three labels."""
    return _report(spark, source_dir, "feedback")


def validate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rule flags: non-positive price, mrp below price, margin outside 0-100."""
    return _report(spark, source_dir, "products")


def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rule flags: negative stored order count or average order value."""
    return _report(spark, source_dir, "customers")


def validate_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """First line per order and product, with non-positive quantity and negative price flags."""
    return _report(spark, source_dir, "order_items")


def rule_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per dataset and rule, all fifteen rules.

    Each dataset's counts are one small aggregate job; the six jobs are planned and run side by
    side from driver threads, and their fifteen count rows are returned as one table.
    """
    sheets = SheetSet(spark, source_dir)

    def counts(name: str) -> list[tuple]:
        return [tuple(r) for r in violation_counts(validated_table(sheets, name), name).collect()]

    with ThreadPoolExecutor(max_workers=len(RULE_DATASET_ORDER)) as pool:
        parts = list(pool.map(counts, RULE_DATASET_ORDER))
    rows = [row for part in parts for row in part]
    return spark.createDataFrame(rows, "dataset string, rule string, violations bigint")


def order_delivery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned order's unrounded signed delay in minutes and 0/1 late flag."""
    orders = _cleaned(spark, source_dir, "orders")["orders"]
    return delivery_features(orders).select(
        "order_id", "promised_delivery_time", "actual_delivery_time", "delivery_delay_minutes", "is_late"
    )

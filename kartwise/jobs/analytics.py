"""Domain analytics jobs over the cleaned and stored tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import new_run_dir
from kartwise.plans import analytics as A
from kartwise.plans import approx, identity, models
from kartwise.plans.cleaning import parent_key_sets, typed_frame
from kartwise.plans.stored import stored_tables
from kartwise.plans.views import product_performance, sales_summary
from kartwise.sinks.files import materialize
from kartwise.sources.raw import SheetSet
from kartwise.specs import DATASETS, ORDER_COL


def _stored(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return stored_tables(SheetSet(spark, source_dir), names)


def _write_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(path)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's recorded total against the sum of its stored lines."""
    t = _stored(spark, source_dir, "orders", "order_items")
    return A.order_total_reconciliation(t["orders"], t["order_items"])


def customer_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers' stored order count and average against values recomputed from orders."""
    t = _stored(spark, source_dir, "customers", "orders")
    return A.customer_totals_check(t["customers"], t["orders"])


def store_daily_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day: orders, deliveries, late deliveries, late rate and mean delay."""
    return A.store_daily_delivery(_stored(spark, source_dir, "orders")["orders"])


def partner_lateness_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ten delivery partners with the highest late share (5+ rated orders)."""
    return A.partner_lateness_top10(_stored(spark, source_dir, "orders")["orders"])


def channel_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly marketing funnel per channel."""
    return A.channel_funnel_monthly(_stored(spark, source_dir, "marketing")["marketing"])


def campaign_roas_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign-days whose stored ROAS disagrees with revenue over spend."""
    return A.campaign_roas_mismatch(_stored(spark, source_dir, "marketing")["marketing"])


def category_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, units and line revenue per product category."""
    t = stored_tables(SheetSet(spark, source_dir), ["order_items", "orders", "products"], checked=[])
    return A.category_revenue_monthly(t["order_items"], t["orders"], t["products"])


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, the five products with the highest line revenue."""
    t = stored_tables(SheetSet(spark, source_dir), ["products", "order_items"], checked=["order_id"])
    return A.top_products_per_category(product_performance(t["products"], t["order_items"]))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money spent per ordering customer."""
    return A.customer_rfm(_stored(spark, source_dir, "orders")["orders"])


def first_order_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention by first-order cohort."""
    return A.first_order_cohort_retention(_stored(spark, source_dir, "orders")["orders"])


def feedback_rating_vs_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feedback volume and mean stored rating for late and not-late orders per category."""
    t = _stored(spark, source_dir, "feedback", "orders")
    return A.feedback_rating_vs_lateness(t["feedback"], t["orders"])


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of distinct products in the basket."""
    return A.basket_size_histogram(_stored(spark, source_dir, "order_items")["order_items"])


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least ten baskets, with support, confidence, lift."""
    run_dir = new_run_dir(spark, "pairs")
    lines = _stored(spark, source_dir, "order_items")["order_items"]
    return models.product_pair_affinity(lines, keep=lambda df: materialize(spark, df, f"{run_dir}/baskets"))


def delivery_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, order value and share of the day per order day and delivery status."""
    return A.delivery_status_daily(_stored(spark, source_dir, "orders")["orders"])


def segment_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering customers, orders, revenue and mean order value per customer segment and month."""
    t = _stored(spark, source_dir, "customers", "orders")
    return A.segment_revenue_monthly(t["customers"], t["orders"])


def sentiment_by_category_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sentiment counts per feedback category, with the negative share."""
    return A.sentiment_by_category_monthly(_stored(spark, source_dir, "feedback")["feedback"])


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order day."""
    return approx.approx_daily_unique_customers(_stored(spark, source_dir, "orders")["orders"])


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 delivery delay per store."""
    return approx.approx_delay_quantiles(_stored(spark, source_dir, "orders")["orders"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by units."""
    sheets = SheetSet(spark, source_dir)
    lines = stored_tables(sheets, ["order_items"], checked=["order_id"])["order_items"]
    return approx.top_products_by_units(lines, parent_key_sets(sheets, DATASETS["order_items"])["product_id"].keys)


def stock_cover_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, how long its stock levels last at recent sales, and whether a full stock would spoil."""
    t = stored_tables(SheetSet(spark, source_dir), ["products", "orders", "order_items"], checked=[])
    return A.stock_cover_check(t["products"], t["orders"], t["order_items"])


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered more than once, grouped through shared email or phone."""
    customers = _stored(spark, source_dir, "customers")["customers"]
    run_dir = new_run_dir(spark, "identity")

    def checkpoint(df: DataFrame, round_no: int) -> DataFrame:
        name = "edges" if round_no < 0 else f"labels/round={round_no}"
        return materialize(spark, df, f"{run_dir}/{name}")

    return identity.duplicate_customer_groups(customers, checkpoint)


def sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment predicted from feedback text, trained on non-held-out labelled rows.

    The held-out accuracy is written next to the predictions as ``holdout_metrics.json``.
    """
    run_dir = new_run_dir(spark, "sentiment")
    feedback = _stored(spark, source_dir, "feedback")["feedback"].select("feedback_id", ORDER_COL, "feedback_text", "sentiment")
    # the fit reads the text many times, so it is cleaned and written once
    result = models.train_sentiment(materialize(spark, feedback, f"{run_dir}/feedback"))
    metrics = {"holdout_accuracy": result.holdout_accuracy, "holdout_rows": result.holdout_rows}
    _write_metrics(spark, metrics, f"{run_dir}/holdout_metrics.json")
    return materialize(spark, result.predictions, f"{run_dir}/predictions")


def forecast_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and sales forecast for the 28 days after the daily sales history."""
    return models.forecast_daily_sales(sales_summary(_stored(spark, source_dir, "orders")["orders"]))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer, from the extracts that the load log of the customer sheet tells apart."""
    log = spark.read.parquet(f"{source_dir}/loads_customers.parquet").select(ORDER_COL, F.to_date("loaded_at").alias("load_day"))
    customers = typed_frame(SheetSet(spark, source_dir)["customers"], DATASETS["customers"])
    return A.customer_versions(customers.join(log, ORDER_COL))


def complaint_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word pairs that mark negative feedback in each category."""
    return A.complaint_phrases(_stored(spark, source_dir, "feedback")["feedback"])


def repeat_order_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order again within 30 days, with a backtest one period earlier.

    The backtest's quality is written next to the likelihoods as ``backtest_metrics.json``.
    """
    result = models.repeat_order_likelihood(_stored(spark, source_dir, "orders")["orders"])
    run_dir = new_run_dir(spark, "repeat-orders")
    metrics = {"customers": result.customers, "ordered": result.ordered, "mean_likelihood": result.mean_likelihood, "area_under_roc": result.area_under_roc}
    _write_metrics(spark, metrics, f"{run_dir}/backtest_metrics.json")
    return materialize(spark, result.likelihoods, f"{run_dir}/likelihoods")

"""Validation of cleaned datasets: rule flags, delivery features and the stored order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.functions import delay_minutes
from kartwise.operators.dedup import first_per_key
from kartwise.operators.rules import add_rule_flags
from kartwise.specs import ORDER_COL


def first_line_per_order_product(order_items: DataFrame) -> DataFrame:
    """Keep the first line per (order_id, product_id) in sheet order; quantities are not summed."""
    return first_per_key(order_items, ["order_id", "product_id"])


def delivery_features(orders: DataFrame) -> DataFrame:
    """Add the signed, unrounded delivery delay in minutes and a 0/1 late flag."""
    delay = delay_minutes("actual_delivery_time", "promised_delivery_time")
    return orders.withColumn("delivery_delay_minutes", delay).withColumn(
        "is_late", F.when(F.col("delivery_delay_minutes") > 0, 1).otherwise(0).cast("int")
    )


def validate(dataset: str, cleaned: DataFrame) -> DataFrame:
    """The validated rows of one dataset: rule flags added, no row removed.

    Orders also get their delivery features; order lines are first reduced to the first line
    per order and product, as stored.
    """
    df = cleaned
    if dataset == "order_items":
        df = first_line_per_order_product(df)
    if dataset == "orders":
        df = delivery_features(df)
    return add_rule_flags(df, dataset)


VALIDATE_COLUMNS = {
    "orders": ["order_id", ORDER_COL, "delivery_delay_minutes", "is_late",
               "order_total_not_positive", "promised_before_order", "delivered_before_order"],
    "marketing": ["campaign_id", ORDER_COL, "negative_spend", "clicks_over_impressions",
                  "conversions_over_clicks"],
    "feedback": ["feedback_id", ORDER_COL, "rating_out_of_range", "bad_sentiment"],
    "products": ["product_id", ORDER_COL, "price_not_positive", "mrp_below_price", "margin_out_of_range"],
    "customers": ["customer_id", ORDER_COL, "negative_total_orders", "negative_avg_order_value"],
    "order_items": ["order_id", "product_id", ORDER_COL, "quantity", "unit_price",
                    "quantity_not_positive", "negative_unit_price"],
}


def validation_report(dataset: str, validated: DataFrame) -> DataFrame:
    """Key, sheet row and flags (plus delay features or line values) of each validated row."""
    return validated.select(*VALIDATE_COLUMNS[dataset])

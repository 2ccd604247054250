"""Declarative description of the six retail datasets.

Each dataset is configuration for the generic operators: its raw sheet schema, how each column
is cleaned, its primary key, its checked foreign keys (in checking order), the columns logged
when their typed value is null, and the columns of its stored table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ORDER_COL = "sheet_row"

# Column kinds and the Spark type each kind becomes after cleaning.
KIND_TYPES = {
    "id": T.LongType(),
    "text": T.StringType(),
    "city": T.StringType(),
    "sentiment": T.StringType(),
    "whole": T.LongType(),
    "money": T.DecimalType(18, 2),
    "number": T.DoubleType(),
    "time": T.TimestampNTZType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    sheet: str
    columns: tuple[tuple[str, str], ...]  # (column, kind), in sheet order
    key: tuple[str, ...] = ()  # primary key checked while cleaning; empty for none
    store_key: tuple[str, ...] = ()  # key of the stored table
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent dataset), in checking order
    schema_checked: tuple[str, ...] = ()
    not_stored: tuple[str, ...] = ()  # cleaned columns the stored table lacks
    rules: tuple[str, ...] = field(default=())

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def raw_schema(self) -> T.StructType:
        """The sheet as landed: ids are bigint, every other cell is text."""
        fields = [
            T.StructField(c, T.LongType() if k == "id" else T.StringType(), True)
            for c, k in self.columns
        ]
        fields.append(T.StructField(ORDER_COL, T.LongType(), True))
        return T.StructType(fields)

    @property
    def clean_schema(self) -> T.StructType:
        fields = [T.StructField(c, KIND_TYPES[k], True) for c, k in self.columns]
        fields.append(T.StructField(ORDER_COL, T.LongType(), True))
        return T.StructType(fields)

    @property
    def stored_columns(self) -> list[str]:
        return [c for c in self.data_columns if c not in self.not_stored]


CUSTOMERS = DatasetSpec(
    name="customers",
    sheet="raw_customers",
    columns=(
        ("customer_id", "id"),
        ("customer_name", "text"),
        ("email", "text"),
        ("phone", "text"),
        ("address", "text"),
        ("area", "text"),
        ("city", "city"),
        ("pincode", "whole"),
        ("registration_date", "date"),
        ("customer_segment", "text"),
        ("total_orders", "whole"),
        ("avg_order_value", "money"),
    ),
    key=("customer_id",),
    store_key=("customer_id",),
    schema_checked=("customer_id", "pincode", "total_orders", "avg_order_value", "registration_date"),
    not_stored=("city",),
    rules=("negative_total_orders", "negative_avg_order_value"),
)

PRODUCTS = DatasetSpec(
    name="products",
    sheet="raw_products",
    columns=(
        ("product_id", "id"),
        ("product_name", "text"),
        ("category", "text"),
        ("brand", "text"),
        ("price", "money"),
        ("mrp", "money"),
        ("margin_percentage", "whole"),
        ("shelf_life_days", "whole"),
        ("min_stock_level", "whole"),
        ("max_stock_level", "whole"),
    ),
    key=("product_id",),
    store_key=("product_id",),
    schema_checked=(
        "product_id", "price", "mrp", "margin_percentage",
        "shelf_life_days", "min_stock_level", "max_stock_level",
    ),
    rules=("price_not_positive", "mrp_below_price", "margin_out_of_range"),
)

ORDERS = DatasetSpec(
    name="orders",
    sheet="raw_orders",
    columns=(
        ("order_id", "id"),
        ("customer_id", "id"),
        ("order_date", "time"),
        ("promised_delivery_time", "time"),
        ("actual_delivery_time", "time"),
        ("delivery_status", "text"),
        ("order_total", "money"),
        ("payment_method", "text"),
        ("delivery_partner_id", "id"),
        ("store_id", "id"),
    ),
    key=("order_id",),
    store_key=("order_id",),
    schema_checked=(
        "order_id", "customer_id", "delivery_partner_id", "store_id", "order_total",
        "order_date", "promised_delivery_time", "actual_delivery_time",
    ),
    rules=("order_total_not_positive", "promised_before_order", "delivered_before_order"),
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    sheet="raw_order_items",
    columns=(
        ("order_id", "id"),
        ("product_id", "id"),
        ("quantity", "whole"),
        ("unit_price", "money"),
    ),
    key=(),
    store_key=("order_id", "product_id"),
    foreign_keys=(("order_id", "orders"), ("product_id", "products")),
    schema_checked=("order_id", "product_id", "quantity"),
    rules=("quantity_not_positive", "negative_unit_price"),
)

MARKETING = DatasetSpec(
    name="marketing",
    sheet="raw_marketing",
    columns=(
        ("campaign_id", "id"),
        ("campaign_name", "text"),
        ("date", "date"),
        ("target_audience", "text"),
        ("channel", "text"),
        ("impressions", "whole"),
        ("clicks", "whole"),
        ("conversions", "whole"),
        ("spend", "money"),
        ("revenue_generated", "money"),
        ("roas", "money"),
    ),
    key=("campaign_id",),
    store_key=("campaign_id",),
    schema_checked=(
        "campaign_id", "impressions", "clicks", "conversions",
        "spend", "revenue_generated", "roas", "date",
    ),
    rules=("negative_spend", "clicks_over_impressions", "conversions_over_clicks"),
)

FEEDBACK = DatasetSpec(
    name="feedback",
    sheet="raw_feedback",
    columns=(
        ("feedback_id", "id"),
        ("order_id", "id"),
        ("customer_id", "id"),
        ("rating", "number"),
        ("feedback_text", "text"),
        ("feedback_category", "text"),
        ("sentiment", "sentiment"),
        ("feedback_date", "date"),
    ),
    key=("feedback_id",),
    store_key=("feedback_id",),
    foreign_keys=(("order_id", "orders"), ("customer_id", "customers")),
    schema_checked=("feedback_id", "order_id", "customer_id", "rating"),
    rules=("rating_out_of_range", "bad_sentiment"),
)

# Cleaning order: parents before the children checked against them.
DATASETS: dict[str, DatasetSpec] = {
    s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, MARKETING, FEEDBACK)
}
CLEAN_ORDER = ("customers", "products", "orders", "order_items", "marketing", "feedback")

# Columns that are parsed by name alone, whatever the dataset (generic sheet handling).
NAME_PARSED_NUMBERS = ("price", "amount", "order_total", "quantity", "spend", "rating", "impressions")
NAME_PARSED_TIMES_EXACT = ("date", "timestamp", "created_at", "updated_at")


def is_date_like_name(name: str) -> bool:
    """Columns parsed as timestamps by name: ending in date or time, or a known time name."""
    return name.endswith("date") or name.endswith("time") or name in NAME_PARSED_TIMES_EXACT

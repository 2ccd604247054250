"""The seven analytics views and the daily marketing ROAS, over the stored tables.

Every view that combines two tables aggregates the many side first (partial aggregation before
the shuffle, so a hot product or customer is combined per partition) and then joins one row per
key, so no join multiplies rows and no hot key reaches a join. Daily marketing is at most one row
per calendar day; adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.functions import delay_minutes_2dp, mean_of, money_ratio_2dp

VIEW_NAMES = (
    "vw_sales_summary",
    "vw_product_performance",
    "vw_customer_summary",
    "vw_delivery_performance",
    "vw_marketing_performance",
    "vw_feedback_analysis",
    "vw_business_summary",
)


def stored_rating(feedback: DataFrame) -> DataFrame:
    """Feedback as stored: the rating rounded to a whole number, halves to even, as bigint."""
    return feedback.withColumn("rating", F.bround("rating", 0).try_cast("bigint"))


def sales_summary(orders: DataFrame) -> DataFrame:
    """Per calendar day of order: orders, distinct customers, total and mean order value.

    ``orders`` are cleaned orders, whose order_id is unique and non-null, so counting rows per
    day counts distinct orders without a second distinct aggregation.
    """
    daily = orders.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("order_total").alias("total_sales"),
        F.count("order_total").alias("_n"),
    )
    return daily.select(
        "order_date",
        "total_orders",
        "unique_customers",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        mean_of("total_sales", "_n").alias("average_order_value"),
    )


def product_performance(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product with at least one stored line: units, line revenue and mean unit price."""
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
    )
    return products.select("product_id", "product_name", "category", "brand").join(
        per_product, "product_id", "inner"
    ).select(
        "product_id",
        "product_name",
        "category",
        "brand",
        F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        mean_of("_price_sum", "_price_n").alias("average_price"),
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cleaned customer: order count, lifetime value and mean order value from orders."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("order_total").alias("lifetime_value"),
            F.count("order_total").alias("_n"),
        )
    )
    return customers.select("customer_id", "customer_name", "customer_segment", "area").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "area",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("lifetime_value").cast("decimal(28,2)").alias("lifetime_value"),
        mean_of("lifetime_value", "_n").alias("average_order_value"),
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Per order: times, status, total, the delay rounded to cents of a minute, and lateness."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "promised_delivery_time",
        "actual_delivery_time",
        "delivery_status",
        "order_total",
        delay_minutes_2dp("actual_delivery_time", "promised_delivery_time").alias(
            "delivery_delay_minutes"
        ),
        F.coalesce(
            F.col("actual_delivery_time") > F.col("promised_delivery_time"), F.lit(False)
        ).alias("is_late"),
    )


def marketing_performance(marketing: DataFrame) -> DataFrame:
    """Per campaign-day: reach, engagement, money and revenue over spend (stored roas ignored)."""
    return marketing.select(
        "campaign_id",
        "campaign_name",
        "date",
        "channel",
        "target_audience",
        "impressions",
        "clicks",
        "conversions",
        "spend",
        "revenue_generated",
        money_ratio_2dp("revenue_generated", "spend").alias("calculated_roas"),
    )


def feedback_analysis(stored_feedback: DataFrame) -> DataFrame:
    """Per feedback date, sentiment and category: rows and mean stored rating."""
    return stored_feedback.groupBy("feedback_date", "sentiment", "feedback_category").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
    )


def marketing_daily(marketing: DataFrame) -> DataFrame:
    """Per marketing date: summed spend and revenue (null when a day has no values)."""
    return marketing.groupBy("date").agg(
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("revenue_generated").cast("decimal(28,2)").alias("revenue_generated"),
    )


def marketing_daily_roas(marketing: DataFrame) -> DataFrame:
    """Per marketing date: spend, revenue and ROAS as the ratio of the sums, to cents."""
    daily = marketing_daily(marketing)
    return daily.select(
        "date",
        "spend",
        "revenue_generated",
        money_ratio_2dp("revenue_generated", "spend").alias("calculated_roas"),
    )


def business_summary(sales: DataFrame, marketing: DataFrame) -> DataFrame:
    """Each sales day with that day's marketing spend, revenue and ROAS; zeros when absent."""
    daily = marketing_daily(marketing).withColumnRenamed("date", "_mdate")
    joined = sales.join(daily, sales["order_date"] == daily["_mdate"], "left")
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.select(
        "order_date",
        "total_orders",
        "unique_customers",
        "total_sales",
        "average_order_value",
        F.coalesce(F.col("spend"), zero).alias("marketing_spend"),
        F.coalesce(F.col("revenue_generated"), zero).alias("marketing_revenue"),
        F.coalesce(money_ratio_2dp("revenue_generated", "spend"), F.lit(0.0)).alias("roas"),
    )


def build_views(stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven views from the stored tables (orders, products, order_items, customers, ...)."""
    sales = sales_summary(stored["orders"])
    return {
        "vw_sales_summary": sales,
        "vw_product_performance": product_performance(stored["products"], stored["order_items"]),
        "vw_customer_summary": customer_summary(stored["customers"], stored["orders"]),
        "vw_delivery_performance": delivery_performance(stored["orders"]),
        "vw_marketing_performance": marketing_performance(stored["marketing"]),
        "vw_feedback_analysis": feedback_analysis(stored["feedback"]),
        "vw_business_summary": business_summary(sales, stored["marketing"]),
    }


def register_views(spark: SparkSession, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the seven named views; the business summary reads the sales view by name.

    Returns one row per view and output column with its 1-based position.
    """
    views = build_views(stored)
    for name in VIEW_NAMES[:-1]:
        views[name].createOrReplaceTempView(name)
    business_summary(spark.table("vw_sales_summary"), stored["marketing"]).createOrReplaceTempView("vw_business_summary")
    rows = [
        (name, col, i + 1)
        for name in VIEW_NAMES
        for i, col in enumerate(spark.table(name).columns)
    ]
    return spark.createDataFrame(rows, "view_name string, column_name string, position int")

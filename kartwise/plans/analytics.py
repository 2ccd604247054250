"""Domain analytics over the stored tables.

All of them aggregate before they join: per-order, per-customer or per-product partial aggregates
are computed first (map-side combine, so a hot store, product or customer is reduced per input
partition), and joins then meet one row per key. Rankings use ``row_number`` with a rank filter,
which Spark evaluates with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartwise.config import ensure_checkpoint_dir
from kartwise.functions import (
    SENTIMENT_LABELS,
    capitalize_first,
    delay_minutes,
    mean_of,
    money_ratio_2dp,
    safe_ratio,
)
from kartwise.plans.views import delivery_performance

def _late() -> F.Column:
    return F.col("actual_delivery_time") > F.col("promised_delivery_time")


def _both_times() -> F.Column:
    return F.col("actual_delivery_time").isNotNull() & F.col("promised_delivery_time").isNotNull()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the session's checkpoint folder (lineage cut)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def month_of(col: str) -> F.Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with stored lines: line count, line total, difference and a one-cent match."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("items_total"),
    )
    joined = orders.select("order_id", "order_total").join(per_order, "order_id", "inner")
    diff = (F.col("order_total") - F.col("items_total")).cast("decimal(38,2)")
    return joined.select(
        "order_id",
        "order_total",
        "line_count",
        "items_total",
        diff.alias("difference"),
        F.coalesce(F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)"), F.lit(False)).alias("matches"),
    )


def customer_totals_check(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored order count and average order value against values recomputed from the orders."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("order_total").alias("_sum"),
            F.count("order_total").alias("_n"),
        )
    )
    joined = customers.select("customer_id", "total_orders", "avg_order_value").join(
        per_customer, "customer_id", "left"
    )
    actual_orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    actual_avg = money_ratio_2dp("_sum", "_n").cast("decimal(18,2)")
    return joined.select(
        "customer_id",
        F.col("total_orders").alias("stored_total_orders"),
        actual_orders.alias("actual_orders"),
        F.coalesce(F.col("total_orders") == actual_orders, F.lit(False)).alias("orders_match"),
        F.col("avg_order_value").alias("stored_avg_order_value"),
        actual_avg.alias("actual_avg_order_value"),
        F.coalesce(
            F.abs(F.col("avg_order_value") - actual_avg) <= F.lit(0.01).cast("decimal(3,2)"), F.lit(False)
        ).alias("avg_match"),
    )


def store_daily_delivery(orders: DataFrame) -> DataFrame:
    """Per store and order day: orders, deliveries, late deliveries, late rate, mean delay."""
    rows = orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    daily = rows.groupBy("store_id", F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("actual_delivery_time").alias("delivered"),
        F.count_if(F.coalesce(_late(), F.lit(False))).alias("late"),
        F.sum(F.when(_both_times(), delay_minutes("actual_delivery_time", "promised_delivery_time"))).alias("_d"),
        F.count_if(_both_times()).alias("_dn"),
    )
    return daily.select(
        "store_id",
        "day",
        "orders",
        "delivered",
        "late",
        safe_ratio("late", "delivered").alias("late_rate"),
        mean_of("_d", "_dn").alias("mean_delay_minutes"),
    )


def partner_lateness_top10(orders: DataFrame, top: int = 10, min_rated: int = 5) -> DataFrame:
    """Per month, the partners with the highest late share among those with enough deliveries."""
    rows = orders.where(F.col("delivery_partner_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = rows.groupBy(month_of("order_date").alias("month"), "delivery_partner_id").agg(
        F.count_if(_both_times()).alias("rated_orders"),
        F.count_if(_both_times() & _late()).alias("late_orders"),
    ).where(F.col("rated_orders") >= min_rated)
    share = monthly.withColumn("late_share", F.col("late_orders") / F.col("rated_orders"))
    w = Window.partitionBy("month").orderBy(F.col("late_share").desc(), F.col("delivery_partner_id").asc())
    ranked = share.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "month", F.col("rank").cast("int"), "delivery_partner_id", "rated_orders", "late_orders", "late_share"
    )


def channel_funnel_monthly(marketing: DataFrame) -> DataFrame:
    """Monthly funnel per channel (lower-cased): reach, clicks, conversions, rates, money, ROAS."""
    rows = marketing.where(F.col("date").isNotNull() & F.col("channel").isNotNull())
    zero = F.lit(0)
    monthly = rows.groupBy(F.trunc("date", "month").alias("month"), F.lower("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.coalesce(F.sum("impressions"), zero).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), zero).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("conversions"), zero).cast("bigint").alias("conversions"),
        F.coalesce(F.sum("spend"), zero.cast("decimal(28,2)")).cast("decimal(28,2)").alias("spend"),
        F.coalesce(F.sum("revenue_generated"), zero.cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
    )
    return monthly.select(
        "month",
        "channel",
        "campaigns",
        "impressions",
        "clicks",
        "conversions",
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("conversions", "clicks").alias("cvr"),
        "spend",
        "revenue",
        money_ratio_2dp("revenue", "spend").alias("roas"),
    )


def campaign_roas_mismatch(marketing: DataFrame) -> DataFrame:
    """Campaign-days whose stored ROAS disagrees with revenue over spend by more than a cent."""
    calc = money_ratio_2dp("revenue_generated", "spend")
    rows = marketing.select("campaign_id", "roas", calc.alias("calculated_roas"))
    exact_calc = F.col("calculated_roas").cast("decimal(20,2)")
    mismatch = (F.col("roas").isNull() != F.col("calculated_roas").isNull()) | F.coalesce(
        F.abs(F.col("roas") - exact_calc) > F.lit(0.01).cast("decimal(3,2)"), F.lit(False)
    )
    return rows.where(mismatch).select(
        "campaign_id",
        "roas",
        "calculated_roas",
        (F.col("roas") - exact_calc).cast("double").alias("difference"),
    )


def category_revenue_monthly(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and order month: orders, units and line revenue.

    Lines first meet the product dimension and collapse to one row per (order, category), so the
    join with orders sees at most one row per order and category and the order count needs no
    distinct aggregate.
    """
    per_order_cat = (
        lines.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("order_id", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        )
    )
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", month_of("order_date").alias("month"))
    joined = per_order_cat.join(dated, "order_id", "inner")
    return joined.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def top_products_per_category(product_performance: DataFrame, top: int = 5) -> DataFrame:
    """Per category, the products with the highest line revenue (ties by product id)."""
    rows = product_performance.where(F.col("revenue").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue")


def stock_cover_check(products: DataFrame, orders: DataFrame, lines: DataFrame, days: int = 28) -> DataFrame:
    """Each product's units sold in the last ``days`` order days, and how many days its stock levels last at that rate.

    A full stock is at risk when it would outlast the shelf life; null levels and shelf lives are no risk.
    """
    dated = checkpointed(orders.where(F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("day")))
    last = dated.agg(F.max("day")).first()[0]
    recent = dated.where(F.col("day") > F.date_sub(F.lit(last).cast("date"), days))
    sold = lines.join(recent, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    rows = products.select("product_id", "min_stock_level", "max_stock_level", "shelf_life_days").join(sold, "product_id", "left")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    exact = lambda c: c.cast("decimal(19,0)")
    cover = lambda level: F.when(units > 0, F.col(level).cast("double") * days / units)
    spoils = exact(F.col("max_stock_level")) * days > exact(units) * exact(F.col("shelf_life_days"))
    return rows.select(
        "product_id", units.alias("units_28d"), cover("min_stock_level").alias("min_cover_days"),
        cover("max_stock_level").alias("max_cover_days"), F.coalesce(spoils, F.lit(False)).alias("spoilage_risk"),
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Per ordering customer: days since the last order, number of orders and money spent.

    Orders are aggregated once per customer and the result is checkpointed; the reference day
    (the latest order day) is then one scalar read from that aggregate and used as a literal.
    """
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_total"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("monetary"),
    )
    per_customer = checkpointed(per_customer)
    reference_day = per_customer.agg(F.max("last_order_date")).first()[0]
    return per_customer.select(
        "customer_id",
        "last_order_date",
        F.datediff(F.lit(reference_day), F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def first_order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = rows.select("customer_id", month_of("order_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    activity = (
        active.join(first, "customer_id", "inner")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def feedback_rating_vs_lateness(stored_feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Feedback count and mean stored rating per order lateness and feedback category.

    Feedback is first reduced to one row per (order, category) so the join with the orders
    meets at most one row per order and category.
    """
    in_range = F.col("rating").between(1, 5)
    per_order = stored_feedback.groupBy("order_id", "feedback_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(in_range, F.lit(False))).alias("rated"),
        F.sum(F.when(in_range, F.col("rating"))).alias("rating_sum"),
    )
    lateness = delivery_performance(orders).select("order_id", "is_late")
    joined = per_order.join(lateness, "order_id", "inner")
    grouped = joined.groupBy("is_late", "feedback_category").agg(
        F.sum("n").alias("feedback_count"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("_s")
    )
    return grouped.select(
        "is_late",
        "feedback_category",
        F.col("feedback_count").cast("bigint"),
        F.col("rated").cast("bigint"),
        mean_of("_s", "rated").alias("average_rating"),
    )


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """Orders by number of distinct products in the basket, with each size's share.

    The histogram (one row per basket size) is computed once and checkpointed; the total number
    of baskets is the sum of its counts, used as a literal.
    """
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    hist = checkpointed(sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders")))
    total = hist.agg(F.sum("orders")).first()[0] or 0
    return hist.select(
        F.col("lines").cast("bigint"),
        F.col("orders").cast("bigint"),
        (F.col("orders") / F.lit(float(total) if total else None)).alias("share"),
    )


def delivery_status_daily(orders: DataFrame) -> DataFrame:
    """Per order day and delivery status: orders, their value and the status's share of the day.

    Statuses are compared case-insensitively and reported with a capital first letter
    (``dELIVERED`` and ``Delivered`` are one status); a missing status is its own group.
    """
    rows = orders.where(F.col("order_date").isNotNull())
    per_status = rows.groupBy(
        F.to_date("order_date").alias("order_date"), capitalize_first(F.lower("delivery_status")).alias("delivery_status")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast("decimal(28,2)").alias("order_value"))
    per_day = per_status.groupBy("order_date").agg(F.sum("orders").alias("_day_orders"))
    return per_status.join(per_day, "order_date").select(
        "order_date", "delivery_status", "orders", "order_value",
        (F.col("orders") / F.col("_day_orders")).alias("share_of_day"),
    )


def segment_revenue_monthly(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer segment and order month: ordering customers, orders, revenue, mean order value.

    Segments are compared case-insensitively and reported with a capital first letter. Orders
    count when their customer is a cleaned customer; orders are first reduced to one row per
    customer and month, so the join with customers meets one row per customer and month.
    """
    per_customer_month = (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("order_total").alias("s"),
            F.count("order_total").alias("k"),
        )
    )
    segments = customers.select("customer_id", capitalize_first(F.lower("customer_segment")).alias("segment"))
    joined = per_customer_month.join(segments, "customer_id", "inner")
    grouped = joined.groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").alias("orders"),
        F.sum("s").cast("decimal(28,2)").alias("revenue"),
        F.sum("k").alias("_k"),
    )
    return grouped.select(
        "segment", "month", "customers", F.col("orders").cast("bigint"), "revenue",
        mean_of("revenue", "_k").alias("average_order_value"),
    )


def sentiment_by_category_monthly(feedback: DataFrame) -> DataFrame:
    """Monthly positive, negative, neutral and other feedback per category, with negative share."""
    rows = feedback.where(F.col("feedback_date").isNotNull())
    s = F.col("sentiment")
    grouped = rows.groupBy(F.trunc("feedback_date", "month").alias("month"), "feedback_category").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "Positive").alias("positive"),
        F.count_if(s == "Negative").alias("negative"),
        F.count_if(s == "Neutral").alias("neutral"),
    )
    return grouped.select(
        "month",
        "feedback_category",
        "total",
        "positive",
        "negative",
        "neutral",
        (F.col("total") - F.col("positive") - F.col("negative") - F.col("neutral")).alias("other"),
        (F.col("negative") / F.col("total")).alias("negative_share"),
    )


def customer_versions(rows: DataFrame) -> DataFrame:
    """Every version of each customer, with the days it was valid, from ``rows`` with the ``load_day`` of their extract.

    Of a customer's rows in one extract the last counts. It starts a version when any of its values differs from the
    version before, nulls being equal. Rows without a customer or a load day say nothing about a day and are left out.
    """
    values = [c for c in rows.columns if c not in ("customer_id", "load_day", "sheet_row")]
    dated = rows.where(F.col("customer_id").isNotNull() & F.col("load_day").isNotNull())
    daily = dated.groupBy("customer_id", "load_day").agg(F.max_by(F.struct(*values), "sheet_row").alias("now"))
    days = Window.partitionBy("customer_id").orderBy("load_day")
    changed = daily.withColumn("before", F.lag("now").over(days)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        "customer_id",
        F.row_number().over(days).alias("version"),
        F.col("load_day").alias("valid_from"),
        F.lead("load_day").over(days).alias("valid_to"),
        "now.*",
    )


MIN_PHRASE_FEEDBACKS = 10


def complaint_phrases(feedback: DataFrame, min_feedbacks: int = MIN_PHRASE_FEEDBACKS) -> DataFrame:
    """Word pairs per feedback category, with the share of negative feedback among those that hold them.

    Words are runs of letters and digits in any case; whatever stands between them only separates them. ``lift`` compares
    a phrase's negative share with that of its whole category.
    """
    rated = feedback.where(F.col("feedback_text").isNotNull() & F.col("sentiment").isin(*SENTIMENT_LABELS))
    negative = F.count_if(F.col("sentiment") == "Negative")
    categories = rated.groupBy(F.col("feedback_category").alias("category")).agg((negative / F.count(F.lit(1))).alias("usual"))
    words = F.transform(F.regexp_extract_all("feedback_text", F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    phrases = rated.select("feedback_category", "sentiment", words.alias("words")).where(F.size("words") > 1)
    # The last word has no partner, so its pair is null.
    phrases = phrases.select("feedback_category", "sentiment", F.explode(F.array_distinct(F.array_compact(pairs))).alias("phrase"))
    counted = phrases.groupBy("feedback_category", "phrase").agg(F.count(F.lit(1)).alias("feedbacks"), negative.alias("negative"))
    share = F.col("negative") / F.col("feedbacks")
    common = counted.where(F.col("feedbacks") >= min_feedbacks)
    return common.join(categories, F.col("feedback_category").eqNullSafe(F.col("category"))).select(
        "feedback_category", "phrase", "feedbacks", "negative", share.alias("negative_share"), safe_ratio(share, F.col("usual")).alias("lift")
    )

"""Properties that tie the views to each other and to the cleaned tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from kartwise.plans import views as V
from kartwise.plans.stored import stored_tables
from kartwise.sources.raw import SheetSet


def test_business_summary_keeps_every_sales_day_and_total(spark, odd):
    t = stored_tables(SheetSet(spark, odd), ["orders", "marketing"])
    sales = V.sales_summary(t["orders"])
    business = V.business_summary(sales, t["marketing"])
    assert business.count() == sales.count()
    s = sales.agg(F.sum("total_sales"), F.sum("total_orders")).first()
    b = business.agg(F.sum("total_sales"), F.sum("total_orders")).first()
    assert tuple(s) == tuple(b)
    # every marketing figure of a sales day is the day's marketing sum, or zero without one
    daily = V.marketing_daily(t["marketing"])
    joined = business.join(daily, business["order_date"] == daily["date"], "inner")
    assert joined.where(F.coalesce(F.col("spend"), F.lit(0)) != F.col("marketing_spend")).count() == 0


def test_daily_roas_sums_match_campaign_sums(spark, odd):
    marketing = stored_tables(SheetSet(spark, odd), ["marketing"])["marketing"]
    daily = V.marketing_daily_roas(marketing).agg(F.sum("spend"), F.sum("revenue_generated")).first()
    whole = marketing.agg(F.sum("spend"), F.sum("revenue_generated")).first()
    assert tuple(daily) == tuple(whole)


def test_customer_order_counts_add_up(spark, odd):
    t = stored_tables(SheetSet(spark, odd), ["customers", "orders"])
    summary = V.customer_summary(t["customers"], t["orders"])
    known = t["orders"].join(t["customers"].select("customer_id"), "customer_id", "left_semi")
    assert summary.agg(F.sum("total_orders")).first()[0] == known.count()
    assert summary.count() == t["customers"].count()

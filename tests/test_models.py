"""Approximate summaries against exact answers; learned and graph jobs against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kartwise.jobs import analytics
from kartwise.plans.stored import stored_tables
from kartwise.plans.views import sales_summary
from kartwise.sources.raw import read_all_sheets


def stored(spark, folder, *names):
    return stored_tables(read_all_sheets(spark, folder), names)


def test_daily_unique_customers_within_five_percent(spark, small):
    approx = {r.order_date: r.approx_unique_customers for r in analytics.approx_daily_unique_customers(spark, small).collect()}
    exact = {r.order_date: r.unique_customers
             for r in sales_summary(stored(spark, small, "orders")["orders"]).collect() if r.order_date}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_error(spark, small):
    orders = stored(spark, small, "orders")["orders"].where(
        F.col("store_id").isNotNull() & F.col("promised_delivery_time").isNotNull()
        & F.col("actual_delivery_time").isNotNull()
    )
    delays = {}
    for r in orders.select("store_id", "promised_delivery_time", "actual_delivery_time").collect():
        delays.setdefault(r.store_id, []).append(
            (r.actual_delivery_time - r.promised_delivery_time).total_seconds() / 60
        )
    for r in analytics.approx_delay_quantiles(spark, small).collect():
        values = sorted(delays[r.store_id])
        n = len(values)
        assert r.deliveries == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be one of the store's delays"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_products_by_units(spark, small):
    lines = stored(spark, small, "order_items")["order_items"]
    exact = {r.product_id: r.units for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()
             if r.units is not None}
    got = {r.product_id: r.approx_units for r in analytics.approx_top_products(spark, small).collect()}
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for pid, units in exact.items():
        if units > 1.01 * tenth:
            assert pid in got
    for pid, units in got.items():
        assert abs(units - exact[pid]) <= 0.01 * abs(exact[pid])


def brute_force_groups(rows):
    """Union-find over all pairs of customers (small inputs only)."""
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email, by_phone = {}, {}
    for r in rows:
        e = (r["email"] or "").strip().lower()
        if e:
            by_email.setdefault(e, []).append(r["customer_id"])
        digits = "".join(ch for ch in (r["phone"] or "") if ch.isdigit())
        if len(digits) >= 10:
            by_phone.setdefault(digits, []).append(r["customer_id"])
    for ids in by_email.values():
        for other in ids[1:]:
            union(ids[0], other)
    for ids in by_phone.values():
        if len(ids) <= 5:
            for other in ids[1:]:
                union(ids[0], other)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2 for cid in ids}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_duplicate_customer_groups_match_brute_force(spark, folder, request):
    path = request.getfixturevalue(folder)
    customers = stored(spark, path, "customers")["customers"].select("customer_id", "email", "phone")
    expected = brute_force_groups([r.asDict() for r in customers.collect()])
    got = {r.customer_id: (r.group_id, r.group_size) for r in analytics.duplicate_customer_groups(spark, path).collect()}
    assert got == expected


def test_sentiment_model_holds_out_and_is_accurate(spark, data_root):
    from kartwise.plans.models import train_sentiment

    feedback = stored(spark, f"{data_root}/sf0.01", "feedback")["feedback"]
    result = train_sentiment(feedback)
    assert result.holdout_rows > 0
    assert result.holdout_accuracy >= 0.85
    labels = {r.predicted_sentiment for r in result.predictions.select("predicted_sentiment").distinct().collect()}
    assert labels <= {"Positive", "Negative", "Neutral"}
    with_text = feedback.where(F.length("feedback_text") > 0).count()
    assert result.predictions.count() == with_text


def test_forecast_covers_the_horizon(spark, small):
    out = analytics.forecast_daily_sales(spark, small).collect()
    assert len(out) == 28
    assert all(r.predicted_orders >= 0 and r.predicted_sales >= 0 for r in out)
    days = sorted(r.forecast_date for r in out)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))

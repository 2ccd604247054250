"""Hand-worked cases: customer averages, product pairs of large baskets, and sheets of several files."""

from __future__ import annotations

import os
from decimal import Decimal

from kartwise.jobs import streaming
from kartwise.plans.analytics import customer_totals_check
from kartwise.plans.models import product_pair_affinity


def test_average_of_two_orders(spark):
    customers = spark.createDataFrame([(1, 2, Decimal("75.00")), (2, 0, None)], "customer_id bigint, total_orders bigint, avg_order_value decimal(18,2)")
    orders = spark.createDataFrame([(1, Decimal("100.00")), (1, Decimal("50.00"))], "customer_id bigint, order_total decimal(18,2)")
    one, none = customer_totals_check(customers, orders).orderBy("customer_id").collect()
    assert (one.actual_avg_order_value, one.avg_match) == (Decimal("75.00"), True)
    assert (none.actual_avg_order_value, none.actual_orders) == (None, 0)


def test_pairs_of_ten_equal_baskets(spark):
    lines = spark.createDataFrame([(o, p) for o in range(10) for p in range(25)], "order_id bigint, product_id bigint")
    assert product_pair_affinity(lines).count() == 300


def test_stream_reads_a_sheet_of_part_files(spark, small, scratch):
    spark.read.parquet(f"{small}/raw_orders.parquet").repartition(3).write.parquet(os.path.join(scratch, "raw_orders.parquet"))
    assert streaming.stream_clean_orders(spark, scratch).count() == streaming.stream_clean_orders(spark, small).count() > 0

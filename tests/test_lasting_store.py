"""Stored tables that last between runs, jobs that read only their own sheets, and storage other than local paths."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kartwise.jobs import sheet_ops
from kartwise.plans.analytics import stock_cover_check


def test_names_come_from_the_sheet(spark, small, scratch):
    for name in os.listdir(small):
        if name.startswith("raw_") and name != "raw_products.parquet":
            os.symlink(f"{small}/{name}", f"{scratch}/{name}")
    products = spark.read.parquet(f"{small}/raw_products.parquet")
    products.withColumn("Extra Note", F.lit("")).write.parquet(f"{scratch}/raw_products.parquet")
    found = {r.column_name: r.clean_name for r in sheet_ops.clean_column_names(spark, scratch).collect()}
    assert found["Extra Note"] == "extra_note"


def test_stock_cover_by_hand(spark):
    day = lambda n: dt.datetime(2024, 3, n)
    orders = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, day(29)), (4, None)], "order_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame([(1, 7, 100), (2, 7, 10), (3, 7, 4), (4, 7, 50), (3, 8, None)], "order_id long, product_id long, quantity long")
    products = spark.createDataFrame(
        [(7, 7, 14, 20), (8, 5, 9, 30), (9, None, None, 3)], "product_id long, min_stock_level long, max_stock_level long, shelf_life_days long"
    )
    found = sorted(map(tuple, stock_cover_check(products, orders, lines).collect()))
    # the window is 2 to 29 March: 14 units of product 7
    assert found == [(7, 14, 14.0, 28.0, True), (8, 0, None, None, True), (9, 0, None, None, False)]

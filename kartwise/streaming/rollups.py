"""Summaries that the cleaning streams keep up to date: daily sales, hourly lateness, daily sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.plans.views import sales_summary
from kartwise.streaming.keep_first import Rollup

# Stored orders are partitioned by order month, so recomputing touched days reads those months only.
ORDER_MONTH = ("sale_month", lambda df: F.trunc(F.to_date(F.col("order_date")), "month"))


def hour_start(col: str) -> F.Column:
    """Start of the one-hour window [start, start + 1 hour) holding a zone-less timestamp.

    Built from the wall-clock fields, so no session time zone (or its daylight-saving gaps)
    is involved.
    """
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _sales_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_day", F.to_date("order_date")).withColumn(
        "sale_month", F.trunc(F.col("sale_day"), "month")
    )


def _sales_compute(df: DataFrame) -> DataFrame:
    return sales_summary(df).withColumnRenamed("order_date", "sale_day")


# Distinct customers per day do not add up across batches, so touched days are recomputed.
DAILY_SALES = Rollup("daily_sales", ["sale_day"], _sales_keys, _sales_compute, partition="sale_month")


def _late_keys(df: DataFrame) -> DataFrame:
    both = F.col("promised_delivery_time").isNotNull() & F.col("actual_delivery_time").isNotNull()
    return df.where(both).withColumn("window_start", hour_start("promised_delivery_time"))


def _late_compute(df: DataFrame) -> DataFrame:
    late = F.col("actual_delivery_time") > F.col("promised_delivery_time")
    return df.groupBy("window_start").agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"))


def _late_finish(df: DataFrame) -> DataFrame:
    return df.select("window_start", "delivered", "late", (F.col("late") / F.col("delivered")).alias("late_rate"))


# Delivered and late counts add up, so each batch's counts are merged into the last snapshot.
HOURLY_LATENESS = Rollup(
    "hourly_lateness", ["window_start"], _late_keys, _late_compute, measures=["delivered", "late"], finish=_late_finish
)


def _sentiment_compute(df: DataFrame) -> DataFrame:
    return df.groupBy("feedback_date", "sentiment").agg(F.count(F.lit(1)).alias("feedback_count"))


DAILY_SENTIMENT = Rollup(
    "daily_sentiment", ["feedback_date", "sentiment"], lambda df: df, _sentiment_compute, measures=["feedback_count"]
)

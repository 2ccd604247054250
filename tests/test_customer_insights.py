"""Customer versions and repeat orders on cases worked out by hand and on held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kartwise.plans.analytics import customer_versions
from kartwise.plans.models import repeat_order_likelihood
from kartwise.plans.stored import stored_tables
from kartwise.sources.raw import SheetSet


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_versions_start_only_where_a_value_changes(spark):
    rows = [
        (1, "Budget", day(1), 1), (1, "Premium", day(1), 2),  # the later row of an extract counts
        (1, "Premium", day(2), 3), (1, None, day(3), 4), (1, None, day(4), 5), (1, "Premium", day(5), 6),
        (2, None, day(4), 7), (None, "Budget", day(4), 8), (3, "Budget", None, 9),
    ]
    out = customer_versions(spark.createDataFrame(rows, "customer_id bigint, customer_segment string, load_day date, sheet_row bigint"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 1, day(1), day(3), "Premium"), (1, 2, day(3), day(5), None), (1, 3, day(5), None, "Premium"), (2, 1, day(4), None, None),
    ]


def test_repeat_orders_rank_as_well_as_order_counts(spark, data_root):
    orders = stored_tables(SheetSet(spark, f"{data_root}/sf0.01"), ["orders"])["orders"]
    result = repeat_order_likelihood(orders)
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", F.to_date("order_date").alias("day"))
    split = dated.agg(F.max("day")).first()[0] - dt.timedelta(days=30)
    known = dated.groupBy("customer_id").agg(F.count_if(F.col("day") <= split).alias("n"), (F.max("day") > split).alias("again")).where("n > 0")
    rows = known.join(result.likelihoods, "customer_id").select("n", "again", "backtest_likelihood").collect()
    yes, no = [r for r in rows if r.again], [r for r in rows if not r.again]

    def area(column: str) -> float:
        return sum((a[column] > b[column]) + (a[column] == b[column]) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert abs(area("backtest_likelihood") - result.area_under_roc) < 0.01
    assert area("backtest_likelihood") >= area("n") - 0.03
    assert abs(result.mean_likelihood - len(yes) / len(rows)) <= 0.05
    assert result.likelihoods.count() == dated.select("customer_id").distinct().count()


def test_repeat_orders_of_a_short_or_empty_history(spark):
    schema = "customer_id bigint, order_date timestamp_ntz"
    one_day = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (1, dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 1))], schema)
    assert [tuple(r) for r in repeat_order_likelihood(one_day).likelihoods.collect()] == [(1, 0.5, None)]
    assert repeat_order_likelihood(spark.createDataFrame([], schema)).likelihoods.count() == 0

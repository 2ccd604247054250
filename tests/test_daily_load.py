"""Loading extracts day by day: one run, several runs and stopped runs end in the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import diff
from pyspark.sql import functions as F

from kartwise.jobs import daily_load
from kartwise.specs import CLEAN_ORDER, DATASETS

SQL = open(os.path.join(os.path.dirname(daily_load.__file__), "daily_load.sql"), encoding="utf-8").read()


def tables_of(spark, root: str) -> dict:
    store = daily_load.DailyStore(spark, root)
    return {n: sorted(map(str, store.tables.read(n).drop("created_at").collect())) for n in CLEAN_ORDER}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_run_matches_the_reference(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert diff(daily_load.daily_incremental_load(spark, source), source, SQL) == ""


def test_stops_and_restarts_change_nothing(spark, small, scratch, monkeypatch):
    daily_load.daily_incremental_load(spark, small, f"{scratch}/once")
    root = f"{scratch}/often"
    daily_load.daily_incremental_load(spark, small, root, dt.date(2024, 3, 1))
    early = daily_load.DailyStore(spark, root)
    assert early.loaded_through() == dt.date(2024, 3, 1)
    assert early.waiting("order_items").count() > 0
    # This run stops when everything is stored, but the record of it isn't written yet.
    with monkeypatch.context() as patch:
        patch.setattr(daily_load.DailyStore, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            daily_load.daily_incremental_load(spark, small, root, dt.date(2025, 1, 7))
    assert early.loaded_through() == dt.date(2024, 3, 1)
    daily_load.daily_incremental_load(spark, small, root, dt.date(2024, 9, 1))
    last = daily_load.daily_incremental_load(spark, small, root)
    assert tables_of(spark, root) == tables_of(spark, f"{scratch}/once")
    again = daily_load.daily_incremental_load(spark, small, root)
    assert sorted(map(str, again.collect())) == sorted(map(str, last.collect()))


def test_children_wait_for_the_later_parent(spark):
    day = lambda d: dt.date(2024, 1, d) if d else None
    lines = [(1, 1, day(2)), (1, 2, day(9)), (2, 1, day(3)), (3, 1, day(3)), (1, 3, None), (None, 1, day(1))]
    rows = spark.createDataFrame([(o, p, 1, 0, came) for o, p, came in lines], "order_id long, product_id long, quantity long, sheet_row long, came_on date").withColumn("unit_price", F.lit(1))
    stored = lambda key, days: spark.createDataFrame([(k, day(d)) for k, d in days], f"{key} long, stored_on date")
    parents = {"order_id": stored("order_id", [(1, 4), (2, None)]), "product_id": stored("product_id", [(1, 1), (2, 5), (3, 5)])}
    found = daily_load.with_stored_day(rows, DATASETS["order_items"], parents).where("ready")
    assert {(r.order_id, r.product_id): r.stored_on for r in found.collect()} == {(1, 1): day(4), (1, 2): day(9), (2, 1): None, (1, 3): None}

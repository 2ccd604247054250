"""Copies by digest and keys as bitmaps: the same results as comparing whole values, with less to shuffle."""

from __future__ import annotations

import os

from kartwise.config import checkpoint_root, ensure_checkpoint_dir
from kartwise.jobs import daily_load, sheet_ops
from kartwise.operators.dedup import dedup_exact, dedup_exact_rejects
from kartwise.operators.keys import KeySet, keep_in_bitmaps, keep_likely, key_bitmaps
from kartwise.sinks.files import materialize
from kartwise.sources.raw import SheetSet

ROWS = "sheet_row bigint, name string, amount double"


def test_copies_are_told_by_value(spark):
    rows = [(1, "a", 0.0), (2, "a", -0.0), (3, "a", None), (4, None, None), (5, None, None), (6, "", None), (7, "a", 1.0), (8, None, None), (9, "a0", 0.0)]
    df = spark.createDataFrame(rows, ROWS)
    assert sorted(r.sheet_row for r in dedup_exact(df).collect()) == [1, 3, 4, 6, 7, 9]
    assert sorted((r.sheet_row, r.copies) for r in dedup_exact_rejects(df).collect()) == [(1, 2), (2, 2), (4, 3), (5, 3), (8, 3)]
    assert dedup_exact(df.limit(0)).count() == dedup_exact_rejects(df.limit(0)).count() == 0


def test_bitmaps_hold_exactly_the_keys(spark):
    held = [-40000, -32768, -1, 0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 1 << 40, (1 << 63) - 1]
    asked = sorted({k + d for k in held for d in (-1, 0, 1) if k + d < 1 << 63})
    bitmaps = key_bitmaps(KeySet(spark.createDataFrame([(k,) for k in held], "k bigint")))
    df = spark.createDataFrame([(k,) for k in [*asked, None]], "key bigint")
    assert sorted(r.key for r in keep_in_bitmaps(df, "key", bitmaps).collect()) == held
    assert keep_in_bitmaps(df, "key", bitmaps.limit(0)).count() == 0


def test_dense_order_keys_shrink_tenfold_and_lines_stay_in_place(spark, data_root, scratch):
    source = f"{data_root}/sf0.1"
    orders = SheetSet(spark, source)["orders"].select("order_id").where("order_id is not null").distinct()
    bitmaps = materialize(spark, key_bitmaps(KeySet(orders)), f"{scratch}/bitmaps")
    assert bitmaps.count() * 4096 * 10 < orders.count() * 8
    plan = sheet_ops.fk_keep_valid(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_likely_rows_are_few_and_miss_none(spark):
    df = spark.range(20_000).selectExpr("id", "unhex(sha2(cast(id as string), 256)) AS digest")
    kept = {r.id for r in keep_likely(df, "digest", df.where("id % 100 = 0")).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 220
    assert keep_likely(df, "digest", df.limit(0)).count() == 0


def written_aside(spark) -> set[str]:
    ensure_checkpoint_dir(spark)
    runs = f"{checkpoint_root(spark).removeprefix('file:')}/kartwise-runs"
    return {f for f in os.listdir(runs) if f.startswith("batch-")} if os.path.isdir(runs) else set()


def test_daily_rows_are_stored_without_another_copy(spark, small):
    before = written_aside(spark)
    daily_load.daily_incremental_load(spark, small)
    assert written_aside(spark) == before

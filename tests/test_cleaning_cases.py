"""Cleaning on small hand-built sheets whose outcome is worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F
from kartwise.operators.dedup import first_per_key, row_digest
from kartwise.operators.keys import KeySet, orphans
from kartwise.plans.cleaning import clean_dataset
from kartwise.specs import CUSTOMERS, FEEDBACK, ORDER_ITEMS

# Made-up customer sheet rows: (customer_id, name, city, registration_date, total_orders).
CUSTOMER_ROWS = [
    (1, " Ann ", "navi-mumbai", "2024-01-05", "3"),
    (1, " Ann ", "navi-mumbai", "2024-01-05", "3"),
    (None, None, None, None, None),
    (1, "Ann", "navi-mumbai", "2024-01-05", "3"),
    (None, "Bo", "pune", "2024-01-06", "1"),
    (None, "Cy", "pune", "2024-01-07", "1"),
    (2, "Di", "NEW delhi", "not a date", "abc"),
    (3, "Ed", None, "2024-01-09", "4.0"),
]


def customer_sheet(spark):
    rows = []
    for i, (cid, name, city, reg, total) in enumerate(CUSTOMER_ROWS, start=1):
        filled = name is not None
        rows.append((
            cid, name,
            f"{(name or '').strip().lower()}@mail.example" if filled else None,
            "+00 9000000000" if filled else None,
            "1 Main Road" if filled else None,
            "Sector 1" if filled else None,
            city,
            "400001" if filled else None,
            reg, "Regular" if filled else None, total,
            "10.00" if filled else None,
            i,
        ))
    return spark.createDataFrame(rows, CUSTOMERS.raw_schema)


def test_customer_example(spark):
    result = clean_dataset(customer_sheet(spark), CUSTOMERS)
    data = {r.sheet_row: r for r in result.data.collect()}
    assert sorted(data) == [1, 7, 8]
    assert [data[i].city for i in (1, 7, 8)] == ["Navi-Mumbai", "New Delhi", None]
    assert [data[i].total_orders for i in (1, 7, 8)] == [3, None, 4]
    assert data[1].customer_name == "Ann"
    counters = {(r.metric, r.column): r.value for r in result.counters().collect()}
    assert counters[("rows_in", None)] == 8
    assert counters[("empty_rows", None)] == 1
    assert counters[("duplicate_rows", None)] == 1
    assert counters[("null_keys", "customer_id")] == 2
    assert counters[("duplicate_keys", "customer_id")] == 2
    assert counters[("rows_out", None)] == 3
    rejects = sorted((r.reason, r.sheet_row) for r in result.rejects().collect())
    assert rejects == [("duplicate_row", 1), ("duplicate_row", 2), ("key_violation", 1), ("key_violation", 4),
                       ("key_violation", 5), ("key_violation", 6)]
    schema_errors = sorted((r.column, r.sheet_row) for r in result.schema_errors().collect())
    assert schema_errors == [("registration_date", 7), ("total_orders", 7)]


def test_rows_in_equal_rows_out_plus_removed(spark):
    result = clean_dataset(customer_sheet(spark), CUSTOMERS)
    c = {(r.metric, r.column): r.value for r in result.counters().collect()}
    nulls, surplus = c[("null_keys", "customer_id")], c[("duplicate_keys", "customer_id")]
    # every null key after the first is counted both as a null key and as a surplus key
    removed_by_keys = nulls + surplus - max(nulls - 1, 0)
    removed = c[("empty_rows", None)] + c[("duplicate_rows", None)] + removed_by_keys
    assert c[("rows_in", None)] == c[("rows_out", None)] + removed


def test_orphan_logged_once_under_first_key(spark):
    # Made-up order lines: one names an unknown order and an unknown product.
    lines = spark.createDataFrame(
        [(10, 100, "1", "1.00", 1), (99, 999, "1", "1.00", 2), (10, 999, "2", "2.00", 3), (None, 100, "1", "1", 4)],
        ORDER_ITEMS.raw_schema,
    )
    orders = KeySet(spark.createDataFrame([(10,)], "order_id bigint"))
    products = KeySet(spark.createDataFrame([(100,)], "product_id bigint"))
    got = sorted((r.sheet_row, r.column) for r in orphans(lines, [("order_id", orders), ("product_id", products)]).collect())
    assert got == [(2, "order_id"), (3, "product_id"), (4, "order_id")]


def test_first_line_per_pair_keeps_first_quantity(spark):
    lines = spark.createDataFrame(
        [(1, 5, "2", "1.00", 1), (1, 5, "5", "1.00", 2), (None, 5, "7", "1.00", 3), (None, 5, "8", "1.00", 4)],
        ORDER_ITEMS.raw_schema,
    )
    got = sorted((r.order_id or 0, r.quantity) for r in first_per_key(lines, ["order_id", "product_id"]).collect())
    assert got == [(0, "7"), (1, "2")]


def test_same_survivors_at_any_partition_count(spark, small):
    from kartwise.sources.raw import read_all_sheets
    from kartwise.plans.cleaning import parent_key_sets

    sheets = read_all_sheets(spark, small)
    spec = FEEDBACK
    base = {tuple(r) for r in clean_dataset(sheets["feedback"], spec, parent_key_sets(sheets, spec)).data.collect()}
    shuffled = sheets["feedback"].repartition(7, F.rand(3))
    again = {tuple(r) for r in clean_dataset(shuffled, spec, parent_key_sets(sheets, spec)).data.collect()}
    assert base == again


def test_one_row_may_have_several_reasons(spark):
    # Made-up feedback: 1 and 2 are copies without a known order, 3 shares their key, 4 and 5 have none.
    said = ("5", "fine", "App", "positive", "2024-01-05")
    rows = [(7, 99, 1, *said, 1), (7, 99, 1, *said, 2), (7, 10, 1, *said, 3), (None, 10, 1, *said, 4), (None, 10, None, *said, 5), (8, 10, None, *said, 6), (9, 10, 1, *said, 7)]
    parents = {"order_id": KeySet(spark.createDataFrame([(10,)], "order_id bigint")), "customer_id": KeySet(spark.createDataFrame([(1,)], "customer_id bigint"))}
    result = clean_dataset(spark.createDataFrame(rows, FEEDBACK.raw_schema), FEEDBACK, parents)
    assert [r.sheet_row for r in result.data.collect()] == [7]
    log = {(r.sheet_row, r.reason, r.column) for r in result.rejects().collect()}
    assert log == {
        (1, "duplicate_row", None), (2, "duplicate_row", None), (1, "key_violation", "feedback_id"), (3, "key_violation", "feedback_id"),
        (4, "key_violation", "feedback_id"), (5, "key_violation", "feedback_id"), (1, "orphan", "order_id"), (6, "orphan", "customer_id"),
    }
    counters = {(r.metric, r.column): r.value for r in result.counters().collect()}
    assert (counters["orphans", "order_id"], counters["orphans", "customer_id"], counters["rows_out", None]) == (1, 1, 1)


def test_values_cannot_run_into_each_other(spark):
    # Made-up cells that would be equal if they were only joined.
    rows = spark.createDataFrame([("a", "1:b"), ("a1:b", ""), ("a1:b", None), (None, "a1:b"), ("-", None), (None, "-"), (None, None)], "x string, y string")
    assert rows.select(row_digest(["x", "y"])).distinct().count() == 7

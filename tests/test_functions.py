"""Scalar cleaning and parsing expressions on hand-written cells, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kartwise.functions import (
    date_text,
    delay_minutes,
    delay_minutes_2dp,
    money,
    money_ratio_2dp,
    normalize_sentiment,
    number_double,
    time_text,
    title_case,
    trim_ws,
    whole_number,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_strips_unicode_white_space_only_at_the_ends(spark):
    values = [" a b ", "\t x　", "   ", "", None, " emoji 🙂 "]
    assert one_column(spark, values, trim_ws) == ["a b", "x", "", "", None, "emoji 🙂"]


def test_trim_twice_changes_nothing(spark):
    values = ["  padded ", " line "]
    once = one_column(spark, values, trim_ws)
    assert one_column(spark, once, trim_ws) == once


def test_sentiment_spellings(spark):
    values = [" pos ", "NEG", "very GOOD", None, " NEUTRAL", "Mixed", "", "n/a", "Positive"]
    assert one_column(spark, values, normalize_sentiment) == [
        "Positive", "Negative", "Very good", None, "Neutral", "Mixed", "", "N/a", "Positive",
    ]


def test_sentiment_twice_changes_nothing(spark):
    values = [" pos ", "NEG", "very GOOD", "neutral"]
    once = one_column(spark, values, normalize_sentiment)
    assert one_column(spark, once, normalize_sentiment) == once


def test_title_case_follows_any_non_letter(spark):
    values = ["navi-mumbai", "o'hara bay", "RIVERTON", "Ålvik", "kessel-on-tay", "4th  st", None, ""]
    assert one_column(spark, values, lambda c: title_case(trim_ws(c))) == [
        "Navi-Mumbai", "O'Hara Bay", "Riverton", "Ålvik", "Kessel-On-Tay", "4Th  St", None, "",
    ]


def test_whole_numbers(spark):
    values = ["3.0", "1e3", "abc", "3.5", " 7 ", "-1", "1O", "", None, "4100.0", "400 001", "PIN-410210"]
    assert one_column(spark, values, whole_number) == [3, 1000, None, None, 7, -1, None, None, None, 4100, None, None]


def test_number_text_rejects_junk(spark):
    values = ["12", "-3.5", "4520.3", "1e3", "", "n/a", "-", "abc", "NaN", "TBD", "1,299.00", None, " +2 "]
    assert one_column(spark, values, number_double) == [
        12.0, -3.5, 4520.3, 1000.0, None, None, None, None, None, None, None, None, 2.0,
    ]


def test_money_rounds_half_away_from_zero(spark):
    values = ["4520.305", "-2.345", "0", "1,024.29", "10"]
    assert one_column(spark, values, money) == [
        Decimal("4520.31"), Decimal("-2.35"), Decimal("0.00"), None, Decimal("10.00"),
    ]


def test_time_text_layouts_and_impossible_values(spark):
    values = [
        "2024-01-01 10:00:00", "2024-01-01T10:00:00", "01/01/2024 10:00", " 2024-03-10 02:30:00 ",
        "2025-02-30 10:00:00", "2024-13-01 00:00:00", "0000-00-00 00:00:00", "2024-01-01 24:00:00",
        "pending", "", None, "2024-01-01",
    ]
    ten = dt.datetime(2024, 1, 1, 10, 0, 0)
    assert one_column(spark, values, time_text) == [
        ten, ten, ten, dt.datetime(2024, 3, 10, 2, 30), None, None, None, None, None, None, None, None,
    ]


def test_date_text_layouts(spark):
    values = ["2024-01-05", "2024-01-05 00:00:00", "01/05/2024", "2024-02-30", "unknown", "00/00/0000", "",
              "2024-01-05 10:00:00", None]
    d = dt.date(2024, 1, 5)
    assert one_column(spark, values, date_text) == [d, d, d, None, None, None, None, None, None]


def test_ratio_rounds_from_the_exact_quotient(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), Decimal("2.00")), (Decimal("5"), Decimal("0")), (None, Decimal("1")),
         (Decimal("-1"), Decimal("3")), (Decimal("140"), Decimal("100"))],
        "n decimal(18,2), d decimal(18,2)",
    )
    got = [r[0] for r in df.select(money_ratio_2dp("n", "d")).collect()]
    assert got == [1.01, None, None, -0.33, 1.4]


def test_delay_minutes(spark):
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(base, base + dt.timedelta(seconds=100)), (base, base), (base, base - dt.timedelta(seconds=90)),
            (base, None)]
    df = spark.createDataFrame(rows, "p timestamp_ntz, a timestamp_ntz")
    got = df.select(delay_minutes_2dp("a", "p"), delay_minutes("a", "p")).collect()
    assert [r[0] for r in got] == [1.67, 0.0, -1.5, None]
    assert [r[1] for r in got][:3] == pytest.approx([100 / 60, 0.0, -1.5])

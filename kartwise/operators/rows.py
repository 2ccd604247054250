"""Row- and column-level sheet operators: header names, blank rows, trimming and name-based parsing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartwise.functions import (
    date_or_time_text,
    normalize_sentiment,
    number_double,
    title_case,
    trim_ws,
)
from kartwise.specs import NAME_PARSED_NUMBERS, ORDER_COL, is_date_like_name


def data_columns(df: DataFrame, order_col: str = ORDER_COL) -> list[str]:
    """All columns except the sheet-order column."""
    return [c for c in df.columns if c != order_col]


def all_null(columns: Iterable[str]) -> Column:
    """True when every listed column is null (empty text is not null)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def is_blank_row(df: DataFrame, order_col: str = ORDER_COL) -> Column:
    return all_null(data_columns(df, order_col))


def drop_empty_rows(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Drop rows whose data columns are all null; every other row is kept unchanged."""
    return df.where(~is_blank_row(df, order_col))


def clean_column_name(name: str) -> str:
    """Trim, lower-case and turn each space into an underscore; other characters stay."""
    return name.strip().lower().replace(" ", "_")


def clean_column_names(names: Sequence[str]) -> list[str]:
    """Clean a header row, failing when two columns would get the same name."""
    cleaned = [clean_column_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both clean to {new!r}")
        seen[new] = original
    return cleaned


def trim_text(df: DataFrame) -> DataFrame:
    """Trim Unicode white space from every string column in a single projection."""
    return df.select(
        *[
            trim_ws(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def detect_dates(df: DataFrame) -> DataFrame:
    """Parse columns named like dates or times into zone-less timestamps; junk becomes null."""
    return df.select(
        *[
            date_or_time_text(c).alias(c) if is_date_like_name(c) and _is_text(df, c) else F.col(c)
            for c in df.columns
        ]
    )


def detect_numbers(df: DataFrame) -> DataFrame:
    """Parse the columns named price, amount, order_total, quantity, spend, rating or impressions."""
    return df.select(
        *[
            number_double(c).alias(c) if c in NAME_PARSED_NUMBERS and _is_text(df, c) else F.col(c)
            for c in df.columns
        ]
    )


def normalize_locations(df: DataFrame, columns: Sequence[str] = ("region", "city", "state")) -> DataFrame:
    """Trim and title-case the location columns the sheet has; ``area`` is not touched."""
    present = set(columns) & set(df.columns)
    return df.select(*[title_case(trim_ws(c)).alias(c) if c in present else F.col(c) for c in df.columns])


def normalize_sentiment_column(df: DataFrame, column: str = "sentiment") -> DataFrame:
    """Bring sentiment to one spelling, if the sheet has it."""
    if column not in df.columns:
        return df
    return df.withColumn(column, normalize_sentiment(column))


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)

"""Parsing of spreadsheet text cells into typed values.

Every parser trims Unicode white space first and returns null for anything that is not in the
accepted layout, so bad cells never raise, whatever the session's ANSI setting. The layouts are
checked with an anchored regular expression and the value is then produced by a strict
``try_cast``, which also rejects impossible calendar values such as 2025-02-30 or hour 24.

The ``*_of_trimmed`` forms take text that is already trimmed, so a projection that trims each
cell once can parse it without trimming again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartwise.functions.text import trim_ws

# Number text: optional sign, digits, optional "." and digits, optional exponent.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Time text layouts: ISO with a space or a "T", and month-first without seconds.
ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

# Date text layouts: ISO, ISO at midnight, and month-first.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00)?$"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# Exact intermediate type for number text: wide enough for any money value we keep.
EXACT = "decimal(38,18)"
MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# -- on trimmed text ----------------------------------------------------------------------------

def number_exact_of_trimmed(t: Column) -> Column:
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(EXACT))


def number_double_of_trimmed(t: Column) -> Column:
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def whole_of_exact(d: Column) -> Column:
    """An exact decimal as bigint when it is whole, else null."""
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def money_of_exact(d: Column) -> Column:
    """An exact decimal rounded to cents, halves away from zero."""
    return F.round(d, 2).try_cast(MONEY)


def time_of_trimmed(t: Column) -> Column:
    iso = t.try_cast("timestamp_ntz")
    us = F.regexp_replace(t, US_TIME, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
    return F.when(t.rlike(ISO_TIME), iso).when(t.rlike(US_TIME), us)


def date_of_trimmed(t: Column) -> Column:
    iso = F.substring(t, 1, 10).try_cast("date")
    us = F.regexp_replace(t, US_DATE, "$3-$1-$2").try_cast("date")
    return F.when(t.rlike(ISO_DATE), iso).when(t.rlike(US_DATE), us)


# -- on raw cells -----------------------------------------------------------------------------

def number_exact(col: Column | str) -> Column:
    """Number text as an exact decimal, else null."""
    return number_exact_of_trimmed(trim_ws(col))


def number_double(col: Column | str) -> Column:
    """Number text as a double, else null (``NaN``, ``1,299.00`` and ``n/a`` are null)."""
    return number_double_of_trimmed(trim_ws(col))


def whole_number(col: Column | str) -> Column:
    """Whole text as a bigint: ``3``, ``3.0`` and ``1e3`` parse; ``3.5`` and junk are null."""
    return whole_of_exact(number_exact(col))


def money(col: Column | str) -> Column:
    """Number text rounded to cents, halves away from zero, as ``decimal(18,2)``."""
    return money_of_exact(number_exact(col))


def time_text(col: Column | str) -> Column:
    """Time text as a zone-less timestamp; impossible values and other layouts are null."""
    return time_of_trimmed(trim_ws(col))


def date_text(col: Column | str) -> Column:
    """Date text as a date; impossible dates and other layouts are null."""
    return date_of_trimmed(trim_ws(col))


def date_or_time_text(col: Column | str) -> Column:
    """Time text, or date text at midnight, as a zone-less timestamp."""
    t = trim_ws(col)
    return F.coalesce(time_of_trimmed(t), date_of_trimmed(t).cast("timestamp_ntz"))

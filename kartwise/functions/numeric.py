"""Exact arithmetic helpers: ratios and durations rounded from the exact quotient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_quotient_2dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded to two decimals, halves away from zero, as a double.

    ``num`` and ``den`` must hold exact integers (cents, microseconds, counts). The rounding uses
    integer division, ``(200|n| + |d|) div 2|d|``, so it is exact for operands of any size
    instead of rounding an already rounded decimal quotient. A zero or null divisor gives null.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q.cast("double") / F.lit(100.0))


def money_ratio_2dp(num: Column | str, den: Column | str) -> Column:
    """Ratio of two money values (scale 2) rounded to cents from the exact quotient."""
    return round_quotient_2dp(_c(num) * 100, _c(den) * 100)


def _micros_of_day(c: Column) -> Column:
    seconds = (F.hour(c) * 3600 + F.minute(c) * 60).cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), c)
    return (seconds * 1_000_000).cast("long")


def delay_micros(later: Column | str, earlier: Column | str) -> Column:
    """Signed microseconds from ``earlier`` to ``later`` on the wall clock; null if either is null.

    Computed from calendar days and time-of-day fields, so zone-less timestamps are never
    routed through the session time zone (whose daylight-saving gaps would change the result).
    """
    a, b = _c(earlier), _c(later)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(b) - _micros_of_day(a)


def delay_minutes(later: Column | str, earlier: Column | str) -> Column:
    """Signed minutes with fractions from ``earlier`` to ``later``, unrounded, as a double."""
    return delay_micros(later, earlier).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def delay_minutes_2dp(later: Column | str, earlier: Column | str) -> Column:
    """Signed minutes rounded to two decimals, halves away from zero, from the exact quotient."""
    return round_quotient_2dp(delay_micros(later, earlier), F.lit(MICROS_PER_MINUTE))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when the divisor is zero or null."""
    d = _c(den).cast("double")
    return F.when(d != 0, _c(num).cast("double") / d)


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean as a double from an exact sum and a count of non-null values; null when empty."""
    return safe_ratio(total, count)

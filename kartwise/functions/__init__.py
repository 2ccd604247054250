"""Scalar column expressions: text clean-up, parsing of sheet cells and exact arithmetic."""

from kartwise.functions.numeric import (
    delay_micros,
    delay_minutes,
    delay_minutes_2dp,
    mean_of,
    money_ratio_2dp,
    round_quotient_2dp,
    safe_ratio,
)
from kartwise.functions.parse import (
    date_or_time_text,
    date_text,
    money,
    number_double,
    number_exact,
    time_text,
    whole_number,
)
from kartwise.functions.text import (
    SENTIMENT_LABELS,
    capitalize_first,
    is_sentiment_label,
    normalize_sentiment,
    title_case,
    trim_ws,
)

__all__ = [
    "SENTIMENT_LABELS",
    "capitalize_first",
    "date_or_time_text",
    "date_text",
    "delay_micros",
    "delay_minutes",
    "delay_minutes_2dp",
    "is_sentiment_label",
    "mean_of",
    "money",
    "money_ratio_2dp",
    "normalize_sentiment",
    "number_double",
    "number_exact",
    "round_quotient_2dp",
    "safe_ratio",
    "time_text",
    "title_case",
    "trim_ws",
    "whole_number",
]

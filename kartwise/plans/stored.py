"""The stored form of each cleaned dataset, as the views and reports read it.

Stored order lines are the first line per (order_id, product_id); stored feedback has its rating
rounded to a whole number, halves to even. The other datasets are stored as cleaned.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from kartwise.operators.rules import add_rule_flags
from kartwise.plans.cleaning import clean_lazy, first_line_per_pair_rows
from kartwise.plans.validation import first_line_per_order_product, validate
from kartwise.plans.views import stored_rating
from kartwise.specs import CLEAN_ORDER


def stored_form(name: str, cleaned: DataFrame) -> DataFrame:
    """The stored rows of one cleaned dataset."""
    if name == "order_items":
        return first_line_per_order_product(cleaned)
    if name == "feedback":
        return stored_rating(cleaned)
    return cleaned


def cleaned_tables(sheets: Mapping[str, DataFrame], names: Iterable[str] = CLEAN_ORDER) -> dict[str, DataFrame]:
    """Lazy cleaned tables (nothing is computed until an action needs it)."""
    return {n: clean_lazy(sheets, n) for n in names}


def validated_table(sheets: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The validated rows of one dataset, from its sheet; lines are reduced before their keys are checked."""
    if name == "order_items":
        return add_rule_flags(first_line_per_pair_rows(sheets), name)
    return validate(name, clean_lazy(sheets, name))


def stored_tables(
    sheets: Mapping[str, DataFrame], names: Iterable[str] = CLEAN_ORDER, checked: Iterable[str] = ("order_id", "product_id")
) -> dict[str, DataFrame]:
    """Lazy stored tables, for the views; ``checked`` names the keys of order lines to check."""
    out = {}
    for n in names:
        if n == "order_items":
            out[n] = first_line_per_pair_rows(sheets, checked)
        else:
            out[n] = stored_form(n, clean_lazy(sheets, n))
    return out

"""Text clean-up expressions. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: tab, line feed, vertical tab, form feed,
# carriage return, the four ASCII separators, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentiment spellings that are expanded after capitalisation.
SENTIMENT_SYNONYMS = {"Pos": "Positive", "Neg": "Negative"}

# The three labels a cleaned sentiment may take.
SENTIMENT_LABELS = ("Positive", "Negative", "Neutral")

_REST = 1 << 30  # "to the end of the string" for substring


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Strip Unicode white space from both ends. Blank text becomes "" and null stays null."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def capitalize_first(col: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, _REST)))


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that starts the value or follows a non-letter; lower-case the rest.

    The value is split after every non-letter (any alphabet), each piece is capitalised and the
    pieces are joined again, so ``o'hara bay`` becomes ``O'Hara Bay``.
    """
    pieces = F.split(_c(col), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, capitalize_first), "")


def normalize_sentiment(col: Column | str) -> Column:
    """Trim, capitalise the first letter only, then expand ``Pos`` and ``Neg``."""
    return normalize_sentiment_of_trimmed(trim_ws(col))


def normalize_sentiment_of_trimmed(col: Column | str) -> Column:
    """Capitalise the first letter only, then expand ``Pos`` and ``Neg`` (text already trimmed)."""
    cap = capitalize_first(col)
    out = cap
    for short, full in SENTIMENT_SYNONYMS.items():
        out = F.when(cap == F.lit(short), F.lit(full)).otherwise(out)
    return out


def is_sentiment_label(col: Column | str) -> Column:
    """True when the value is exactly one of the three labels (null gives null)."""
    return _c(col).isin(*SENTIMENT_LABELS)

"""The collector's substring rule for trade price and quantity text.

The value after the first marker ``"p":"`` (or ``"q":"``) up to the next
double quote.  This is a plain substring search, not JSON parsing: the first
marker wins at any nesting depth, escapes are not interpreted, a space after
the colon or an unquoted number never matches, and an empty value is ``''``.
It is written with ``instr`` and ``substring`` so it stays inside generated
code instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_MARKER = '"p":"'
QUANTITY_MARKER = '"q":"'

# Plain decimal numeral: optional minus, digits, optional point followed by digits, of which ten count.
DECIMAL_NUMERAL = r"^-?[0-9]+(\.[0-9]{1,10}0*)?\z"


def extract_marked(raw: Column, marker: str) -> Column:
    """Text between the first ``marker`` and the next ``"``; null if either is missing."""
    start = F.instr(raw, marker)
    rest = F.substring(raw, start + F.lit(len(marker)), F.lit(2**31 - 1))
    close = F.instr(rest, '"')
    return F.when((start > 0) & (close > 0), F.substring(rest, F.lit(1), close - F.lit(1)))


def extract_price(raw: Column) -> Column:
    return extract_marked(raw, PRICE_MARKER)


def extract_quantity(raw: Column) -> Column:
    return extract_marked(raw, QUANTITY_MARKER)


def is_decimal_numeral(text: Column) -> Column:
    """True for ``-12``, ``0.5``; false for ``1e3``, ``.5``, ``1.``, ``''``, ``n/a``; null stays null.

    More than ten decimals would be rounded in the typed tables, so they are no numeral either.
    """
    return text.rlike(DECIMAL_NUMERAL)

"""Money as text for the dashboard and the risk sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Currency symbol printed before amounts (Indian rupee).
CURRENCY = "₹"


def grouped_amount(x: Column) -> Column:
    """Half-even whole number with comma thousands separators: 1234.5 -> '1,234'.

    ``format_number`` rounds the exact value half-even, so decimals and
    doubles both round like Python's ``f"{x:,.0f}"``.
    """
    return F.format_number(x, 0)


def currency_text(x: Column, symbol: str = CURRENCY) -> Column:
    """Short currency style of the KPI cards.

    ``>= 1e6`` gives ``₹1.2M``, ``>= 1e3`` gives ``₹1.2K`` (so 999,999 gives
    ``₹1000.0K``), anything else a grouped whole number; negatives are never
    shortened.  Decimals round half-even.
    """
    dec = x.cast("decimal(30,6)")  # leaves room for all decimals of the quotients, which are rounded once
    millions = F.regexp_replace(F.format_number(dec / F.lit(1_000_000), 1), ",", "")
    thousands = F.regexp_replace(F.format_number(dec / F.lit(1_000), 1), ",", "")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(dec >= F.lit(1_000_000), F.concat(F.lit(symbol), millions, F.lit("M")))
        .when(dec >= F.lit(1_000), F.concat(F.lit(symbol), thousands, F.lit("K")))
        .otherwise(F.concat(F.lit(symbol), F.format_number(dec, 0)))
    )

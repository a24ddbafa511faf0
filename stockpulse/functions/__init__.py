"""Column expressions shared by the inventory jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the rules run inside whole-stage code generation and never
leave the JVM.
"""

from stockpulse.functions.dates import (
    AsOf,
    day_of_week,
    days_until_expiry,
    is_weekend,
    order_deadline,
    utc_date,
)
from stockpulse.functions.rounding import half_even, nearest_decimal, whole_number_text
from stockpulse.functions.text import currency_text, grouped_amount
from stockpulse.functions.trend import (
    RISING,
    FALLING,
    FLAT,
    SHORT,
    trend_label,
    trend_slope,
)

__all__ = [
    "AsOf",
    "day_of_week",
    "days_until_expiry",
    "is_weekend",
    "order_deadline",
    "utc_date",
    "half_even",
    "nearest_decimal",
    "whole_number_text",
    "currency_text",
    "grouped_amount",
    "RISING",
    "FALLING",
    "FLAT",
    "SHORT",
    "trend_label",
    "trend_slope",
]

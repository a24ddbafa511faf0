"""Rounding rules.

Two rounding rules meet in these jobs and they disagree on values such as
1.05, so both are kept:

* ``half_even``: round half to even on the double ``x * 10**k`` (what NumPy
  does).  Spark's ``rint`` is exactly that.
* ``nearest_decimal``: the decimal with ``k`` places nearest to the exact
  binary value of the double (what Python's ``round`` does).  Spark's
  ``round``/``bround`` first turn the double into its shortest decimal text
  and so round 1.05 to 1.1/1.0 by the text, not by the binary value.
  ``format_number`` rounds the exact value, so it is used and read back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(x: Column, places: int) -> Column:
    """Round a double half-to-even on ``x * 10**places``."""
    scale = float(10**places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def nearest_decimal(x: Column, places: int = 1) -> Column:
    """The ``places``-decimal value nearest to the double ``x``."""
    text = F.format_number(x.cast("double"), places)
    return F.regexp_replace(text, ",", "").cast("double")


def whole_number_text(x: Column) -> Column:
    """Half-even whole number of a double as plain text, without separators."""
    return F.rint(x.cast("double")).cast("long").cast("string")

"""Sales trend rule.

A series ``y`` at positions ``x = 0..n-1`` is labelled by the sign of its
least-squares slope against a threshold of 0.5 units per day.  With
``z = 2*Σxy - (n-1)*Σy`` the slope is ``6z / (n(n²-1))``, so the label can be
decided on exact integers: rising if ``12z > n(n²-1)``, falling if
``12z < -n(n²-1)``.  That keeps a slope of exactly ±0.5 stable instead of
leaving it to floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Trend labels: fewer than five points, rising, falling, flat.
SHORT = "Stable"
RISING = "↑ Rising"
FALLING = "↓ Falling"
FLAT = "→ Stable"

#: Series shorter than this are too short to label.
MIN_POINTS = 5


def _z(n: Column, sum_xy: Column, sum_y: Column) -> Column:
    return F.lit(2) * sum_xy - (n - F.lit(1)) * sum_y


def trend_label(n: Column, sum_xy: Column, sum_y: Column) -> Column:
    """Trend label from the count, Σxy and Σy of a series (all integers)."""
    n = n.cast("decimal(38,0)")
    z12 = F.lit(12) * _z(n, sum_xy.cast("decimal(38,0)"), sum_y.cast("decimal(38,0)"))
    bound = n * (n * n - F.lit(1))
    return (
        F.when(n < F.lit(MIN_POINTS), F.lit(SHORT))
        .when(z12 > bound, F.lit(RISING))
        .when(z12 < -bound, F.lit(FALLING))
        .otherwise(F.lit(FLAT))
    )


def trend_slope(n: Column, sum_xy: Column, sum_y: Column) -> Column:
    """Least-squares slope of y on x = 0..n-1; null for fewer than two points."""
    nd = n.cast("double")
    z = F.lit(2.0) * sum_xy.cast("double") - (nd - F.lit(1.0)) * sum_y.cast("double")
    return F.when(n >= F.lit(2), F.lit(6.0) * z / (nd * (nd * nd - F.lit(1.0))))

"""Moving-average demand forecast and sales trend.

The series of a product is its daily units ordered by date; offsets count
rows, not calendar days, and days without a line are not filled.  A single
window (row number from the latest day) feeds one aggregate per product:
the mean and deviation of the last ``n`` rows and the integer sums the trend
rule needs.  Spark reuses the window's partitioning for the aggregate, so the
forecast costs one shuffle of the daily series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import half_even, trend_label, trend_slope
from stockpulse.policy import DEFAULT_POLICY, Policy

FORECAST_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "forecast_daily",
    "forecast_7d",
    "forecast_14d",
    "demand_std",
    "trend",
]

MOVING_AVERAGE_MODEL = "Moving Average (7-day)"


def series_sums(daily: DataFrame, last_rows: int) -> DataFrame:
    """Per product: n, Σy, Σxy (x = 0..n-1 by date) and the last ``last_rows`` values' stats.

    ``daily`` has ``product_id, date, units`` with one row per product and
    date, and optionally ``first`` (see ``daily_units``), in which case the
    product's earliest name and category come along as ``name``.
    """
    w = Window.partitionBy("product_id").orderBy(F.col("date").desc())
    ranked = daily.withColumn("rn", F.row_number().over(w))
    y = F.col("units")
    recent = F.col("rn") <= F.lit(last_rows)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sum_y"),
        # x = n - rn, so Σxy = nΣy - Σ rn·y
        F.sum(F.col("rn") * y).alias("sum_rn_y"),
        F.avg(F.when(recent, y)).alias("recent_mean"),
        F.stddev_samp(F.when(recent, y)).alias("recent_std"),
    ]
    if "first" in daily.columns:
        aggs.append(F.min_by(F.col("first"), F.col("date")).alias("name"))
    return ranked.groupBy("product_id").agg(*aggs).withColumn(
        "sum_xy", F.col("n") * F.col("sum_y") - F.col("sum_rn_y")
    )


def moving_average(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Seven-row moving-average forecast and whole-history trend per product.

    ``daily`` is ``daily_units(lines)``.  With its ``first``, names and
    categories come from each product's earliest line; without it, the
    result has neither.
    """
    s = series_sums(daily, policy.moving_average_rows)
    names = [F.col(f"name.{c}").alias(c) for c in ("product_name", "category") if "name" in s.columns]
    m = F.col("recent_mean")
    return s.select(
        "product_id",
        *names,
        half_even(m, 2).alias("forecast_daily"),
        half_even(m * F.lit(7.0), 1).alias("forecast_7d"),
        half_even(m * F.lit(14.0), 1).alias("forecast_14d"),
        half_even(F.coalesce(F.col("recent_std"), F.lit(0.0)), 2).alias("demand_std"),
        trend_label(F.col("n"), F.col("sum_xy"), F.col("sum_y")).alias("trend"),
    )


def product_trends(daily: DataFrame) -> DataFrame:
    """Trend label and fitted slope of every product's whole series."""
    s = series_sums(daily.select("product_id", "date", "units"), 1)
    return s.select(
        "product_id",
        F.col("n").cast("long").alias("days"),
        trend_slope(F.col("n"), F.col("sum_xy"), F.col("sum_y")).alias("slope"),
        trend_label(F.col("n"), F.col("sum_xy"), F.col("sum_y")).alias("trend"),
    )


def top_demand(forecast: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the largest ``forecast_7d`` (ties by product id)."""
    top = forecast.orderBy(F.col("forecast_7d").desc(), F.col("product_id")).limit(n)
    w = Window.orderBy(F.col("forecast_7d").desc(), F.col("product_id"))
    # ``top`` holds at most n rows, so this global window is bounded.
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "product_id",
        "product_name",
        "forecast_7d",
        "trend",
    )


def trend_report(forecast: DataFrame) -> DataFrame:
    """Every forecast product, highest weekly demand first."""
    return forecast.select(
        "product_id", "product_name", "category", "forecast_daily", "forecast_7d", "trend"
    ).orderBy(F.col("forecast_7d").desc(), F.col("product_id"))

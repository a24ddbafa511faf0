"""Approximate distribution and distinct-count reports for very large histories.

Both use mergeable sketches (Spark's ``percentile_approx`` and HyperLogLog++
``approx_count_distinct``), so partial aggregates are built map-side and only
fixed-size sketches cross the shuffle, whatever the number of product-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 1000
#: Relative standard deviation of the distinct-product sketch.
DISTINCT_RSD = 0.01


def daily_units_quantiles(daily: DataFrame) -> DataFrame:
    """Per category: product-day count and approximate p50, p90, p99 of daily units.

    ``daily`` has one row per product and date with ``category`` and ``units``.
    """
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        daily.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_days"), q.alias("q"))
        .select(
            "category",
            "product_days",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def products_sold_per_day(lines: DataFrame) -> DataFrame:
    """Per date: approximate count of products with positive summed units, exact line count.

    ``lines`` holds each line id once.
    """
    per_product = lines.groupBy("date", "product_id").agg(
        F.sum(F.coalesce(F.col("units_sold"), F.lit(0))).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    sold = F.when(F.col("units") > 0, F.col("product_id"))
    return per_product.groupBy("date").agg(
        F.approx_count_distinct(sold, DISTINCT_RSD).alias("products_sold"),
        F.sum("lines").cast("long").alias("lines"),
    )

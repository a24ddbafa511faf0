"""Forecast and restock jobs over the stored tables.

Each job takes the folder holding the input tables and returns a DataFrame;
jobs that keep a table also write it (see ``save_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import forecast as fc_ops
from stockpulse.operators import restock as rs_ops
from stockpulse.plans.common import as_of_value, inventory, moving_average_of_lines, sales_lines, unit_series
from stockpulse.policy import DEFAULT_POLICY
from stockpulse.sources.tables import write_partition


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving-average forecast and trend for every product with sales."""
    return moving_average_of_lines(sales_lines(spark, data_dir), DEFAULT_POLICY)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving-average forecast without product names, for jobs that take those from the inventory."""
    return fc_ops.moving_average(unit_series(spark, data_dir), DEFAULT_POLICY)


def restock_plan(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What to order today, ranked by urgency, from the moving-average forecast."""
    a = as_of_value(as_of)
    fc = demand_forecast(spark, data_dir)
    return rs_ops.order_plan(rs_ops.restock_plan(inventory(spark, data_dir), fc, a))


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history trend label and slope per product."""
    return fc_ops.product_trends(unit_series(spark, data_dir))


def top_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen products with the highest seven-day forecast."""
    return fc_ops.top_demand(moving_average_forecast(spark, data_dir))


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast product with its forecast and trend, highest weekly demand first."""
    return fc_ops.trend_report(moving_average_forecast(spark, data_dir))


def restock_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Header of the restock tab: items, urgent items, cost, units, zero-unit rows."""
    return rs_ops.restock_summary(restock_plan(spark, data_dir, as_of))


def restock_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The restock plan under display names."""
    return rs_ops.restock_report(restock_plan(spark, data_dir, as_of))


def top_restock(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The fifteen most urgent plan rows, by order cost."""
    return rs_ops.top_restock(restock_plan(spark, data_dir, as_of))


def restock_cost_by_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Order budget per category and urgency."""
    return rs_ops.restock_cost_by_category(restock_plan(spark, data_dir, as_of))


def save_restock_plan(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> DataFrame:
    """Write the plan table for the as-of date under ``out_dir``, replacing an earlier run for that date."""
    a = as_of_value(as_of)
    write_partition(restock_plan(spark, data_dir, a), out_dir, "as_of_date", a.day.isoformat())
    return spark.read.parquet(out_dir).filter(F.col("as_of_date") == F.lit(a.day)).drop("as_of_date")


def save_forecast(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> DataFrame:
    """Store the moving-average forecast for later restock runs, one partition per as-of date."""
    a = as_of_value(as_of)
    write_partition(moving_average_forecast(spark, data_dir), out_dir, "as_of_date", a.day.isoformat())
    return spark.read.parquet(out_dir).filter(F.col("as_of_date") == F.lit(a.day)).drop("as_of_date")

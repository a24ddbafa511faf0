"""Shared first steps of the jobs: the current inventory and the clean sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.functions import AsOf
from stockpulse.operators.inventory import current_inventory
from stockpulse.operators.sales import (
    CORE_COLUMNS,
    UNIT_COLUMNS,
    daily_units,
    distinct_lines,
    recent_lines,
)
from stockpulse.operators.forecast import moving_average
from stockpulse.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from stockpulse.sources.tables import read_sales_history, read_stock_snapshot


def inventory(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The stock snapshot reduced to its latest row per product, keeping ``columns`` (default all)."""
    return current_inventory(read_stock_snapshot(spark, data_dir), columns)


def sales_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The sales feed with each line id once, keeping ``columns`` (default: the core ones)."""
    return distinct_lines(read_sales_history(spark, data_dir), columns or CORE_COLUMNS)


def recent_sales_lines(
    spark: SparkSession, data_dir: str, as_of: AsOf, days: int, columns: list[str]
) -> DataFrame:
    """Distinct lines of the last ``days`` days; the date filter reaches the Parquet scan."""
    raw = read_sales_history(spark, data_dir)
    return distinct_lines(recent_lines(raw, as_of.window_start(days)), columns)


def unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product and date, without names: the scan reads only line id, date, product and units."""
    return daily_units(sales_lines(spark, data_dir, UNIT_COLUMNS), with_first=False)


def as_of_value(as_of) -> AsOf:
    return AsOf.parse(DEFAULT_AS_OF if as_of is None else as_of)


def moving_average_of_lines(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Moving-average forecast of a frame of distinct sales lines."""
    return moving_average(daily_units(lines), policy)

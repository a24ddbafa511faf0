"""Jobs for buyers: revenue classes, lead times, expected write-offs and stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import buying
from stockpulse.operators.sales import REVENUE_COLUMNS
from stockpulse.plans.common import as_of_value, inventory, sales_lines
from stockpulse.plans.planning import demand_forecast
from stockpulse.plans.uploads import parsed_uploads
from stockpulse.sources.tables import read_upload_archive
from stockpulse.sources.uploads import file_rows


def revenue_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue into classes A, B and C."""
    return buying.revenue_classes(sales_lines(spark, data_dir, ["product_id", *REVENUE_COLUMNS]))


def supplier_lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead times of the snapshot against those recorded in all uploads, archived ones included."""
    parsed = parsed_uploads(spark, data_dir, "inventory")
    stamps = parsed.verdicts.where("accepted").select("file_id", "uploaded_at")
    columns = ["product_id", "lead_time_days", "uploaded_at"]
    recent = file_rows(parsed).join(stamps, "file_id").select(columns)
    records = read_upload_archive(spark, data_dir).select(columns).unionByName(recent)
    return buying.lead_time_drift(inventory(spark, data_dir, ["lead_time_days"]), records)


def expiry_write_off_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Units expected to expire unsold, and what they cost."""
    columns = ["product_name", "category", "current_stock", "avg_daily_sales", "cost_price", "expiry_date"]
    stock = inventory(spark, data_dir, columns)
    return buying.expiry_write_offs(stock, demand_forecast(spark, data_dir), as_of_value(as_of))


def stock_cover_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per category at forecast demand."""
    stock = inventory(spark, data_dir, ["category", "current_stock", "avg_daily_sales", "cost_price"])
    return buying.cover_by_category(stock, demand_forecast(spark, data_dir))

"""Export jobs: inventory and sales slices as CSV files that read back unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.inventory import INVENTORY_COLUMNS, with_stock_status
from stockpulse.plans.common import inventory, sales_lines
from stockpulse.sources.export import export_csv
from stockpulse.workspace import job_folder

_ALL = (None, "All", "all")

SALES_EXPORT_COLUMNS = [
    "line_id",
    "date",
    "product_id",
    "product_name",
    "category",
    "units_sold",
    "cost_price",
    "selling_price",
    "revenue",
    "profit",
    "is_weekend",
]


def inventory_slice(inv: DataFrame, category: str | None = None) -> DataFrame:
    """Inventory rows of one category (exact text; all for ``None``) with status and value."""
    rows = inv if category in _ALL else inv.filter(F.col("category") == F.lit(category))
    cols = [c for c in INVENTORY_COLUMNS if c != "updated_at"]
    return with_stock_status(rows).select(*cols, "status", "stock_value")


def sales_slice(
    lines: DataFrame, category: str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Distinct sales lines of one category and, when both ends are given, a date range."""
    rows = lines if category in _ALL else lines.filter(F.col("category") == F.lit(category))
    if start is not None and end is not None:
        rows = rows.filter(F.col("date").between(F.lit(start), F.lit(end)))
    return rows.select(*SALES_EXPORT_COLUMNS)


def export_inventory_slice(
    spark: SparkSession, data_dir: str, category: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the inventory slice as a headered CSV folder and return it read back."""
    path = job_folder(spark, "inventory_export", out_dir)
    return export_csv(inventory_slice(inventory(spark, data_dir), category), path)


def export_sales_slice(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the sales slice as a headered CSV folder and return it read back."""
    lines = sales_lines(spark, data_dir, SALES_EXPORT_COLUMNS)
    path = job_folder(spark, "sales_export", out_dir)
    return export_csv(sales_slice(lines, category, start, end), path)

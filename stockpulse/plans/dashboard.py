"""Dashboard jobs: stock health, KPIs, risks and the grouped reports behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import approx, audit
from stockpulse.operators import inventory as inv_ops
from stockpulse.operators import kpis, revisions
from stockpulse.operators import risks as risk_ops
from stockpulse.operators.inventory import nan_to_null, stock_status_expr, stock_value
from stockpulse.operators.sales import (
    AMOUNT_COLUMNS,
    MONEY_COLUMNS,
    REVENUE_COLUMNS,
    daily_category_units,
    revenue_lines,
    spread,
)
from stockpulse.operators.sales import daily_product_sales as daily_sales_op
from stockpulse.operators.sales import enrich_sales as enrich
from stockpulse.plans.common import as_of_value, inventory, recent_sales_lines, sales_lines, unit_series
from stockpulse.plans.planning import demand_forecast
from stockpulse.policy import DEFAULT_POLICY
from stockpulse.sources.tables import read_sales_history, read_stock_snapshot, write_partition, write_partitions

# -- inventory ---------------------------------------------------------------


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: its latest snapshot row."""
    return inventory(spark, data_dir)


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's stock status and stock value."""
    return inv_ops.stock_status(inventory(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per stock status."""
    return kpis.status_counts(inventory(spark, data_dir, ["current_stock", "reorder_point", "max_stock"]))


def value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value per category."""
    return kpis.value_by_category(inventory(spark, data_dir, ["category", "current_stock", "cost_price"]))


def out_of_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with no stock left."""
    return kpis.out_of_stock_list(inventory(spark, data_dir))


def low_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at or below their reorder point with days of stock left."""
    return kpis.low_stock_list(inventory(spark, data_dir))


def attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-stock products, then the first six low-stock products."""
    return kpis.attention_list(inventory(spark, data_dir))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin percentage per product."""
    return inv_ops.product_margins(inventory(spark, data_dir))


def fill_stock_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder points and maximum stock filled from the planning rule where missing."""
    return inv_ops.fill_stock_policy(inventory(spark, data_dir)).select(
        "product_id",
        "avg_daily_sales",
        "lead_time_days",
        "reorder_point",
        "max_stock",
        "reorder_filled",
        "max_filled",
    )


def duplicate_inventory_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once in the snapshot."""
    return audit.duplicate_inventory_products(read_stock_snapshot(spark, data_dir))


def inventory_quality_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Snapshot rows failing each data-quality check."""
    return audit.inventory_quality_report(read_stock_snapshot(spark, data_dir), as_of_value(as_of))


# -- KPIs and risks ----------------------------------------------------------


def inventory_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The KPI record of the dashboard header."""
    a = as_of_value(as_of)
    recent = recent_sales_lines(spark, data_dir, a, DEFAULT_POLICY.recent_days, AMOUNT_COLUMNS)
    inv = inventory(spark, data_dir, ["current_stock", "reorder_point", "cost_price", "expiry_date"])
    return kpis.dashboard_kpis(inv, recent, a)


def formatted_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """KPI cards with money in the short currency style."""
    return kpis.formatted_kpis(inventory_kpis(spark, data_dir, as_of))


def detect_risks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dead, expiring and overstocked products with level, money at stake and a sentence."""
    cols = ["product_name", "category", "current_stock", "cost_price", "expiry_date", "last_sold_date", "max_stock"]
    return risk_ops.detect_risks(inventory(spark, data_dir, cols), as_of_value(as_of))


def risks_of_type(spark: SparkSession, data_dir: str, risk_type: str = "All", as_of=None) -> DataFrame:
    """The risk table filtered to one type."""
    return risk_ops.risks_of_type(detect_risks(spark, data_dir, as_of), risk_type)


def risk_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Items and money at risk per risk type."""
    return risk_ops.risk_summary(detect_risks(spark, data_dir, as_of))


def risk_hierarchy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Risk counts by type, level and product name."""
    return risk_ops.risk_hierarchy(detect_risks(spark, data_dir, as_of))


def category_health(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per category: status counts, stock value, open risks and last-week revenue."""
    a = as_of_value(as_of)
    inv = inventory(spark, data_dir)
    cat = inv.filter(F.col("category").isNotNull())
    status = stock_status_expr()
    stock_part = cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(status == inv_ops.OUT_OF_STOCK).alias("out_of_stock"),
        F.count_if(status == inv_ops.LOW_STOCK).alias("low_stock"),
        F.count_if(status == inv_ops.OVERSTOCK).alias("overstock"),
        F.coalesce(F.sum(stock_value(cat)), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("stock_value"),
    )
    risk_part = (
        risk_ops.detect_risks(cat, a)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("risks"))
    )
    recent = recent_sales_lines(spark, data_dir, a, DEFAULT_POLICY.recent_days, ["product_id", *REVENUE_COLUMNS])
    # Sales are reduced to one row per product before meeting the inventory.
    per_product = revenue_lines(recent, "product_id").groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    revenue_part = (
        per_product.join(cat.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue_7d"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        stock_part.join(risk_part, "category", "left")
        .join(revenue_part, "category", "left")
        .select(
            "category",
            "products",
            "out_of_stock",
            "low_stock",
            "overstock",
            "stock_value",
            F.coalesce(F.col("risks"), F.lit(0).cast("long")).alias("risks"),
            F.coalesce(F.col("revenue_7d"), zero).alias("revenue_7d"),
        )
    )


def forecast_vs_planner_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand against the planner's rate for each stocked product."""
    fc = demand_forecast(spark, data_dir).select("product_id", "forecast_daily")
    inv = inventory(spark, data_dir, ["avg_daily_sales"]).select(
        "product_id", nan_to_null(F.col("avg_daily_sales")).alias("planner_rate")
    )
    j = inv.join(fc, "product_id")
    rate = F.col("planner_rate")
    return j.select(
        "product_id",
        "planner_rate",
        "forecast_daily",
        (F.col("forecast_daily") - rate).alias("difference"),
        F.when(rate.isNotNull() & (rate != 0), F.col("forecast_daily") / rate).alias("ratio"),
    )


# -- sales -------------------------------------------------------------------


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and date: units, revenue, profit and line count."""
    return daily_sales_op(sales_lines(spark, data_dir, MONEY_COLUMNS))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with revenue, profit and weekend flag filled in."""
    cols = ["date", "product_id", "units_sold", "cost_price", "selling_price", "revenue", "profit", "is_weekend"]
    lines = sales_lines(spark, data_dir, cols)
    return enrich(lines).select(
        "line_id", "date", "product_id", "units_sold", "revenue", "profit", F.col("is_weekend").cast("int")
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and profit per day over the whole history."""
    return kpis.daily_totals(sales_lines(spark, data_dir, ["date", *AMOUNT_COLUMNS]))


def restated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per day as first reported and as they are now."""
    return revisions.restated_daily_totals(sales_lines(spark, data_dir, ["date", "recorded_at", *AMOUNT_COLUMNS]))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product sold far more or less than in the thirty days before."""
    return revisions.unusual_days(spread(unit_series(spark, data_dir), "product_id"))


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product and date with the product's category."""
    return daily_category_units(sales_lines(spark, data_dir, ["date", "product_id", "category", "units_sold"]))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per product-day by category and weekday."""
    return kpis.weekday_profile(category_series(spark, data_dir))


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories offered by the explorer filter, for inventory and for sales."""
    return kpis.category_list(read_stock_snapshot(spark, data_dir), read_sales_history(spark, data_dir))


def sales_extent(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Line count and date range of the sales lines of one category (all by default)."""
    lines = sales_lines(spark, data_dir, ["date", "product_id", "category"])
    if category not in (None, "All", "all"):
        lines = lines.filter(F.col("category") == F.lit(category))
    return kpis.sales_extent(lines)


def revenue_by_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last-seven-days revenue per category and its share."""
    a = as_of_value(as_of)
    columns = ["category", *REVENUE_COLUMNS]
    return kpis.revenue_by_category(recent_sales_lines(spark, data_dir, a, DEFAULT_POLICY.recent_days, columns))


def redelivered_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines delivered more than once."""
    return audit.redelivered_sales_lines(read_sales_history(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per sender and arrival lag in days."""
    lines = sales_lines(spark, data_dir, ["date", "units_sold", "source", "recorded_at"])
    return audit.late_arrival_report(lines)


def renamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose lines carry more than one name."""
    return audit.renamed_products(sales_lines(spark, data_dir, ["date", "product_id", "product_name"]))


def sales_without_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that sell but have no snapshot row."""
    lines = sales_lines(spark, data_dir, ["date", "product_id", "units_sold"])
    return audit.sales_without_inventory(lines, read_stock_snapshot(spark, data_dir))


def unsold_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocked products without any sales line."""
    return audit.unsold_inventory(inventory(spark, data_dir), read_sales_history(spark, data_dir))


def last_sold_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recorded last-sold date against the feed's last day with units sold."""
    daily = unit_series(spark, data_dir)
    return audit.last_sold_reconciliation(inventory(spark, data_dir), daily, as_of_value(as_of))


def approx_daily_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily units per product, by category."""
    return approx.daily_units_quantiles(category_series(spark, data_dir))


def approx_products_sold_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products sold per day, with the exact line count."""
    return approx.products_sold_per_day(sales_lines(spark, data_dir, ["date", "product_id", "units_sold"]))


def save_daily_product_sales(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the daily product table partitioned by date (re-runs replace the dates they cover)."""
    write_partitions(daily_product_sales(spark, data_dir), out_dir, ["date"])
    return spark.read.parquet(out_dir)


def save_risks(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> DataFrame:
    """Write the risk table for the as-of date, replacing an earlier run for that date."""
    a = as_of_value(as_of)
    write_partition(detect_risks(spark, data_dir, a), out_dir, "as_of_date", a.day.isoformat())
    return spark.read.parquet(out_dir).filter(F.col("as_of_date") == F.lit(a.day)).drop("as_of_date")

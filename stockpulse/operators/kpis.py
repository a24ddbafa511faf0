"""Dashboard figures: KPI record and the small grouped reports.

All of these are partial/final aggregates; the largest output is one row per
category, weekday or date.  Shares of a total join a provably one-row
aggregate instead of using an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import AsOf, currency_text, days_until_expiry
from stockpulse.operators.inventory import days_of_stock, stock_status_expr, stock_value
from stockpulse.operators.ordering import with_position
from stockpulse.operators.sales import money_lines, revenue_lines
from stockpulse.policy import DEFAULT_POLICY, Policy

_MONEY = "decimal(38,2)"
def _zero():
    return F.lit(0).cast(_MONEY)

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def inventory_kpis(inv: DataFrame, as_of: AsOf, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock-health counts and stock value as one row."""
    left = days_until_expiry(F.col("expiry_date"), as_of)
    return inv.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("current_stock") == 0).alias("out_of_stock"),
        F.count_if(F.col("current_stock") <= F.col("reorder_point")).alias("low_stock"),
        F.coalesce(F.sum(stock_value(inv)), _zero()).cast(_MONEY).alias("total_stock_value"),
        F.count_if(left.between(0, policy.expiry_alert_days)).alias("expiry_critical"),
    )


def sales_kpis(recent: DataFrame) -> DataFrame:
    """Revenue, profit and units over recent distinct lines as one row (0 when empty)."""
    m = money_lines(recent)
    return m.agg(
        F.coalesce(F.sum("revenue"), _zero()).cast(_MONEY).alias("revenue_7d"),
        F.coalesce(F.sum("profit"), _zero()).cast(_MONEY).alias("profit_7d"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_7d"),
    )


def dashboard_kpis(inv: DataFrame, recent: DataFrame, as_of: AsOf, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The KPI record: both one-row aggregates side by side."""
    k = inventory_kpis(inv, as_of, policy).crossJoin(sales_kpis(recent))
    return k.select(
        "total_products",
        "out_of_stock",
        "low_stock",
        "total_stock_value",
        "revenue_7d",
        "profit_7d",
        "units_7d",
        "expiry_critical",
    )


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """KPI cards: counts plus stock value and revenue in the short currency style."""
    return kpis.select(
        "total_products",
        "out_of_stock",
        "low_stock",
        "expiry_critical",
        currency_text(F.col("total_stock_value")).alias("stock_value_text"),
        currency_text(F.col("revenue_7d")).alias("revenue_7d_text"),
    )


def status_counts(inv: DataFrame) -> DataFrame:
    """Products per stock status, largest first (ties by status)."""
    return (
        inv.select(stock_status_expr().alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("products").desc(), F.col("status"))
    )


def value_by_category(inv: DataFrame) -> DataFrame:
    """Stock value and product count per non-null category, ascending by value."""
    return (
        inv.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(stock_value(inv)), _zero()).cast(_MONEY).alias("stock_value"),
            F.count(F.lit(1)).alias("products"),
        )
        .orderBy("stock_value", "category")
    )


def revenue_by_category(recent: DataFrame) -> DataFrame:
    """Recent revenue per non-null category and its share of the total."""
    by_cat = (
        revenue_lines(recent, "category")
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("revenue").cast(_MONEY).alias("revenue"))
    )
    total = by_cat.agg(F.sum("revenue").alias("total"))
    share = F.when(F.col("total") != 0, F.col("revenue").cast("double") / F.col("total").cast("double"))
    # ``total`` is a global aggregate: exactly one row, safe to broadcast.
    return by_cat.crossJoin(F.broadcast(total)).select("category", "revenue", share.alias("share"))


def out_of_stock_list(inv: DataFrame) -> DataFrame:
    """Products with exactly zero stock, by product id."""
    return (
        inv.filter(F.col("current_stock") == 0)
        .select("product_id", "product_name", "category", "current_stock", "lead_time_days", "reorder_point")
        .orderBy("product_id")
    )


def low_stock_list(inv: DataFrame) -> DataFrame:
    """Products with 0 < stock <= reorder point and their days of stock at the planner's rate."""
    return (
        inv.filter((F.col("current_stock") > 0) & (F.col("current_stock") <= F.col("reorder_point")))
        .select(
            "product_id",
            "product_name",
            "category",
            "current_stock",
            "reorder_point",
            "avg_daily_sales",
            days_of_stock(F.col("current_stock"), F.col("avg_daily_sales")).alias("days_of_stock"),
        )
        .orderBy("product_id")
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Revenue, units and profit per date over all distinct lines, by date."""
    return (
        money_lines(lines)
        .groupBy("date")
        .agg(
            F.sum("revenue").cast(_MONEY).alias("revenue"),
            F.sum("units_sold").cast("long").alias("units"),
            F.sum("profit").cast(_MONEY).alias("profit"),
        )
        .orderBy("date")
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean daily units per product-day by category and weekday."""
    return (
        daily.filter(F.col("category").isNotNull())
        .groupBy("category", F.weekday("date").alias("weekday_no"))
        .agg(F.avg("units").alias("avg_units"), F.count(F.lit(1)).alias("product_days"))
        .select(
            "category",
            F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday_no") + 1).alias("weekday"),
            F.col("weekday_no").cast("int").alias("weekday_no"),
            "avg_units",
            "product_days",
        )
        .orderBy("category", "weekday_no")
    )


def category_list(snapshot: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct non-null categories of inventory and of sales, sorted by source then text."""
    inv = snapshot.select(F.lit("inventory").alias("source"), "category")
    sal = sales.select(F.lit("sales").alias("source"), "category")
    both = inv.unionByName(sal).filter(F.col("category").isNotNull()).distinct()
    # Binary order of the UTF-8 text, independent of any collation setting.
    return both.orderBy("source", F.encode("category", "UTF-8"))


def sales_extent(lines: DataFrame) -> DataFrame:
    """Line count, first and last date and product count of a slice of distinct lines."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("product_id").alias("products"),
    )


def attention_list(inv: DataFrame, low_rows: int = 6) -> DataFrame:
    """Every out-of-stock product by id, then the first ``low_rows`` low-stock products.

    Out-of-stock rows are numbered by ``with_position`` (a distributed
    numbering); the low-stock part holds at most ``low_rows`` rows.
    """
    cols = ["product_id", "product_name", "kind", "current_stock", "lead_time_days", "reorder_point", "days_of_stock"]
    out = inv.filter(F.col("current_stock") == 0).select(
        *cols[:2],
        F.lit("Out of Stock").alias("kind"),
        *cols[3:6],
        F.lit(None).cast("double").alias("days_of_stock"),
    )
    out_pos = with_position(out, ["product_id"])
    n_out = out.agg(F.count(F.lit(1)).alias("n_out"))
    low = (
        inv.filter((F.col("current_stock") > 0) & (F.col("current_stock") <= F.col("reorder_point")))
        .orderBy("product_id")
        .limit(low_rows)
        .select(
            *cols[:2],
            F.lit("Low Stock").alias("kind"),
            *cols[3:6],
            days_of_stock(F.col("current_stock"), F.col("avg_daily_sales")).alias("days_of_stock"),
        )
    )
    # At most ``low_rows`` rows: this global window and the one-row count are bounded.
    low_pos = (
        low.withColumn("_i", F.row_number().over(Window.orderBy("product_id")))
        .crossJoin(F.broadcast(n_out))
        .withColumn("position", F.col("n_out") + F.col("_i"))
    )
    return (
        out_pos.select(F.col("position").cast("long").alias("position"), *cols)
        .unionByName(low_pos.select(F.col("position").cast("long").alias("position"), *cols))
        .orderBy("position")
    )

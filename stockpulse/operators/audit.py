"""Data-quality and reconciliation reports over the snapshot and the sales feed.

They find what would otherwise break or distort the stock jobs: repeated
snapshot rows, redelivered or late sales lines, renamed products, products
present on one side only, and last-sold dates that disagree with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import AsOf, utc_date
from stockpulse.operators.inventory import nan_to_null, stock_value

def _count():
    return F.count(F.lit(1))


def duplicate_inventory_products(snapshot: DataFrame) -> DataFrame:
    """Product ids listed in more than one snapshot row, with how they differ."""
    return (
        snapshot.groupBy("product_id")
        .agg(
            _count().alias("row_count"),
            F.countDistinct("updated_at").alias("versions"),
            F.countDistinct("current_stock").alias("stock_values"),
            F.max("updated_at").alias("latest_updated_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def inventory_quality_report(snapshot: DataFrame, as_of: AsOf) -> DataFrame:
    """Number of snapshot rows (copies included) failing each check, one row per check."""
    stock = F.col("current_stock")
    avg = F.col("avg_daily_sales")
    checks = [
        ("null_stock", stock.isNull()),
        ("negative_stock", stock < 0),
        ("bad_demand", avg.isNull() | F.isnan(avg)),
        ("zero_demand", nan_to_null(avg) == 0),
        ("null_lead_time", F.col("lead_time_days").isNull()),
        ("null_price", F.col("cost_price").isNull() | F.col("selling_price").isNull()),
        ("price_below_cost", F.col("selling_price") < F.col("cost_price")),
        ("null_reorder_point", F.col("reorder_point").isNull()),
        ("null_max_stock", F.col("max_stock").isNull()),
        ("zero_max_stock", F.col("max_stock") == 0),
        ("expired", F.col("expiry_date") < as_of.day_lit()),
    ]
    per_product = snapshot.groupBy("product_id").agg(
        _count().alias("n"), *[F.count_if(cond).alias(name) for name, cond in checks]
    )
    totals = per_product.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in checks],
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("repeated_product"),
    )
    names = [name for name, _ in checks] + ["repeated_product"]
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows")) for n in names])
    return totals.select(F.inline(rows))


def redelivered_sales_lines(sales: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with their copy count and sender."""
    return (
        sales.groupBy("line_id", "source", "batch_id", "date")
        .agg(_count().alias("copies"))
        .filter(F.col("copies") > 1)
        .select("line_id", "copies", "source", "batch_id", "date")
    )


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Lines and units per sender and days between sale date and arrival (UTC date)."""
    lag = F.datediff(utc_date(F.col("recorded_at")), F.col("date"))
    return lines.groupBy("source", lag.alias("lag_days")).agg(
        _count().alias("lines"),
        F.coalesce(F.sum(F.coalesce(F.col("units_sold"), F.lit(0))), F.lit(0)).cast("long").alias("units"),
    )


def renamed_products(lines: DataFrame) -> DataFrame:
    """Products whose lines carry two or more distinct names (compared exactly)."""
    named = lines.filter(F.col("product_name").isNotNull())
    order = F.struct("date", "line_id")
    return (
        named.groupBy("product_id")
        .agg(
            F.countDistinct("product_name").alias("names"),
            F.min_by("product_name", order).alias("first_name"),
            F.max_by("product_name", order).alias("last_name"),
        )
        .filter(F.col("names") >= 2)
    )


def sales_without_inventory(lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Products that have sales lines but no snapshot row.

    Lines are first reduced to one row per product (partial aggregation), so
    the anti-join only ever sees per-product rows on both sides.
    """
    per_product = lines.groupBy("product_id").agg(
        _count().alias("lines"),
        F.sum(F.coalesce(F.col("units_sold"), F.lit(0))).cast("long").alias("units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    stocked = snapshot.select("product_id").distinct()
    return per_product.join(stocked, "product_id", "left_anti")


def unsold_inventory(inv: DataFrame, sales: DataFrame) -> DataFrame:
    """Stocked products with no sales line at all, and the capital they tie up."""
    sold = sales.select("product_id").distinct()
    return inv.join(sold, "product_id", "left_anti").select(
        "product_id",
        "product_name",
        "category",
        "current_stock",
        stock_value(inv).alias("stock_value"),
        "last_sold_date",
    )


def last_sold_reconciliation(inv: DataFrame, daily: DataFrame, as_of: AsOf) -> DataFrame:
    """Recorded last-sold date against the last day the feed shows units sold.

    ``daily`` has ``product_id, date, units`` (units summed over distinct lines).
    """
    d = as_of.day_lit()
    history = (
        daily.filter((F.col("units") > 0) & (F.col("date") <= d))
        .groupBy("product_id")
        .agg(F.max("date").alias("history_last_sold"))
    )
    j = inv.select("product_id", "last_sold_date").join(history, "product_id", "left")
    return j.select(
        "product_id",
        "last_sold_date",
        "history_last_sold",
        F.datediff(d, F.col("last_sold_date")).alias("idle_recorded"),
        F.datediff(d, F.col("history_last_sold")).alias("idle_history"),
        (F.col("last_sold_date") == F.col("history_last_sold")).alias("agrees"),
    )

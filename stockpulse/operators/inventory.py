"""Inventory (stock snapshot) operators.

The snapshot's key is not enforced: a product may be listed twice, either as
an exact copy or re-entered later with other values.  ``current_inventory``
keeps the latest row per product and every other inventory job reads through
it.  It is a single aggregate with ``max_by`` so Spark combines rows
map-side before the shuffle by ``product_id``; no window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import nearest_decimal
from stockpulse.policy import DEFAULT_POLICY, Policy

INVENTORY_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "current_stock",
    "avg_daily_sales",
    "cost_price",
    "selling_price",
    "lead_time_days",
    "expiry_date",
    "last_sold_date",
    "reorder_point",
    "max_stock",
    "updated_at",
]

OUT_OF_STOCK = "Out of Stock"
LOW_STOCK = "Low Stock"
OVERSTOCK = "Overstock"
HEALTHY = "Healthy"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, because Spark orders NaN above every number."""
    return F.when(~F.isnan(c), c)


def current_inventory(snapshot: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per product id: the row with the latest ``updated_at``.

    Rows equal in product id and ``updated_at`` are copies, so the pick is
    unique.  A NaN ``avg_daily_sales`` becomes null.  ``columns`` limits the
    kept columns (all by default); since the latest row is carried as one
    struct, naming only the needed columns is what lets the scan prune the
    rest.
    """
    wanted = columns or INVENTORY_COLUMNS
    rest = [c for c in INVENTORY_COLUMNS if c != "product_id" and c in wanted]
    latest = snapshot.groupBy("product_id").agg(
        F.max_by(F.struct(*rest), F.col("updated_at")).alias("r")
    )
    return latest.select(
        "product_id",
        *[
            (nan_to_null(F.col(f"r.{c}")) if c == "avg_daily_sales" else F.col(f"r.{c}")).alias(c)
            for c in rest
        ],
    )


def stock_value(inv: DataFrame) -> Column:
    """current_stock × cost_price; null if either is null."""
    return (F.col("current_stock") * F.col("cost_price")).cast("decimal(38,2)")


def stock_status_expr() -> Column:
    """First match: zero stock, at or below reorder point, above maximum, else healthy.

    Comparisons with null are false; a maximum of 0 still marks overstock here.
    """
    stock = F.col("current_stock")
    return (
        F.when(stock == 0, F.lit(OUT_OF_STOCK))
        .when(F.coalesce(stock <= F.col("reorder_point"), F.lit(False)), F.lit(LOW_STOCK))
        .when(F.coalesce(stock > F.col("max_stock"), F.lit(False)), F.lit(OVERSTOCK))
        .otherwise(F.lit(HEALTHY))
    )


def with_stock_status(inv: DataFrame) -> DataFrame:
    """Add ``status`` and ``stock_value`` to inventory rows."""
    return inv.withColumns({"status": stock_status_expr(), "stock_value": stock_value(inv)})


def stock_status(inv: DataFrame) -> DataFrame:
    """Per product: stock, reorder point, maximum, status and stock value."""
    return with_stock_status(inv).select(
        "product_id",
        "product_name",
        "category",
        "current_stock",
        "reorder_point",
        "max_stock",
        "status",
        "stock_value",
    )


def fill_stock_policy(inv: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fill null reorder points and maximum stock levels from demand and lead time.

    ``reorder_point = trunc(avg × lead × 1.5)``, ``max_stock = trunc(avg × 14)``;
    given values are kept.  Adds ``reorder_filled`` and ``max_filled``.
    """
    avg = nan_to_null(F.col("avg_daily_sales"))
    rule_reorder = (avg * F.col("lead_time_days") * F.lit(policy.reorder_cover_factor)).cast("long")
    rule_max = (avg * F.lit(float(policy.max_stock_days))).cast("long")
    return inv.withColumns(
        {
            "reorder_filled": F.col("reorder_point").isNull() & rule_reorder.isNotNull(),
            "max_filled": F.col("max_stock").isNull() & rule_max.isNotNull(),
            "reorder_point": F.coalesce(F.col("reorder_point"), rule_reorder),
            "max_stock": F.coalesce(F.col("max_stock"), rule_max),
        }
    )


def product_margins(inv: DataFrame) -> DataFrame:
    """Gross margin percentage at the shelf price, to one decimal."""
    sell = F.col("selling_price").cast("double")
    cost = F.col("cost_price").cast("double")
    pct = F.when(sell != 0, (sell - cost) / sell * F.lit(100.0))
    return inv.select(
        "product_id",
        "category",
        "cost_price",
        "selling_price",
        nearest_decimal(pct, 1).alias("margin_pct"),
    )


def days_of_stock(stock: Column, daily: Column) -> Column:
    """Days the stock lasts at ``daily`` units a day, to one decimal; 999.0 without demand."""
    d = F.coalesce(daily.cast("double"), F.lit(0.0))
    return F.when(d > 0, nearest_decimal(stock.cast("double") / d, 1)).otherwise(F.lit(999.0))

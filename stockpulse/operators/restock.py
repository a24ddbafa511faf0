"""Restock planning: what to order, how much, at what cost and by when.

The plan joins the current inventory to a forecast on ``product_id``.  Both
sides come out of aggregates keyed by ``product_id``, so they are already
hash-partitioned on the join key and the sort-merge join adds no exchange;
no broadcast is forced because both sides grow with the catalogue (AQE may
still pick one at run time from measured sizes).  The filter on inventory
columns (stock at or below the reorder point) is applied before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import AsOf, nearest_decimal, order_deadline, whole_number_text
from stockpulse.operators.inventory import days_of_stock, fill_stock_policy
from stockpulse.policy import DEFAULT_POLICY, Policy

PLAN_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "current_stock",
    "days_remaining",
    "forecast_daily",
    "lead_time_days",
    "units_to_order",
    "order_cost",
    "order_revenue",
    "status",
    "urgency",
    "order_by",
    "trend",
    "instruction",
    "order_by_date",
    "safety_stock",
]

URGENCY_ORDER = ["IMMEDIATE", "HIGH", "MEDIUM", "None"]


def urgency_rank():
    """Sort key of the urgency labels: IMMEDIATE, HIGH, MEDIUM, None."""
    return F.array_position(F.array(*[F.lit(u) for u in URGENCY_ORDER]), F.col("urgency"))


def restock_plan(
    inv: DataFrame, forecast: DataFrame, as_of: AsOf, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan rows for products at or below their reorder point, most urgent first.

    ``inv`` is the current inventory; ``forecast`` has at least
    ``product_id, forecast_daily, trend``.  Products without a forecast fall
    back to ``avg_daily_sales`` (null counts 0) and a null trend.
    """
    filled = fill_stock_policy(inv, policy)
    needs = filled.filter(
        F.col("current_stock").isNotNull()
        & F.col("lead_time_days").isNotNull()
        & F.col("reorder_point").isNotNull()
        & F.col("max_stock").isNotNull()
        & (F.col("current_stock") <= F.col("reorder_point"))
    )
    fc = forecast.select(
        "product_id", F.col("forecast_daily").alias("fc_daily"), F.col("trend")
    )
    j = needs.join(fc, "product_id", "left")

    stock = F.col("current_stock")
    lead = F.col("lead_time_days")
    daily = F.coalesce(F.col("fc_daily"), F.col("avg_daily_sales"), F.lit(0.0))
    days_left = days_of_stock(stock, daily)
    units = F.greatest(F.col("max_stock") - stock, F.lit(0).cast("long"))

    step1 = j.select(
        "product_id",
        "product_name",
        "category",
        "current_stock",
        "lead_time_days",
        "cost_price",
        "selling_price",
        "trend",
        daily.alias("daily"),
        days_left.alias("days_remaining"),
        units.alias("units_to_order"),
    )
    out = F.col("current_stock") == 0
    wait = F.greatest(F.col("days_remaining") - lead, F.lit(0.0))
    step2 = step1.withColumns(
        {
            "status": F.when(out, F.lit("OUT OF STOCK")).otherwise(F.lit("Restock Now")),
            "urgency": F.when(out, F.lit("IMMEDIATE"))
            .when(F.col("days_remaining") <= lead, F.lit("HIGH"))
            .otherwise(F.lit("MEDIUM")),
            "order_by_date": order_deadline(as_of, wait),
            "order_cost": (F.col("units_to_order") * F.col("cost_price")).cast("decimal(38,2)"),
            "order_revenue": (F.col("units_to_order") * F.col("selling_price")).cast("decimal(38,2)"),
            "safety_stock": (F.col("daily") * lead * F.lit(policy.safety_factor)).cast("long"),
            "forecast_daily": nearest_decimal(F.col("daily"), 1),
        }
    )
    step3 = step2.withColumn("order_by", F.date_format("order_by_date", "MMM dd"))
    step4 = step3.withColumn(
        "instruction",
        F.concat(
            F.lit("Order "),
            F.col("units_to_order").cast("string"),
            F.lit(" units of "),
            F.coalesce(F.col("product_name"), F.lit("None")),
            F.lit(" by "),
            F.col("order_by"),
            F.lit(" — lasts "),
            whole_number_text(F.col("days_remaining")),
            F.lit(" days at current rate."),
        ),
    )
    return step4.select(*PLAN_COLUMNS)


def order_plan(plan: DataFrame) -> DataFrame:
    """Sort by urgency (IMMEDIATE, HIGH, MEDIUM), days remaining, then product id."""
    return plan.orderBy(urgency_rank(), F.col("days_remaining"), F.col("product_id"))


def restock_summary(plan: DataFrame) -> DataFrame:
    """Items, urgent items, total cost and units, and rows ordering nothing."""
    return plan.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("urgency").isin("IMMEDIATE", "HIGH")).alias("urgent"),
        F.coalesce(F.sum("order_cost"), F.lit(0)).cast("decimal(38,2)").alias("total_cost"),
        F.coalesce(F.sum("units_to_order"), F.lit(0)).cast("long").alias("total_units"),
        F.count_if(F.col("units_to_order") == 0).alias("zero_unit_rows"),
    )


def top_restock(plan: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most urgent plan rows, re-sorted by order cost (ties by product id)."""
    most_urgent = order_plan(plan).limit(n)
    return most_urgent.select(
        "product_id", "product_name", "order_cost", "urgency", "days_remaining"
    ).orderBy(F.col("order_cost"), F.col("product_id"))


def restock_cost_by_category(plan: DataFrame) -> DataFrame:
    """Order budget per category and urgency (a null category is its own group)."""
    zero = F.lit(0).cast("decimal(38,2)")
    return plan.groupBy("category", "urgency").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("units_to_order"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("order_cost"), zero).cast("decimal(38,2)").alias("cost"),
        F.coalesce(F.sum("order_revenue"), zero).cast("decimal(38,2)").alias("revenue"),
    )


#: Columns of the printed restock report, by the plan column that each shows.
REPORT_COLUMNS = {
    "product_name": "Product",
    "category": "Category",
    "current_stock": "Stock",
    "days_remaining": "Days Left",
    "forecast_daily": "Daily Fcst",
    "units_to_order": "Order Qty",
    "order_cost": "Order Cost (₹)",
    "urgency": "Urgency",
    "order_by": "Order By",
}


def restock_report(plan: DataFrame) -> DataFrame:
    """The plan as buyers read it: nine columns under display names, most urgent first."""
    return order_plan(plan).select([F.col(column).alias(name) for column, name in REPORT_COLUMNS.items()])

"""What buyers watch: the products that earn most, drifting lead times, goods that will expire, and cover per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import AsOf
from stockpulse.functions.dates import days_until_expiry
from stockpulse.operators.ordering import with_running_total
from stockpulse.operators.sales import revenue_lines

#: Share of all revenue, in percent, below which a product still begins in class A, and in class B.
CLASS_LIMITS = {"A": 80, "B": 95}


def revenue_classes(lines: DataFrame) -> DataFrame:
    """Products ranked by revenue, with the share earned up to each and its class A, B or C.

    A product belongs to the first class whose limit the products before it don't reach, so the one that crosses a
    limit is still above it. Products that earned nothing are in class C. Equal revenues rank by product id.
    """
    revenue = revenue_lines(lines, "product_id").groupBy("product_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    earned = F.greatest("revenue", F.lit(0)).cast("decimal(38,2)")
    order = [F.desc("revenue"), "product_id"]
    ranked = with_running_total(revenue.withColumn("earned", earned), order, "earned", "before")
    total = ranked.agg(F.sum("earned").cast("decimal(38,2)").alias("total"))
    shared = ranked.crossJoin(F.broadcast(total))  # one row
    kind = F.when(F.col("earned") == 0, "C")
    for name, percent in CLASS_LIMITS.items():
        kind = kind.when(F.col("before") * 100 < F.col("total") * percent, name)
    return shared.select(
        "product_id",
        "revenue",
        F.col("position").alias("revenue_rank"),
        F.when(F.col("total") != 0, (F.col("before") + F.col("earned")).cast("double") / F.col("total").cast("double")).alias(
            "cumulative_share"
        ),
        kind.otherwise("C").alias("abc_class"),
    )


def lead_time_drift(inv: DataFrame, records: DataFrame) -> DataFrame:
    """How far each product's lead time has moved from the first and the last of its ``records``.

    ``records`` has product_id, lead_time_days and uploaded_at; those without product or lead time don't count. Of
    records with the same time the longest lead time counts. Products without records are left out.
    """
    # Records of one upload are reduced first, so that a product in very many of them is small when it is moved.
    known = records.where("product_id IS NOT NULL AND lead_time_days IS NOT NULL")
    uploads = known.groupBy("product_id", "uploaded_at").agg(
        F.max("lead_time_days").alias("days"), F.count(F.lit(1)).alias("records")
    )
    history = uploads.groupBy("product_id").agg(
        F.sum("records").alias("records"),
        F.min_by("days", "uploaded_at").alias("first_recorded"),
        F.max_by("days", "uploaded_at").alias("last_recorded"),
    )
    now = inv.select("product_id", F.col("lead_time_days").alias("snapshot_lead_time"))
    return now.join(history, "product_id").select(
        "product_id",
        "snapshot_lead_time",
        "records",
        "first_recorded",
        "last_recorded",
        (F.col("snapshot_lead_time") - F.col("first_recorded")).alias("drift_since_first"),
        (F.col("snapshot_lead_time") - F.col("last_recorded")).alias("drift_since_last"),
    )


def with_daily_demand(inv: DataFrame, forecast: DataFrame) -> DataFrame:
    """Add ``daily_demand``: the forecast, else the planner's rate; never missing or below 0."""
    expected = F.coalesce("forecast_daily", "avg_daily_sales", F.lit(0.0))
    joined = inv.join(forecast.select("product_id", "forecast_daily"), "product_id", "left")
    return joined.withColumn("daily_demand", F.greatest(expected, F.lit(0.0))).drop("forecast_daily")


def expiry_write_offs(inv: DataFrame, forecast: DataFrame, as_of: AsOf) -> DataFrame:
    """Units that will expire unsold if stock sells at the forecast rate until its expiry date, and their cost."""
    perishable = inv.where("expiry_date IS NOT NULL AND current_stock > 0")
    days = days_until_expiry(F.col("expiry_date"), as_of)
    unsold = F.round(F.col("current_stock") - F.col("daily_demand") * F.greatest("days_to_expiry", F.lit(0)), 2)
    return (
        with_daily_demand(perishable, forecast)
        .withColumn("days_to_expiry", days)
        .withColumn("units_unsold", unsold)
        .where("units_unsold > 0")
        .select(
            *["product_id", "product_name", "category", "current_stock", "expiry_date", "days_to_expiry", "daily_demand"],
            "units_unsold",
            (F.col("units_unsold") * F.col("cost_price").cast("double")).alias("write_off_cost"),
        )
    )


def cover_by_category(inv: DataFrame, forecast: DataFrame) -> DataFrame:
    """Days that each category's stock lasts at forecast demand, and what a day more of cover costs."""
    demand = F.sum("daily_demand")
    cost = F.coalesce(F.col("cost_price").cast("double"), F.lit(0.0))
    return with_daily_demand(inv.where("current_stock IS NOT NULL"), forecast).groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("current_stock").alias("stock_units"),
        demand.alias("daily_demand"),
        F.when(demand > 0, F.sum("current_stock") / demand).otherwise(F.lit(999.0)).alias("days_of_cover"),
        F.sum(F.col("daily_demand") * cost).alias("cost_per_day"),
    )

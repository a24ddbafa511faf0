"""What changed or stands out: restated day totals, an inventory before and after an upload, and unusual sales days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.inventory import INVENTORY_COLUMNS
from stockpulse.operators.sales import line_amounts

#: Seconds after the start of a sale day at which its totals are first reported: noon of the next day, UTC.
REPORT_SECONDS = 36 * 3600


def restated_daily_totals(lines: DataFrame, report_seconds: int = REPORT_SECONDS) -> DataFrame:
    """Each day's revenue and units when first reported and now, and the lines that came at or after the report."""
    report = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400 + report_seconds)
    revenue, units, _ = line_amounts()
    told = lines.select("date", "recorded_at", revenue, units, (F.col("recorded_at") >= report).alias("late"))

    def in_time(column: str) -> Column:
        return F.coalesce(F.sum(F.when(~F.col("late"), F.col(column))), F.lit(0))

    money = "decimal(38,2)"
    totals = told.groupBy("date").agg(
        in_time("revenue").cast(money).alias("first_revenue"),
        F.sum("revenue").cast(money).alias("final_revenue"),
        in_time("units").cast("long").alias("first_units"),
        F.sum("units").alias("final_units"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
        F.max(F.when(F.col("late"), F.col("recorded_at"))).alias("last_change_at"),
    )
    return totals.select(
        "date",
        "first_revenue",
        "final_revenue",
        (F.col("final_revenue") - F.col("first_revenue")).cast(money).alias("revenue_change"),
        "first_units",
        "final_units",
        (F.col("final_units") - F.col("first_units")).alias("units_change"),
        "late_lines",
        "last_change_at",
    ).orderBy("date")


def inventory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products that ``after`` adds, removes or changes, with the changed columns and the change in stock value.

    Both have one row per product. Two nulls are equal, a null and a value are not.
    """
    columns = [c for c in INVENTORY_COLUMNS if c not in ("product_id", "updated_at")]
    old, new = (df.select("product_id", F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")

    def value(side: str) -> Column:
        worth = F.col(f"{side}.current_stock") * F.col(f"{side}.cost_price")
        return F.coalesce(worth.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))

    return (
        old.join(new, "product_id", "full")
        .withColumn("differing", differing)
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(
            "product_id",
            "change",
            F.when(F.col("change") == "changed", F.array_join("differing", ", ")).alias("changed_columns"),
            F.col("old.current_stock").alias("stock_before"),
            F.col("new.current_stock").alias("stock_after"),
            (value("new") - value("old")).cast("decimal(38,2)").alias("value_change"),
        )
    )


def unusual_days(daily: DataFrame, days: int = 30, deviations: int = 3) -> DataFrame:
    """Days whose units differ from the mean of the product's ``days`` days before by over ``deviations`` deviations.

    ``daily`` has one row per product and date. Days without enough days before them are left out.
    """
    before = Window.partitionBy("product_id").orderBy("date").rowsBetween(-days, -1)
    exact = F.col("units").cast("decimal(19,0)")
    seen = daily.select(
        "product_id",
        "date",
        "units",
        F.count("units").over(before).alias("n"),
        F.avg("units").over(before).alias("usual_units"),
        F.stddev_samp("units").over(before).alias("usual_std"),
        F.sum("units").over(before).cast("decimal(19,0)").alias("total"),
        F.sum((exact * exact).cast("decimal(28,0)")).over(before).cast("decimal(28,0)").alias("squares"),
    ).where(F.col("n") == days)
    # Squared and multiplied out, the comparison holds whole numbers only: no rounding decides a close case.
    off = (exact * days - F.col("total")).cast("decimal(17,0)")
    spread = (F.col("squares") * days - F.col("total") * F.col("total")).cast("decimal(32,0)")
    far = (off * off).cast("decimal(34,0)") * (days - 1) > spread * (deviations**2 * days)
    kind = F.when(off > 0, "high").otherwise("low")
    return seen.where(far).select("product_id", "date", "units", "usual_units", "usual_std", kind.alias("kind"))

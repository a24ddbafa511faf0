"""Risk detection: dead, expiring and overstocked goods.

Each product yields zero to three risk rows.  The rules are evaluated as one
projection that builds an array of optional structs and explodes it with
``inline``, so detection is a single narrow pass over the inventory with no
shuffle and no union of three scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import AsOf, days_until_expiry, grouped_amount
from stockpulse.functions.text import CURRENCY
from stockpulse.policy import DEFAULT_POLICY, Policy

DEAD_STOCK = "Dead Stock"
NEAR_EXPIRY = "Near Expiry"
OVERSTOCK = "Overstock"
RISK_TYPES = [DEAD_STOCK, NEAR_EXPIRY, OVERSTOCK]

RISK_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "current_stock",
    "risk_type",
    "risk_level",
    "detail",
    "days_idle",
    "tied_capital",
    "days_to_expiry",
    "potential_loss",
    "excess_units",
    "excess_cost",
]

_MONEY = "decimal(38,2)"


def _risk(
    cond: Column,
    risk_type: str,
    level: Column,
    detail: Column,
    days_idle=None,
    tied_capital=None,
    days_to_expiry=None,
    potential_loss=None,
    excess_units=None,
    excess_cost=None,
) -> Column:
    def typed(v, t):
        return (v if v is not None else F.lit(None)).cast(t)

    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(
            F.lit(risk_type).alias("risk_type"),
            level.alias("risk_level"),
            detail.alias("detail"),
            typed(days_idle, "int").alias("days_idle"),
            typed(tied_capital, _MONEY).alias("tied_capital"),
            typed(days_to_expiry, "int").alias("days_to_expiry"),
            typed(potential_loss, _MONEY).alias("potential_loss"),
            typed(excess_units, "long").alias("excess_units"),
            typed(excess_cost, _MONEY).alias("excess_cost"),
        ),
    )


def detect_risks(inv: DataFrame, as_of: AsOf, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risk rows for ``inv`` (one row per product) as of the given instant.

    * Dead Stock: ``days_idle = D - last_sold_date >= 30``; HIGH from 45.
    * Near Expiry: floored days to expiry ``<= 14``, expired included;
      CRITICAL <= 5, HIGH <= 10, else MEDIUM.
    * Overstock: ``max_stock`` neither null nor 0 and stock above it; MEDIUM.

    A rule whose money inputs (stock, cost) are null raises no risk.
    """
    stock = F.col("current_stock")
    cost = F.col("cost_price")
    value = (stock * cost).cast(_MONEY)
    has_value = stock.isNotNull() & cost.isNotNull()

    idle = F.datediff(as_of.day_lit(), F.col("last_sold_date"))
    dead = _risk(
        has_value & (idle >= policy.dead_stock_days),
        DEAD_STOCK,
        F.when(idle >= policy.dead_stock_high_days, F.lit("HIGH")).otherwise(F.lit("MEDIUM")),
        F.concat(
            F.lit("No sales in "), idle.cast("string"),
            F.lit(f" days — {CURRENCY}"), grouped_amount(value), F.lit(" capital at risk"),
        ),
        days_idle=idle,
        tied_capital=value,
    )

    left = days_until_expiry(F.col("expiry_date"), as_of)
    expiring = _risk(
        has_value & (left <= policy.expiry_window_days),
        NEAR_EXPIRY,
        F.when(left <= policy.expiry_critical_days, F.lit("CRITICAL"))
        .when(left <= policy.expiry_high_days, F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM")),
        F.concat(
            F.lit("Expires in "), left.cast("string"),
            F.lit(f" days — potential loss {CURRENCY}"), grouped_amount(value),
        ),
        days_to_expiry=left,
        potential_loss=value,
    )

    max_stock = F.col("max_stock")
    excess = stock - max_stock
    excess_cost = (excess * cost).cast(_MONEY)
    over = _risk(
        has_value & max_stock.isNotNull() & (max_stock != 0) & (stock > max_stock),
        OVERSTOCK,
        F.lit("MEDIUM"),
        F.concat(
            excess.cast("string"), F.lit(f" units excess — {CURRENCY}"),
            grouped_amount(excess_cost), F.lit(" over-invested"),
        ),
        excess_units=excess,
        excess_cost=excess_cost,
    )

    exploded = inv.select(
        "product_id",
        "product_name",
        "category",
        "current_stock",
        F.inline(F.array_compact(F.array(dead, expiring, over))),
    )
    return exploded.select(*RISK_COLUMNS)


def risks_of_type(risks: DataFrame, risk_type: str | None = "All") -> DataFrame:
    """Risk rows of one type (all for ``All``), first seven columns, by product then type."""
    rows = risks if risk_type in (None, "All") else risks.filter(F.col("risk_type") == F.lit(risk_type))
    order = F.array_position(F.array(*[F.lit(t) for t in RISK_TYPES]), F.col("risk_type"))
    return rows.select(*RISK_COLUMNS[:7]).orderBy("product_id", order)


def risk_summary(risks: DataFrame) -> DataFrame:
    """Exactly three rows: items, money at risk and critical count per risk type."""
    aggs = []
    money = {DEAD_STOCK: "tied_capital", NEAR_EXPIRY: "potential_loss", OVERSTOCK: "excess_cost"}
    for i, t in enumerate(RISK_TYPES):
        is_t = F.col("risk_type") == F.lit(t)
        aggs += [
            F.count_if(is_t).alias(f"items{i}"),
            F.coalesce(F.sum(F.when(is_t, F.col(money[t]))), F.lit(0).cast(_MONEY)).alias(f"money{i}"),
            F.count_if(is_t & F.col("risk_level").isin("CRITICAL", "HIGH")).alias(f"critical{i}"),
        ]
    one = risks.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("risk_type"),
                F.col(f"items{i}").alias("items"),
                F.col(f"money{i}").cast(_MONEY).alias("money_at_risk"),
                F.col(f"critical{i}").alias("critical"),
            )
            for i, t in enumerate(RISK_TYPES)
        ]
    )
    return one.select(F.inline(rows))


def risk_hierarchy(risks: DataFrame) -> DataFrame:
    """Risk counts by type, by type and level, and by type, level and product name."""
    rolled = risks.rollup("risk_type", "risk_level", "product_name").agg(
        F.count(F.lit(1)).alias("risks"), F.grouping_id().alias("gid")
    )
    # gid bits: risk_type 4, risk_level 2, product_name 1
    depth = (
        F.when(F.col("gid") == 0, F.lit(3))
        .when(F.col("gid") == 1, F.lit(2))
        .when(F.col("gid") == 3, F.lit(1))
    )
    return (
        rolled.withColumn("depth", depth.cast("int"))
        .filter(F.col("depth").isNotNull())
        .filter((F.col("depth") < 3) | F.col("product_name").isNotNull())
        .select("depth", "risk_type", "risk_level", "product_name", "risks")
    )

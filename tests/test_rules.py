"""Boundary cases of the stock rules, on rows built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.functions import AsOf, currency_text
from stockpulse.operators import forecast, restock, risks
from stockpulse.operators.kpis import inventory_kpis
from stockpulse.operators.learning import training_features, future_features
from stockpulse.operators.sales import daily_units

AS_OF = AsOf(dt.datetime(2026, 3, 8, 12, 0))
D = AS_OF.day
INV = (
    "product_id string, product_name string, category string, current_stock long, avg_daily_sales double, "
    "cost_price decimal(18,2), selling_price decimal(18,2), lead_time_days int, expiry_date date, "
    "last_sold_date date, reorder_point long, max_stock long, updated_at timestamp"
)


def inv_row(pid, stock=10, avg=1.0, lead=2, expiry=None, last=None, reorder=30, max_stock=100, cost="10.00"):
    return (pid, f"name {pid}", "cat", stock, avg, Decimal(cost), Decimal("15.00"), lead, expiry, last,
            reorder, max_stock, dt.datetime(2026, 3, 1))


def test_dead_stock_thresholds(spark):
    rows = [inv_row(f"P{i}", last=D - dt.timedelta(days=d)) for i, d in enumerate([29, 30, 44, 45])]
    rows.append(inv_row("P9", last=None))
    got = {r.product_id: r.risk_level for r in risks.detect_risks(spark.createDataFrame(rows, INV), AS_OF).filter("risk_type = 'Dead Stock'").collect()}
    assert got == {"P1": "MEDIUM", "P2": "MEDIUM", "P3": "HIGH"}


def test_expiry_levels_floor_the_day_difference(spark):
    ahead = [0, 6, 7, 11, 12, 15, 16]
    rows = [inv_row(f"P{i}", expiry=D + dt.timedelta(days=d), max_stock=None) for i, d in enumerate(ahead)]
    got = {r.product_id: (r.days_to_expiry, r.risk_level) for r in risks.detect_risks(spark.createDataFrame(rows, INV), AS_OF).collect()}
    assert got == {"P0": (-1, "CRITICAL"), "P1": (5, "CRITICAL"), "P2": (6, "HIGH"), "P3": (10, "HIGH"),
                   "P4": (11, "MEDIUM"), "P5": (14, "MEDIUM")}


def test_overstock_and_three_risks(spark):
    rows = [inv_row("A", stock=50, max_stock=50), inv_row("B", stock=51, max_stock=50), inv_row("C", stock=51, max_stock=0),
            inv_row("X", stock=120, max_stock=100, last=D - dt.timedelta(days=50), expiry=D + dt.timedelta(days=2))]
    r = risks.detect_risks(spark.createDataFrame(rows, INV), AS_OF).collect()
    over = {x.product_id for x in r if x.risk_type == "Overstock"}
    assert over == {"B", "X"}
    assert sorted(x.risk_type for x in r if x.product_id == "X") == ["Dead Stock", "Near Expiry", "Overstock"]
    b = [x for x in r if x.product_id == "B"][0]
    assert b.detail == "1 units excess — ₹10 over-invested" and b.excess_units == 1


def test_expiry_alert_window(spark):
    rows = [inv_row(f"P{d}", expiry=D + dt.timedelta(days=d)) for d in (0, 1, 8, 9)]
    k = inventory_kpis(spark.createDataFrame(rows, INV), AS_OF).collect()[0]
    assert k.expiry_critical == 2


SALES = "line_id long, date date, product_id string, product_name string, category string, units_sold long"


def series(spark, units, pid="P"):
    start = dt.date(2026, 1, 1)
    rows = [(i, start + dt.timedelta(days=i), pid, "n", "c", u) for i, u in enumerate(units)]
    return daily_units(spark.createDataFrame(rows, SALES))


@pytest.mark.parametrize(
    "units, expected",
    [
        ([5], (5.0, 35.0, 70.0, 0.0, "Stable")),
        ([1, 9, 17, 25], (13.0, 91.0, 182.0, 10.33, "Stable")),
        ([0, 0, 1, 1, 2], (0.8, 5.6, 11.2, 0.84, "→ Stable")),
        ([7, 6, 5, 4, 3, 2, 1], (4.0, 28.0, 56.0, 2.16, "↓ Falling")),
        (list(range(1, 31)), (27.0, 189.0, 378.0, 2.16, "↑ Rising")),
    ],
)
def test_moving_average(spark, units, expected):
    r = forecast.moving_average(series(spark, units)).collect()[0]
    assert (r.forecast_daily, r.forecast_7d, r.forecast_14d, r.demand_std, r.trend) == expected


@pytest.mark.parametrize(
    "n, rows, first, future",
    [(14, 0, None, None), (17, 3, (8, 1, 11.0), (16.0, 16.0, 16.0)), (30, 16, (8, 1, 11.0), (24.0, 17.0, 27.0))],
)
def test_learning_features(spark, n, rows, first, future):
    train = training_features(series(spark, list(range(1, n + 1))))
    got = train.orderBy("date").collect()
    assert len(got) == rows
    if first:
        assert (got[0].lag7, got[0].lag14, got[0].roll7) == first
        fut = future_features(train, D, 7).collect()
        assert len(fut) == 7 and {(f.lag7, f.lag14, f.roll7) for f in fut} == {future}


@pytest.mark.parametrize(
    "stock, daily, lead, days, urgency, units, order_by",
    [
        (0, 5.0, 2, 0.0, "IMMEDIATE", 100, "Mar 08"),
        (0, 0.0, 2, 999.0, "IMMEDIATE", 100, "Nov 29"),
        (10, 5.0, 2, 2.0, "HIGH", 90, "Mar 08"),
        (21, 20.0, 1, 1.1, "MEDIUM", 79, "Mar 08"),
        (10, 4.0, 2, 2.5, "MEDIUM", 90, "Mar 09"),
        (30, 5.0, 2, 6.0, "MEDIUM", 70, "Mar 12"),
    ],
)
def test_restock_rules(spark, stock, daily, lead, days, urgency, units, order_by):
    inv = spark.createDataFrame([inv_row("P", stock=stock, avg=daily, lead=lead)], INV)
    fc = spark.createDataFrame([], "product_id string, forecast_daily double, trend string")
    r = restock.restock_plan(inv, fc, AS_OF).collect()[0]
    assert (r.days_remaining, r.urgency, r.units_to_order, r.order_by) == (days, urgency, units, order_by)
    if daily == 0.0:
        assert r.order_by_date == dt.date(2028, 11, 29)
    if days == 2.5:
        assert "lasts 2 days" in r.instruction


def test_stock_above_reorder_point_is_not_planned(spark):
    inv = spark.createDataFrame([inv_row("P", stock=31, avg=5.0)], INV)
    fc = spark.createDataFrame([], "product_id string, forecast_daily double, trend string")
    assert restock.restock_plan(inv, fc, AS_OF).count() == 0


def test_currency_text(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("999", "1000", "999999", "1000000", "-5000")], "v decimal(38,2)")
    got = [r[0] for r in df.select(currency_text(df.v)).collect()]
    assert got == ["₹999", "₹1.0K", "₹1000.0K", "₹1.0M", "₹-5,000"]


def test_currency_text_rounds_once(spark):
    values = [("1050000.40",), ("1250000.30",), ("1249999.99",), ("999999.00",)]
    df = spark.createDataFrame(values, "t string").select(currency_text(F.col("t").cast("decimal(18,2)")))
    assert [r[0] for r in df.collect()] == ["₹1.1M", "₹1.3M", "₹1.2M", "₹1000.0K"]

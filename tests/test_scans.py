"""Jobs read only the sales columns they use."""

from __future__ import annotations

import os
import re

import pytest

from stockpulse.plans import dashboard, learning, planning
from tests.conftest import data_root

UNITS = {"line_id", "date", "product_id", "units_sold"}
AMOUNTS = {"line_id", "units_sold", "cost_price", "selling_price", "revenue", "profit"}


@pytest.mark.parametrize(
    "job, columns",
    [
        (planning.restock_plan, UNITS),
        (planning.product_trends, UNITS),
        (learning.training_features, UNITS),
        (dashboard.last_sold_reconciliation, UNITS),
        (dashboard.forecast_vs_planner_rate, UNITS),
        (dashboard.weekday_profile, UNITS | {"category"}),
        (dashboard.approx_daily_units_quantiles, UNITS | {"category"}),
        (dashboard.daily_totals, AMOUNTS | {"date"}),
        (dashboard.inventory_kpis, AMOUNTS | {"date"}),
        (dashboard.revenue_by_category, {"line_id", "date", "category", "units_sold", "selling_price", "revenue"}),
    ],
)
def test_sales_scan_is_narrow(spark, job, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [set(re.findall(r"(\w+):", s)) for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    sales = [s for s in scans if "line_id" in s]
    assert sales and all(s == columns for s in sales)

"""Business thresholds of the inventory rules, in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Thresholds used by risks, forecasts and the restock plan."""

    #: Days without a sale before stock counts as dead, and before it is HIGH.
    dead_stock_days: int = 30
    dead_stock_high_days: int = 45
    #: Days to expiry that raise a near-expiry risk, and its level bounds.
    expiry_window_days: int = 14
    expiry_critical_days: int = 5
    expiry_high_days: int = 10
    #: KPI expiry alert window, in days (0 to this, inclusive).
    expiry_alert_days: int = 7
    #: Sales window of the KPIs and category revenue, in days.
    recent_days: int = 7
    #: Moving-average window, in series rows.
    moving_average_rows: int = 7
    #: Rows of training labels the learned forecast's trend looks at.
    recent_trend_rows: int = 30
    #: reorder_point = avg × lead × this; max_stock = avg × that many days.
    reorder_cover_factor: float = 1.5
    max_stock_days: int = 14
    #: Safety stock is this share of lead-time demand.
    safety_factor: float = 0.5
    #: Days of cover shown when there is no demand.
    no_demand_days: float = 999.0


DEFAULT_POLICY = Policy()

#: The instant the reports are made for unless a caller says otherwise.
DEFAULT_AS_OF = dt.datetime(2026, 3, 8, 12, 0, 0)

"""The learned forecast's backtest reads the sales lines once."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockpulse.plans import learning
from tests.test_kept_model import FEW_TREES, sales_table


def test_backtest_reads_the_sales_once(spark, scratch, monkeypatch):
    sales_table(spark, scratch, days=84)
    cutoff = spark.read.parquet(f"{scratch}/sales_history.parquet").agg(F.date_sub(F.max("date"), 7)).first()[0]
    expected = {r.product_id: (r.forecast_7d, r.actual_7d) for r in learning.moving_average_backtest(spark, scratch, cutoff).collect()}
    reads, series = [], learning.unit_series
    monkeypatch.setattr(learning, "MODEL_SETTINGS", FEW_TREES)
    monkeypatch.setattr(learning, "unit_series", lambda *args: reads.append(1) or series(*args))
    found = learning.ml_forecast_backtest(spark, scratch, cutoff).collect()
    assert {r.product_id: (r.ma_forecast_7d, r.actual_7d) for r in found} == expected and len(found) == 12
    assert all(r.predicted_7d >= 0 for r in found) and len(reads) == 1

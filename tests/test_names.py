"""Names of products from their earliest lines."""

from __future__ import annotations

from stockpulse.operators.sales import line_names
from stockpulse.plans import learning

#: Made-up lines, one of them delivered twice, and two of a product's first day.
LINES = """VALUES
    (9L, DATE'2026-01-01', 'A', 'later id', 'c1', 1L), (4L, DATE'2026-01-01', 'A', 'first', 'c2', 1L),
    (4L, DATE'2026-01-01', 'A', 'first', 'c2', 1L), (1L, DATE'2026-01-02', 'A', 'later day', 'c3', 1L),
    (7L, DATE'1969-12-30', 'B', CAST(NULL AS STRING), 'c4', 1L), (-3L, DATE'1969-12-31', 'B', 'named', 'c5', 1L)
    AS t(line_id, date, product_id, product_name, category, units_sold)"""


def test_names_come_from_the_earliest_line(spark):
    found = {tuple(r) for r in line_names(spark.sql(f"SELECT * FROM {LINES}")).collect()}
    assert found == {("A", "first", "c2"), ("B", None, "c4")}


def test_learned_forecast_names_products_without_sorting_lines(spark, scratch, monkeypatch):
    spark.sql(f"SELECT * FROM {LINES}").write.parquet(f"{scratch}/sales_history.parquet")
    seen = []
    monkeypatch.setattr(learning, "demand_model", lambda *_: (None, None))
    for step in ("future_features", "predict_daily", "recent_trend"):
        monkeypatch.setattr(learning.ml, step, lambda *_: None)
    monkeypatch.setattr(learning.ml, "learned_forecast", lambda _pred, names, _trend: seen.append(names))
    learning.ml_demand_forecast(spark, scratch)
    plan = seen[0]._jdf.queryExecution().sparkPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in steps[-1] and "HashAggregate(" in steps[-2]


def test_automatic_forecast_names_products_from_lines_without_sorting_them(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(learning, "kept_features", lambda *_: spark.range(1))
    monkeypatch.setattr(learning, "kept_model", lambda *_: None)
    for step in ("future_features", "predict_daily", "recent_trend"):
        monkeypatch.setattr(learning.ml, step, lambda *_: None)
    monkeypatch.setattr(learning.ml, "learned_forecast", lambda _pred, names, _trend: seen.append(names))
    learning.forecast_of_lines(spark.sql(f"SELECT DISTINCT * FROM {LINES}"), "auto", None, "key")
    plan = seen[0]._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate(") <= 2 and {r.product_name for r in seen[0].collect()} == {"first", None}

"""The kept feature table and demand model: used again by another application, replaced with the data."""

from __future__ import annotations

import os
import subprocess
import sys

from stockpulse.operators import learning as ml
from stockpulse.operators import sales
from stockpulse.plans import learning
from tests.test_model import START, weekly_pattern

FEW_TREES = {"max_iter": 3, "step_size": 0.05, "max_depth": 4, "seed": 42}

#: Another application: loads what the first one kept, and fails if it has to fit.
OTHER = """
import sys
from pyspark.sql import SparkSession
from stockpulse.operators import learning as ml
from stockpulse.plans import learning

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setLogLevel("ERROR")
ml.fit_demand_model = None
model, train = learning.demand_model(spark, sys.argv[1], settings={settings}, folder=sys.argv[2])
print("rows and trees:", train.count(), len(model.stages[-1].trees))
"""


def sales_table(spark, folder, days):
    """Made-up sales of twelve products, one line a day."""
    daily = weekly_pattern(spark, days=days).selectExpr(
        "xxhash64(product_id, date) AS line_id", "date", "product_id", "'n' AS product_name", "'c' AS category", "units AS units_sold"
    )
    daily.write.mode("overwrite").parquet(f"{folder}/sales_history.parquet")


def test_another_application_loads_the_model(spark, scratch):
    sales_table(spark, scratch, days=30)
    kept = os.path.join(scratch, "kept")
    model, train = learning.demand_model(spark, scratch, settings=FEW_TREES, folder=kept)
    assert train.count() == 12 * 16
    program = OTHER.replace("{settings}", repr(FEW_TREES))
    run = subprocess.run([sys.executable, "-c", program, scratch, kept], capture_output=True, text=True, timeout=300)
    assert "rows and trees: 192 3" in run.stdout, run.stderr[-3000:]


def test_changed_sales_train_a_new_model(spark, scratch, monkeypatch):
    fits, fit = [], ml.fit_demand_model
    monkeypatch.setattr(ml, "fit_demand_model", lambda train, **p: fits.append(1) or fit(train, **p))
    for days, expected in ((30, 1), (None, 1), (40, 2)):
        if days:
            sales_table(spark, scratch, days)
        learning.demand_model(spark, scratch, settings=FEW_TREES, folder=os.path.join(scratch, "kept"))
        assert len(fits) == expected


def test_jobs_on_kept_features_need_no_exchange_by_product(spark, scratch):
    daily = weekly_pattern(spark, days=30).select("product_id", "date", "units")
    train = learning.kept_features(spark, daily, "k", scratch)
    for job in (ml.future_features(train, START, 7), ml.recent_trend(train)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(product_id" not in plan
    assert sorted(train.collect()) == sorted(ml.training_features(daily).collect())


def test_jobs_on_the_latest_days_do_not_sort_the_kept_features(spark, scratch):
    daily = weekly_pattern(spark, days=40).select("product_id", "date", "units")
    train = learning.kept_features(spark, daily, "k", scratch)
    for job in (ml.future_features(train, START, 7), ml.recent_trend(train)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "Sort" not in plan
    assert {r.from_end for r in train.collect()} == set(range(1, 27))


def test_plan_is_made_from_the_stored_forecast(spark, small_dir, monkeypatch):
    scored = spark.range(50).selectExpr("concat('P', lpad(id, 10, '0')) AS product_id", "3.0D AS forecast_daily", "'Stable' AS trend")
    monkeypatch.setattr(learning, "ml_demand_forecast", lambda *_: scored)
    plan = learning.restock_plan_from_ml(spark, small_dir)
    assert "Range (" not in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.filter("trend = 'Stable'").count() > 0


def test_longer_series_are_kept_in_more_buckets(spark, scratch, monkeypatch):
    weekly_pattern(spark, days=30).select("product_id", "date", "units").write.parquet(f"{scratch}/days")
    daily = spark.read.parquet(f"{scratch}/days")
    monkeypatch.setattr(sales, "BYTES_PER_TASK", 100)
    train = learning.kept_features(spark, daily, "k", scratch)
    buckets = spark.read.json(f"{scratch}/k.layout").first()["buckets"]
    assert buckets == sales.tasks_for(daily) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(train.collect()) == sorted(ml.training_features(daily).collect())


def test_forecast_falls_back_to_the_moving_average(spark, scratch):
    sales_table(spark, scratch, days=14)
    short = learning.forecast_auto(spark, scratch, out_dir=os.path.join(scratch, "short"))
    assert {r.model_name for r in short.collect()} == {"Moving Average (7-day)"} and short.count() == 12
    sales_table(spark, scratch, days=40)
    long = learning.forecast_auto(spark, scratch, out_dir=os.path.join(scratch, "long"), settings=FEW_TREES)
    assert {r.model_name for r in long.collect()} == {ml.LEARNED_MODEL} and long.count() == 12

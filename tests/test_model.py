"""The learned forecast: shape of its output and held-out accuracy on a weekly pattern built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.operators import learning as ml
from stockpulse.operators.sales import daily_units
from stockpulse.plans import learning

SALES = "line_id long, date date, product_id string, product_name string, category string, units_sold long"
START = dt.date(2025, 11, 3)  # a Monday


def weekly_pattern(spark, products=12, days=84):
    """Made-up sales: 10 units on weekdays, 30 on weekends, scaled per product."""
    rows = []
    for p in range(products):
        for d in range(days):
            day = START + dt.timedelta(days=d)
            base = 30 if day.weekday() >= 5 else 10
            rows.append((p * 1000 + d, day, f"P{p}", "n", "c", base + p))
    return daily_units(spark.createDataFrame(rows, SALES))


def test_predictions_are_clamped_rounded_and_complete(spark):
    daily = weekly_pattern(spark)
    train = ml.training_features(daily).persist()
    model = ml.fit_demand_model(train, max_iter=20)
    start = START + dt.timedelta(days=83)
    pred = ml.predict_daily(model, ml.future_features(train, start, 7)).collect()
    assert len(pred) == 12 * 7
    assert all(p.predicted_units >= 0 and round(p.predicted_units, 1) == p.predicted_units for p in pred)


def test_model_beats_moving_average_on_weekly_pattern(spark):
    daily = weekly_pattern(spark)
    cutoff = START + dt.timedelta(days=76)
    train = ml.training_features(daily.filter(F.col("date") <= F.lit(cutoff))).persist()
    model = ml.fit_demand_model(train, max_iter=30)
    pred = ml.predict_daily(model, ml.future_features(train, cutoff, 7))
    actual = daily.filter(F.col("date") > F.lit(cutoff)).select(
        "product_id", F.col("date").alias("forecast_date"), F.col("units").alias("actual")
    )
    j = pred.join(actual, ["product_id", "forecast_date"])
    model_err = j.agg(F.avg(F.abs(F.col("predicted_units") - F.col("actual")))).first()[0]
    last7 = daily.filter((F.col("date") <= F.lit(cutoff)) & (F.col("date") > F.lit(cutoff - dt.timedelta(days=7))))
    ma = last7.groupBy("product_id").agg(F.avg("units").alias("ma"))
    ma_err = actual.join(ma, "product_id").agg(F.avg(F.abs(F.col("ma") - F.col("actual")))).first()[0]
    assert model_err < ma_err / 2


def test_table_version_follows_the_files(spark, tmp_path):
    path = f"file:{tmp_path}/sales_history.parquet"
    spark.range(5).write.parquet(path)
    before = learning.table_version(spark, path)
    assert learning.table_version(spark, path) == before
    spark.range(5).write.mode("overwrite").parquet(path)
    assert learning.table_version(spark, path) != before


def test_more_products_with_the_same_sales_train_on_no_more_rows(spark, monkeypatch):
    sizes, regressor = [], ml.demand_regressor

    class Counted:
        def __init__(self, **params):
            self.found = regressor(**params)

        def fit(self, rows):
            sizes.append(rows.count())
            return self.found.fit(rows)

    monkeypatch.setattr(ml, "demand_regressor", Counted)
    train = ml.training_features(weekly_pattern(spark)).persist()
    more = train.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5))))
    few, many = ml.fit_demand_model(train, max_iter=3), ml.fit_demand_model(more, max_iter=3)
    assert sizes[0] == sizes[1]
    future = ml.future_features(train, START + dt.timedelta(days=83), 7)
    assert sorted(ml.predict_daily(few, future).collect()) == sorted(ml.predict_daily(many, future).collect())

"""Learned-forecast jobs: features, model, predictions, forecasts and backtests.

The feature table and the fitted model are kept in shared storage, under a name made of the sales table's
location and version (its files' sizes and times), the training cutoff and the model settings. So a model is fitted
once per version of the data, by whichever application needs it first, and a changed sales table trains a new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import half_even
from stockpulse.operators import forecast as fc_ops
from stockpulse.operators import learning as ml
from stockpulse.operators import restock as rs_ops
from stockpulse.operators.sales import daily_units, line_names, spread, tasks_for
from stockpulse.plans.common import as_of_value, inventory, sales_lines, unit_series
from stockpulse.policy import DEFAULT_POLICY
from stockpulse.sources.published import PublishedTables
from stockpulse.sources.tables import read_by_product, read_sales_history, stored, table_path, write_by_product
from stockpulse.workspace import exists, job_folder, lasting_folder, move_if_absent

#: Settings of the demand model: 200 trees, learning rate 0.05, depth 4, seed 42.
MODEL_SETTINGS = {"max_iter": 200, "step_size": 0.05, "max_depth": 4, "seed": 42}
#: Last day of training data in the backtests.
BACKTEST_CUTOFF = dt.date(2026, 2, 28)

def table_version(spark: SparkSession, path: str) -> tuple:
    """Number, size, latest change and a checksum of a table's files, on any storage Spark can read."""
    files = spark.read.format("binaryFile").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.sum(mark)).first())


def daily_series(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """Units per product and date from distinct lines, optionally only up to ``until``."""
    daily = unit_series(spark, data_dir)
    return daily if until is None else daily.filter(F.col("date") <= F.lit(until))


def feature_rows(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """The lagged feature table, with each row's place from the end of its product's series."""
    return ml.training_features(spread(daily_series(spark, data_dir, until), "product_id"))


def training_features(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """The lagged feature table the demand model trains on."""
    return feature_rows(spark, data_dir, until).drop("from_end")


def kept_features(spark: SparkSession, daily: DataFrame, key: str, folder: str | None = None) -> DataFrame:
    """The training rows of a daily series, written once per ``key``, bucketed by product.

    Windows and joins by product then need no exchange. There are more buckets for a longer series, so that none gets too
    large for a task. ``folder`` is the place of all such tables.
    """
    path = f"{folder or lasting_folder(spark, 'feature_rows')}/{key}"
    if not exists(spark, f"{path}/_SUCCESS"):
        buckets = max(tasks_for(daily) or 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        write_by_product(ml.training_features(daily.repartition(buckets, "product_id")), path, buckets)
    return read_by_product(spark, path)


def kept_model(spark: SparkSession, train: DataFrame, key: str, params: dict, folder: str | None = None) -> PipelineModel:
    """The model of the training rows, fitted once per ``key`` and settings and then loaded."""
    settings = "-".join(f"{name}={value}" for name, value in sorted(params.items()))
    path = f"{folder or lasting_folder(spark, 'models')}/{key}/{settings}"
    if not exists(spark, f"{path}/stages"):
        draft = job_folder(spark, "models")
        ml.fit_demand_model(train, **params).save(draft)
        # The model appears under its name only when it is complete; of two fitted at once, the first stays.
        move_if_absent(spark, draft, path)
    return PipelineModel.load(path)


def data_key(*parts) -> str:
    """A name for what is derived from ``parts``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def demand_model(
    spark: SparkSession,
    data_dir: str,
    until: dt.date | None = None,
    settings: dict | None = None,
    folder: str | None = None,
    daily: DataFrame | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """The demand model of the sales table and its training rows, both kept in shared storage.

    ``folder`` holds them; by default it lies beside the session's checkpoints, for later applications to use.
    ``daily`` is the table's daily series up to ``until``, if the caller has it already.
    """
    path = table_path(data_dir, "sales_history")
    key = data_key(path, table_version(spark, path), until)
    places = {"feature_rows": None, "models": None} if folder is None else {n: f"{folder}/{n}" for n in ("feature_rows", "models")}
    daily = daily_series(spark, data_dir, until) if daily is None else daily
    train = kept_features(spark, daily, key, places["feature_rows"])
    params = dict(MODEL_SETTINGS if settings is None else settings)
    return kept_model(spark, train, key, params, places["models"]), train


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and report it: one row per tree with its weight and size."""
    model, train = demand_model(spark, data_dir)
    gbt = model.stages[-1]
    rows = [
        (i, float(w), int(t.numNodes), int(t.depth))
        for i, (w, t) in enumerate(zip(gbt.treeWeights, gbt.trees))
    ]
    trees = spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")
    n = train.agg(F.count(F.lit(1)).alias("training_rows"))
    return trees.crossJoin(n).select(
        F.lit(ml.LEARNED_MODEL).alias("model_name"),
        "tree",
        "weight",
        "nodes",
        "depth",
        "training_rows",
    )


def future_features(spark: SparkSession, data_dir: str, as_of=None, horizon: int = 7) -> DataFrame:
    """Feature rows for the days after ``as_of`` with history frozen at the last known values."""
    a = as_of_value(as_of)
    return ml.future_features(feature_rows(spark, data_dir), a.day, horizon)


def daily_demand_predictions(spark: SparkSession, data_dir: str, as_of=None, horizon: int = 7) -> DataFrame:
    """Predicted units per product for each of the next ``horizon`` days."""
    a = as_of_value(as_of)
    model, train = demand_model(spark, data_dir)
    return ml.predict_daily(model, ml.future_features(train, a.day, horizon))


def ml_demand_forecast(spark: SparkSession, data_dir: str, as_of=None, horizon: int = 7) -> DataFrame:
    """Seven-day forecast per product from the learned model."""
    a = as_of_value(as_of)
    model, train = demand_model(spark, data_dir)
    pred = ml.predict_daily(model, ml.future_features(train, a.day, horizon))
    names = line_names(read_sales_history(spark, data_dir))
    return ml.learned_forecast(pred, names, ml.recent_trend(train, DEFAULT_POLICY))


def forecast_of_lines(
    lines: DataFrame, method: str, as_of, key: str, settings: dict | None = None
) -> tuple[DataFrame, str]:
    """(forecast, name of the model used) of distinct sales lines, by ``method``.

    "moving_average" is the seven-day moving average. "auto" is the learned forecast if any product has sold long
    enough to learn from, else the moving average. ``key`` names this version of the lines.
    """
    if method not in ("auto", "moving_average"):
        raise ValueError(f"unknown forecast method {method!r}: use 'auto' or 'moving_average'")
    spark, daily = lines.sparkSession, daily_units(lines)
    if method == "moving_average":
        return fc_ops.moving_average(daily), "Moving Average"
    train = kept_features(spark, daily.select("product_id", "date", "units"), key)
    if train.isEmpty():
        return fc_ops.moving_average(daily), fc_ops.MOVING_AVERAGE_MODEL
    model = kept_model(spark, train, key, dict(MODEL_SETTINGS if settings is None else settings))
    pred = ml.predict_daily(model, ml.future_features(train, as_of_value(as_of).day, 7))
    return ml.learned_forecast(pred, line_names(lines), ml.recent_trend(train, DEFAULT_POLICY)), ml.LEARNED_MODEL


def forecast_auto(
    spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, settings: dict | None = None
) -> DataFrame:
    """The learned forecast when training rows exist, else the moving average, with the model name.

    It becomes the current forecast of the published tables under ``out_dir`` (by default a new folder).
    """
    path = table_path(data_dir, "sales_history")
    key = data_key(path, table_version(spark, path), None)
    found, name = forecast_of_lines(sales_lines(spark, data_dir), "auto", as_of, key, settings)
    tables = PublishedTables(spark, job_folder(spark, "forecast", out_dir))
    tables.commit(tables.write("forecast", found.withColumn("model_name", F.lit(name)), model_name=name))
    return tables.read("forecast")


def restock_plan_from_ml(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Restock plan driven by the stored learned forecast.

    Ordering the plan computes it twice, so the forecast is written first: products are scored once.
    """
    a = as_of_value(as_of)
    fc = ml_demand_forecast(spark, data_dir, a).select("product_id", "forecast_daily", "trend")
    fc = stored(fc, f"{job_folder(spark, 'forecast')}/products")
    return rs_ops.order_plan(rs_ops.restock_plan(inventory(spark, data_dir), fc, a))


def prediction_summary_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product prediction summary with each product's last 7 ``roll7`` values standing in."""
    last7 = feature_rows(spark, data_dir).filter(F.col("from_end") <= 7)
    return ml.summarize_predictions(last7, "roll7").select(
        "product_id", "forecast_daily", "forecast_7d", "forecast_14d", "demand_std"
    )


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rule over each product's last 30 training labels."""
    return ml.recent_trend(feature_rows(spark, data_dir))


def moving_average_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Seven-day moving average as of ``cutoff`` against the following week's units."""
    return moving_average_errors(daily_series(spark, data_dir), cutoff)


def moving_average_errors(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """What ``moving_average_backtest`` returns, from the daily series."""
    before = daily.filter(F.col("date") <= F.lit(cutoff))
    s = fc_ops.series_sums(before.select("product_id", "date", "units"), DEFAULT_POLICY.moving_average_rows)
    fc = s.select("product_id", half_even(F.col("recent_mean") * F.lit(7.0), 1).alias("forecast_7d"))
    actual = ml.backtest_actuals(daily, cutoff)
    j = fc.join(actual, "product_id", "left").withColumn(
        "actual_7d", F.coalesce(F.col("actual_7d"), F.lit(0).cast("long"))
    )
    err = F.col("forecast_7d") - F.col("actual_7d")
    return j.select(
        "product_id",
        "forecast_7d",
        "actual_7d",
        err.alias("error"),
        F.when(F.col("actual_7d") != 0, F.abs(err) / F.col("actual_7d")).alias("abs_pct_error"),
    )


def ml_forecast_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Learned forecast trained on days up to ``cutoff`` against the following week and the moving average.

    The sales lines are read once: model, actual units and moving average share the stored daily series.
    """
    daily = stored(daily_series(spark, data_dir), f"{job_folder(spark, 'backtest')}/days")
    model, train = demand_model(spark, data_dir, until=cutoff, daily=daily.filter(F.col("date") <= F.lit(cutoff)))
    pred = ml.predict_daily(model, ml.future_features(train, cutoff, 7))
    predicted = pred.groupBy("product_id").agg(F.sum("predicted_units").alias("predicted_7d"))
    actual = ml.backtest_actuals(daily, cutoff)
    ma = moving_average_errors(daily, cutoff).select(
        "product_id", F.col("forecast_7d").alias("ma_forecast_7d")
    )
    return (
        predicted.join(actual, "product_id", "left")
        .join(ma, "product_id", "left")
        .select(
            "product_id",
            "predicted_7d",
            F.coalesce(F.col("actual_7d"), F.lit(0).cast("long")).alias("actual_7d"),
            "ma_forecast_7d",
        )
    )

"""Learned demand forecast: features, one boosted-tree model, daily predictions.

One gradient-boosted regression-tree model (Spark MLlib ``GBTRegressor``) is
trained on the lagged daily series of all products together, with no product
feature.  Features are built with one ordered window over each product's
series (lags and the trailing mean share the same window node); predictions
for the coming days are one ``transform`` over a product × day frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockpulse.functions import half_even, is_weekend, trend_label
from stockpulse.policy import DEFAULT_POLICY, Policy

FEATURES = ["dow", "month", "day", "lag7", "lag14", "roll7", "is_weekend"]
#: What the trees see: the history features by the number of their bin.
BINNED_FEATURES = ["dow", "month", "day", "lag7_bin", "lag14_bin", "roll7_bin", "is_weekend"]
HISTORY_FEATURES = ["lag7", "lag14", "roll7"]
#: Values of a feature that a tree tells apart; bins between quantiles, and bins above them.
MAX_BINS = 32
QUANTILES = 22
TOP_BINS = 8
#: The training uses fewer tasks than there are cores if these would get fewer binned rows each.
ROWS_PER_TASK = 10_000
#: Rows dropped at the start of each series: the longest lag.
WARMUP_ROWS = 14

LEARNED_MODEL = "Gradient-Boosted Trees (Spark MLlib)"


def series() -> WindowSpec:
    """Each product's own rows, to be ordered by date.

    The hash comes first because numbers sort much faster than product codes, which often begin alike.
    """
    return Window.partitionBy(F.xxhash64("product_id"), "product_id")


def training_features(daily: DataFrame) -> DataFrame:
    """Feature rows at series position 14 or later (0-based), label = the day's units.

    ``daily`` has one row per product and date with ``units``.  Offsets
    count rows, not calendar days.  ``from_end`` is 1 on a product's last row,
    2 on the one before: jobs on the latest days need not sort the rows again.
    """
    w = series().orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    y = F.col("units")
    feats = daily.select(
        "product_id",
        "date",
        y,
        (F.row_number().over(w) - 1).alias("pos"),
        F.lag(y, 7).over(w).alias("lag7"),
        F.lag(y, 14).over(w).alias("lag14"),
        F.avg(y).over(w.rowsBetween(-7, -1)).alias("roll7"),
        F.count(F.lit(1)).over(whole).alias("length"),
    )
    return feats.filter(F.col("pos") >= WARMUP_ROWS).select(
        "product_id",
        "date",
        F.weekday("date").cast("int").alias("dow"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        F.col("lag7").cast("long").alias("lag7"),
        F.col("lag14").cast("long").alias("lag14"),
        F.col("roll7").cast("double").alias("roll7"),
        is_weekend(F.col("date")).cast("int").alias("is_weekend"),
        F.col("units").cast("long").alias("label"),
        (F.col("length") - F.col("pos")).cast("int").alias("from_end"),
    )


def frozen_history(train: DataFrame) -> DataFrame:
    """Per product: 7th-last and 14th-last label (mean if too short) and mean of the last 7."""
    y, k = F.col("label"), F.col("from_end")
    # The mean only stands in for a label that is missing, and then the last 14 rows are all there are.
    agg = train.filter(k <= 14).groupBy("product_id").agg(
        F.max(F.when(k == 7, y)).alias("y7"),
        F.max(F.when(k == 14, y)).alias("y14"),
        F.avg(y).alias("mean_y"),
        F.avg(F.when(k <= 7, y)).alias("roll7"),
    )
    return agg.select(
        "product_id",
        F.coalesce(F.col("y7").cast("double"), F.col("mean_y")).alias("lag7"),
        F.coalesce(F.col("y14").cast("double"), F.col("mean_y")).alias("lag14"),
        F.col("roll7").cast("double").alias("roll7"),
    )


def future_features(train: DataFrame, start: dt.date, horizon: int = 7) -> DataFrame:
    """One row per product with training rows and per day ``start+1 .. start+horizon``."""
    if not 1 <= horizon <= 366:
        raise ValueError("horizon must be between 1 and 366 days")
    hist = frozen_history(train)
    days = F.sequence(F.lit(1), F.lit(horizon))
    per_day = hist.select("*", F.explode(days).alias("k")).withColumn(
        "forecast_date", F.date_add(F.lit(start), F.col("k"))
    )
    d = F.col("forecast_date")
    return per_day.select(
        "product_id",
        "forecast_date",
        F.weekday(d).cast("int").alias("dow"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        is_weekend(d).cast("int").alias("is_weekend"),
        "lag7",
        "lag14",
        "roll7",
    )


def bin_edges(quantiles: list[float]) -> list[float]:
    """Bounds of bins: a feature's quantiles, and even ratios from the last but one to its maximum.

    So a few products that sell far more than all others don't share a bin with the upper end of the rest.
    """
    *lower, top = quantiles
    base = max(lower[-1], 1.0)
    upper = [base * (top / base) ** (k / TOP_BINS) for k in range(1, TOP_BINS)] if top > base else []
    return [float("-inf"), *sorted({*lower, *upper}), float("inf")]


def history_bins(train: DataFrame) -> Bucketizer:
    """The stage that puts the history features into bins, no more than a tree tells apart."""
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = train.approxQuantile(HISTORY_FEATURES, steps, 0.001)
    return Bucketizer(
        inputCols=HISTORY_FEATURES,
        outputCols=[f"{name}_bin" for name in HISTORY_FEATURES],
        splitsArray=[bin_edges(quantiles) for quantiles in found],
        handleInvalid="keep",
    )


def demand_regressor(
    max_iter: int = 200, step_size: float = 0.05, max_depth: int = 4, seed: int = 42
) -> Pipeline:
    """Feature assembly plus the boosted-tree regressor, as an unfitted pipeline over binned, weighted rows."""
    assembler = VectorAssembler(inputCols=BINNED_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        predictionCol="prediction",
        maxBins=MAX_BINS,
        maxIter=max_iter,
        stepSize=step_size,
        maxDepth=max_depth,
        seed=seed,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_demand_model(train: DataFrame, **params) -> PipelineModel:
    """Train one regressor on all products' feature rows (an eager Spark job).

    Trees see a history feature only by its bin. So rows with the same calendar day and bins are one row for them, with
    the mean label and the number of rows as its weight: least squares finds the same splits and leaves. There are far
    fewer such rows than product days, and their number hardly grows with the number of products.
    """
    bins = history_bins(train)
    # As integers the bins are ordered numbers for the trees, not categories.
    binned = bins.transform(train).select(*[F.col(name).cast("int").alias(name) for name in BINNED_FEATURES], "label")
    rows = binned.groupBy(*BINNED_FEATURES).agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    ).persist()
    # Each tree takes several short jobs, which many small tasks would only slow down.
    tasks = min(1 + rows.count() // ROWS_PER_TASK, train.sparkSession.sparkContext.defaultParallelism)
    model = demand_regressor(**params).fit(rows.coalesce(tasks))
    rows.unpersist()
    return PipelineModel(stages=[bins, *model.stages])


def predict_daily(model: PipelineModel, future: DataFrame) -> DataFrame:
    """Predicted units per product and day: clamped at 0, half-even to 1 decimal."""
    scored = model.transform(future.select("product_id", "forecast_date", *FEATURES))
    pred = half_even(F.greatest(F.col("prediction"), F.lit(0.0)), 1)
    return scored.select("product_id", "forecast_date", pred.alias("predicted_units"))


def summarize_predictions(pred: DataFrame, value: str = "predicted_units") -> DataFrame:
    """Per product: sum, mean, twice the sum and sample deviation of daily values."""
    v = F.col(value)
    return pred.groupBy("product_id").agg(
        F.avg(v).alias("forecast_daily"),
        F.sum(v).alias("forecast_7d"),
        (F.sum(v) * F.lit(2.0)).alias("forecast_14d"),
        F.stddev_samp(v).alias("demand_std"),
    )


def recent_trend(train: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trend rule over each product's last 30 training labels."""
    y, k = F.col("label"), F.col("from_end")
    s = train.filter(k <= policy.recent_trend_rows).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sum_y"),
        F.sum(k * y).alias("sum_k_y"),
    )
    sum_xy = F.col("n") * F.col("sum_y") - F.col("sum_k_y")
    return s.select(
        "product_id",
        F.col("n").cast("long").alias("n"),
        trend_label(F.col("n"), sum_xy, F.col("sum_y")).alias("trend"),
    )


def learned_forecast(
    pred: DataFrame, names: DataFrame, trend: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """The eight forecast columns from daily predictions, names and recent trend.

    Only the first ``horizon_days`` predicted days feed the weekly figures.
    """
    first_days = pred.withColumn(
        "k", F.row_number().over(Window.partitionBy("product_id").orderBy("forecast_date"))
    ).filter(F.col("k") <= horizon_days)
    s = summarize_predictions(first_days)
    return (
        s.join(names, "product_id", "left")
        .join(trend.select("product_id", "trend"), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "forecast_daily",
            "forecast_7d",
            "forecast_14d",
            "demand_std",
            "trend",
        )
    )


def backtest_actuals(daily: DataFrame, cutoff: dt.date, days: int = 7) -> DataFrame:
    """Per product: units of its days from cutoff+1 to cutoff+days."""
    end = cutoff + dt.timedelta(days=days)
    return (
        daily.filter((F.col("date") > F.lit(cutoff)) & (F.col("date") <= F.lit(end)))
        .groupBy("product_id")
        .agg(F.sum("units").cast("long").alias("actual_7d"))
    )


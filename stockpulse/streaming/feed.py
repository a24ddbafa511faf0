"""Structured Streaming jobs over the sales feed.

* ``run_daily_totals``: per-day revenue, units and profit kept current as lines arrive. Each micro-batch stores its
  new lines, told by ``line_id``, and recomputes the days it touches from all stored lines of those days. So lines
  may arrive in any order, late or more than once, and none is lost.
* ``run_late_cutoff``: the same totals with bounded state. A line counts only if it arrived within a set lateness
  after the end of its sale day; a watermark lets the state store forget days and line ids that no line can reach.
* ``run_ingest``: stores each line once and records the delivery batches.
* ``run_restock_plan``: after each delivery batch, a restock plan from all lines so far. A table of units per product
  and day is kept, and only days that a batch touches are summed anew.

Progress lives in the checkpoint folder, tables in the output folder; both default to sub-folders of the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from stockpulse.functions import AsOf
from stockpulse.operators import restock as rs_ops
from stockpulse.operators.forecast import moving_average
from stockpulse.operators.inventory import current_inventory
from stockpulse.operators.kpis import daily_totals
from stockpulse.operators.sales import LINE_COLUMNS, UNIT_COLUMNS, daily_units, distinct_lines, line_amounts
from stockpulse.plans.common import as_of_value
from stockpulse.sources.tables import (
    SALES_HISTORY,
    conform,
    read_stock_snapshot,
    table_path,
    write_partition,
    write_partitions,
)
from stockpulse.workspace import exists, is_file, job_folder


def sales_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines arriving as Parquet files under ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(SALES_HISTORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform(reader.parquet(path), SALES_HISTORY)


def _run(query_builder, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    handle = q.start()
    handle.awaitTermination()
    return handle


# -- daily totals --------------------------------------------------------------


def run_daily_totals(
    lines: DataFrame, table: str, checkpoint: str, trigger_once: bool = True
) -> None:
    """Keep the daily table at ``table`` current from a stream of sales lines.

    The lines themselves are kept beside it, in a folder of the same name with ``_lines`` added.
    """
    history = f"{table}_lines"

    def update(batch: DataFrame, _epoch: int) -> None:
        dates = append_new_lines(batch, history)
        if dates:
            touched = read_history(batch.sparkSession, history).where(F.col("date").isin(dates))
            write_partitions(daily_totals(touched).select("revenue", "units", "profit", "date"), table, ["date"])

    _run(lines.writeStream.foreachBatch(update), checkpoint, trigger_once)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        F.col("date").cast("date").alias("date"), "revenue", "units", "profit"
    )


def stream_daily_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily-totals stream over the sales table and return the daily table."""
    root = job_folder(spark, "daily_totals_stream", out_dir)
    table, checkpoint = os.path.join(root, "daily"), os.path.join(root, "_checkpoint")
    run_daily_totals(sales_stream(spark, table_path(data_dir, "sales_history")), table, checkpoint)
    return read_daily_table(spark, table)


def within_lateness(lines: DataFrame, lateness_seconds: int) -> DataFrame:
    """Lines that arrived no later than ``lateness_seconds`` after the end of their sale day."""
    day_end = (F.unix_date(F.col("date")).cast("long") + F.lit(1)) * F.lit(86_400)
    arrived = F.unix_micros(F.col("recorded_at")) / F.lit(1_000_000)
    return lines.filter(arrived <= day_end + F.lit(lateness_seconds))


def run_late_cutoff(
    lines: DataFrame, table: str, checkpoint: str, lateness_days: int = 3, trigger_once: bool = True
) -> StreamingQuery:
    """Sum the lines at most ``lateness_days`` late into the table at ``table``, in bounded state.

    Lines are expected in about the order in which they were recorded. A line counts on its sale day, or on the day it
    was recorded if its sale day is still to come, so that a wrong date far ahead can't close the days before it.
    ``read_late_cutoff`` adds up what was counted on different days.
    """
    counted = F.least(F.col("date").cast("timestamp"), F.date_trunc("day", "recorded_at"))
    in_time = within_lateness(lines, lateness_days * 86_400).withColumn("counted_at", counted)
    once = in_time.withWatermark("counted_at", f"{lateness_days + 1} days").dropDuplicates(["line_id", "counted_at"])
    totals = once.select("counted_at", "date", *line_amounts()).groupBy(F.window("counted_at", "1 day").alias("day"), "date")

    def update(changed: DataFrame, _epoch: int) -> None:
        rows = changed.select("revenue", "units", "profit", "date", F.col("day.start").cast("date").alias("counted_on"))
        write_partitions(rows.repartition(1), table, ["date", "counted_on"])

    sums = totals.agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "profit")])
    return _run(sums.writeStream.outputMode("update").foreachBatch(update), checkpoint, trigger_once)


def read_late_cutoff(spark: SparkSession, table: str) -> DataFrame:
    """Revenue, units and profit per date from the table that ``run_late_cutoff`` keeps."""
    return spark.read.parquet(table).groupBy(F.col("date").cast("date").alias("date")).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("profit").cast("decimal(38,2)").alias("profit"),
    )


def stream_daily_totals_late_cutoff(
    spark: SparkSession, data_dir: str, lateness_days: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Daily totals from a stream that discards lines arriving more than ``lateness_days`` after their day."""
    root = job_folder(spark, "late_cutoff_stream", out_dir)
    table, checkpoint = os.path.join(root, "daily"), os.path.join(root, "_checkpoint")
    run_late_cutoff(sales_stream(spark, table_path(data_dir, "sales_history")), table, checkpoint, lateness_days)
    return read_late_cutoff(spark, table)


# -- stored history, ingest and restock plan ---------------------------------------


def append_new_lines(batch: DataFrame, history: str, deliveries: DataFrame | None = None) -> list:
    """Append the batch's line ids not yet in ``history`` (partitioned by date); return the batch's dates.

    The dates, at most one per day of the calendar, go into the filter as
    literals, so only the stored partitions of those days are read.  They
    come from ``deliveries``, a smaller frame with the same dates, if given.
    """
    spark = batch.sparkSession
    lines = distinct_lines(batch)
    dated = batch if deliveries is None else deliveries
    dates = [row["date"] for row in dated.select("date").distinct().collect()]
    if dates and exists(spark, history):
        stored = read_history(spark, history).where(F.col("date").isin(dates))
        lines = lines.join(stored.select("line_id"), "line_id", "left_anti")
    # One file a day and micro-batch; AQE splits days that are too large for one task.
    lines.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(history)
    return dates


def has_new_lines(batch: DataFrame, history: str) -> bool:
    """Whether ``batch`` has a line id that is not in ``history``."""
    stored = read_history(batch.sparkSession, history).select("line_id")
    return not batch.join(stored, "line_id", "left_anti").isEmpty()


def record_batches(batch: DataFrame, log: str, epoch: int) -> None:
    """Record the delivery batch ids committed by micro-batch ``epoch``."""
    ids = batch.select("batch_id").distinct().withColumn("epoch", F.lit(epoch).cast("long"))
    write_partitions(ids, log, ["epoch"])


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(SALES_HISTORY).parquet(history).select(*LINE_COLUMNS)


def run_ingest(lines: DataFrame, root: str, trigger_once: bool = True) -> None:
    """Store a stream of sales lines exactly once per line id under ``root``."""
    history, log = os.path.join(root, "history"), os.path.join(root, "batches")

    def store(batch: DataFrame, epoch: int) -> None:
        deliveries = batch.select("batch_id", "date").distinct().persist()  # so the lines are read once for both
        try:
            append_new_lines(batch, history, deliveries)
            record_batches(deliveries, log, epoch)
        finally:
            deliveries.unpersist()

    _run(lines.writeStream.foreachBatch(store), os.path.join(root, "_checkpoint"), trigger_once)


def ingest_sales_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales feed batch by batch, each line id once, and return the stored table."""
    root = job_folder(spark, "sales_ingest", out_dir)
    run_ingest(sales_stream(spark, table_path(data_dir, "sales_history")), root)
    return read_history(spark, os.path.join(root, "history")).select(
        "line_id",
        "date",
        "product_id",
        "product_name",
        "category",
        "units_sold",
        "revenue",
        "profit",
        "source",
        "batch_id",
        "recorded_at",
    )


def logged_batches(spark: SparkSession, log: str) -> DataFrame | None:
    """The delivery batches that a plan exists for, each with its step."""
    return spark.read.schema("batch_id long, step string").parquet(log) if exists(spark, log) else None


def delivery_steps(batch: DataFrame, most_plans: int) -> list[tuple[Column, str]]:
    """(condition on the lines, name) of what to plan after, in the order in which the batches were recorded.

    Up to ``most_plans`` delivery batches are a step each; a longer backlog is one.
    """
    arrived = batch.groupBy("batch_id").agg(F.min("recorded_at").alias("at"))
    ids = [r["batch_id"] for r in arrived.orderBy("at", "batch_id").limit(most_plans + 1).collect()]
    return [(F.col("batch_id") == b, str(b)) for b in ids] if len(ids) <= most_plans else [(F.lit(True), "backlog")]


def run_restock_plan(
    lines: DataFrame, snapshot: DataFrame, as_of: AsOf, root: str, most_plans: int = 10, trigger_once: bool = True
) -> StreamingQuery:
    """After each delivery batch, store its new lines and a plan for ``as_of`` from all lines so far.

    A backlog of more than ``most_plans`` batches that arrive at once gets one plan, after the last: the others would be
    out of date before anyone could read them. A batch delivered again changes nothing.
    """
    history, log, days, plans = (os.path.join(root, n) for n in ("history", "batches", "days", "plans"))
    inv = current_inventory(snapshot)

    def process(batch: DataFrame, epoch: int) -> None:
        # One row per delivery batch and day tells the steps, their batches and their dates: the lines are read once for all.
        deliveries = batch.groupBy("batch_id", "date").agg(F.min("recorded_at").alias("recorded_at")).persist()
        try:
            plan_steps(batch, deliveries, epoch)
        finally:
            deliveries.unpersist()

    def plan_steps(batch: DataFrame, deliveries: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        for k, (condition, name) in enumerate(delivery_steps(deliveries, most_plans)):
            part, sent, done = batch.where(condition), deliveries.where(condition), logged_batches(spark, log)
            ids = sent.select("batch_id").distinct()
            if done is not None and ids.join(done, "batch_id", "left_anti").isEmpty() and not has_new_lines(part, history):
                continue
            dates = append_new_lines(part, history, sent)
            touched = distinct_lines(read_history(spark, history).where(F.col("date").isin(dates)), UNIT_COLUMNS)
            write_partitions(daily_units(touched, with_first=False).hint("rebalance", "date"), days, ["date"])
            stored_days = spark.read.schema("product_id string, units long, date date").parquet(days)
            step = f"{epoch:010d}-{k}-{name}"
            write_partition(rs_ops.restock_plan(inv, moving_average(stored_days), as_of), plans, "step", step)
            write_partition(ids, log, "step", step)

    return _run(lines.writeStream.foreachBatch(process), os.path.join(root, "_checkpoint"), trigger_once)


def read_plan(spark: SparkSession, root: str) -> DataFrame:
    """The plan after the last delivery batch that was planned for."""
    last = logged_batches(spark, os.path.join(root, "batches")).agg(F.max("step")).first()[0]
    return rs_ops.order_plan(spark.read.parquet(os.path.join(root, "plans", f"step={last}")).select(*rs_ops.PLAN_COLUMNS))


def stream_restock_plan(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Run the restock-plan stream over the sales table and return the final plan."""
    a = as_of_value(as_of)
    root = job_folder(spark, "restock_stream", out_dir)
    lines = sales_stream(spark, table_path(data_dir, "sales_history"))
    run_restock_plan(lines, read_stock_snapshot(spark, data_dir), a, root)
    return read_plan(spark, root)

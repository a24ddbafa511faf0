"""Streams equal their batch jobs, also across a restart; exports read back unchanged."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpulse.operators.kpis import daily_totals
from stockpulse.operators.sales import MONEY_COLUMNS, distinct_lines
from stockpulse.plans import exports, planning
from stockpulse.plans.common import as_of_value
from stockpulse.sources.export import export_csv
from stockpulse.sources.tables import read_sales_history, read_stock_snapshot
from stockpulse.streaming import feed
from tests.compare import norm


def rows(df, order):
    return [tuple(norm(v) for v in r) for r in df.orderBy(*order).collect()]


def split_feed(spark, small_dir, folder, parts=4):
    """Write the sales table as several files in recorded_at order, to arrive as separate batches."""
    sales = read_sales_history(spark, small_dir)
    # a global window is fine on this small test table
    ranked = sales.withColumn("part", F.ntile(parts).over(Window.orderBy("recorded_at", "line_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(feed_dir, src):
    """Move one written part into the watched folder."""
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(feed_dir, os.path.basename(src) + "-" + f))


def test_daily_totals_stream_equals_batch_across_restart(spark, small_dir, scratch):
    parts = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    watched = os.path.join(scratch, "feed")
    os.makedirs(watched)
    table, checkpoint = os.path.join(scratch, "daily"), os.path.join(scratch, "cp")
    for chunk in (parts[:1:-1], parts[1::-1]):  # newest lines first; stop after half, restart from the checkpoint
        for p in chunk:
            stage(watched, p)
        feed.run_daily_totals(feed.sales_stream(spark, watched, files_per_trigger=1), table, checkpoint)
    batch = daily_totals(distinct_lines(read_sales_history(spark, small_dir), MONEY_COLUMNS))
    assert rows(feed.read_daily_table(spark, table), ["date"]) == rows(batch, ["date"])


def test_a_plan_after_each_delivery_batch(spark, small_dir, scratch):
    sales = read_sales_history(spark, small_dir)
    # made up: the feed as three deliveries, the last one sent twice
    fate = F.when(F.col("date") < "2026-01-10", 1).when(F.col("date") < "2026-02-20", 2).otherwise(3)
    dealt = sales.withColumn("batch_id", fate.cast("long")).withColumn("recorded_at", F.timestamp_seconds(F.col("batch_id")))
    watched, root = os.path.join(scratch, "feed"), os.path.join(scratch, "plan")
    os.makedirs(watched)

    def deliver(name, *batches):
        path = os.path.join(scratch, name)
        dealt.where(F.col("batch_id").isin(*batches)).coalesce(1).write.parquet(path)
        stage(watched, path)
        feed.run_restock_plan(
            feed.sales_stream(spark, watched), read_stock_snapshot(spark, small_dir), as_of_value(None), root
        )
        return spark.read.parquet(os.path.join(root, "plans")).select("step").distinct().count()

    assert deliver("first", 1) == 1
    assert deliver("second-and-third", 2, 3) == 3
    plan = rows(feed.read_plan(spark, root), ["product_id"])
    assert plan == rows(planning.restock_plan(spark, small_dir), ["product_id"])
    assert deliver("again", 3) == 3
    assert rows(feed.read_plan(spark, root), ["product_id"]) == plan
    stored = spark.read.parquet(os.path.join(root, "history"))
    assert stored.count() == stored.select("line_id").distinct().count()


def test_restock_stream_equals_batch_plan_for_a_backlog(spark, small_dir, scratch):
    got = feed.stream_restock_plan(spark, f"file:{small_dir}", out_dir=scratch)
    assert rows(got, ["product_id"]) == rows(planning.restock_plan(spark, small_dir), ["product_id"])
    assert spark.read.parquet(os.path.join(scratch, "plans")).select("step").distinct().count() == 1


def counted(spark, lines):
    """``lines`` and a counter that goes up by one whenever one of them is read."""
    read = spark.sparkContext.accumulator(0)

    def seen(_):
        read.add(1)
        return True

    return lines.where(F.udf(seen, "boolean")("line_id")), read


def test_restock_stream_reads_a_backlog_twice(spark, small_dir, scratch):
    lines, read = counted(spark, feed.sales_stream(spark, os.path.join(small_dir, "sales_history.parquet")))
    feed.run_restock_plan(lines, read_stock_snapshot(spark, small_dir), as_of_value(None), scratch)
    # once for its delivery batches and days, once to store the lines
    assert read.value == 2 * read_sales_history(spark, small_dir).count()


def odd_lines(spark, folder, batches=(1, 2)):
    """Deliver batches of a made-up feed: copies within and across delivery batches, and lines without a product, units or a date."""
    found = spark.createDataFrame(
        [(1, "2026-03-01", "A", 5, 1), (1, "2026-03-01", "A", 5, 1), (2, "2026-03-02", None, 3, 1), (3, "2026-03-02", "A", None, 1),
         (1, "2026-03-01", "A", 5, 2), (4, "2026-03-01", "A", 7, 2), (5, None, "A", 9, 2)],
        "line_id long, date string, product_id string, units_sold long, batch_id long",
    )
    dated = found.withColumns({"date": F.to_date("date"), "recorded_at": F.timestamp_seconds(F.col("batch_id"))})
    dated.where(F.col("batch_id").isin(*batches)).coalesce(1).write.mode("append").parquet(folder)


def test_restock_stream_keeps_odd_lines(spark, small_dir, scratch):
    watched, root = os.path.join(scratch, "feed"), os.path.join(scratch, "plan")
    os.makedirs(watched)
    snapshot = read_stock_snapshot(spark, small_dir)
    feed.run_restock_plan(feed.sales_stream(spark, watched), snapshot, as_of_value(None), root)  # nothing has arrived
    assert not os.path.exists(os.path.join(root, "plans"))
    odd_lines(spark, watched)
    feed.run_restock_plan(feed.sales_stream(spark, watched), snapshot, as_of_value(None), root)
    days = spark.read.parquet(os.path.join(root, "days")).select("product_id", F.col("date").cast("string"), "units")
    assert {tuple(r) for r in days.collect()} == {("A", "2026-03-01", 12), (None, "2026-03-02", 3), ("A", "2026-03-02", 0)}
    stored = feed.read_history(spark, os.path.join(root, "history")).select("line_id")
    assert sorted(r[0] for r in stored.collect()) == [1, 2, 3, 4, 5]
    logged = spark.read.parquet(os.path.join(root, "batches"))
    assert sorted((r["step"][-3:], r["batch_id"]) for r in logged.collect()) == [("0-1", 1), ("1-2", 2)]


def test_ingest_is_idempotent(spark, small_dir, scratch):
    root = os.path.join(scratch, "ingest")
    lines = feed.sales_stream(spark, os.path.join(small_dir, "sales_history.parquet"))
    feed.run_ingest(lines, root)
    first = feed.read_history(spark, os.path.join(root, "history"))
    n = first.count()
    # delivering the whole feed again stores no line twice
    static = read_sales_history(spark, small_dir)
    feed.append_new_lines(static, os.path.join(root, "history"))
    again = feed.read_history(spark, os.path.join(root, "history"))
    assert again.count() == n == static.select("line_id").distinct().count()


def test_ingest_reads_a_delivery_twice(spark, small_dir, scratch):
    lines, read = counted(spark, feed.sales_stream(spark, os.path.join(small_dir, "sales_history.parquet")))
    feed.run_ingest(lines, scratch)
    # once for its delivery batches and days, once to store the lines
    assert read.value == 2 * read_sales_history(spark, small_dir).count()


def test_ingest_keeps_odd_lines(spark, scratch):
    watched, root = os.path.join(scratch, "feed"), os.path.join(scratch, "ingest")
    os.makedirs(watched)
    for batch in (1, 2, 1):  # the first is delivered again
        odd_lines(spark, watched, [batch])
        feed.run_ingest(feed.sales_stream(spark, watched), root)
    stored = feed.read_history(spark, os.path.join(root, "history")).select("line_id", "product_id", "units_sold", "batch_id")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "A", 5, 1), (2, None, 3, 1), (3, "A", None, 1), (4, "A", 7, 2), (5, "A", 9, 2)]
    logged = spark.read.parquet(os.path.join(root, "batches")).select("epoch", "batch_id")
    assert sorted(tuple(r) for r in logged.collect()) == [(0, 1), (1, 2), (2, 1)]


def test_late_cutoff_equals_batch_rule_across_restart_in_bounded_state(spark, small_dir, scratch):
    parts = split_feed(spark, small_dir, os.path.join(scratch, "parts"), parts=6)
    watched = os.path.join(scratch, "feed")
    os.makedirs(watched)
    for chunk in (parts[:3], parts[3:]):  # stop after half, restart from the checkpoint
        for p in chunk:
            stage(watched, p)
            query = feed.run_late_cutoff(
                feed.sales_stream(spark, watched), os.path.join(scratch, "daily"), os.path.join(scratch, "cp"), lateness_days=2
            )
    lines = distinct_lines(feed.within_lateness(read_sales_history(spark, small_dir), 2 * 86_400), MONEY_COLUMNS)
    assert rows(feed.read_late_cutoff(spark, os.path.join(scratch, "daily")), ["date"]) == rows(daily_totals(lines), ["date"])
    kept = max(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])
    assert kept < lines.count() / 5


def test_exports_read_back_unchanged(spark, small_dir, scratch):
    inv = exports.export_inventory_slice(spark, small_dir, out_dir=os.path.join(scratch, "inv"))
    want = exports.inventory_slice(planning.inventory(spark, small_dir))
    assert rows(inv, ["product_id"]) == rows(want, ["product_id"])
    odd_name = spark.createDataFrame(
        [("P1", 'a, "quoted"\nname — 抹茶', None, 1)], "product_id string, product_name string, category string, n long"
    )  # made-up row with commas, quotes, a line break and non-Latin letters
    back = export_csv(odd_name, os.path.join(scratch, "odd"))
    assert back.collect() == odd_name.collect()
    blanks = spark.createDataFrame([("P1", " Grains  "), ("P2", ""), ("P3", None), ("P4", r"\N"), ("P5", r"\\N"), ("P6", "\\N\n")], "id string, name string")
    assert sorted(export_csv(blanks, os.path.join(scratch, "blanks")).collect()) == sorted(blanks.collect())
    sales = exports.export_sales_slice(spark, small_dir, out_dir=os.path.join(scratch, "sales"))
    want = distinct_lines(read_sales_history(spark, small_dir), sales.columns)
    assert sales.exceptAll(want).count() == 0 and want.exceptAll(sales).count() == 0


def test_saved_tables_replace_their_own_partitions(spark, small_dir, scratch):
    from stockpulse.plans import dashboard

    out = os.path.join(scratch, "plan")
    first = planning.save_restock_plan(spark, small_dir, out).count()
    assert planning.save_restock_plan(spark, small_dir, out).count() == first
    daily = dashboard.save_daily_product_sales(spark, small_dir, os.path.join(scratch, "daily"))
    assert daily.count() == dashboard.daily_product_sales(spark, small_dir).count()
    risks_out = os.path.join(scratch, "risks")
    n = dashboard.save_risks(spark, small_dir, risks_out).count()
    assert dashboard.save_risks(spark, small_dir, risks_out).count() == n


def test_an_empty_rerun_replaces_its_partition(spark, scratch):
    from stockpulse.sources.tables import write_partition

    for rows_ in ([(1, "a")], []):
        write_partition(spark.createDataFrame(rows_, "n long, t string"), scratch + "/t", "day", "2026-03-08")
    assert spark.read.parquet(scratch + "/t").count() == 0

"""Revenue classes at their limits, lead times over time, and changes between tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.operators import buying, revisions
from stockpulse.operators.ordering import with_running_total
from stockpulse.plans import buying as jobs
from stockpulse.plans import uploads
from stockpulse.sources.tables import SALES_HISTORY, STOCK_SNAPSHOT, UPLOAD_ARCHIVE
from tests.test_uploads import INV_HEADER, files_frame

AT = dt.datetime(2026, 3, 1, 12)


def test_running_total_over_many_partitions(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") * 7 % 13 - 3).alias("v")).repartition(7)
    found = with_running_total(rows, [F.desc("id")], "v", "before").orderBy("position").collect()
    total = 0
    for k, row in enumerate(found):
        assert (row["id"], row["position"], row["before"]) == (999 - k, k + 1, total)
        total += row["v"]


def test_the_product_that_crosses_a_limit_keeps_the_higher_class(spark):
    revenue = {"a": 60, "b": 20, "c": 10, "d": 5, "e": 5, "f": 0, "g": -3}  # 80 and 95 percent are reached exactly
    lines = spark.createDataFrame([(p, None, None, r) for p, r in revenue.items()],
                                  "product_id string, units_sold long, selling_price decimal(18,2), revenue int")
    found = {r.product_id: r for r in buying.revenue_classes(lines.withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))).collect()}
    assert "".join(found[p].abc_class for p in revenue) == "AABBCCC"
    assert [found[p].revenue_rank for p in revenue] == list(range(1, 8))
    assert [found[p].cumulative_share for p in revenue] == [0.6, 0.8, 0.9, 0.95, 1, 1, 1]
    plan = buying.revenue_classes(lines)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_part" in plan


def test_lead_times_of_the_first_and_last_upload(spark, scratch):
    stock = [(p, "n", "c", 1, 1.0, None, None, lead, None, None, 1, 2, AT) for p, lead in (("P1", 9), ("P2", None), ("P3", 4))]
    spark.createDataFrame(stock, STOCK_SNAPSHOT).write.parquet(f"{scratch}/stock_snapshot.parquet")
    early, later = AT - dt.timedelta(days=90), AT - dt.timedelta(days=60)
    archive = [("P1", 3, early), ("P1", 5, early), ("P1", 20, later), ("P1", None, early), (None, 1, early), ("P2", 2, later), ("P9", 1, early)]
    spark.createDataFrame([(k, *r) for k, r in enumerate(archive)], UPLOAD_ARCHIVE).write.parquet(f"{scratch}/upload_archive.parquet")
    files = [("inventory", "a.csv", INV_HEADER + "\nP1,a,c,1,1,1,2,6,,,4,5\nP1,a,c,1,1,1,2,7,,,4,5\n"), ("inventory", "b.csv", "bad")]
    files_frame(spark, files).write.parquet(f"{scratch}/upload_files.parquet")
    found = {tuple(r) for r in jobs.supplier_lead_time_drift(spark, scratch).collect()}
    assert found == {("P1", 9, 5, 5, 7, 4, 2), ("P2", None, 1, 2, 2, None, None)}


def test_a_line_at_the_report_time_is_late(spark):
    day, noon = dt.date(2026, 3, 1), dt.datetime(2026, 3, 2, 12)
    moments = [(noon - dt.timedelta(microseconds=1), 1), (noon, 10), (dt.datetime(2026, 2, 1), 100), (noon + dt.timedelta(days=3), -4)]
    lines = [(k, day, "P", "n", "c", n, None, Decimal(2), None, None, None, "till_a", 1, at) for k, (at, n) in enumerate(moments)]
    (row,) = revisions.restated_daily_totals(spark.createDataFrame(lines, SALES_HISTORY)).collect()
    assert (row.first_units, row.final_units, row.units_change, row.late_lines) == (101, 107, 6, 2)
    assert (row.first_revenue, row.revenue_change, row.last_change_at) == (202, 12, noon + dt.timedelta(days=3))


def test_upload_adds_removes_and_changes_products(spark, scratch):
    stock = [(p, name, "c", 1, 1.0, Decimal(1), Decimal(2), 3, None, None, 4, 5, AT)
             for p, name in (("same", "a"), ("gone", "a"), ("other", None), ("more", "a"))]
    spark.createDataFrame(stock, STOCK_SNAPSHOT).write.parquet(f"{scratch}/stock_snapshot.parquet")
    body = "same,a,c,1,1,1,2,3,,,4,5\nother,b,c,1,1,1,2,3,2026-04-01,,4,5\nmore,a,c,9,1,1,2,3,,,4,5\nmore,a,c,7,1,1,2,3,,,4,5\nnew,a,c,2,1,3,2,3,,,4,5\n,x,c,2,1,3,2,3,,,4,5\n"
    files_frame(spark, [("inventory", "a.csv", f"{INV_HEADER}\n{body}")]).write.parquet(f"{scratch}/upload_files.parquet")
    found = {r.product_id: tuple(r)[1:] for r in uploads.inventory_upload_changes(spark, scratch).collect()}
    assert found == {
        "gone": ("removed", None, 1, None, Decimal(-1)),
        "other": ("changed", "product_name, expiry_date", 1, 1, Decimal(0)),
        "more": ("changed", "current_stock", 1, 7, Decimal(6)),
        "new": ("added", None, None, 2, Decimal(6)),
    }
    files_frame(spark, [("inventory", "a.csv", "bad")]).write.mode("overwrite").parquet(f"{scratch}/upload_files.parquet")
    assert uploads.inventory_upload_changes(spark, scratch).count() == 0


def test_any_change_after_equal_days_is_unusual(spark):
    start = dt.date(2026, 1, 1)
    rows = [("P", start + dt.timedelta(days=k), 5 if k < 31 else 4) for k in range(33)]
    found = revisions.unusual_days(spark.createDataFrame(rows, "product_id string, date date, units long")).collect()
    # Day 32 is the first change. The day after differs by 29/30 from a mean with a deviation of 0.18: unusual too.
    assert [(r.date, r.units, r.usual_std == 0, r.kind) for r in found] == [
        (dt.date(2026, 2, 1), 4, True, "low"), (dt.date(2026, 2, 2), 4, False, "low"),
    ]

"""Published tables, and the cycle from an upload to a restock plan. All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockpulse.plans import learning, planning, uploads
from stockpulse.sources.published import PublishedTables
from stockpulse.sources.tables import SALES_HISTORY, STOCK_SNAPSHOT
from tests.test_uploads import INV_HEADER, files_frame

DAY = dt.date(2026, 3, 1)
STAMP = dt.datetime(2026, 3, 8)
SALES_HEADER = "date,product_id,product_name,units_sold"


def write_tables(spark, folder, files):
    """A snapshot of two products to restock, ten days of sales and the given uploads."""
    stock = [(p, p.lower(), "c", 1, 2.0, None, None, 3, None, None, 5, 20, STAMP) for p in ("P1", "P2")]
    spark.createDataFrame(stock, STOCK_SNAPSHOT).write.mode("overwrite").parquet(f"{folder}/stock_snapshot.parquet")
    lines = [
        (d, DAY - dt.timedelta(days=d), "P1", "p1", "c", 4, None, None, None, None, None, "till_a", 1, STAMP) for d in range(10)
    ]
    spark.createDataFrame(lines, SALES_HISTORY).write.mode("overwrite").parquet(f"{folder}/sales_history.parquet")
    files_frame(spark, files).write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")


def test_a_commit_changes_all_tables_at_once(spark, scratch):
    tables = PublishedTables(spark, scratch)
    assert tables.state() == {}
    tables.commit(tables.write("a", spark.range(3), note="x") | tables.write("b", spark.range(4)))
    written = tables.write("a", spark.range(5))
    assert tables.read("a").count() == 3  # written, not yet committed
    tables.commit(written, drop=("b",))
    assert tables.read("a").count() == 5 and set(tables.state()) == {"a"}


def test_of_two_commits_at_once_one_fails(spark, scratch, monkeypatch):
    tables = PublishedTables(spark, scratch)
    tables.commit(tables.write("a", spark.range(3)))
    monkeypatch.setattr(PublishedTables, "_latest", lambda self: 0)  # as if the first commit wasn't seen
    with pytest.raises(FileExistsError):
        tables.commit(tables.write("a", spark.range(4)))
    monkeypatch.undo()
    assert tables.read("a").count() == 3


def test_an_upload_replaces_its_table_and_clears_the_forecast(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    bad = ("inventory", "bad.csv", "product_id\nP9\n")
    write_tables(spark, data, [bad])
    tables = PublishedTables(spark, out)

    first = uploads.refresh_after_upload(spark, data, out_dir=out).collect()
    before = tables.state()
    assert {(r.product_id, r.forecast_daily, r.model_name) for r in first} == {
        ("P1", 4.0, "Moving Average"), ("P2", 2.0, "Moving Average"),
    }
    assert [(r.file_name, r.error[:15]) for r in tables.read("rejected").collect()] == [("bad.csv", "Missing columns")]

    # The same uploads again: same rows, and neither a table nor the forecast is written anew.
    assert uploads.refresh_after_upload(spark, data, out_dir=out).collect() == first
    after = tables.state()
    assert all(after[name] == before[name] for name in ("inventory", "sales", "forecast"))

    # The plan reads the stored forecast.
    changed = tables.read("forecast").selectExpr("* EXCEPT (forecast_daily)", "9D AS forecast_daily")
    notes = {k: v for k, v in after["forecast"].items() if k != "folder"}
    tables.commit(tables.write("forecast", changed, **notes))
    plan = uploads.refresh_after_upload(spark, data, out_dir=out).collect()
    assert {r.product_id: r.forecast_daily for r in plan} == {"P1": 9.0, "P2": 2.0}

    # A new inventory: it replaces the old one, its last line of a product counts, and the forecast is made again.
    rows = "P1,old,c,1,2,1,2,3,,,5,20\nP1,new,c,2,2,1,2,3,,,5,20\n,none,c,2,2,1,2,3,,,5,20\nP3,p3,c,0,1,1,2,3,,,5,20\n"
    write_tables(spark, data, [bad, ("inventory", "new.csv", f"{INV_HEADER}\n{rows}")])
    plan = {r.product_id: r for r in uploads.refresh_after_upload(spark, data, out_dir=out).collect()}
    assert set(plan) == {"P1", "P3"} and plan["P1"].product_name == "new" and plan["P1"].forecast_daily == 4.0
    assert tables.state()["sales"] == before["sales"]

    # New sales, one line repeated: both count.
    write_tables(spark, data, [bad, ("inventory", "new.csv", f"{INV_HEADER}\n{rows}"),
                               ("sales", "s.csv", f"{SALES_HEADER}\n2026-03-01,P3,x,3\n2026-03-01,P3,x,3\n")])
    plan = {r.product_id: r for r in uploads.refresh_after_upload(spark, data, out_dir=out).collect()}
    assert (plan["P1"].forecast_daily, plan["P1"].trend, plan["P3"].forecast_daily) == (2.0, None, 6.0)


def test_publishing_without_an_accepted_file_changes_nothing(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    write_tables(spark, data, [("sales", "s.csv", f"{SALES_HEADER}\n2026-03-01,P3,x,3\n")])
    assert uploads.publish_inventory(spark, data, out).count() == 0
    assert PublishedTables(spark, out).state() == {}
    assert uploads.publish_sales_history(spark, data, out).count() == 1
    write_tables(spark, data, [("sales", "s.csv", "nothing of use")])
    assert uploads.publish_sales_history(spark, data, out).count() == 0
    assert PublishedTables(spark, out).read("sales").count() == 1


def test_without_accepted_uploads_the_plan_is_the_usual_one(spark, small_dir, scratch):
    for name in ("stock_snapshot", "sales_history"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    files_frame(spark, [("sales", "s.xlsx", "")]).write.parquet(f"{scratch}/upload_files.parquet")
    plan = uploads.refresh_after_upload(spark, scratch)
    assert plan.drop("model_name").collect() == planning.restock_plan(spark, small_dir).collect()


def test_automatic_method_names_the_learned_model(spark, scratch, monkeypatch):
    monkeypatch.setattr(learning, "MODEL_SETTINGS", {"max_iter": 2, "max_depth": 2})
    write_tables(spark, scratch, [])
    assert {r.model_name for r in uploads.refresh_after_upload(spark, scratch, method="auto").collect()} == {"Moving Average (7-day)"}
    with pytest.raises(ValueError, match="unknown forecast method"):
        uploads.refresh_after_upload(spark, scratch, method="guess")

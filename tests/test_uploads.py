"""Upload parsing and validation on small files written in the test (all content is made up)."""

from __future__ import annotations

import datetime as dt

from stockpulse.plans.uploads import merge_inventory
from stockpulse.sources import uploads as up

INV_HEADER = "product_id,product_name,category,current_stock,avg_daily_sales,cost_price,selling_price,lead_time_days,expiry_date,last_sold_date,reorder_point,max_stock"


def files_frame(spark, rows):
    t = dt.datetime(2026, 3, 1, 10, 0, 0)
    data = [(i + 1, target, name, t + dt.timedelta(hours=i), content) for i, (target, name, content) in enumerate(rows)]
    return spark.createDataFrame(data, "file_id long, target string, file_name string, uploaded_at timestamp, content string")


def report(spark, rows, kind):
    parsed = up.parse_files(files_frame(spark, rows), kind)
    verdicts = {r.file_id: r for r in up.validation_report(parsed).collect()}
    return parsed, verdicts


def test_messy_inventory_file_is_parsed(spark):
    content = (
        "\ufeff Product Id ,PRODUCT NAME,category,current stock,avg_daily_sales,cost_price,selling_price,"
        "lead_time_days,expiry_date,last_sold_date,reorder_point,max_stock,supplier_note\r\n"
        'P1,"Tea, ""green"" 1kg",Drinks, 12.0 ,N/A,10.50,12,3,2026-02-30,2026-03-01,n/a,20,"call, ask"\r\n'
        '\r\n'
        'P2,"Two\nlines",Food,7.5,2,1,2,4,31/03/2026,soon,5,NaN,\r\n'
    )
    parsed, verdicts = report(spark, [("inventory", "inv.csv", content)], "inventory")
    assert verdicts[1].accepted and verdicts[1].error is None and verdicts[1].data_lines == 2
    rows = {r.product_id: r for r in up.file_rows(parsed).collect()}
    p1, p2 = rows["P1"], rows["P2"]
    assert p1.product_name == 'Tea, "green" 1kg'
    assert p1.current_stock == 12 and p1.avg_daily_sales is None
    assert float(p1.cost_price) == 10.5 and p1.expiry_date is None
    assert p1.last_sold_date == dt.date(2026, 3, 1) and p1.reorder_point is None and p1.max_stock == 20
    assert p1.line_no == 1 and p2.line_no == 2
    assert p2.product_name == "Two\nlines"
    assert p2.current_stock is None  # 7.5 is not whole
    assert p2.expiry_date is None and p2.last_sold_date is None and p2.max_stock is None


def test_rejections_and_their_messages(spark):
    rows = [
        ("inventory", "stock.xlsx", "PK\x03\x04 not a workbook"),
        ("inventory", "empty.csv", ""),
        ("inventory", "short.csv", "product_id,product_name,category,current_stock,avg_daily_sales,cost_price\nP1,a,b,1,1,1\n"),
        ("inventory", "ok.csv", INV_HEADER + "\nP1,a,b,1,1,1,2,3,,,4,5\n"),
        ("inventory", "quote.csv", INV_HEADER + '\nP1,"a,b,1,1,1,2,3,,,4,5\n'),
    ]
    _, v = report(spark, rows, "inventory")
    assert v[1].error.startswith("File read error") and v[1].data_lines is None
    assert v[2].error.startswith("File read error")
    assert v[3].error == "Missing columns: selling_price, lead_time_days" and v[3].data_lines == 1
    assert v[4].accepted and v[4].error is None
    assert v[5].error.startswith("File read error")


def test_sales_dates_are_strict(spark):
    head = "date,product_id,product_name,units_sold\n"
    rows = [
        ("sales", "a.csv", head + "2026-03-01,P1,a,1\n2026-03-02,P1,a,-2\n"),
        ("sales", "b.csv", head + "2026-03-01,P1,a,1\nsoon,P1,a,1\n"),
        ("sales", "c.csv", head + "2026-03-01,P1,a,1\n,P1,a,1\n"),
        ("sales", "d.csv", "product_id,product_name\nP1,a\n"),
    ]
    parsed, v = report(spark, rows, "sales")
    assert v[1].accepted
    assert v[2].error.startswith("Invalid date") and not v[2].accepted
    assert v[3].error.startswith("Invalid date")
    assert v[4].error == "Missing columns: date, units_sold"
    got = sorted((r.file_id, r.line_no, r.units_sold) for r in up.file_rows(parsed).collect())
    assert got == [(1, 1, 1), (1, 2, -2)]


def test_merge_prefers_newer_and_uploads_on_ties(spark):
    t0 = dt.datetime(2026, 3, 1)
    cols = "product_id string, product_name string, category string, current_stock long, avg_daily_sales double, cost_price decimal(18,2), selling_price decimal(18,2), lead_time_days int, expiry_date date, last_sold_date date, reorder_point long, max_stock long"
    snap = spark.createDataFrame(
        [("P1", "a", "c", 5, 1.0, None, None, 1, None, None, 1, 2, t0), ("P2", "b", "c", 6, 1.0, None, None, 1, None, None, 1, 2, t0)],
        cols + ", updated_at timestamp",
    )
    new = spark.createDataFrame(
        [("P1", None, None, 9, None, None, None, None, None, None, None, None, 7, 1, t0),
         ("P2", "b2", "c", 1, 1.0, None, None, 1, None, None, 1, 2, 7, 2, t0 - dt.timedelta(days=1))],
        cols + ", file_id long, line_no long, uploaded_at timestamp",
    )
    merged = {r.product_id: r for r in merge_inventory(snap, new).collect()}
    assert merged["P1"].current_stock == 9 and merged["P1"].source == "upload" and merged["P1"].product_name is None
    assert merged["P2"].current_stock == 6 and merged["P2"].source == "snapshot"
    again = {r.product_id: r for r in merge_inventory(merge_inventory(snap, new), new).collect()}
    assert again == merged


def test_numbers_keep_their_range_and_form(spark):
    from pyspark.sql import functions as F

    from stockpulse.sources.uploads import _typed

    # made-up cells: a number beyond nine quadrillion, and texts that only programs read as numbers
    cells = spark.createDataFrame([("9500000000000000",), ("12d",), ("0x1p3",), ("12.0",), ("1.5",)], "t string")
    found = cells.select(*[_typed(F.col("t"), k).alias(k[:3]) for k in ("bigint", "double", "decimal(18,2)")]).collect()
    assert [r["big"] for r in found] == [9_500_000_000_000_000, None, None, 12, None]
    assert [r["dou"] for r in found] == [9.5e15, None, None, 12.0, 1.5]
    assert [r["dec"] is None for r in found] == [False, True, True, False, False]


def test_a_quote_opens_a_field_only_where_it_begins(spark):
    # made-up names with bare quotes, doubled quotes and characters from the private-use area
    names = ['5" pipe', '6" pipe', '""""', '"a ""b"" c"', "", '"x"y', ' "late"', '"one\r\ntwo, three"', '""']
    want = ['5" pipe', '6" pipe', '"', 'a "b" c', "", "xy", '"late"', "one\r\ntwo, three", None]
    content = INV_HEADER + "\n" + "".join(f"P{i},{name},c,1,1,1,2,3,,,4,5\n" for i, name in enumerate(names))
    parsed, verdicts = report(spark, [("inventory", "pipes.csv", content)], "inventory")
    assert verdicts[1].accepted and verdicts[1].data_lines == len(names)
    assert [r.product_name for r in up.file_rows(parsed).orderBy("line_no").collect()] == want


def test_colliding_headers_long_fields_and_open_quotes(spark):
    long_name = "n" * 200_000
    rows = [
        ("inventory", "twice.csv", INV_HEADER + ",Product Name\nP1,a,c,1,1,1,2,3,,,4,5,b\n"),
        ("inventory", "repeated.csv", INV_HEADER + ",product_name\nP1,a,c,1,1,1,2,3,,,4,5,b\n"),
        ("inventory", "long.csv", INV_HEADER + f"\nP1,{long_name},c,1,1,1,2,3,,,4,5"),
        ("inventory", "open.csv", INV_HEADER + '\nP1,a,c,1,1,1,2,3,,,4,5\n"'),
        ("inventory", "wide.csv", INV_HEADER + "\nP1,a,c,1,1,1,2,3,,,4,5,6\n"),
    ]
    parsed, v = report(spark, rows, "inventory")
    assert [v[k].accepted for k in range(1, 6)] == [False, True, True, False, False]
    assert v[1].error == "File read error: two columns are named product_name"
    assert v[4].error == "File read error: EOF inside string"
    assert {r.file_id: r.product_name for r in up.file_rows(parsed).collect()} == {2: "a", 3: long_name}


def test_dates_in_formats_the_caller_names(spark):
    files = files_frame(spark, [("sales", "a.csv", "date,product_id,product_name,units_sold\n31/01/2026,P1,a,1\n2026-02-01,P1,a,2\n")])
    assert not up.parse_files(files, "sales").verdicts.first().accepted
    parsed = up.parse_files(files, "sales", date_formats=("dd/MM/yyyy",))
    assert parsed.verdicts.first().accepted
    assert [r.date for r in up.file_rows(parsed).orderBy("line_no").collect()] == [dt.date(2026, 1, 31), dt.date(2026, 2, 1)]


def test_a_file_uploaded_as_something_else_is_reported(spark, tmp_path):
    from stockpulse.plans.uploads import upload_validation_report

    rows = [("prices", "p.csv", "a\n1\n"), ("sales", "s.csv", "date,product_id,product_name,units_sold\n2026-02-01,P1,a,2\n")]
    files_frame(spark, rows).write.parquet(f"{tmp_path}/upload_files.parquet")
    found = {r.file_id: r for r in upload_validation_report(spark, str(tmp_path)).collect()}
    assert found[2].accepted and not found[1].accepted and found[1].error.startswith("File read error")

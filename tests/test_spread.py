"""Distinct lines are dealt over more tasks when there are more of them."""

from __future__ import annotations

from stockpulse.operators import sales


def test_larger_tables_get_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sales, "BYTES_PER_TASK", 5_000)
    tasks = []
    for n in (1_000, 20_000):
        lines = spark.range(n).selectExpr("id AS line_id", "current_date() AS date", "string(id % 97) AS product_id", "id AS units_sold")
        lines.union(lines).write.parquet(f"{scratch}/{n}")
        found = sales.distinct_lines(spark.read.parquet(f"{scratch}/{n}"), sales.UNIT_COLUMNS)
        assert found.count() == n
        tasks.append(found.rdd.getNumPartitions())
    assert tasks[1] > 2 * tasks[0] and tasks[1] > 8


def test_tasks_grow_before_there_are_too_many_to_send_rows_to_directly(spark):
    sizes = [sales.tasks_for(spark.range(megabytes << 17)) for megabytes in (100, 1_000, 1_600, 16_000)]
    assert sizes == [51, 200, 201, 2_001]

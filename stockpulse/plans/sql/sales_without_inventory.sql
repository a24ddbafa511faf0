-- sales_without_inventory: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history)
SELECT product_id, count(*)::BIGINT AS lines, sum(coalesce(units_sold, 0))::BIGINT AS units,
       min(date) AS first_date, max(date) AS last_date
FROM lines WHERE product_id NOT IN (SELECT product_id FROM stock_snapshot) GROUP BY 1

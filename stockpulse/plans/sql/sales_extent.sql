-- sales_extent: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history)
SELECT count(*)::BIGINT AS lines, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT product_id)::BIGINT AS products FROM lines

-- redelivered_sales_lines: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
SELECT line_id, count(*)::BIGINT AS copies, any_value(source) AS source,
       any_value(batch_id) AS batch_id, any_value(date) AS date
FROM sales_history GROUP BY 1 HAVING count(*) > 1

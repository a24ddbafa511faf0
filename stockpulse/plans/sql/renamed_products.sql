-- renamed_products: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history)
SELECT product_id, count(DISTINCT product_name)::BIGINT AS names,
       arg_min(product_name, (date, line_id)) AS first_name, arg_max(product_name, (date, line_id)) AS last_name
FROM lines WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_name) >= 2

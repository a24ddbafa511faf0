-- category_list: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
SELECT DISTINCT 'inventory' AS source, category FROM stock_snapshot WHERE category IS NOT NULL
UNION
SELECT DISTINCT 'sales', category FROM sales_history WHERE category IS NOT NULL
ORDER BY source, category COLLATE "binary"

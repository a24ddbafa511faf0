-- duplicate_inventory_products: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
SELECT product_id, count(*)::BIGINT AS row_count, count(DISTINCT updated_at)::BIGINT AS versions,
       count(DISTINCT current_stock)::BIGINT AS stock_values, max(updated_at) AS latest_updated_at
FROM stock_snapshot GROUP BY 1 HAVING count(*) > 1

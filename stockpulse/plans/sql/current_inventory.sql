-- current_inventory: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH inv AS (
  SELECT product_id, product_name, category, current_stock,
         CASE WHEN isnan(avg_daily_sales) THEN NULL ELSE avg_daily_sales END AS avg_daily_sales,
         cost_price, selling_price, lead_time_days, expiry_date, last_sold_date,
         reorder_point, max_stock, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM stock_snapshot) WHERE rn = 1
)
SELECT * FROM inv

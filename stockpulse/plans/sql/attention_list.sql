-- attention_list: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH inv AS (
  SELECT product_id, product_name, category, current_stock,
         CASE WHEN isnan(avg_daily_sales) THEN NULL ELSE avg_daily_sales END AS avg_daily_sales,
         cost_price, selling_price, lead_time_days, expiry_date, last_sold_date,
         reorder_point, max_stock, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM stock_snapshot) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY grp, product_id)::BIGINT AS position, product_id, product_name, kind,
       current_stock, lead_time_days, reorder_point, days_of_stock
FROM (
  SELECT 1 AS grp, product_id, product_name, 'Out of Stock' AS kind, current_stock, lead_time_days,
         reorder_point, NULL::DOUBLE AS days_of_stock FROM inv WHERE current_stock = 0
  UNION ALL
  SELECT * FROM (SELECT 2, product_id, product_name, 'Low Stock', current_stock, lead_time_days, reorder_point,
         CASE WHEN avg_daily_sales > 0 THEN printf('%.1f', current_stock / avg_daily_sales)::DOUBLE ELSE 999.0 END
         FROM inv WHERE current_stock > 0 AND current_stock <= reorder_point ORDER BY product_id LIMIT 6)
) ORDER BY position

-- inventory_kpis: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH inv AS (
  SELECT product_id, product_name, category, current_stock,
         CASE WHEN isnan(avg_daily_sales) THEN NULL ELSE avg_daily_sales END AS avg_daily_sales,
         cost_price, selling_price, lead_time_days, expiry_date, last_sold_date,
         reorder_point, max_stock, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM stock_snapshot) WHERE rn = 1
),
lines AS (SELECT DISTINCT * FROM sales_history),
money AS (
  SELECT line_id, date, product_id, product_name, category,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         coalesce(profit, units_sold * (selling_price - cost_price), 0)::DECIMAL(38,2) AS profit
  FROM lines
)
SELECT * FROM (
  SELECT count(*)::BIGINT AS total_products,
         count(*) FILTER (WHERE current_stock = 0)::BIGINT AS out_of_stock,
         count(*) FILTER (WHERE current_stock <= reorder_point)::BIGINT AS low_stock,
         coalesce(sum(current_stock * cost_price), 0)::DECIMAL(38,2) AS total_stock_value
  FROM inv) a,
 (SELECT coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue_7d,
         coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit_7d,
         coalesce(sum(units_sold), 0)::BIGINT AS units_7d
  FROM money WHERE date >= DATE '2026-03-02') b,
 (SELECT count(*) FILTER (WHERE expiry_date - DATE '2026-03-08' - 1 BETWEEN 0 AND 7)::BIGINT AS expiry_critical FROM inv) c

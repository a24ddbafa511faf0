-- last_sold_reconciliation: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH inv AS (
  SELECT product_id, product_name, category, current_stock,
         CASE WHEN isnan(avg_daily_sales) THEN NULL ELSE avg_daily_sales END AS avg_daily_sales,
         cost_price, selling_price, lead_time_days, expiry_date, last_sold_date,
         reorder_point, max_stock, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM stock_snapshot) WHERE rn = 1
),
lines AS (SELECT DISTINCT * FROM sales_history),
daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units FROM lines GROUP BY 1, 2
)
SELECT i.product_id, i.last_sold_date, h.history_last_sold,
       (DATE '2026-03-08' - i.last_sold_date)::INTEGER AS idle_recorded,
       (DATE '2026-03-08' - h.history_last_sold)::INTEGER AS idle_history,
       i.last_sold_date = h.history_last_sold AS agrees
FROM inv i LEFT JOIN (SELECT product_id, max(date) AS history_last_sold FROM daily
                      WHERE units > 0 AND date <= DATE '2026-03-08' GROUP BY 1) h USING (product_id)

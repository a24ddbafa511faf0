-- category_health: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH inv AS (
  SELECT product_id, product_name, category, current_stock,
         CASE WHEN isnan(avg_daily_sales) THEN NULL ELSE avg_daily_sales END AS avg_daily_sales,
         cost_price, selling_price, lead_time_days, expiry_date, last_sold_date,
         reorder_point, max_stock, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM stock_snapshot) WHERE rn = 1
),
risks AS (
  SELECT product_id, product_name, category, current_stock, 'Dead Stock' AS risk_type,
         CASE WHEN idle >= 45 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
         'No sales in ' || idle || ' days — ₹' || format('{:,}', round_even(v, 0)::BIGINT) || ' capital at risk' AS detail,
         idle::INTEGER AS days_idle, v AS tied_capital, NULL::INTEGER AS days_to_expiry,
         NULL::DECIMAL(38,2) AS potential_loss, NULL::BIGINT AS excess_units, NULL::DECIMAL(38,2) AS excess_cost
  FROM (SELECT *, DATE '2026-03-08' - last_sold_date AS idle, (current_stock * cost_price)::DECIMAL(38,2) AS v FROM inv)
  WHERE idle >= 30 AND current_stock IS NOT NULL AND cost_price IS NOT NULL
  UNION ALL
  SELECT product_id, product_name, category, current_stock, 'Near Expiry',
         CASE WHEN d <= 5 THEN 'CRITICAL' WHEN d <= 10 THEN 'HIGH' ELSE 'MEDIUM' END,
         'Expires in ' || d || ' days — potential loss ₹' || format('{:,}', round_even(v, 0)::BIGINT),
         NULL, NULL, d::INTEGER, v, NULL, NULL
  FROM (SELECT *, expiry_date - DATE '2026-03-08' - 1 AS d, (current_stock * cost_price)::DECIMAL(38,2) AS v FROM inv)
  WHERE d <= 14 AND current_stock IS NOT NULL AND cost_price IS NOT NULL
  UNION ALL
  SELECT product_id, product_name, category, current_stock, 'Overstock', 'MEDIUM',
         e || ' units excess — ₹' || format('{:,}', round_even(ec, 0)::BIGINT) || ' over-invested',
         NULL, NULL, NULL, NULL, e, ec
  FROM (SELECT *, current_stock - max_stock AS e, ((current_stock - max_stock) * cost_price)::DECIMAL(38,2) AS ec FROM inv)
  WHERE max_stock IS NOT NULL AND max_stock <> 0 AND current_stock > max_stock AND cost_price IS NOT NULL
),
lines AS (SELECT DISTINCT * FROM sales_history),
money AS (
  SELECT line_id, date, product_id, product_name, category,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         coalesce(profit, units_sold * (selling_price - cost_price), 0)::DECIMAL(38,2) AS profit
  FROM lines
)
SELECT s.category, s.products, s.out_of_stock, s.low_stock, s.overstock, s.stock_value,
       coalesce(r.risks, 0)::BIGINT AS risks, coalesce(v.revenue_7d, 0)::DECIMAL(38,2) AS revenue_7d
FROM (SELECT category, count(*)::BIGINT AS products,
             count(*) FILTER (WHERE st = 'Out of Stock')::BIGINT AS out_of_stock,
             count(*) FILTER (WHERE st = 'Low Stock')::BIGINT AS low_stock,
             count(*) FILTER (WHERE st = 'Overstock')::BIGINT AS overstock,
             coalesce(sum(current_stock * cost_price), 0)::DECIMAL(38,2) AS stock_value
      FROM (SELECT *, CASE WHEN current_stock = 0 THEN 'Out of Stock'
            WHEN current_stock <= reorder_point THEN 'Low Stock'
            WHEN current_stock > max_stock THEN 'Overstock' ELSE 'Healthy' END AS st FROM inv) WHERE category IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT category, count(*) AS risks FROM risks GROUP BY 1) r USING (category)
LEFT JOIN (SELECT i.category, sum(m.revenue) AS revenue_7d FROM money m JOIN inv i USING (product_id)
           WHERE m.date >= DATE '2026-03-02' GROUP BY 1) v USING (category)

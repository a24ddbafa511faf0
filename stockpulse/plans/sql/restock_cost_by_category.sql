-- restock_cost_by_category: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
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
),
names AS (
  SELECT product_id, arg_min_null(product_name, (date, line_id)) AS product_name,
         arg_min_null(category, (date, line_id)) AS category
  FROM lines GROUP BY 1
),
series AS (
  SELECT product_id, date, units,
         row_number() OVER (PARTITION BY product_id ORDER BY date) - 1 AS x,
         row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn
  FROM daily
),
fc AS (
  SELECT s.product_id, nm.product_name, nm.category,
         round_even(avg(units) FILTER (WHERE rn <= 7) * 100, 0) / 100 AS forecast_daily,
         round_even(avg(units) FILTER (WHERE rn <= 7) * 7 * 10, 0) / 10 AS forecast_7d,
         round_even(avg(units) FILTER (WHERE rn <= 7) * 14 * 10, 0) / 10 AS forecast_14d,
         round_even(coalesce(stddev_samp(units) FILTER (WHERE rn <= 7), 0) * 100, 0) / 100 AS demand_std,
         CASE WHEN count(*) < 5 THEN 'Stable' WHEN (12 * (2 * sum(x * units)::HUGEINT - (count(*) - 1)::HUGEINT * sum(units)::HUGEINT)) > (count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↑ Rising' WHEN (12 * (2 * sum(x * units)::HUGEINT - (count(*) - 1)::HUGEINT * sum(units)::HUGEINT)) < -(count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↓ Falling' ELSE '→ Stable' END AS trend
  FROM series s JOIN names nm USING (product_id)
  GROUP BY s.product_id, nm.product_name, nm.category
),
filled AS (
  SELECT *, coalesce(reorder_point, trunc(avg_daily_sales * lead_time_days * 1.5)::BIGINT) AS rp,
            coalesce(max_stock, trunc(avg_daily_sales * 14)::BIGINT) AS ms
  FROM inv
),
plan AS (
  SELECT product_id, product_name, category, current_stock, days_remaining,
         printf('%.1f', daily)::DOUBLE AS forecast_daily, lead_time_days, units_to_order,
         (units_to_order * cost_price)::DECIMAL(38,2) AS order_cost,
         (units_to_order * selling_price)::DECIMAL(38,2) AS order_revenue,
         CASE WHEN current_stock = 0 THEN 'OUT OF STOCK' ELSE 'Restock Now' END AS status,
         CASE WHEN current_stock = 0 THEN 'IMMEDIATE' WHEN days_remaining <= lead_time_days THEN 'HIGH'
              ELSE 'MEDIUM' END AS urgency,
         strftime(order_by_date, '%b %d') AS order_by, trend,
         'Order ' || units_to_order || ' units of ' || coalesce(product_name, 'None') || ' by '
           || strftime(order_by_date, '%b %d') || ' — lasts ' || round_even(days_remaining, 0)::BIGINT
           || ' days at current rate.' AS instruction,
         order_by_date, trunc(daily * lead_time_days * 0.5)::BIGINT AS safety_stock
  FROM (
    SELECT *, CAST(TIMESTAMP '2026-03-08 12:00:00'
                   + to_seconds(round_even(greatest(days_remaining - lead_time_days, 0) * 10, 0)::BIGINT * 8640)
                   AS DATE) AS order_by_date
    FROM (
      SELECT f.product_id, f.product_name, f.category, f.current_stock, f.lead_time_days,
             f.cost_price, f.selling_price, fc.trend,
             coalesce(fc.forecast_daily, f.avg_daily_sales, 0) AS daily,
             CASE WHEN coalesce(fc.forecast_daily, f.avg_daily_sales, 0) > 0
                  THEN printf('%.1f', f.current_stock / coalesce(fc.forecast_daily, f.avg_daily_sales, 0))::DOUBLE
                  ELSE 999.0 END AS days_remaining,
             greatest(f.ms - f.current_stock, 0) AS units_to_order
      FROM filled f LEFT JOIN fc USING (product_id)
      WHERE f.current_stock IS NOT NULL AND f.lead_time_days IS NOT NULL AND f.rp IS NOT NULL
        AND f.ms IS NOT NULL AND f.current_stock <= f.rp
    )
  )
)
SELECT category, urgency, count(*)::BIGINT AS items,
       coalesce(sum(units_to_order), 0)::BIGINT AS units,
       coalesce(sum(order_cost), 0)::DECIMAL(38,2) AS cost,
       coalesce(sum(order_revenue), 0)::DECIMAL(38,2) AS revenue FROM plan GROUP BY 1, 2

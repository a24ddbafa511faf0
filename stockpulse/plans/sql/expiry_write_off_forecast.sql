-- expiry_write_off_forecast: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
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
stock AS (
  SELECT inv.*, greatest(coalesce(fc.forecast_daily, inv.avg_daily_sales, 0), 0) AS daily_demand
  FROM inv LEFT JOIN fc USING (product_id)
)
SELECT * EXCLUDE (cost_price), units_unsold * cost_price::DOUBLE AS write_off_cost FROM (
  SELECT product_id, product_name, category, current_stock, expiry_date, days_to_expiry, daily_demand,
         round(current_stock - daily_demand * greatest(days_to_expiry, 0), 2) AS units_unsold, cost_price
  FROM (SELECT *, (expiry_date - DATE '2026-03-08' - 1)::INT AS days_to_expiry FROM stock
        WHERE current_stock > 0 AND expiry_date IS NOT NULL)
) WHERE units_unsold > 0

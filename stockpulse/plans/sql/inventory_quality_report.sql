-- inventory_quality_report: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH c AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM stock_snapshot)
SELECT check_name, failing_rows::BIGINT AS failing_rows FROM (
  SELECT count(*) FILTER (WHERE current_stock IS NULL) AS null_stock,
         count(*) FILTER (WHERE current_stock < 0) AS negative_stock,
         count(*) FILTER (WHERE avg_daily_sales IS NULL OR isnan(avg_daily_sales)) AS bad_demand,
         count(*) FILTER (WHERE avg_daily_sales = 0) AS zero_demand,
         count(*) FILTER (WHERE lead_time_days IS NULL) AS null_lead_time,
         count(*) FILTER (WHERE cost_price IS NULL OR selling_price IS NULL) AS null_price,
         count(*) FILTER (WHERE selling_price < cost_price) AS price_below_cost,
         count(*) FILTER (WHERE reorder_point IS NULL) AS null_reorder_point,
         count(*) FILTER (WHERE max_stock IS NULL) AS null_max_stock,
         count(*) FILTER (WHERE max_stock = 0) AS zero_max_stock,
         count(*) FILTER (WHERE expiry_date < DATE '2026-03-08') AS expired,
         count(*) FILTER (WHERE n > 1) AS repeated_product
  FROM c
) UNPIVOT (failing_rows FOR check_name IN (null_stock, negative_stock, bad_demand, zero_demand, null_lead_time,
   null_price, price_below_cost, null_reorder_point, null_max_stock, zero_max_stock, expired, repeated_product))

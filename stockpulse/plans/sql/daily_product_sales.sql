-- daily_product_sales: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
money AS (
  SELECT line_id, date, product_id, product_name, category,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         coalesce(profit, units_sold * (selling_price - cost_price), 0)::DECIMAL(38,2) AS profit
  FROM lines
),
names AS (
  SELECT product_id, arg_min_null(product_name, (date, line_id)) AS product_name,
         arg_min_null(category, (date, line_id)) AS category
  FROM lines GROUP BY 1
)
SELECT m.product_id, m.date, nm.product_name, nm.category,
       sum(units_sold)::BIGINT AS units, sum(revenue)::DECIMAL(38,2) AS revenue,
       sum(profit)::DECIMAL(38,2) AS profit, count(*)::BIGINT AS lines
FROM money m JOIN names nm USING (product_id)
GROUP BY m.product_id, m.date, nm.product_name, nm.category

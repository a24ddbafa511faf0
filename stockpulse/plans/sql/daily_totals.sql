-- daily_totals: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
money AS (
  SELECT line_id, date, product_id, product_name, category,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         coalesce(profit, units_sold * (selling_price - cost_price), 0)::DECIMAL(38,2) AS profit
  FROM lines
)
SELECT date, sum(revenue)::DECIMAL(38,2) AS revenue, sum(units_sold)::BIGINT AS units,
       sum(profit)::DECIMAL(38,2) AS profit FROM money GROUP BY 1 ORDER BY 1

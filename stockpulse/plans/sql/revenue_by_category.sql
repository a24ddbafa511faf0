-- revenue_by_category: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
money AS (
  SELECT line_id, date, product_id, product_name, category,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         coalesce(profit, units_sold * (selling_price - cost_price), 0)::DECIMAL(38,2) AS profit
  FROM lines
)
SELECT category, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS share
FROM (SELECT category, sum(revenue)::DECIMAL(38,2) AS revenue FROM money
      WHERE date >= DATE '2026-03-02' AND category IS NOT NULL GROUP BY 1)

-- restated_daily_totals: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
told AS (
  SELECT date, recorded_at::TIMESTAMP AS recorded_at, coalesce(units_sold, 0) AS units,
         coalesce(revenue, units_sold * selling_price, 0)::DECIMAL(38,2) AS revenue,
         recorded_at::TIMESTAMP >= date + INTERVAL 36 HOUR AS late
  FROM lines
),
totals AS (
  SELECT date, coalesce(sum(revenue) FILTER (WHERE NOT late), 0) AS first_revenue, sum(revenue) AS final_revenue,
         coalesce(sum(units) FILTER (WHERE NOT late), 0) AS first_units, sum(units) AS final_units,
         count(*) FILTER (WHERE late) AS late_lines, max(recorded_at) FILTER (WHERE late) AS last_change_at
  FROM told GROUP BY 1
)
SELECT date, first_revenue, final_revenue, final_revenue - first_revenue AS revenue_change,
       first_units, final_units, final_units - first_units AS units_change, late_lines, last_change_at
FROM totals ORDER BY date
